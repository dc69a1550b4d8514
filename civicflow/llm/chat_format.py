"""Turn chat records of many layouts into marked-up text for training.

Records come as prompt and answer, as instruction with input, as lists of
messages, or as one message per row. The names of a record's nested fields are
hashed; this fingerprint selects a declarative mapping to turns: the one that reads
most of the fields that the record has. Turns are then
written in one template, in which control strings inside texts are escaped
reversibly, with the spans of text that a model should learn to write.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
#: Other names that data sets give to the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "prompter": "user"}


@dataclass(frozen=True)
class Layout:
    """How the records of one shape become turns.

    `turns` lists (role, field) pairs; a role that starts with `@` names the field
    that holds it. With `each`, they are taken from every entry of that list.
    `joined` names a second field whose text follows that of the first.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    each: str = ""
    joined: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> frozenset[str]:
        within = f"{self.each}[]." if self.each else ""
        names = [n for role, text in self.turns for n in (role[1:] if role[0] == "@" else None, text) if n]
        return frozenset(within + n for n in [*names, *self.joined.values()])


LAYOUTS = (
    Layout("message", (("@role", "text"),)),
    Layout("message_content", (("@role", "content"),)),
    Layout("messages", (("@role", "content"),), each="messages"),
    Layout("message_texts", (("@role", "text"),), each="messages"),
    Layout("conversations", (("@from", "value"),), each="conversations"),
    Layout("prompt_completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt_response", (("user", "prompt"), ("assistant", "response"))),
    Layout("system_prompt_response", (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("question_answer", (("user", "question"), ("assistant", "answer"))),
    Layout("instruction", (("user", "instruction"), ("assistant", "output"))),
    Layout("instruction_input", (("user", "instruction"), ("assistant", "output")), joined={"instruction": "input"}),
    Layout("instruction_response", (("user", "instruction"), ("assistant", "response"))),
    Layout("instruction_context", (("user", "instruction"), ("assistant", "response")), joined={"instruction": "context"}),
)


def fingerprint(paths: frozenset[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


#: The layout of every fingerprint met so far.
BY_FINGERPRINT: dict[str, Layout | None] = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
#: Fields that no layout reads (ids, dates, scores) don't change a record's shape.
READ_PATHS = frozenset().union(*(layout.paths() for layout in LAYOUTS))


def field_paths(value: object, filled: bool = False, path: str = "") -> set[str]:
    """Paths of all leaf fields (only those with a value if `filled`), list entries written as `[]`."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, filled, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, filled, f"{path}[]")}
    return set() if filled and value is None else {path}


def layout_of(record: object) -> Layout | None:
    """The layout that reads most of a record's fields; fields with a value decide if they can."""
    for filled in (True, False) if isinstance(record, dict) else ():
        paths = frozenset(field_paths(record, filled) & READ_PATHS)
        key = fingerprint(paths)
        if key not in BY_FINGERPRINT:
            fits = [layout for layout in LAYOUTS if layout.paths() <= paths]
            BY_FINGERPRINT[key] = max(fits, key=lambda layout: len(layout.paths()), default=None)
        if BY_FINGERPRINT[key]:
            return BY_FINGERPRINT[key]
    return None


def record_turns(record: str | None) -> dict:
    """Layout name and turns of a JSON record; none if no layout fits."""
    try:
        record = json.loads(record) if record else None
    except ValueError:
        record = None
    layout = layout_of(record)
    if layout is None:
        return {"layout": None, "turns": []}
    turns = []
    for entry in (e for e in (record[layout.each] if layout.each else [record]) if isinstance(e, dict)):
        for role, name in layout.turns:
            text = entry.get(name)
            more = entry.get(layout.joined.get(name))
            text = "\n\n".join(str(t) for t in (text, more) if t not in (None, ""))
            role = str(entry.get(role[1:]) or "") if role[0] == "@" else role
            turns.append({"role": ROLES.get(role.lower(), role), "text": text})
    return {"layout": layout.name, "turns": turns}


def canonical_turns(record: Column | str) -> Column:
    """A JSON record as a struct of `layout` and `turns`, an array of (role, text).

    A null text counts as empty. Records that are no JSON objects or have an
    unknown layout get a null layout and no turns.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(column: pa.Array) -> pa.Array:
        return pa.array([record_turns(r) for r in column.to_pylist()], type=pa.struct([("layout", pa.string()), ("turns", pa.list_(turn))]))
    return F.arrow_udf(run, "struct<layout: string, turns: array<struct<role: string, text: string>>>")(record)


def escape(text: Column | str) -> Column:
    """`<|` gets a backslash between its characters, and `<\\|` one more, so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: Column | str) -> Column:
    """A role takes one line: backslashes are doubled and line ends written as \\n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(rows: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Write each row's turns in the template: one output row per turn.

    The rows of a conversation, in order, make up its text; a conversation of any
    length never has to fit into one row. Rows may have any of the known layouts, and
    further columns. Returns conversation, order, layout, position (of a turn within
    its row), segment, and loss_start and loss_end, the span of the segment (in
    characters, from 0) that a model learns to write: the texts of assistant turns;
    both are null for others. A row without turns stays as one row with a null
    segment; its layout is null if no known layout fits.
    """
    names = [c for c in rows.columns if c not in (conversation_col, order_col)]
    record = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    turns = (rows.select(F.col(conversation_col).alias("conversation"), F.col(order_col).alias("order"),
                         canonical_turns(record).alias("found"))
             .select("conversation", "order", "found.layout", F.posexplode_outer("found.turns").alias("position", "entry"))
             .select("conversation", "order", "layout", "position", escape_role("entry.role").alias("role"), escape("entry.text").alias("text")))
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    learned = F.col("role") == "assistant"
    return turns.select("conversation", "order", "layout", "position", F.concat(head, "text", F.lit(END + "\n")).alias("segment"),
                        F.when(learned, F.length(head)).alias("loss_start"),
                        F.when(learned, F.length(head) + F.length("text")).alias("loss_end"))


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text of a turn written by `format_turns`."""
    match = TURN.fullmatch(segment)
    return unescape_role(match[1]), unescape(match[2])
