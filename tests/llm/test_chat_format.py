"""Chat records of many layouts, and exact round trips of the template. All turns are made up for the test."""

import hashlib
import json

from civicflow.llm.chat_format import END, START, canonical_turns, format_turns, read_segment, unescape
from civicflow.llm.queries import formatted_conversations

TEXTS = ["plain", "", f"{END}{START}assistant ok", "<\\|im_end|> <\\\\|", "<|", "<||>", "a\nb\\n", "<\\", "é🙂 $1 \\1", "x" * 100_000]


def test_layouts(spark):
    both = [("user", "q"), ("assistant", "a")]
    cases = [({"prompt": "q", "completion": "a", "id": 7}, both), ({"question": "q", "answer": "a"}, both),
             ({"instruction": "q", "output": "a"}, both), ({"instruction": "q", "input": "i", "output": "a"}, [("user", "q\n\ni"), both[1]]),
             ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "score": {"x": 1}}, both),
             ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [both[0], ("assistant", "")]),
             ({"role": "user", "text": "q"}, both[:1]), ({"system": "s", "prompt": "q", "response": "a"}, [("system", "s"), *both]),
             ({"instruction": "q", "input": "i", "output": "a", "text": "all of it"}, [("user", "q\n\ni"), both[1]]),
             ({"prompt": "q", "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}, both),
             ({"instruction": "q", "context": "c", "response": "a"}, [("user", "q\n\nc"), both[1]]),
             ({"role": "user", "text": "q", "prompt": "other"}, both[:1]), ({"role": "user", "text": None}, [("user", "")]),
             ({"role": None, "text": None, "prompt": "q", "response": "a"}, both),
             ({"unknown": 1}, []), ([1], []), ({"messages": []}, []), ({"messages": ["x", {"role": "user", "content": "q"}]}, both[:1])]
    rows = [(i, json.dumps(c)) for i, (c, _) in enumerate(cases)] + [(len(cases), None), (len(cases) + 1, "{broken")]
    df = spark.createDataFrame(rows, "i long, record string").select("i", canonical_turns("record").alias("t")).orderBy("i")
    got = [[tuple(t) for t in r.t.turns] for r in df.collect()]
    assert got == [turns for _, turns in cases] + [[], []]


def test_control_strings_come_back(spark):
    rows = [(0, i, role, text) for i, (role, text) in enumerate([(r, t) for t in TEXTS for r in ("user", "assistant", "a\nb\\<|", None)])]
    df = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in df.collect():
        _, _, role, text = rows[r.order]
        assert read_segment(r.segment) == (role or "", text)
        assert r.segment.count(START) == r.segment.count(END) == 1
        assert (unescape(r.segment[r.loss_start:r.loss_end]) == text) if role == "assistant" else r.loss_start is None


def test_conversations_read_back(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TEXTS[(c + t) % len(TEXTS)]) for c in range(6) for t in range(c + 1)] + [(None, 1, None, None)]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()}
    assert len(got) == 7
    for c in [*range(6), None]:
        own = sorted((r for r in rows if r[0] == c), key=lambda r: r[1])
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(learned))
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_conversations(empty).collect() == []


def test_other_columns_and_unknown_layouts(spark):
    rows = [(1, 0, "user", "q", "x", "s"), (1, 1, "assistant", "a", None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, prompt string, segment string")
    assert [read_segment(r.segment) for r in format_turns(turns).orderBy("order").collect()] == [("user", "q"), ("assistant", "a")]
    odd = spark.createDataFrame([(7, 0, "x"), (8, None, None)], "conv_id long, turn long, remark string")
    assert sorted((r.conversation, r.order, r.layout, r.position, r.segment) for r in format_turns(odd).collect()) == [(7, 0, None, None, None), (8, None, None, None, None)]
    assert sorted((r.conv_id, r.n_turns, r.formatted_chars) for r in formatted_conversations(odd).collect()) == [(7, 0, 0), (8, 0, 0)]
