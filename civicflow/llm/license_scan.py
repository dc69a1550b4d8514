"""Find licence notices and licence texts by templates with markup.

A template is wording with marked regions: `[...]` may be missing, and `{n}`
stands for up to n words of any kind (names, years, addresses). It compiles to an
automaton over words. A text has the licence if all wording outside the regions
stands in it, word by word. Case and punctuation don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.llm.words import ALPHANUMERIC, LOWER

#: Short phrases that name a licence, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {2}Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. {2}Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution."""
_BSD_NAMES = """{2}Neither the name of {12} nor the names of {3} contributors may be used to endorse or promote products derived
        from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by {8} "as is" and any express or implied warranties, including, but not limited to,
        the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall {8} be
        liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
        procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and
        on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
        any way out of the use of this software, even if advised of the possibility of such damage."""


def _gnu(name: str, version: str) -> str:
    """The notice by which a program is put under one version of a GNU licence."""
    return f"""is free software[:] you can redistribute it and/or modify it under the terms of {name} as published by the Free
        Software Foundation[,] [either] version {version} of the License"""


#: Wording of common licences and of the notices that refer to them.
TEMPLATES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the {2}Software{1}), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies
        or substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express or
        implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
        {2}.  In no event shall {8} be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
        Software.""",
    "isc-text": """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
        provided "as is" and {6} disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall {6} be liable for any special, direct, indirect, or consequential damages
        or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or
        other tortious action, arising out of or in connection with the use or performance of this software.""",
    "bsd-2-clause-text": f"{_BSD} {_BSD_DISCLAIMER}",
    "bsd-3-clause-text": f"{_BSD} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the {1}License{1}); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at {10} Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "as is" basis, without warranties or conditions of
        any kind, either express or implied. See the License for the specific language governing permissions and limitations under
        the License.""",
    "apache-2.0": "Licensed under the Apache License[,] Version 2.0",
    "gpl-2.0-notice": _gnu("the GNU General Public License", "2"),
    "gpl-3.0-notice": _gnu("the GNU General Public License", "3"),
    "lgpl-2.1-notice": _gnu("the GNU Lesser General Public License", "2.1"),
    "lgpl-3.0-notice": _gnu("the GNU Lesser General Public License", "3"),
    "agpl-3.0-notice": _gnu("the GNU Affero General Public License", "3"),
    "mpl-2.0-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "mit-notice": "[is] [released] [distributed] licensed under the [terms of the] MIT license",
    "cc-by-nc-4.0": "licensed under [a] [the] CC BY-NC 4.0",
    "cc-by-4.0": "licensed under [a] [the] CC BY 4.0",
    "cc-by-sa-4.0": "licensed under [a] [the] CC BY-SA 4.0",
    "creative-commons-notice": """licensed under a Creative Commons Attribution {4}[4.0] [3.0] [International] [Unported] License""",
}

_TO_WORDS = bytes(b if ALPHANUMERIC[LOWER[b]] else 32 for b in LOWER.tolist())


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TO_WORDS).split()


@dataclass
class Template:
    """An automaton: state i reads word i of `words`; from some states others can be reached without a word."""

    label: str
    words: list[bytes | None]
    skips: dict[int, list[int]]

    @classmethod
    def compile(cls, label: str, source: str) -> Template:
        words, skips, open_ = [], {}, None
        for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", source):
            if part == "[":
                open_ = len(words)
            elif part == "]":
                if len(words) > open_:
                    skips.setdefault(open_, []).append(len(words))
            elif part[0] == "{":
                end = len(words) + int(part[1:-1])
                for at in range(len(words), end):
                    skips.setdefault(at, []).append(end)
                words += [None] * int(part[1:-1])
            else:
                words += words_of(part)
        return cls(label, words, skips)

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that lie behind regions that may be missing."""
        waiting, seen = list(states), set(states)
        while waiting:
            for to in self.skips.get(waiting.pop(), ()):
                if to not in seen:
                    seen.add(to)
                    waiting.append(to)
        return seen

    def first_words(self) -> set[bytes]:
        return {self.words[i] for i in self.reach({0})}

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest accepted run of words from `at`, or 0."""
        states, end, final = self.reach({0}), 0, len(self.words)
        while states and at < len(words):
            word = words[at]
            states = self.reach({i + 1 for i in states if i < final and self.words[i] in (None, word)})
            at += 1
            if final in states:
                end = at
        return end


@lru_cache(maxsize=1)
def compiled() -> list[tuple[Template, bytes]]:
    """Templates with the longest run of their mandatory words, without which a text can't match."""
    out = []
    for label, source in TEMPLATES.items():
        runs = re.split(r"\[[^\]]*\]|\{\d+\}", source)
        out.append((Template.compile(label, source), b" " + max((b" ".join(words_of(r)) for r in runs), key=len) + b" "))
    return out


def find_all(text: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which a phrase begins in words joined, and framed, by single spaces."""
    at, seen, words = text.find(phrase), 0, 0
    while at >= 0:
        words += text.count(b" ", seen, at)
        seen = at
        yield words
        at = text.find(phrase, at + 1)


def scan(text: str | None) -> dict:
    """Phrases and licences found in one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places, covered = [], np.zeros(len(words), dtype=bool)
    for phrase, label in PHRASES.items():
        for at in find_all(joined, b" " + phrase.encode() + b" "):
            places.append((at, label))
            covered[at:at + len(phrase.split())] = True
    labels = {label for _, label in places}
    for template, needed in compiled():
        if needed in joined:
            begins = template.first_words()
            for at in (i for i, word in enumerate(words) if word in begins):
                if end := template.match(words, at):
                    labels.add(template.label)
                    covered[at:end] = True
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places)[0] if places else None,
            "last_word": max(places)[0] if places else None, "base_labels": sorted({label for _, label in places}),
            "labels": sorted(labels), "score": float(covered.mean()) if len(words) else 0.0}


def scan_licenses(text: Column | str) -> Column:
    """What licences a text names or contains, as a struct.

    n_words; n_base, first_word and last_word (places of the short phrases, words
    counted from 0, null if none); base_labels (of the phrases) and labels (of
    phrases and templates), sorted; score, the share of words inside licence
    wording. A null or empty text has none.
    """
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])

    def run(column: pa.Array) -> pa.Array:
        return pa.array([scan(t) for t in column.to_pylist()], type=kind)
    return F.arrow_udf(run, "struct<n_words: long, n_base: long, first_word: long, last_word: long, "
                            "base_labels: array<string>, labels: array<string>, score: double>")(text)
