"""Phrases against a plain search, and templates with optional and replaceable wording."""

import re

from civicflow.llm.license_scan import TEMPLATES, Template, scan, scan_licenses, words_of


def filled(source, optional, filler="acme"):
    """A template's text with or without its optional wording, and with fillers of full length."""
    text = re.sub(r"\[([^\]]*)\]", r"\1" if optional else "", source)
    return re.sub(r"\{(\d+)\}", lambda m: " " + " ".join([filler] * int(m[1])) + " " if optional else " ", text)


def test_every_template_accepts_its_wording_and_no_other():
    for label, source in TEMPLATES.items():
        for optional in (True, False):
            text = f"Some words before. {filled(source, optional).upper()} And after."
            assert label in scan(text)["labels"], label
            words = words_of(filled(source, optional))
            broken = " ".join(w.decode() for w in [*words[:len(words) // 2], b"notwithstanding", b"otherwise", b"hitherto", b"thereto", b"whatever", *words[len(words) // 2:]])
            assert label not in scan(broken)["labels"], label


def test_automaton_regions():
    template = Template.compile("t", "a [b c] d {2} e")
    for text, end in (("a d e", 3), ("a b c d e", 5), ("a b d e", 0), ("a d x y e", 5), ("a d x y z e", 0), ("a d", 0)):
        assert template.match(text.encode().split(), 0) == end, text


def test_phrases_are_counted_by_word(spark):
    rows = [(1, "Under the MIT-license, under the mit license; not under the mit licenses. CC BY NC cc by-nc"), (2, None), (3, ""),
            (4, "Licensed under the Apache License, Version 2.0."), (5, "cc by"), (6, "ünder the mit license"), (7, "x " * 50_000 + "cc by nc")]
    df = spark.createDataFrame(rows, "i long, text string").select("i", scan_licenses("text").alias("f")).select("i", "f.*")
    got = {r.i: r for r in df.collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (19, 4, 0, 16, ["cc-by-nc", "mit"])
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, [], 0.0)
    assert got[4].labels == ["apache-2", "apache-2.0"] and got[4].score == 1.0
    assert got[5].n_base == got[6].n_base == got[3].n_base == 0 and got[7].first_word == 50_000
    assert df.limit(0).collect() == []


def test_licences_need_their_whole_wording():
    text = filled(TEMPLATES["mit-text"], True)
    assert "mit-text" in scan(text)["labels"]
    assert "mit-text" not in scan(text[:text.index("The Software is provided")])["labels"]
    two, three = (filled(TEMPLATES[f"bsd-{n}-clause-text"], True) for n in (2, 3))
    assert scan(two)["labels"] == ["bsd-2-clause-text"] and scan(three)["labels"] == ["bsd-3-clause-text"]


def test_versions_of_a_licence_are_told_apart():
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU{} General Public License " \
             "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = {("", "2"): "gpl-2.0-notice", ("", "3"): "gpl-3.0-notice", (" Lesser", "2.1"): "lgpl-2.1-notice", (" Affero", "3"): "agpl-3.0-notice"}
    for words, label in cases.items():
        assert scan(notice.format(*words))["labels"] == [label]


def test_templates_equal_a_plain_search():
    """The automata against regular expressions over the same words, on texts cut out of the templates."""
    import random
    rng = random.Random(6)
    patterns = {}
    for label, source in TEMPLATES.items():
        parts = []
        for part in re.findall(r"\[[^\]]*\]|\{\d+\}|[^\[\]{}]+", source):
            wording = "".join(re.escape(w.decode()) + " " for w in words_of(part))
            parts.append(f"(?:{wording})?" if part[0] == "[" else rf"(?:\S+ ){{0,{part[1:-1]}}}" if part[0] == "{" else wording)
        patterns[label] = re.compile(r"(?:^| )" + "".join(parts))
    for source in [*TEMPLATES.values()] * 6:
        words = [w.decode() for w in words_of(filled(source, rng.random() < 0.5))]
        if rng.random() < 0.5:
            del words[rng.randrange(len(words))]
        text = " ".join(["some", *words, "more"])
        assert {x for x in scan(text)["labels"] if x in TEMPLATES} == {x for x, p in patterns.items() if p.search(text + " ")}
