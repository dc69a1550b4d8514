"""Measures against plain counts, and what happens to good and bad lines."""

import re
from collections import Counter

from civicflow.llm.line_cleaning import clean_lines

PROSE = "The river runs past the old mill and turns west before the town, where two bridges cross it."


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_measures_equal_plain_counts(documents):
    rows = [(1, PROSE), (2, None), (3, ""), (4, "\n \n"), (5, f"{PROSE}\n{PROSE}\nx\nx \nx"), (6, "a b c d e f g h " * 4), (7, "one " * 30),
            (8, "é# *|\x0bzwei\x0cdrei <b>"), (9, " ".join(map(str, range(40))) + " " + " ".join(map(str, range(25, 60)))),
            (10, "1 2 3 4 5 6 7 8"), (11, " ".join(str(i * i % 97) for i in range(4000)))]
    got = {r.doc_id: r for r in clean_lines(documents(rows)).collect()}
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), doc_id


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(documents):
    menu, notice, marks = "Home | News | Sport | Contact", "All rights reserved.", "BUY!! NOW!! CHEAP!! PILLS!! HERE!!"
    more = "A second sentence follows here, with as many other words as it takes to fill the line."
    rows = [(1, f"{menu}\n{PROSE}\n\n{more}\n{notice}"), (2, "\n".join([marks] * 1 + [menu + " | x"] * 1 + [PROSE[:60] + "."] + [marks + marks] * 3)),
            (3, PROSE + " " + more + " it was cut")]
    got = {r.doc_id: r for r in clean_lines(documents(rows)).collect()}
    assert got[1].text == f"{PROSE}\n\n{more}" and got[1].kept and got[1].n_lines_removed == 2
    assert not got[2].kept and got[3].kept and got[3].text == rows[2][1]


def test_null_and_no_rows(documents):
    assert clean_lines(documents([])).collect() == []
    row = clean_lines(documents([(1, None)])).first()
    assert row.text is None and row.kept is False and row.n_lines_removed == 0


def test_notices_in_other_languages_go(documents):
    """Each notice is made up of wording that sites repeat; the sentences around it stay."""
    prose = "Le texte parle de la mer et du vent qui souffle sur les dunes. " * 3
    notices = ["Alle Rechte vorbehalten.", "Tous droits réservés.", "Lire la suite.", "Todos los derechos reservados.", "LEER MÁS.", "Weiterlesen."]
    got = clean_lines(documents([(1, "\n".join([prose, *notices, prose]))])).first()
    assert got.n_lines_removed == len(notices) and got.text == f"{prose}\n{prose}"
