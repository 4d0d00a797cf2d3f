"""Licence phrases against a plain search, and changed notices, on texts made up for the test."""

from tests.llm.test_contamination import words_of
from tilefactor.llm.license_scan import NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, labels int"


def scan(spark, rows):
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    return sorted(map(tuple, scan_licenses(frame).drop("labels", "score").collect()), key=repr)


def plain(rows):
    out = []
    for doc, text in rows:
        words = words_of(text)
        places = [(k, label) for phrase, label in PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        out.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in places}))))
    return sorted(out, key=repr)


def test_phrases_match_a_plain_search(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "CC-BY cc by, cc  by"), (5, "All rights\nreserved. all RIGHTS"),
            (None, "GNU General Public License é"), (6, "acc by"), (7, "cc bye"), (7, "cc bye"), (8, "-cc by-"),
            (9, "word " * 60_000 + "general public license"), (10, "cc by")]
    assert scan(spark, rows) == plain(rows)
    assert scan(spark, []) == []


def test_notices_survive_changes(spark):
    mit = next(text for label, text in NOTICES if label == "mit" and len(text) > 100)
    words = mit.split()
    changed = " ".join([*words[:9], "really", *words[9:20], *words[21:]])
    rows = [(1, f"Some code. {mit}."), (2, f"Intro. {changed}"), (3, " ".join(words[:8])), (4, " ".join(reversed(words))),
            (5, f"{mit} filler {mit}"), (6, "Licensed under the Apache License, Version 2.0.")]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k][0] for k in (1, 2, 3, 4, 6)] == ["mit", "mit", "", "", "apache"]
    assert found[1][1] == 1 and 0.7 <= found[2][1] < 1 and found[3][1] == 0
    assert found[5][0] == "mit"
