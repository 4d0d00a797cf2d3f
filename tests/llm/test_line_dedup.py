"""Shared-line removal against a plain in-memory version, on rows made up for the test."""

import re
from collections import defaultdict

import pytest

from tilefactor.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, n_lines string"
LONG = "this line is long enough to be compared"


def plain(rows, least=20, documents=3):
    def key(line):
        stripped = re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    order = lambda d: (d is not None, d or 0)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or len(holders[key(x)]) < documents
                or doc == max(holders[key(x)], key=order)]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def rows_of(spark, rows):
    frame = spark.createDataFrame([(d, t, "kept apart") for d, t in rows], SCHEMA)
    return [tuple(r) for r in drop_shared_lines(frame).select("doc_id", "text", "n_lines", "n_dropped").collect()]


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("rows", [
    [],
    [(1, None), (2, ""), (3, "\n\n"), (None, LONG)],
    [(d, f"{LONG}\nown {d}\n  {LONG.upper()}\t") for d in range(5)],
    [(None, LONG), (1, LONG), (2, LONG), (None, LONG)],
    [(7, f"{LONG}\n{LONG}"), (7, f"{LONG}\n{LONG}"), (8, LONG), (9, LONG), (7, f"x\n{LONG}")],
    [(d, "é" * 19 + "\n" + "é" * 20 + "\nÉ" + "é" * 19) for d in range(4)],
    [(1, "\n".join([LONG] * 5000)), (2, LONG), (3, "a\n" + LONG + "\r")],
], ids=["empty table", "empty texts", "case and space", "null ids", "repeated rows", "code points", "very long"])
def test_matches_the_plain_version(spark, rows):
    assert by_text(rows_of(spark, rows)) == by_text(plain(rows))


def test_a_line_spread_over_all_partitions(spark):
    rows = [(d, f"{LONG}\nonly in this document: {d:08d}\nand {LONG} {d % 7}") for d in range(3000)]
    assert by_text(rows_of(spark, rows)) == by_text(plain(rows))
