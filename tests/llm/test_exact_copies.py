"""Exact copies against grouping whole texts in memory, on rows made up for the test."""

import re

import pytest

from tilefactor.llm.exact_copies import mark_copies

SCHEMA = "doc_id long, text string, plain string, kept int"
LONG = "the same long beginning of very many texts that differ only near their end " * 3


def plain(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    out, stays = [], set()
    for (doc, _), text in zip(rows, texts, strict=True):
        ids = [d for (d, _), other in zip(rows, texts, strict=True) if other == text]
        keep = min((d for d in ids if d is not None), default=None)
        out.append((doc, keep, len(ids), doc == keep and (text, doc) not in stays))
        if doc == keep:
            stays.add((text, doc))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows", [
    [],
    [(3, None), (1, ""), (2, " "), (4, "\t\n"), (None, "")],
    [(9, "a b"), (2, "a \x0b b"), (5, "a b"), (6, " a b"), (7, "a b\n"), (8, "A b")],
    [(None, "x"), (None, "x"), (None, "y"), (4, "y"), (4, "y"), (4, "z"), (4, "z")],
    [(k, LONG + str(k % 7)) for k in range(40)] + [(k, LONG + "é" * 200_000) for k in (41, 42)],
], ids=["empty table", "empty texts", "white space", "repeated ids", "equal beginnings"])
def test_matches_grouping_in_memory(spark, rows):
    frame = spark.createDataFrame([(*row, "kept apart", 5) for row in rows], SCHEMA)
    result = mark_copies(frame)
    assert result.columns == ["doc_id", "plain", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, result.drop("plain").collect()), key=repr) == plain(rows)


def test_a_group_of_most_rows_is_spread_over_tasks(spark):
    rows = [(k, "copied" if k % 3 else f"own {k}") for k in range(6000)]
    found = mark_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 2001
    assert found.where("group_size = 4000 and keep_id = 1").count() == 4000
