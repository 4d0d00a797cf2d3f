"""Parsing of CSV export lines and per-title files, readers of text folders, CSV sinks."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import PySparkException

LINE_CASES = [
    ("10,3,5", (10, 3, 5.0)),
    ("10,3,5\r", (10, 3, 5.0)),
    (" 10 ,\t3 , 4.5 ", (10, 3, 4.5)),
    ("10,3,5,2005-01-02", (10, 3, 5.0)),
    ("10,3,5,", (10, 3, 5.0)),
    ("-1,+9,-1", (-1, 9, -1.0)),
    ("123456789012345678,3,2", (123456789012345678, 3, 2.0)),
    ("10,3,.5", (10, 3, 0.5)),
    ("", None), ("   ", None), ("\t", None), ("\r", None),
    ("user_id,title_id,rating", "invalid"),
    ("10,3", "invalid"),
    ("10;3;5", "invalid"),
    ("10,3x,5", "invalid"),
    ("10,,5", "invalid"),
    ("10,3,5.5.5", "invalid"),
    ("99999999999999999999,3,5", "invalid"),
    ("10,3,5\r\r", "invalid"),
]


FILES = [
    ("a.txt", "3:\n10,5,2005-01-02\n20,4,2005-02-03\n", [(3, 10, 5.0), (3, 20, 4.0)], None),
    ("b.txt", "7:\r\n10,3,2005-03-04\r\n35,2,2005-04-05", [(7, 10, 3.0), (7, 35, 2.0)], None),
    ("c.txt", "9:\n10,4\n\n 20 , 1.5 ,x\n", [(9, 10, 4.0), (9, 20, 1.5)], None),
    ("only_header.txt", "12:\n", [], None),
    ("no_header.txt", "10,4,2005-01-01\n", [], "missing_header"),
    ("two_headers.txt", "5:\n10,4\n6:\n11,3\n", [], "second_header"),
    ("bad_line.txt", "5:\n10,4\n10\n", [], "invalid_line"),
    ("named_17.txt", "-4:\n1,2\n1,2\n", [(-4, 1, 2.0), (-4, 1, 2.0)], None),
]


def test_strict_reading_fails_at_the_bad_line(spark):
    from tilefactor.sources.ratings import read_ratings
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("10,3,5\n\n10;7;3\n")
    ratings = read_ratings(spark, f"{folder}/part.csv")
    for job in (ratings.count, ratings.collect):
        with pytest.raises(PySparkException, match="part.csv, line 3 is no rating: 10;7;3"):
            job()
    assert read_ratings(spark, f"{folder}/part.csv", strict=False).count() == 1


def test_layout_detection():
    from tilefactor.sources.ratings import detect_format
    assert detect_format("a/v1.2") == "csv"
    assert detect_format("a/ratings.csv") == "csv"
    assert detect_format("a/*.txt") == "csv"
    assert detect_format("a/v1.2/") == "files"
    assert detect_format("a/training_set") == "files"
