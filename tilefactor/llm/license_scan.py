"""Find licence notices in texts by voting on diagonals of shared word triples."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.sources.tables import read_table

#: phrases that give a label wherever their words stand in a row
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
#: label and wording of notices that count even with some words changed
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
)
GRAM = 3
#: diagonals at most this many words apart belong to one notice
DRIFT = 3
COVERED = 0.7
#: what separates words; listing each character lets the pattern matcher look them up in a table
GAP = "[" + "".join(f"\\x{c:02X}" for c in [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]) + "]+"


def _of_words(text: Column, result: Callable[[Column], Column]) -> Column:
    """`result` of the text's words; they are bound to a variable, so each text is cut only once."""
    words = F.filter(F.split(F.lower(text), GAP), lambda word: word != "")
    return F.get(F.transform(F.array(words), result), F.lit(0))


def _grams(text: Column) -> Column:
    """Hashes of all runs of three words."""
    return _of_words(text, lambda words: F.when(F.size(words) >= GRAM, F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM), lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(GRAM))))))


def notice_spans(texts: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, covered: float = COVERED) -> DataFrame:
    """Places of licence notices in `texts` (row, text): row, label, first and last word, score.

    Every word triple of a text is joined to its places in the notices. A notice lies on
    one diagonal, text position less notice position, and on close ones where words were
    added or left out. Close diagonals are merged, and a span counts if it holds at least
    `covered` of the notice's triples within one and a half times its length.
    """
    spark = texts.sparkSession
    places = (spark.createDataFrame([(k, label, text) for k, (label, text) in enumerate(notices)],
                                    "notice int, label string, text string")
              .select("notice", "label", F.size(F.split("text", " ")).alias("length"),
                      F.posexplode(_grams(F.col("text"))).alias("at", "gram")))
    hits = (texts.select("row", F.posexplode(_grams(F.col("text"))).alias("position", "gram"))
            .join(F.broadcast(places), "gram"))  # the notices are a short constant list
    votes = (hits.withColumn("diagonal", F.col("position") - F.col("at"))
             .groupBy("row", "notice", "label", "length", "diagonal")
             .agg(F.min("position").alias("first"), F.max("position").alias("last"), F.collect_set("at").alias("at")))
    near = Window.partitionBy("row", "notice").orderBy("diagonal")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT).cast("int"), F.lit(1))
    found = F.size(F.array_distinct(F.flatten(F.collect_list("at"))))
    return (votes.withColumn("new", new).withColumn("span", F.sum("new").over(near))
            .groupBy("row", "notice", "label", "length", "span")
            .agg(F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"), found.alias("found"))
            .withColumn("score", F.col("found") / (F.col("length") - GRAM + 1))
            .where((F.col("score") >= covered) & (F.col("last") - F.col("first") < 1.5 * F.col("length")))
            .select("row", "label", "first", "last", "score"))


def _places(words: Column, phrase: str, label: str) -> Column:
    """Every start of the phrase's words in a row, with its label."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                      lambda k: F.array_join(F.slice(words, k + 1, len(parts)), " ") == phrase)
    held = reduce(and_, (F.array_contains(words, part) for part in parts))
    return F.when(held, F.transform(starts, lambda k: F.struct(k.cast("long").alias("start"), F.lit(label).alias("label")))
                  ).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence labels of whole texts, for rows of doc_id and text.

    Words are runs of digits, letters and characters outside ASCII, A-Z in lower case; a
    null text has none. Phrases count wherever their words stand in a row; notices are
    found by `notice_spans` and only add labels.

    Returns a row per input row: doc_id, n_words, n_base (places of phrases), first_word
    and last_word (smallest and largest start of a phrase, or null), base_labels, labels
    (with those of notices; sorted, comma-joined) and score: 1 with a phrase, else the
    best notice's share of word triples found, else 0.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-places")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    counted = _of_words(F.col("text"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.concat(*(_places(words, *p) for p in phrases)).alias("places")))
    keyed.select("doc_id", "row", counted.alias("base")).select("doc_id", "row", "base.*").write.parquet(path)
    base = spark.read.schema("doc_id long, row long, n_words long, places array<struct<start:bigint,label:string>>").parquet(path)
    spans = (notice_spans(keyed.select("row", "text"), notices).groupBy("row")
             .agg(F.collect_set("label").alias("found"), F.max("score").alias("share")))
    starts, labels = F.col("places.start"), F.array_distinct(F.col("places.label"))
    none = F.array().cast("array<string>")
    return (base.join(spans, "row", "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    F.array_join(F.array_sort(labels), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(labels, F.coalesce("found", none))), ",").alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
