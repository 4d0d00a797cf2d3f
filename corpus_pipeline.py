"""From raw documents to training sequences, in five stages that each read what the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.llm.contamination import find_contamination
from tilefactor.llm.language import UNKNOWN, identify_languages, learn_languages
from tilefactor.llm.line_dedup import drop_shared_lines
from tilefactor.llm.near_duplicates import drop_near_duplicates
from tilefactor.llm.packing import RANKS, pack_documents
from tilefactor.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without one (no letters) go. A missing lang is filled in."""
    found = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share; the last one keeps them."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [("language", known_language), ("lines", own_lines), ("near duplicates", distinct_documents),
          ("benchmark", clean_of_benchmark), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each result but the last is stored below spark.checkpoint.dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
