"""Audit of document filters: what each removes in every order they can be applied in."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.llm.groups import with_first
from tilefactor.llm.words import buffers, folding, slices, span_hashes, word_spans
from tilefactor.sources.tables import read_table

#: A: few words, B: few distinct words, C: many capitals, D: unwanted characters, E: copy of a smaller doc_id
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
UNWANTED = b"#$%&*|"

CASED = folding(b"\x20\x09\x0a\x0b\x0c\x0d", lower=False)
SUBSETS = 1 << len(FILTERS)
#: for every set of failed filters a word whose bit s is set if the document survives subset s
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
GROUPS = ("all", "good", "toxic")
FAILED = "doc_id long, part string, failed int, high long, low long"
COUNTS = "part string, label string, subset int, documents long"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[offsets])


def _failed_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters A to D that each text fails, as bits, and a digest that finds its copies."""
    unwanted = np.zeros(256, bool)
    unwanted[list(UNWANTED)] = True
    for batch in batches:
        for rows in slices(batch, "text"):
            raw, offsets = buffers(rows.column("text"))
            starts, ends, first = word_spans(CASED[raw], offsets)
            words = np.diff(first)
            text = np.repeat(np.arange(len(words)), words)
            hashes = span_hashes(CASED[raw], starts, ends)
            order = np.argsort(hashes, kind="stable")  # equal words of one text become neighbours
            hashes, text = hashes[order], text[order]
            again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
            distinct = words - np.bincount(text[1:][again], minlength=len(words))
            capitals = _per_text(raw - np.uint8(65) < 26, offsets)
            characters = _per_text(raw & 0xC0 != 0x80, offsets)
            failed = ((words < MIN_WORDS) * 1 + (100 * distinct < MIN_DISTINCT_PERCENT * words) * 2
                      + (100 * capitals > MAX_CAPITAL_PERCENT * characters) * 4 + (_per_text(unwanted[raw], offsets) > 0) * 8)
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(
                offsets[:-1], offsets[1:], strict=True)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array(failed, pa.int32()), pa.array(digests[:, 0]),
                 pa.array(digests[:, 1])], names=["doc_id", "part", "failed", "high", "low"])


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save addition: three words of one weight become a sum of that weight and a carry
    of twice the weight, for all 32 positions at once, until two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset of filters, by part and label."""
    for batch in batches:
        coded = batch.column("part").dictionary_encode()
        part = np.asarray(coded.indices)
        order = np.argsort(part, kind="stable")
        words = SURVIVAL_WORDS[np.asarray(batch.column("failed"))[order]]
        good, toxic = (np.array(batch.column(c).fill_null(False).to_numpy(zero_copy_only=False), bool)[order] for c in ("good", "toxic"))
        bounds = np.searchsorted(part[order], np.arange(len(coded.dictionary) + 1))
        counts = [bit_counts(some) for a, b in zip(bounds[:-1], bounds[1:], strict=True)
                  for some in (words[a:b], words[a:b][good[a:b]], words[a:b][toxic[a:b]])]
        parts = len(coded.dictionary)
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(np.repeat(np.arange(parts), len(GROUPS) * SUBSETS))),
             pa.array(np.tile(np.repeat(GROUPS, SUBSETS), parts).tolist(), pa.string()),
             pa.array(np.tile(np.arange(SUBSETS), parts * len(GROUPS)), pa.int32()),
             pa.array(np.concatenate(counts) if counts else [], pa.int64())], names=["part", "label", "subset", "documents"])


def survivor_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents survive every subset of the filters: part, label, subset, documents.

    `docs` has doc_id, part and text (null: empty), `labels` doc_id and the numbers quality
    and toxic. Bit f of a subset stands for filter f of `FILTERS`. The label is `all`, `good`
    (quality 1) or `toxic` (toxic 1); a doc_id labelled several times has all of its labels.
    Filter E compares with smaller doc_ids only, so rows that share the smallest doc_id all
    pass, as does a null doc_id unless the text also has another one.
    """
    failed = (docs.select(F.col("doc_id").cast("long"), F.coalesce("part", F.lit("")).alias("part"), "text")
              .mapInArrow(_failed_filters, FAILED).checkpoint())
    copies = with_first(failed, ["high", "low"], "doc_id", "first", "size", "salt")
    copy = F.col("first").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("first"))
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (copies.join(flags, "doc_id", "left")
            .select("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"), "good", "toxic")
            .mapInArrow(_count_survivors, COUNTS)
            .groupBy("part", "label", "subset").agg(F.sum("documents").alias("documents")))


def _order_rows(counts: pa.Table) -> pa.Table:
    """All orders of the filters over one part, from the survivors of their subsets."""
    left = {label: np.zeros(SUBSETS, np.int64) for label in GROUPS}
    for label, subset, documents in zip(*(counts.column(c).to_pylist() for c in ("label", "subset", "documents")), strict=True):
        left[label][subset] = documents
    left_of_all, full = left["all"], SUBSETS - 1
    rows = []
    shapley = dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = int(left_of_all[before] - left_of_all[after])
            shapley[name] += removed
            rows.append({
                "part": counts.column("part")[0].as_py(), "filter_order": "".join(order), "step": step,
                "kept": int(left_of_all[after]), "removed": removed,
                "redundant": int(left_of_all[0] - left_of_all[bit]) - removed,
                "unique_fails": int(left_of_all[full ^ bit] - left_of_all[full]),
                "good_lost": int(left["good"][before] - left["good"][after]),
                "toxic_lost": int(left["toxic"][before] - left["toxic"][after])})
            before = after
    for row in rows:
        row["shapley"] = shapley[row["filter_order"][row["step"] - 1]]
    whole = pa.int64()
    return pa.Table.from_pylist(rows, pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), ("kept", whole), ("removed", whole),
         ("redundant", whole), ("unique_fails", whole), ("good_lost", whole), ("toxic_lost", whole), ("shapley", whole)]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the five filters and step: what the filter does there.

    Takes the tables of `survivor_counts`, whose counts hold all that is needed, so no
    order is run. Returns part, filter_order, step (from 1), kept, removed, redundant (fail
    this filter but went earlier), unique_fails (fail no other), good_lost and toxic_lost
    (removed here, by label), and shapley: what the filter removes, summed over all orders.
    An empty table has no parts and gives no rows.
    """
    return survivor_counts(docs, labels).groupBy("part").applyInArrow(_order_rows, REPORT)


def filter_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    return audit_filters(docs, read_table(spark, sf_dir, "labels"))
