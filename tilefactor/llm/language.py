"""Language identification by error-correcting output codes over byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilefactor.llm.words import BY_PUNCTUATION, buffers, slices
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 8192
#: a lead over the second language below this flags a text as ambiguous
MARGIN = 0.1
SHARPNESS = 4.0


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """A row per text: the share of its byte trigrams in each hash bucket.

    Punctuation and white space read as one separator; trigrams around one are left out.
    A text without trigrams gives zeros.
    """
    raw, offsets = buffers(texts)
    folded = BY_PUNCTUATION[raw].astype(np.uint32)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    if len(folded) < 3:
        return out
    code = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77)
            + folded[2:] * np.uint32(0xC2B2AE3D))
    bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19)
    bucket[folded[1:-1] == 0] = BUCKETS
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 2:
            counts = np.bincount(bucket[a:b - 2], minlength=BUCKETS + 1)[:BUCKETS]
            out[k] = counts / max(1, counts.sum())
    return out


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per class: every way to split few classes in two, else 64 random ones."""
    if classes <= 7:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        return np.where((splits[None, :] >> np.arange(classes)[:, None]) & 1, 1.0, -1.0)
    best, distance = None, -1
    for _ in range(20):
        code = np.random.default_rng(seed).choice([-1.0, 1.0], (classes, 64))
        apart = (64 - code @ code.T + 128 * np.eye(classes)).min()
        if apart > distance:
            best, distance = code, apart
        seed += 1
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and one linear trigram classifier per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_shares(cls, languages: list[str], shares: np.ndarray) -> LanguageModel:
        """From the mean trigram shares of each language."""
        if not languages:
            return cls([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros((0, 0)))
        code = codewords(len(languages))
        shares = shares / np.maximum(shares.sum(1, keepdims=True), 1e-12) + 1e-6
        weights = np.zeros((shares.shape[1], code.shape[1]))
        for bit in range(code.shape[1]):
            yes, no = shares[code[:, bit] > 0], shares[code[:, bit] < 0]
            if len(yes) and len(no):
                weights[:, bit] = np.log(yes.mean(0)) - np.log(no.mean(0))
        expected = shares @ weights
        weights /= np.maximum(np.abs(expected).mean(0), 1e-12)
        trust = np.maximum(code * (shares @ weights), 1e-3)
        return cls(languages, code, weights.astype(np.float32), trust / trust.sum(1, keepdims=True))

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest codeword, its score from 0 to 1, and its lead over the second.

        The distance to a codeword is the exponential loss of its bits, each weighted by
        how well its classifier tells this language.
        """
        bits = np.clip(shares @ self.weights, -5, 5)
        loss = np.stack([np.exp(-bits * row) @ trust for row, trust in zip(self.code, self.trust, strict=True)], 1)
        likely = np.exp(-SHARPNESS * (loss - loss.min(1, keepdims=True)))
        likely /= likely.sum(1, keepdims=True)
        best = loss.argmin(1)
        two = np.sort(loss, 1)[:, :2]
        lead = two[:, 1] - two[:, 0] if two.shape[1] > 1 else np.full(len(loss), np.inf)
        return best, likely[np.arange(len(best)), best], lead


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            shares = trigram_shares(part.column("text"))
            names = np.array(part.column("lang").to_pylist())
            for name in set(names.tolist()):
                sums[name] = sums.get(name, 0) + shares[names == name].sum(0, dtype=np.float64)
    for name, total in sums.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])],
            names=["lang", "bucket", "share"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn every value of `lang` from the whole `text` of all rows where both are set.

    Spark adds up the trigram shares of each language; only one row per language and
    bucket reaches the driver, however many texts there are.
    """
    rows = (labelled.where("lang is not null and text is not null")
            .select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(tidy(_language_sums), "lang string, bucket int, share double")
            .groupBy("lang", "bucket").agg(F.sum("share").alias("share")).toArrow())
    names = np.array(rows.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(names))
    shares = np.zeros((len(languages), BUCKETS))
    numbers = {name: k for k, name in enumerate(languages)}
    np.add.at(shares, ([numbers[n] for n in names], np.asarray(rows.column("bucket"))),
              np.asarray(rows.column("share")))
    return LanguageModel.from_shares(languages, shares)


def _identify(model: LanguageModel, text_at: int, margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([f"c{k}" for k in range(batch.num_columns)])
            for part in slices(named, f"c{text_at}"):
                letters = np.asarray(part.column(part.num_columns - 1).to_pylist(), bool)
                if model.languages:
                    best, score, lead = model.decode(trigram_shares(part.column(text_at)))
                else:
                    best, score, lead = (np.zeros(len(letters), int), np.zeros(len(letters)), np.zeros(len(letters)))
                known = letters & bool(model.languages)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()),
                     pa.array(np.where(known, score, 0.0), pa.float64()),
                     pa.array(known & (lead < margin))],
                    names=[*batch.schema.names[:-1], "lang_pred", "score", "ambiguous"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, margin: float = MARGIN) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous, from the whole `text` alone.

    lang_pred is `und` with score 0 if the text is null or has no letter, or if the model
    knows no language. Columns of these three names are replaced, all others stay.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_letters", letters)
            .mapInArrow(tidy(_identify(model, docs.columns.index("text"), margin)), schema))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that have a label."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "ambiguous"))
