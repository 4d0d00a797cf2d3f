"""Find documents that contain passages of a benchmark, with suffix arrays over the documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilefactor.config import scratch_path
from tilefactor.llm.groups import free_names
from tilefactor.llm.words import BY_PUNCTUATION, slices, word_hashes
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

WINDOW = 13
#: bytes of benchmark text that a task indexes, or searches for, at a time; an index is about ten times as large
BLOCK = 8 << 20
#: bytes of document text under one suffix array
SHARD = 4 << 20
#: pairs of a place in the texts and one in the benchmark that are looked at together
PAIRS = 1 << 22
ADDED = ["n_words", "n_hit", "longest_hit", "items", "contaminated", "matches"]
MATCHES = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), *(
    T.StructField(n, T.LongType()) for n in ("doc_word", "item_word", "length"))]))
ARROW_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("doc_word", pa.int64()), ("item_word", pa.int64()), ("length", pa.int64())]))


INDEX = ("block int, items array<string>, vocabulary binary, sizes array<int>, keys array<binary>, "
         "first array<binary>, owners array<binary>, places array<binary>")
#: the index of a block without items
NOTHING = ([], b"", [], [], [], [], [])


def _index(window: int):
    """Task that indexes one block of benchmark items: its windows sorted by length and words, and where each stands."""
    def run(block: pa.Table) -> pa.Table:
        words, first = word_hashes(block.column("text").combine_chunks(), BY_PUNCTUATION)
        vocabulary, ids = np.unique(words, return_inverse=True)
        ids = (ids + 1).astype(">u4")
        lengths = np.diff(first)
        sizes, parts = np.unique(np.minimum(lengths[lengths > 0], window)), []
        for size in sizes:
            rows = np.flatnonzero(np.minimum(lengths, window) == size)
            counts = lengths[rows] - size + 1
            owners = np.repeat(rows, counts)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = np.ascontiguousarray(ids[(first[owners] + places)[:, None] + np.arange(size)]).view(f"V{4 * size}")[:, 0]
            keys, key = np.unique(windows.view(f"S{4 * size}"), return_inverse=True)
            order = np.argsort(key, kind="stable")
            parts.append((keys, np.searchsorted(key[order], np.arange(len(keys) + 1)), owners[order], places[order]))
        columns = [[part[k].tobytes() for part in parts] for k in range(4)]
        return pa.table({"block": pa.array([block.column("block")[0].as_py()], pa.int32()),
                         "items": pa.array([block.column("item").to_pylist()], pa.list_(pa.string())),
                         "vocabulary": pa.array([vocabulary.tobytes()]), "sizes": pa.array([sizes.tolist()], pa.list_(pa.int32())),
                         **{name: pa.array([column], pa.list_(pa.binary()))
                            for name, column in zip(("keys", "first", "owners", "places"), columns, strict=True)}})
    return run


class Window(NamedTuple):
    """Windows of one length in a block: sorted keys, and from first[k] on the items and places of key k."""

    keys: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class Passages:
    """An indexed block of benchmark items."""

    def __init__(self, items: list[str | None], vocabulary: bytes, sizes: list[int], *parts: list[bytes]):
        self.items = items
        self.vocabulary = np.frombuffer(vocabulary, np.uint64)
        self.by_size = {size: Window(np.frombuffer(keys, f"S{4 * size}"), *(np.frombuffer(p, np.int64) for p in rest))
                        for size, keys, *rest in zip(sizes, *parts, strict=True)}
        self.starts = {size: np.unique(np.frombuffer(w.keys.tobytes(), ">u4")[::size]) for size, w in self.by_size.items()}

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the benchmark, from 1; 0 for words that it lacks."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple]]]:
        """Which words of the texts lie in an occurrence of a window, and the longest match of each item by text.

        The suffixes of all texts that could begin a window are sorted by their next
        words; a binary search for each test suffix then gives all of its places at once.
        """
        ids = self.numbers(words)
        covered = np.zeros(len(ids) + 1, np.int64)
        matches: dict[int, list[tuple]] = {}
        stops = np.union1d(np.flatnonzero(ids == 0), first[1:])
        for size, window in self.by_size.items():
            begin = np.flatnonzero(np.isin(ids, self.starts[size]))
            begin = begin[stops[np.searchsorted(stops, begin, "right")] - begin >= size] if len(begin) else begin
            if not len(begin):
                continue
            suffixes = np.ascontiguousarray(ids[begin[:, None] + np.arange(size)].astype(">u4")).view(f"S{4 * size}")[:, 0]
            order = np.argsort(suffixes, kind="stable")
            left, right = (np.searchsorted(suffixes[order], window.keys, side) for side in ("left", "right"))
            found = np.flatnonzero(right > left)
            if not len(found):
                continue
            times = (right - left)[found]
            key = np.repeat(found, times)
            at = begin[order[np.arange(times.sum()) + np.repeat(left[found] - np.cumsum(times) + times, times)]]
            covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + size, minlength=len(covered))
            order = np.argsort(at)
            at, key = at[order], key[order]
            text = np.searchsorted(first, at, "right") - 1
            pairs = np.cumsum(window.first[key + 1] - window.first[key])
            cuts = np.flatnonzero(np.diff(text)) + 1  # pairs are cut between texts only
            cuts = cuts[np.diff(pairs[cuts - 1] // PAIRS, prepend=0) > 0]
            for a, b in zip([0, *cuts], [*cuts, len(at)], strict=True):
                for where, *match in self._longest(window, size, at[a:b], key[a:b], text[a:b]):
                    match[1] -= first[where]
                    matches.setdefault(int(where), []).append(tuple(match))
        return np.cumsum(covered[:-1]) > 0, matches

    def _longest(self, window: Window, size: int, at: np.ndarray, key: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
        """Text, item, place in the texts, place in the item and length of the longest match of each text and item.

        Windows that follow each other in both the text and the item are one match.
        """
        times = window.first[key + 1] - window.first[key]
        pair = np.arange(times.sum()) + np.repeat(window.first[key] - np.cumsum(times) + times, times)
        at, text = np.repeat(at, times), np.repeat(text, times)
        item, place = window.owners[pair], window.places[pair]
        order = np.lexsort((at, at - place, item, text))
        at, text, item, place = at[order], text[order], item[order], place[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at) != 1) | (np.diff(place) != 1)
        new = np.flatnonzero(new)
        length = np.diff(np.append(new, len(at))) + size - 1
        at, text, item, place = at[new], text[new], item[new], place[new]
        order = np.lexsort((place, at, -length, item, text))
        best = order[np.flatnonzero((np.diff(text[order], prepend=-1) != 0) | (np.diff(item[order], prepend=-1) != 0))]
        for row in zip(*(column[best].tolist() for column in (text, item, at, place, length)), strict=True):
            yield row[0], self.items[row[1]], *row[2:]


def _join_matches(held: list[dict], new: list[tuple]) -> list[dict]:
    """The longest match of each item, sorted by item; items without an id are left out."""
    best = {m["item"]: tuple(m.values()) for m in held}
    for match in new:
        if match[0] is not None:
            best[match[0]] = min(match, best.get(match[0], match), key=lambda m: (-m[3], m[1], m[2]))
    return [dict(zip(("item", "doc_word", "item_word", "length"), best[item], strict=True)) for item in sorted(best)]


def _longest_run(hit: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return int((edges[1::2] - edges[::2]).max()) if len(edges) else 0


def _search(passages, text_at: int):
    """Task that adds the hits of one block of test passages to those in the last three columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Passages(*passages.value)
        for batch in batches:
            named = batch.rename_columns([f"c{k}" for k in range(batch.num_columns)])
            for part in slices(named, f"c{text_at}", SHARD):
                words, first = word_hashes(part.column(text_at), BY_PUNCTUATION)
                hit, matches = block.search(words, first)
                *rest, _, hits, found = part.columns
                hits, found = hits.to_pylist(), found.to_pylist()
                for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    if hit[a:b].any():
                        bits = np.packbits(hit[a:b])
                        if hits[k]:
                            bits |= np.frombuffer(zlib.decompress(hits[k]), np.uint8)
                        hits[k] = zlib.compress(bits.tobytes())
                        found[k] = _join_matches(found[k], matches[k])
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(np.diff(first), pa.int64()), pa.array(hits, pa.binary()),
                     pa.array(found, ARROW_MATCHES)], names=batch.schema.names)
    return run


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, longest = [], []
        for hits in batch.column(batch.num_columns - 2).to_pylist():
            bits = np.unpackbits(np.frombuffer(zlib.decompress(hits), np.uint8)) if hits else np.zeros(0, np.uint8)
            counts.append(int(bits.sum()))
            longest.append(_longest_run(bits))
        *rest, words, _, matches = batch.columns
        words = words.fill_null(0)
        bad = [hit > 0 and 20 * hit >= n for hit, n in zip(counts, words.to_pylist(), strict=True)]
        items = pa.array([[m["item"] for m in found] for found in matches.to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [*rest, words, pa.array(counts, pa.int64()), pa.array(longest, pa.int64()), items, pa.array(bad, pa.bool_()), matches],
            names=[*batch.schema.names[:-3], *ADDED])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document how much of its `text` stands in `benchmark` (item_id, text).

    A passage is `window` consecutive words of an item, or all words of a shorter one.
    Added, replacing columns of these names: n_words, n_hit (words inside any passage),
    longest_hit (the longest run of them), items (sorted ids, as strings, of items with a
    passage here), contaminated (some words are hit, and at least one in twenty) and
    matches: for each of the items its longest run of equal words, with the word it begins
    at in the document and in the item (from 0) and its length; of equal ones the first.
    Null texts have no words. Items with a null id count as hits but are not listed.

    Documents are never shuffled. Tasks index the benchmark in blocks of about 8 MB of
    text; each index is broadcast and searched in its own step, so the benchmark may grow.
    """
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    words, hits, held = free_names(docs.columns, "words", "hits", "held")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK
    schema = T.StructType([*docs.schema.fields, T.StructField(words, T.LongType()),
                           T.StructField(hits, T.BinaryType()), T.StructField(held, MATCHES)])
    found = docs.select("*", F.lit(None).cast("long").alias(words), F.lit(None).cast("binary").alias(hits),
                        F.array().cast(MATCHES).alias(held))
    path = scratch_path(spark, "passages")
    (benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).distinct()
     .select(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)).cast("int").alias("block"), "item", "text")
     .groupBy("block").applyInArrow(_index(window), INDEX).write.parquet(path))
    index = spark.read.schema(INDEX).parquet(path)
    for block in range(blocks):
        row = index.where(F.col("block") == block).drop("block").first()
        passages = tuple(row or NOTHING)  # plain values: workers may lack this module
        found = found.mapInArrow(tidy(_search(spark.sparkContext.broadcast(passages), docs.columns.index("text"))), schema)
    kinds = [T.LongType(), T.LongType(), T.LongType(), T.ArrayType(T.StringType()), T.BooleanType(), MATCHES]
    return found.mapInArrow(tidy(_judge), T.StructType(
        [*docs.schema.fields, *(T.StructField(n, k) for n, k in zip(ADDED, kinds, strict=True))]))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and whether it is contaminated."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", "longest_hit")
