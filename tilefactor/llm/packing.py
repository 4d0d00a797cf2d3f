"""Pack tokenized documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.llm.words import slices
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

WINDOW = 2048
END = 1
RANKS = "byte_bpe_50k.tiktoken"
#: how this vocabulary's tokenizer cuts a text before it merges bytes
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: words remembered by a task; beyond that it starts over
MEMORY = 300_000
#: pieces that one task packs
GROUP = 16_384
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def added_tokens(ranks_path: str) -> dict[str, int]:
    """Ids of the texts that are tokens of their own, from the JSON file beside the ranks."""
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    if odd := [t["content"] for t in tokens if t["single_word"] or t["lstrip"] or t["rstrip"]]:
        raise ValueError(f"added tokens that depend on what is around them are not supported: {odd}")
    return {t["content"]: t["id"] for t in tokens}


class WordTokenizer:
    """Byte-pair ids of whole texts, with the ids of words seen before at hand.

    The tokenizer never merges across a space that precedes a visible character, so
    such a text can be cut at its spaces. Before that, texts are cut at `added` tokens.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._odd = re.compile(r" (?!\S)")
        self._added = {token: np.array([k], "<u4").tobytes() for token, k in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(longest_first)})") if added else None

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts = self._cut.split(text) if self._cut else [text]
        return b"".join([self._added[part] if k % 2 else self._plain(part) for k, part in enumerate(parts)])

    def _plain(self, text: str) -> bytes:
        if self._odd.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self._known
        try:
            return self._ids(first) + b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > MEMORY:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._ids(" " + word)
            return self._ids(first) + b"".join([known[w] for w in words])


def _pieces(vocabulary, window: int, end: int):
    """Task that tokenizes texts and cuts those longer than a window into full windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(*vocabulary.value)
        for batch in batches:
            rows = []
            for some in slices(batch, "text", 1 << 22):
                for doc, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist(), strict=True):
                    ids = encode(text or "") + np.array([end], "<u4").tobytes()
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start:4 * (start + window)]
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows
                else [pa.array([], pa.int64())] * 5,
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it of each length; lengths must come longest first.

    Open windows lie on stacks by remaining room. A segment tree over the rooms tells
    which are in use, so the tightest one that fits is found in log2(window) steps.
    """
    size = 1 << window.bit_length()
    used = [0] * (2 * size)  # windows below each node of the tree
    stacks: list[list[int]] = [[] for _ in range(size)]
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def change(room: int, by: int) -> None:
        node = room + size
        while node:
            used[node] += by
            node >>= 1

    for k, length in enumerate(lengths.tolist()):
        node = length + size
        if not used[node]:
            while node > 1 and (node & 1 or not used[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node if used[2 * node] else 2 * node + 1
        if node > 1:
            room = node - size
            number = stacks[room].pop()
            change(room, -1)
        else:
            room, number = window, opened
            opened += 1
        numbers[k], offsets[k] = number, window - room
        if room > length:
            stacks[room - length].append(number)
            change(room - length, 1)
    return numbers, offsets


def _pack(window: int):
    def run(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        numbers, offsets = best_fit_decreasing(pieces.column("length").to_numpy(), window)
        return (pieces.drop_columns(["group"])
                .append_column("sequence_id", pa.array(numbers + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))
    return run


def pack_documents(docs: DataFrame, ranks_path: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Place every token of `docs` (doc_id, text) in sequences of at most `window` tokens.

    A document is its text's ids, then `end`; a null text counts as empty. Documents
    longer than a window are first cut into full windows. The pieces are dealt evenly
    into groups of about 16,000, and each group is packed best-fit decreasing, so no task
    grows with the data and only the last windows of a group hold much padding. Repeated
    rows are packed as often as they occur.

    Returns a row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset in the sequence. `ranks_path` names the
    vocabulary, a file of base64 tokens and ranks that the Spark driver can read. A file of
    the same name ending in .json lists the added tokens, such as <|endoftext|>.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast((file.read(), added_tokens(ranks_path)))
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = 1 + (rows + (size or 0) // (2 * window)) // GROUP
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(tidy(_pieces(vocabulary, window, end)), PIECE)
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("group").applyInArrow(_pack(window), f"{PIECE}, sequence_id long, offset long"))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
