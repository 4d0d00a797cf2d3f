"""Remove lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilefactor.config import shuffle_partitions
from tilefactor.llm.groups import free_names
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

WHITE_SPACE = b" \t\n\r\x0b\x0c"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
LINE = "high long, low long, doc_id long, text_key long, position int"
EDGE = "high long, low long, documents long, largest long"


def _has_chars(key: bytes, least: int) -> bool:
    """Whether UTF-8 text has at least so many code points."""
    return len(key) >= least and (len(key) >= 4 * least or key.isascii() or len(key.decode()) >= least)


def _long_lines(least: int):
    """Task that hashes each long line's key: the line stripped, with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, keys, positions = [], [], [], []
            columns = (batch.column(k).to_pylist() for k in range(3))
            for doc, text_key, text in zip(*columns, strict=True):
                for position, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip(WHITE_SPACE).lower()
                    if _has_chars(key, least):
                        digests.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        keys.append(text_key)
                        positions.append(position)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(positions, pa.int32())],
                names=["high", "low", "doc_id", "text_key", "position"])
    return run


def _partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted partition's first and last line: its documents here and the largest of them."""
    edges: list[list] = []
    seen = None
    for batch in batches:
        for high, low, doc in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if not edges or edges[-1][:2] != [high, low]:
                del edges[1:]
                edges.append([high, low, 0, doc])
                seen = ()
            if doc != seen:
                edges[-1][2] += 1
                seen = doc
    if edges:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges, strict=True)],
                                         names=["high", "low", "documents", "largest"])


def _dropped_lines(split: dict[tuple[int, int], tuple[int, int | None]], least: int):
    """Task that streams sorted lines and returns those to drop.

    The first document of a line is its largest and keeps it. Rows wait only until the
    line is known to be in enough documents; `split` knows it of lines that several
    partitions hold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, largest, documents, seen, waiting = None, None, 0, (), []
        for batch in batches:
            out = []
            for high, low, doc, text_key, position in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                if (high, low) != line:
                    line, seen, waiting = (high, low), (), []
                    documents, largest = split.get(line, (0, doc))
                if doc != seen:
                    seen = doc
                    if line not in split:
                        documents += 1
                if doc != largest:
                    waiting.append((doc, text_key, position))
                if documents >= least and waiting:
                    out += waiting
                    waiting = []
            docs, keys, positions = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(keys, pa.int64()), pa.array(positions, pa.int32())],
                names=["doc_id", "text_key", "position"])
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed bitmap of each document's lines: 1 to keep, 0 to drop."""
    for batch in batches:
        maps = []
        for positions in batch.column("positions"):
            at = np.asarray(positions.values)
            keep = np.ones(8 * (int(at.max()) // 8 + 1), bool)
            keep[at] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())],
                                         names=["doc_id", "text_key", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of each document to keep, for documents that lose any.

    Lines are compared without white space at their ends and with A-Z in lower case. A
    line of at least `min_chars` characters in at least `min_documents` documents stays
    only in the largest doc_id, there as often as it occurs.

    Hashes are range-partitioned by line and document, so a line that a third of all
    documents share spreads over many tasks. Two rows a partition tell the tasks about
    lines that cross a boundary. Rows with equal doc_id count as one document; a null
    doc_id is one document, smaller than all others.

    Returns doc_id, text_key (xxhash64 of the text) and keep: a zlib-compressed bitmap,
    first line in the highest bit. Lines after its end are kept.
    """
    spark = docs.sparkSession
    order = ["high", "low", F.desc_nulls_last("doc_id")]
    lines = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                         F.col("text").cast("binary").alias("text"))
             .mapInArrow(tidy(_long_lines(min_chars)), LINE)
             .repartitionByRange(shuffle_partitions(spark), *order)
             .sortWithinPartitions(*order, "position")
             .checkpoint())
    split: dict[tuple[int, int], tuple[int, int | None]] = {}
    shared = set()
    for high, low, documents, largest in lines.mapInArrow(tidy(_partition_edges), EDGE).collect():
        key = (high, low)
        if key in split:
            shared.add(key)
            before, top = split[key]
            documents, largest = before + documents, max((top, largest), key=lambda d: (d is not None, d or 0))
        split[key] = (documents, largest)
    split = {key: split[key] for key in shared}
    return (lines.mapInArrow(tidy(_dropped_lines(split, min_documents)), "doc_id long, text_key long, position int")
            .groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))
            .mapInArrow(tidy(_bitmaps), "doc_id long, text_key long, keep binary"))


def _apply(text_at: int, keep_at: int):
    """Task that joins the kept lines of each text again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, drops = [], [], []
            for text, keep in zip(batch.column(text_at).to_pylist(), batch.column(keep_at).to_pylist(),
                                  strict=True):
                lines = (text or "").split("\n")
                kept = lines
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                    kept = [x for x, bit in zip(lines, bits.tolist(), strict=False) if bit] + lines[len(bits):]
                texts.append("\n".join(kept) if keep is not None else text)
                counts.append(len(lines))
                drops.append(len(lines) - len(kept))
            columns = [c for k, c in enumerate(batch.columns) if k != keep_at]
            names = [n for k, n in enumerate(batch.schema.names) if k != keep_at]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(drops, pa.int64())],
                names=[*names, "n_lines", "n_dropped"])
    return run


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with shared lines removed from `text`, by `keep_bitmaps`.

    Every row and column stays; n_lines (before) and n_dropped are added and replace
    columns of these names. A null text counts as one empty line and stays null.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc, key, keep = free_names(docs.columns, "doc", "key", "keep")
    maps = keep_bitmaps(docs, min_chars, min_documents).toDF(doc, key, keep)
    joined = (docs.join(maps, F.col("doc_id").cast("long").eqNullSafe(F.col(doc))
                        & (F.xxhash64("text") == F.col(key)), "left").drop(doc, key))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(tidy(_apply(docs.columns.index("text"), len(docs.columns))), schema)


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of the text that remains."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
