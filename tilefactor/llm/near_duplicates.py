"""Group texts that share most of their five-word shingles, by BagMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path, shuffle_partitions
from tilefactor.llm.graph import connected_components
from tilefactor.llm.groups import free_names
from tilefactor.llm.words import BY_PUNCTUATION, PRIME, U64, mix, shingle_hashes, slices, word_hashes
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: texts are compared if four values in a row agree: at a similarity of 0.8, all 24 bands
#: miss a pair in three cases of a million
BAND = 4
BANDS = 24
SIZE = BAND * BANDS
#: a band shared by more texts makes them one family, without a look at their signatures
CROWD = 512
#: texts and bytes of a block; two blocks are compared at a time. A family has up to 32
#: blocks of BLOCK texts, a larger one has larger blocks, of LARGEST texts at most
BLOCK = 256
LARGEST = 4096
BLOCK_BYTES = 8 << 20
#: texts that are compared with all others of their two blocks at a time, which bounds memory
STRIP = 256
#: estimates this far below the wanted similarity are still verified (4 standard deviations)
SLACK = 0.16
#: partners that a text is verified with at first; each further turn allows twice as many
PARTNERS = 2
NEVER = np.iinfo(np.uint64).max


def multisets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number in the top 16 bits and hash below; how often; texts' words."""
    words, first = word_hashes(texts, BY_PUNCTUATION)
    shingles, begin = shingle_hashes(words, first, SHINGLE)
    text = np.repeat(np.arange(len(texts), dtype=U64), np.diff(begin))
    keys, counts = np.unique((text << U64(48)) | (shingles >> U64(16)), return_counts=True)
    digests = [xxhash.xxh3_64_intdigest(words[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
    return keys, counts, np.array(digests, U64)


def _first_points(keys: np.ndarray, counts: np.ndarray, texts: int, size: int, spare: float) -> np.ndarray:
    """The earliest point dealt to each place of each text's signature: its time above, its name below."""
    text = (keys >> U64(48)).astype(np.int64)
    limit = (np.log(size) + spare) * size / np.maximum(np.bincount(text, counts, texts), 1)
    first = np.full(texts * size, NEVER, U64)
    elements = mix(keys & U64((1 << 48) - 1))
    low = 0
    while True:
        at = np.flatnonzero(counts > low)
        if not len(at):
            return first.reshape(texts, size)
        rate = max(1, low)
        seed = mix(elements[at] + U64(2 * low + 1))
        time = np.zeros(len(at))
        while len(at):
            seed = mix(seed + U64(PRIME))
            time = time - np.log(((seed >> U64(11)).astype(np.float64) + 1) / 2.0 ** 53) / rate
            on = time < limit[text[at]]
            at, seed, time = at[on], seed[on], time[on]
            point = mix(~seed)
            height = low + (point & U64(0xFFFFF)).astype(np.float64) * rate / 2.0 ** 20
            seen = height < counts[at]
            place = ((point >> U64(20)) % U64(size)).astype(np.int64)
            stamp = (time.astype(np.float32).view(np.uint32).astype(U64) << U64(32)) | (mix(point) >> U64(32))
            np.minimum.at(first, (text[at] * size + place)[seen], stamp[seen])
        low = max(1, 2 * low)


def bag_minhash(keys: np.ndarray, counts: np.ndarray, texts: int, size: int = SIZE) -> np.ndarray:
    """Signatures of multisets; two agree in a place as often as their weighted Jaccard similarity.

    Every element owns a Poisson process of points over its weight and time; a text sees
    those below the element's count. Weights are cut at 1, 2, 4, ... and each part has its
    own process, so a text starts only the parts it reaches. A place of the signature
    holds the earliest point dealt to it. Time stops when every place most likely has a
    point; texts with a gap go on for longer.
    """
    first = _first_points(keys, counts, texts, size, 6.0)
    text, spare = (keys >> U64(48)).astype(np.int64), 6.0
    filled = np.bincount(text, minlength=texts) > 0
    while len(gaps := np.flatnonzero((first == NEVER).any(1) & filled)):
        spare *= 3
        some = np.isin(text, gaps)
        renumbered = (np.searchsorted(gaps, text[some]).astype(U64) << U64(48)) | (keys[some] & U64((1 << 48) - 1))
        first[gaps] = _first_points(renumbered, counts[some], len(gaps), size, spare)
    return first & U64(0xFFFFFFFF)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            keys, counts, digests = multisets(part.column("text"))
            signatures = bag_minhash(keys, counts, part.num_rows)
            bands = np.zeros((part.num_rows, BANDS), U64)
            for k in range(BAND):
                bands = mix(bands + signatures[:, k::BAND] + U64(k + 1))
            bands = mix(bands + np.arange(BANDS, dtype=U64))
            empty = np.bincount((keys >> U64(48)).astype(np.int64), minlength=part.num_rows) == 0
            bytes_ = signatures.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(digests.astype(np.int64)),
                 pa.array([None if e else s.tobytes() for e, s in zip(empty, bytes_, strict=True)], pa.binary()),
                 pa.array([None if e else b for e, b in zip(empty, bands.astype(np.int64), strict=True)], pa.list_(pa.int64()))],
                names=["doc_id", "row", "node", "signature", "bands"])


def agreement(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many places each of the signatures agrees with each of the others."""
    same = np.zeros((len(signatures), len(others)), np.uint8)
    for left, right in zip(np.ascontiguousarray(signatures.T), np.ascontiguousarray(others.T), strict=True):
        same += left[:, None] == right[None, :]
    return same


def likely_links(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The strongest tree over all estimates of `least` or more: it joins what all such pairs would."""
    n = len(signatures)
    same = agreement(signatures, signatures)
    floor = max(least * signatures.shape[1], 1)
    links = []
    done = np.zeros(n, bool)
    reach, parent = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for _ in range(n):
        node = int(np.where(done, -1, reach).argmax())
        if reach[node] >= floor:
            links.append((int(parent[node]), node))
        done[node] = True
        closer = ~done & (same[node] > reach)
        reach[closer], parent[closer] = same[node][closer], node
    return links


def outside_links(signatures: np.ndarray, groups: np.ndarray, least: float, most: int,
                  tried: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Each text's closest `most` texts of other groups, from an estimate of `least` on, without `tried` pairs."""
    n, pairs = len(signatures), set()
    for start in range(0, n, STRIP):
        rows = slice(start, start + STRIP)
        same = agreement(signatures[rows], signatures)
        same[groups[rows, None] == groups[None, :]] = 0
        if tried is not None:
            same[tried[rows]] = 0
        if n > most:
            far = np.argpartition(same, n - most, 1)[:, :n - most]
            np.put_along_axis(same, far, 0, 1)
        left, right = np.nonzero(same >= max(1, least * signatures.shape[1]))
        left += start
        pairs.update(zip(np.minimum(left, right).tolist(), np.maximum(left, right).tolist(), strict=True))
    return sorted(pairs)


def _families(least: float):
    """Task that links likely pairs of each band, from rows of (band, node, signature) sorted by band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, crowd in groupby(rows, itemgetter(0)):
            _, nodes, signatures = zip(*crowd, strict=True)
            links = likely_links(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(nodes), -1), least)
            yield pa.RecordBatch.from_arrays([pa.array([nodes[pair[k]] for pair in links], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])
    return run


class Overlaps:
    """Exact weighted Jaccard similarity between any two of some texts."""

    def __init__(self, texts: list[str]):
        batch, keys, counts, sizes = pa.record_batch({"text": pa.array(texts, pa.large_string())}), [], [], []
        for part in slices(batch, "text"):
            found, times, _ = multisets(part.column("text"))
            keys.append(found & U64((1 << 48) - 1))
            counts.append(times)
            sizes.append(np.bincount((found >> U64(48)).astype(np.int64), minlength=part.num_rows))
        names, places = np.unique(np.concatenate(keys), return_inverse=True)
        cuts = np.cumsum(np.concatenate(sizes))[:-1]
        self._places, self._counts = np.split(places, cuts), np.split(np.concatenate(counts), cuts)
        self._totals = [int(c.sum()) for c in self._counts]
        self._row = np.zeros(len(names), np.int64)

    def similar(self, pairs: list[tuple[int, int]], least: float) -> Iterator[tuple[int, int]]:
        """Those of the sorted pairs whose similarity is `least` or more."""
        row, places, counts, totals = self._row, self._places, self._counts, self._totals
        for a, partners in groupby(pairs, itemgetter(0)):
            row[places[a]] = counts[a]
            for _, b in partners:
                shared = int(np.minimum(row[places[b]], counts[b]).sum())
                if shared >= least * (totals[a] + totals[b] - shared) - 1e-9:
                    yield a, b
            row[places[a]] = 0


def joining_links(texts: list[str], signatures: np.ndarray, groups: np.ndarray, sides: np.ndarray,
                  least: float) -> list[tuple[int, int]]:
    """Links of a similarity of `least` or more that join `groups` as all such pairs would.

    Every likely pair is verified unless its texts are in one group by then, the closest
    ones first. Texts of the same side are not compared, except on side 0.
    """
    tried = (sides[:, None] == sides[None, :]) & (sides > 0)
    groups, most, links, overlaps = groups.copy(), PARTNERS, [], None
    while pairs := outside_links(signatures, groups, least - SLACK, most, tried):
        overlaps = overlaps or Overlaps(texts)
        left, right = np.array(pairs).T
        tried[left, right] = tried[right, left] = True
        for a, b in overlaps.similar(pairs, least):
            if groups[a] != groups[b]:
                groups[groups == groups[b]] = groups[a]
                links.append((a, b))
        most *= 2
    return links


def _join(least: float):
    """Task that compares the texts of each cell, from rows of (cell, side, label, node, signature, text) sorted by cell.

    Small cells are compared together, which saves time and can only find more.
    """
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        sides, labels, nodes, signatures, texts = zip(*rows, strict=True)
        values = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(rows), -1)
        links = joining_links(list(texts), values, np.array(labels), np.array(sides), least)
        return pa.RecordBatch.from_arrays([pa.array([nodes[pair[k]] for pair in links], pa.int64()) for k in (0, 1)],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held, size = [], 0
        for _, cell in groupby(rows, itemgetter(0)):
            cell = [row[1:] for row in cell]
            more = sum(len(row[-1]) for row in cell)
            if held and (len(held) + len(cell) > BLOCK or size + more > BLOCK_BYTES):
                yield flush(held)
                held, size = [], 0
            held, size = held + cell, size + more
        if held:
            yield flush(held)
    return run


def _blocks(texts: str, size: str) -> Column:
    """How many blocks so many texts of so many bytes are cut into."""
    return F.expr(f"int(greatest(ceil({texts} / {LARGEST}), least(32, ceil({texts} / {BLOCK})), ceil({size} / {BLOCK_BYTES}), 1))")


def _pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Cells (node, label, cell, side) that bring together each two of `members` (node, family, label, size) of
    one family and different labels.

    Labels with many texts have blocks of their own, which are not compared with each other.
    """
    labels = (members.groupBy("family", "label").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("size"))
              .withColumn("pool", F.when(F.col("texts") >= BLOCK, F.col("label")).otherwise(0)))
    pools = (labels.groupBy("family", "pool").agg(F.sum("texts").alias("texts"), F.sum("size").alias("size"))
             .select("family", "pool", _blocks("texts", "size").alias("blocks")))
    blocks = pools.select("family", F.explode(F.expr("transform(sequence(0, blocks - 1), k -> struct(pool, k as block))")).alias("at"))
    pairs = (blocks.join(blocks.withColumnRenamed("at", "to"), "family")
             .where("at <= to and (at.pool <> to.pool or at.pool = 0)")
             .withColumn("cell", F.xxhash64("family", "at", "to")))
    places = pairs.select("family", "cell", F.expr(
        "inline(if(at = to, array(struct(at, 0 as side)), array(struct(at, 1 as side), struct(to as at, 2 as side))))"))
    places = places.select("family", "cell", "side", "at.pool", "at.block")
    return (members.join(labels.select("family", "label", "pool").join(pools, ["family", "pool"]), ["family", "label"])
            .withColumn("block", F.expr("int(pmod(xxhash64(node, 1), blocks))"))
            .join(places, ["family", "pool", "block"]).select("node", "label", "cell", "side"))


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of documents (doc_id, text) linked by a weighted Jaccard similarity of `similarity` or more.

    Similarity compares multisets of five-word shingles (all words of a shorter text),
    A-Z in lower case. Texts with the same words are one node, however many copies there
    are; texts without words, null ones included, are copies of each other.

    Bands of equal signature values bring nodes together, and likely pairs among those make
    families. Exact overlap then decides inside each family, on every likely pair whose texts
    are not in one group yet. A large family is cut into blocks: each is compared with the
    first one, then each two blocks that may still hold texts of different groups.

    Returns a row per input row: doc_id, group_id (the smallest doc_id of the group),
    copy_of (the smallest doc_id with the same words), group_size, row (xxhash64 of doc_id
    and text) and is_first: whether the row, or one equal to it, stands for its group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"), "text")
    path = scratch_path(spark, "text-signatures")
    schema = "doc_id long, row long, node long, signature binary, bands array<long>"
    texts.mapInArrow(tidy(_sketch), schema).write.parquet(path)
    sketches = spark.read.schema(schema).parquet(path)
    nodes = sketches.where("bands is not null").groupBy("node").agg(
        F.min("row").alias("row"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    path = scratch_path(spark, "distinct-texts")
    nodes.write.parquet(path)
    nodes = spark.read.schema("node long, row long, signature binary, bands array<long>").parquet(path)

    placed = nodes.select("node", F.explode("bands").alias("band"))
    crowds = placed.groupBy("band").agg(F.count(F.lit(1)).alias("texts"), F.min("node").alias("least")).where("texts > 1")
    placed = placed.join(crowds, "band").checkpoint()
    partitions = shuffle_partitions(spark)
    likely = (placed.where(F.col("texts") <= CROWD).join(nodes.select("node", "signature"), "node")
              .select("band", "node", "signature").repartition(partitions, "band").sortWithinPartitions("band")
              .mapInArrow(tidy(_families(similarity - SLACK)), "a long, b long"))
    crowded = placed.where(F.col("texts") > CROWD).select(F.col("least").alias("a"), F.col("node").alias("b"))
    families = connected_components(likely.union(crowded)).withColumnRenamed("label", "family")

    wanted = nodes.join(families, "node").select("node", "row", "family", "signature")
    path = scratch_path(spark, "linked-texts")
    (texts.select("row", "text").join(wanted, "row").dropDuplicates(["node"])
     .select("node", "family", "signature", F.octet_length("text").alias("size"), "text").write.parquet(path))
    stored = spark.read.schema("node long, family long, signature binary, size int, text string").parquet(path)

    def joined(cells: DataFrame) -> DataFrame:
        return (cells.select("cell", "side", "label", "node", "signature", "text")
                .repartition(partitions, "cell").sortWithinPartitions("cell")
                .mapInArrow(tidy(_join(similarity)), "a long, b long").checkpoint())

    large = (stored.groupBy("family").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("bytes"))
             .select("family", _blocks("texts", "bytes").alias("blocks")).where("blocks > 1").checkpoint())
    block = F.expr("int(pmod(xxhash64(node), coalesce(blocks, 1)))")
    cells = (stored.join(large, "family", "left").withColumn("block", block)
             .withColumn("block", F.explode(F.expr("if(block = 0, sequence(0, coalesce(blocks, 1) - 1), array(block))"))))
    found = joined(cells.select("*", F.xxhash64("family", "block").alias("cell"), F.lit(0).alias("side"), F.col("node").alias("label")))
    groups = connected_components(found)
    if not large.isEmpty():
        members = (stored.select("node", "family", "size").join(large, "family").join(groups, "node", "left")
                   .select("node", "family", "size", F.coalesce("label", "node").alias("label")).checkpoint())
        found = found.union(joined(_pairs_of_blocks(members).join(stored.select("node", "signature", "text"), "node")))
        groups = connected_components(found)

    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    copies = (sketches.groupBy("node").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
              .join(groups, "node", "left").withColumn("label", F.coalesce("label", "node")))
    whole = copies.groupBy("label").agg(F.min("first").alias("group"), F.sum("copies").alias("group_size"))
    return (sketches.select("doc_id", "node", "row").join(copies.join(whole, "label"), "node")
            .select("doc_id", F.col("group.doc_id").alias("group_id"), F.col("first.doc_id").alias("copy_of"), "group_size",
                    "row", (F.col("row") == F.col("group.row")).alias("is_first")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one row of each group left: that of the smallest doc_id."""
    key, = free_names(docs.columns, "row")
    first = group_near_duplicates(docs, similarity).where("is_first").select(F.col("row").alias(key))
    row = F.xxhash64(F.col("doc_id").cast("long"), "text")
    return docs.withColumn(key, row).join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents")).drop("row", "is_first")
