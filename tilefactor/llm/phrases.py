"""Mine phrases whose words keep each other's company, from fingerprints of all word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilefactor.config import shuffle_partitions
from tilefactor.llm.groups import BUCKET, SLOTS, mark_slots, slot_of
from tilefactor.llm.words import PRIME, PRIME_INVERSE, U64, buffers, folding, mix, powers, slices, span_hashes, word_spans
from tilefactor.llm.workers import tidy
from tilefactor.sources.tables import read_table

#: end a piece; phrases never reach from one piece into the next
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: separate words inside a piece
GAPS = b"\x20\x09"
LONGEST = 5
MIN_COUNT = 100
BEST = 2000
UNKNOWN = "und"
#: words that a task collects before it counts their texts
CHUNK = 1 << 20
#: fingerprints that a task collects before it sorts them
PRINTS = 1 << 22
#: copies of the table of counts in joins whose keys, like "the", may be very frequent
SPREAD = 8

WORDS = folding(BREAKS + GAPS)
LOWER = folding(b"")
LOWER[0] = 0
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True


def _words(rows: pa.RecordBatch) -> tuple:
    """All words of the rows: hash, number of the piece, language key, and the text with each word's place."""
    raw, offsets = buffers(rows.column("text"))
    folded = WORDS[raw]
    starts, ends, first = word_spans(folded, offsets)
    new_piece = np.zeros(len(starts) + 1, np.int64)
    new_piece[np.searchsorted(starts, np.flatnonzero(IS_BREAK[raw]))] = 1
    new_piece[first] = 1
    language = np.repeat(np.asarray(rows.column("lang_key")).view(U64), np.diff(first))
    return span_hashes(folded, starts, ends), np.cumsum(new_piece[:-1]), language, (raw, starts, ends)


def _marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints & U64(SLOTS - 1)
    return (marks[slot >> U64(3)] >> (slot & U64(7)).astype(np.uint8) & 1).astype(bool)


def _likely_runs(words: np.ndarray, pieces: np.ndarray, language: np.ndarray, marks: np.ndarray,
                 size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to `size`: where runs begin whose shorter parts are all marked, and their fingerprints.

    A polynomial over all word hashes up to each word gives the fingerprint of any run at once.
    """
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * powers(len(words), PRIME), out=sums[1:])
    shift = powers(len(words), PRIME_INVERSE)
    begin = np.arange(len(words))
    for n in range(1, size + 1):
        if n > 1:
            both = np.zeros(len(words) + 1, bool)
            both[begin[_marked(marks, prints)]] = True
            begin = np.flatnonzero(both[:-1] & both[1:])
            begin = begin[begin + n <= len(words)]
            begin = begin[pieces[begin] == pieces[begin + n - 1]]
        prints = mix((sums[begin + n] - sums[begin]) * shift[begin] ^ mix(language[begin] + U64(n)))
        yield n, begin, prints


def _count_runs(size: int, marks):
    """Task that counts the fingerprints of word runs of one length, chunk by chunk."""
    def count(prints: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(prints)
        prints.clear()  # np.unique would hold a copy more
        runs.sort()
        new = np.ones(len(runs) + 1, bool)
        np.not_equal(runs[1:], runs[:-1], out=new[1:-1])
        times = np.diff(np.flatnonzero(new))
        return pa.RecordBatch.from_arrays([pa.array(runs[new[:-1]].view(np.int64)), pa.array(times, pa.int64())], names=["run", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                words, pieces, language, *_ = _words(rows)
                *_, (_, _, prints) = _likely_runs(words, pieces, language, marks.value, size)
                waiting.append(prints)
                held += len(prints)
                if held >= PRINTS:
                    yield count(waiting)
                    waiting, held = [], 0
        if held:
            yield count(waiting)
    return run


def _counted_texts(chunk: list[tuple], longest: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts of one language's likely runs, by length, and how often each occurs in the chunk.

    Words are numbered by their text and runs by the numbers of their words, so two runs
    with one fingerprint are told apart. A run's text is put together once, from its first place.
    """
    words = pa.concat_arrays([names for names, _ in chunk]).dictionary_encode()
    vocabulary, ids = words.dictionary, np.asarray(words.indices).astype(np.int64)
    shift = np.cumsum([0, *(len(names) for names, _ in chunk)])
    shorter = ids
    for n in range(1, longest + 1):
        begin = np.concatenate([likely[n - 1] + at for (_, likely), at in zip(chunk, shift[:-1], strict=True)])
        if n == 1:
            times = np.bincount(ids[begin], minlength=len(vocabulary))
            yield vocabulary.filter(pa.array(times > 0)), times[times > 0]
            continue
        _, first, number, times = np.unique(shorter[begin] * len(vocabulary) + ids[begin + n - 1],
                                            return_index=True, return_inverse=True, return_counts=True)
        shorter = np.zeros(len(ids), np.int64)
        shorter[begin] = number
        parts = [vocabulary.take(pa.array(ids[begin[first] + k])) for k in range(n)]
        yield pc.binary_join_element_wise(*parts, " "), times


def _write_out(longest: int, marks):
    """Task that turns likely runs into text and counts the texts, one language after the other.

    A row with an empty phrase gives the number of all words.
    """
    def count(language: str, chunk: list[tuple]) -> Iterator[pa.RecordBatch]:
        total = sum(len(names) for names, _ in chunk)
        for phrases, times in [(pa.array([""]), np.array([total])), *_counted_texts(chunk, longest)]:
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(times), pa.string()), phrases, pa.array(times, pa.int64())],
                                             names=["lang", "phrase", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column("lang").unique():
                chunk, held = [], 0
                for rows in slices(batch.filter(pc.equal(batch.column("lang"), language)), "text"):
                    hashes, pieces, key, (raw, starts, ends) = _words(rows)
                    if not len(hashes):
                        continue
                    likely = [begin if n == longest else begin[_marked(marks.value, prints)]
                              for n, begin, prints in _likely_runs(hashes, pieces, key, marks.value, longest)]
                    inside = np.zeros(len(raw) + 1, np.int8)
                    inside[starts] += 1
                    inside[ends] -= 1
                    letters = LOWER[raw[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]]
                    ends_at = np.concatenate([[0], np.cumsum(ends - starts)])
                    chunk.append((pa.LargeStringArray.from_buffers(len(hashes), pa.py_buffer(ends_at), pa.py_buffer(letters)).cast(pa.string()), likely))
                    held += len(hashes)
                    if held >= CHUNK:
                        yield from count(language.as_py(), chunk)
                        chunk, held = [], 0
                if chunk:
                    yield from count(language.as_py(), chunk)
    return run


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT) -> DataFrame:
    """Runs of up to `longest` words that occur `least` times in a language: lang, phrase, times.

    `docs` has text (null: empty) and lang (null: `und`). A-Z become lower case; words stand
    between spaces or tabs inside a piece, and a phrase is its words joined by one space.
    Overlapping occurrences count. The empty phrase counts all words of its language.

    A run can only be frequent if its shorter parts are. So runs are counted length by
    length, by fingerprint, and only where both shorter runs in them were frequent. What
    was frequent is kept as a fixed 16 MB of marks, whatever the size of the corpus. Two
    runs that share a fingerprint or a mark can only add to what is looked at: at the end
    the likely runs, and the longest, are counted by their text.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    marks = np.zeros(SLOTS // 8, np.uint8)
    for size in range(1, longest):
        frequent = (texts.select("text", "lang_key").mapInArrow(tidy(_count_runs(size, spark.sparkContext.broadcast(marks))), "run long, times long")
                    .groupBy("run").agg(F.sum("times").alias("times")).where(F.col("times") >= least))
        marks = marks.copy()
        for bucket, some in mark_slots(frequent.select(slot_of(F.col("run")))).collect():  # at most 16 MB
            at = bucket * BUCKET // 8
            marks[at:at + BUCKET // 8] |= np.frombuffer(some, np.uint8)
    return (texts.mapInArrow(tidy(_write_out(longest, spark.sparkContext.broadcast(marks))), "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
            .where((F.col("times") >= least) | (F.col("phrase") == "")))


def _part(words: str, begin, length) -> F.Column:
    return F.array_join(F.slice(words, begin, length), " ")


def rank_phrases(counts: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` phrases of each language by how much more often their parts meet than by chance.

    `counts` is the result of `count_phrases`. A phrase of several words is cut in two where
    this gives the lowest score: 1000 times its count and the number of all words, divided
    by the counts of both parts and rounded down; of equal cuts the first. A phrase goes if
    a longer one holds it at every occurrence. Ties are ordered by count, then by the text.

    Returns lang, rank, phrase, a (count), l and r (counts of its parts), n (all words), score.
    """
    counts = counts.checkpoint()
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).alias("salt")
    words = F.split("phrase", " ")
    phrases = (counts.where("phrase != ''").withColumn("words", words).withColumn("size", F.size("words"))
               .withColumnRenamed("times", "a"))
    several = phrases.where("size > 1")
    known = counts.where("phrase != ''").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    exact = [F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")]
    cuts = (several.select("lang", "phrase", "a", "words", "size", salt, F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "salt", "k", _part("words", F.lit(1), F.col("k")).alias("left"),
                    _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
            .join(known.select("lang", "salt", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "salt", "left"])
            .join(known.select("lang", "salt", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "salt", "right"])
            .join(counts.where("phrase = ''").select("lang", F.col("times").alias("n")), "lang"))
    score = F.call_function("div", exact[0] * exact[1] * 1000, exact[2] * exact[3])
    scored = (cuts.withColumn("cut", F.struct(score.alias("score"), "k", "l", "r", "n"))
              .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.*"))
    inside = (several.where("size > 2").select("lang", "words", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
              .groupBy("lang", _part("words", F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(counts.sparkSession)))))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # one language may hold most phrases, so each part of it hands on only its best
    first = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return rank_phrases(count_phrases(read_table(spark, sf_dir, "documents")))
