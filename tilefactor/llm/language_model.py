"""Score texts with a log-bilinear language model over corpus-wide word counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.llm.words import BY_SPACE, slices, word_hashes
from tilefactor.sources.tables import read_table

#: the word that ends every text; no other hash is drawn from so small a set
END = 64
#: words without vectors of their own share those of their ending (the last two bytes), one of so many
ENDINGS = 64
#: a word has its own vectors if it occurs over N^(2/3) / OWN times in N training tokens, so
#: their number grows with the corpus; the most frequent MOST, about 200 MB of vectors, at the utmost
OWN = 1024
MOST = 1 << 20
SIZE = 16
SMOOTHING = 0.1
#: words more frequent than one in so many go to every task, hence at most so many words
BROADCAST = 1 << 22
BATCH = 2048
NOISE = 32


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an END after each text, and where each text starts (and the end)."""
    words, first = word_hashes(texts, BY_SPACE, endings=True)
    first = np.asarray(first, np.int64)
    return np.insert(words, first[1:], np.uint64(END)).astype(np.int64), first + np.arange(len(first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {True: [], False: []}
        for part in slices(batch, "text"):
            words, first = _stream(part.column("text"))
            held = np.repeat(np.asarray(part.column("held_out").to_pylist(), bool), np.diff(first))
            for side in found:
                found[side].append(words[held == side])
        for side, words in found.items():
            if words:
                names, counts = np.unique(np.concatenate(words), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(counts), pa.array(counts * (not side))],
                    names=["word", "places", "training"])


class Vocabulary(NamedTuple):
    """Corpus counts that every task needs: frequent words and the totals of all words.

    A unit is what the model predicts: an ending (for all words without a unit of their
    own), the end of a text, or a word; words are numbered by falling frequency.
    """

    words: np.ndarray
    counts: np.ndarray
    top: np.ndarray  # words that are units of their own, sorted
    top_units: np.ndarray
    mass: np.ndarray  # smoothed count of each unit
    total: int
    norm: float

    def units(self, words: np.ndarray) -> np.ndarray:
        """Each word's unit: its own, or that of its ending."""
        units = words & (ENDINGS - 1)
        units[words == END] = ENDINGS
        if len(self.top):
            at = np.minimum(np.searchsorted(self.top, words), len(self.top) - 1)
            units = np.where(self.top[at] == words, self.top_units[at], units)
        return units


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From the count table (word, places, training); only bounded parts of it reach the driver."""
    places, total, distinct = counts.agg(F.sum("places"), F.sum("training"), F.count_if(F.col("training") > 0)).first()
    places, total = places or 0, total or 0
    frequent = counts.where(F.col("places") > places // BROADCAST).toArrow()
    words, known = (np.asarray(frequent.column(c), np.int64) for c in ("word", "training"))
    order = np.argsort(words)
    words, known = words[order], known[order]
    own = np.flatnonzero((known > total ** (2 / 3) / OWN) & (words != END))
    own = own[np.lexsort((words[own], -known[own]))][:MOST]
    mass = np.zeros(ENDINGS + 1 + len(own))
    classes = counts.where("training > 0").groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("unit")).agg(
        F.sum(F.when(F.col("word") != END, F.col("training") + SMOOTHING)).alias("mass"))
    for unit, value in classes.collect():
        mass[unit] += value or 0
    np.subtract.at(mass, words[own] & (ENDINGS - 1), known[own] + SMOOTHING)
    mass[ENDINGS + 1:] = known[own] + SMOOTHING
    mass[:ENDINGS] = np.maximum(mass[:ENDINGS], 0) + SMOOTHING
    mass[ENDINGS] = known[words == END].sum() + SMOOTHING
    order = np.argsort(words[own])
    return Vocabulary(words, known, words[own][order], ENDINGS + 1 + order, mass, total, total + SMOOTHING * (distinct + 1))


class LogBilinear:
    """Predicts a unit from the two before it: a linear map of their vectors, times the unit's own.

    Units are cut into classes, by their numbers and about as many as a class has members.
    The model gives the probability of a class, times that of the unit within its class, so
    a normalised probability takes two short sums instead of one over all units.

    The parameters are one table: two context vectors, an output vector and a bias for each
    unit, then for each class, whose context vectors stay unused.
    """

    def __init__(self, table: np.ndarray, mass: np.ndarray):
        self.mass = mass
        self.members = int(np.ceil(np.sqrt(len(mass))))
        self.units, self.groups = table[:len(mass)].copy(), table[len(mass):, 2 * SIZE:].copy()

    @classmethod
    def start(cls, mass: np.ndarray) -> LogBilinear:
        """A model that predicts every unit by its share of all tokens."""
        members = int(np.ceil(np.sqrt(len(mass))))
        both = np.concatenate([mass, np.add.reduceat(mass, np.arange(0, len(mass), members))])
        table = np.random.default_rng(1).normal(0, 0.3, (len(both), 3 * SIZE + 1)).astype(np.float32)
        table[:, 2 * SIZE:-1] = 0
        table[:, -1] = np.log(both / mass.sum())
        return cls(table, mass)

    def table(self) -> np.ndarray:
        return np.concatenate([self.units, np.pad(self.groups, ((0, 0), (2 * SIZE, 0)))])

    def log10(self, stream: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each unit of the stream, but for the first two, after those before it."""
        context, unit = _context(stream, self.units.take(stream, 0)), stream[2:]
        group = unit // self.members
        found = _log_share(context, self.groups, group)
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
            first = group[rows[0]] * self.members
            out = self.units[first:first + self.members, 2 * SIZE:]
            found[rows] += _log_share(context.take(rows, 0), out, unit[rows] - first)
        return found / np.log(10)


def _context(stream: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What is expected at each place from the third on, and a one for the bias; a text begins after its END only."""
    context = np.ones((len(stream) - 2, SIZE + 1), np.float32)
    np.multiply(rows[:-2, :SIZE], (stream[1:-1] != ENDINGS)[:, None], out=context[:, :-1])
    context[:, :-1] += rows[1:-1, SIZE:2 * SIZE]
    return context


def _log_share(context: np.ndarray, out: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = context @ out.T
    if max(scores.max(), -scores.min()) > 80:  # beyond, exp would leave the range of its type
        scores -= scores.max(1, keepdims=True)
    picked = scores[np.arange(len(chosen)), chosen].astype(np.float64)
    return picked - np.log(np.exp(scores, out=scores) @ np.ones(len(out), np.float32))


class Trainer:
    """Noise-contrastive estimation of a model, with noise shared by each batch.

    A true unit is told from units drawn by their share of all tokens, and so is its class.
    """

    def __init__(self, model: LogBilinear, rate: float = 0.1):
        self.model, self.rate = model, rate
        # sums of squared gradients set the step of each parameter
        self.unit_speeds, self.group_speeds = np.ones_like(model.units), np.ones_like(model.groups)
        self.draw = np.random.default_rng(2)
        share = model.mass / model.mass.sum()
        groups = np.add.reduceat(share, np.arange(0, len(share), model.members))
        self.unit_noise, self.group_noise = (
            (np.cumsum(p), np.log(NOISE * p).astype(np.float32)) for p in (share, groups))

    def step(self, stream: np.ndarray) -> None:
        """Learn to predict each unit of the stream, but for the first two, from those before it."""
        model, unit = self.model, stream[2:]
        rows = model.units.take(stream, 0)
        context = _context(stream, rows)
        false, gains, losses, moved = self._contrast(context, unit, rows[2:, 2 * SIZE:], model.units[:, 2 * SIZE:], self.unit_noise)
        group = unit // model.members
        false_group, group_gains, group_losses, group_moved = self._contrast(
            context, group, model.groups.take(group, 0), model.groups, self.group_noise)
        moved = (moved + group_moved)[:, :-1]
        amounts = np.zeros((len(stream) + NOISE, rows.shape[1]), np.float32)
        np.multiply(moved, (stream[1:-1] != ENDINGS)[:, None], out=amounts[:len(unit), :SIZE])
        amounts[1:len(unit) + 1, SIZE:2 * SIZE] = moved
        amounts[2:len(stream), 2 * SIZE:] = gains
        amounts[len(stream):, 2 * SIZE:] = losses
        self._move(model.units, self.unit_speeds, np.concatenate([stream, false]), amounts)
        self._move(model.groups, self.group_speeds, np.concatenate([group, false_group]), np.concatenate([group_gains, group_losses]))

    def _contrast(self, context: np.ndarray, true: np.ndarray, right: np.ndarray, out: np.ndarray, noise: tuple) -> tuple:
        """The noise drawn, and gradients for the true outputs, the noise outputs and the contexts."""
        upto, usual = noise
        false = np.minimum(np.searchsorted(upto, self.draw.random(NOISE)), len(upto) - 1)
        wrong = out[false]
        pull = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", context, right) - usual[true], -30, 30)))[:, None]
        push = 1 / (1 + np.exp(np.clip(usual[false] - context @ wrong.T, -30, 30)))
        return false, pull * context, -(push.T @ context), pull * right - push @ wrong

    def _move(self, part: np.ndarray, speeds: np.ndarray, rows: np.ndarray, amounts: np.ndarray) -> None:
        order = np.argsort(rows)
        rows = rows.take(order)
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        gradient, rows = np.add.reduceat(amounts.take(order, 0), first), rows[first]
        speed = speeds.take(rows, 0) + gradient ** 2
        speeds[rows] = speed
        part[rows] += self.rate * gradient / np.sqrt(speed)


def _runs(units: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The units in runs of at most `size`, each after the two units before it."""
    stream = np.concatenate([[ENDINGS, ENDINGS], units])
    for a in range(0, len(units), size):
        yield stream[a:a + size + 2]


PARAMETERS = [f"p{k}" for k in range(3 * SIZE + 1)]


def _train(vocabulary, table):
    """Task that trains the model on its own texts and returns its share of the change of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(*vocabulary.value)
        model = LogBilinear(table.value, words.mass)
        trainer = Trainer(model)
        seen = np.zeros(len(words.mass))
        for batch in batches:
            for part in slices(batch, "text"):
                units = words.units(_stream(part.column("text"))[0])
                for run_of_units in _runs(units, BATCH):
                    trainer.step(run_of_units)
                seen += np.bincount(units, minlength=len(seen))
        # A row counts by its own tokens here and by all tokens here, half each: a word found in few
        # tasks neither loses what they learned nor keeps their view of how frequent it is.
        groups = np.arange(0, len(seen), model.members)
        seen, mass = (np.concatenate([x, np.add.reduceat(x, groups)]) for x in (seen, words.mass))
        weight = (seen / mass + seen[:len(words.mass)].sum() / words.mass.sum()) / 2
        change = (model.table() - table.value) * weight[:, None].astype(np.float32)
        rows = np.flatnonzero(change.any(1))
        for a in range(0, len(rows), 1 << 14):
            at = rows[a:a + (1 << 14)]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *map(pa.array, np.ascontiguousarray(change[at].T))],
                                             names=["unit", *PARAMETERS])
    return run


def train_model(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> LogBilinear:
    """Train on every text: each task on its own share, then the tasks' changes are averaged.

    Further rounds start from the average. Only the averages reach the driver.
    """
    context = texts.sparkSession.sparkContext
    words = context.broadcast(tuple(vocabulary))
    model = LogBilinear.start(vocabulary.mass)
    for _ in range(rounds):
        change = (texts.mapInArrow(_train(words, context.broadcast(model.table())), "unit int, " + ", ".join(f"{p} float" for p in PARAMETERS))
                  .groupBy("unit").agg(*(F.sum(p).cast("float").alias(p) for p in PARAMETERS)).toArrow())
        table = model.table()
        table[np.asarray(change.column("unit"))] += np.stack([np.asarray(change.column(p)) for p in PARAMETERS], 1)
        model = LogBilinear(table, vocabulary.mass)
    return model


SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, base double, gain double, "
          "rare array<long>, times array<int>")


def _score(vocabulary, table):
    """Task that scores whole texts but for the counts of rare words, which it lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(*vocabulary.value)
        model = LogBilinear(table.value, known.mass)
        usual = np.log10(known.mass / known.norm)
        logs = np.log10(known.counts + SMOOTHING)
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = _stream(part.column("text"))
                units = known.units(words)
                # what a token gains over its base probability: its unit in this context against overall
                gain = np.concatenate([model.log10(r) for r in _runs(units, 8 * BATCH)]) - usual[units]
                gain = np.add.reduceat(gain, first[:-1])
                at = np.minimum(np.searchsorted(known.words, words), max(0, len(known.words) - 1))
                common = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
                base = np.add.reduceat(np.where(common, logs[at], 0.0), first[:-1])
                seen = np.add.reduceat((common & (known.counts[at] > 0)).astype(np.int64), first[:-1])
                rare = np.flatnonzero(~common)
                text = np.searchsorted(first, rare, "right") - 1
                order = np.lexsort((words[rare], text))
                text, rare = text[order], words[rare][order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(rare) != 0)])) if len(rare) else rare
                times = np.diff(np.append(new, len(rare)))
                offsets = pa.array(np.searchsorted(text[new], np.arange(len(first))), pa.int32())
                tokens = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(tokens), pa.array(seen),
                     pa.array(base - tokens * np.log10(known.norm)), pa.array(gain),
                     pa.ListArray.from_arrays(offsets, pa.array(rare[new], pa.int64())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "gain", "rare", "times"])
    return run


def score_texts(docs: DataFrame, rounds: int = 1) -> DataFrame:
    """log10 probabilities of whole texts, for rows of doc_id, text and held_out.

    The model learns from rows where held_out is not true. Tokens are words between ASCII
    white space, A-Z in lower case, then one end; a null text counts as empty. base_score
    sums smoothed log10 frequencies. score multiplies the probability of a token's unit
    given the two units before it (`LogBilinear`) by the word's share of its unit. Words
    frequent enough to learn from are units of their own, and share 1; rarer ones share
    the unit of their ending.

    Words are counted in Spark over all rows. Frequent ones, at most four million by
    their share of all places, are broadcast; the rest meet their counts in a join.

    Returns a row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_path(spark, "word-counts")
    (texts.select("held_out", "text").mapInArrow(_count_words, "word long, places long, training long")
     .groupBy("word").agg(F.sum("places").alias("places"), F.sum("training").alias("training")).write.parquet(path))
    counts = spark.read.schema("word long, places long, training long").parquet(path)
    vocabulary = build_vocabulary(counts)
    model = train_model(texts.where("not held_out").select("text"), vocabulary, rounds)
    path = scratch_path(spark, "scored-texts")
    (texts.mapInArrow(_score(*map(spark.sparkContext.broadcast, (tuple(vocabulary), model.table()))), SCORED)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scored = spark.read.schema(SCORED + ", row long").parquet(path)
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
            .select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
            .join(counts.select("word", "training"), "word").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.col("training") + SMOOTHING)).alias("rare_base"),
                 F.sum(F.when(F.col("training") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return (scored.drop("rare", "times").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain")).alias("score")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base and model log10 probability of every document; a tenth is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out")))
