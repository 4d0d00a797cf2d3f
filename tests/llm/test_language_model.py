"""Language-model scores: exact base scores, a normalised model and a gain on held-out texts."""

import math
import re
from collections import Counter

import numpy as np

from tilefactor.llm.language_model import ENDINGS, LogBilinear, Trainer, document_scores, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain(rows):
    counts = Counter(t for _, text, held in rows if not held for t in tokens(text))
    total = sum(counts.values())
    score = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    return [(doc, bool(held), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
             round(sum(map(score, tokens(text))), 6)) for doc, text, held in rows]


def test_base_scores_match_a_plain_count(spark):
    rows = [(1, "The cat.\x1cno cut the\tÉcat", False), (2, None, False), (3, "", True), (None, "the unseen word", True),
            (4, "the cat. the cat.", None), (4, "the cat. the cat.", None), (5, "the dog " * 30_000, False)]
    for part in (rows, [], [r for r in rows if r[2]]):
        docs = spark.createDataFrame([(*r, 1) for r in part], "doc_id long, text string, held_out boolean, score int")
        found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                 for r in score_texts(docs, rounds=1).collect()]
        assert sorted(found, key=repr) == sorted(plain(part), key=repr)


def test_rare_words_meet_their_counts_in_the_join(spark, monkeypatch):
    monkeypatch.setattr("tilefactor.llm.language_model.BROADCAST", 10)
    rows = [(k, f"the cat{k % 7} sat on mat{k} the the", k % 4 == 0) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
             for r in score_texts(docs, rounds=1).collect()]
    assert sorted(found) == sorted(plain(rows))


def test_unit_probabilities_add_up_to_one():
    model = LogBilinear.start(np.arange(1.0, 200))
    trainer = Trainer(model)
    for _ in range(20):
        trainer.step(np.random.default_rng(5).integers(0, 199, 500))
    for before, last in ((3, 7), (ENDINGS, 150), (9, ENDINGS)):
        stream = [model.log10(np.array([before, last, unit]))[0] for unit in range(199)]
        assert math.isclose(sum(10 ** p for p in stream), 1, abs_tol=1e-4)


def test_the_model_tells_words_of_one_ending_apart(spark):
    rows = [(k, "red cats eat mats and old bats see rats", False) for k in range(400)]
    rows += [(1000, "red cats eat mats", True), (1001, "red mats eat cats", True)]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert math.isclose(scores[1000].base_score, scores[1001].base_score)
    assert scores[1000].score > scores[1001].score + 0.1


def test_better_than_the_base_on_held_out_texts(spark, data_dir):
    rows = document_scores(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.1
