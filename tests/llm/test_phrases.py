"""Phrases against counting every run of words in memory, on texts made up for the test."""

import random
import re
from collections import Counter

from tilefactor.llm.phrases import count_phrases, rank_phrases


def plain_counts(docs, least):
    counts = Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang, ""] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang, " ".join(words[k:k + size])] += 1
    return {key: n for key, n in counts.items() if n >= least or key[1] == "" and n}


def plain_ranking(counts, best):
    rows = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2:
            continue
        longer = [f" {other} " for (code, other), f in counts.items() if code == lang and f >= a and other.count(" ") >= len(words)]
        if any(f" {phrase} " in other for other in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * counts[lang, ""] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase, a, l, r, counts[lang, ""], score))
    return sorted((lang, rank, *row[3:]) for lang, some in rows.items() for rank, row in enumerate(sorted(some)[:best], 1))


def compare(spark, docs, least=3, best=40):
    frame = spark.createDataFrame([(*row, 1, "x") for row in docs], "text string, lang string, size int, phrase string")
    found = count_phrases(frame, least=least)
    expected = plain_counts(docs, least)
    assert {(r.lang, r.phrase): r.times for r in found.collect()} == expected
    assert sorted(map(tuple, rank_phrases(found, best).collect())) == plain_ranking(expected, best)


def test_equals_counting_in_memory(spark):
    draw = random.Random(3)
    words = ["a", "b", "New", "york", "é", "the", "x\x00y", "x", "É", "und"]
    docs = [("".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", " ", ", ", "\n"]) for _ in range(60)),
             draw.choice(["en", "de", None, "", "und"])) for _ in range(80)]
    compare(spark, docs)


def test_odd_texts(spark):
    compare(spark, [])
    compare(spark, [(None, "en"), ("", None), (" \t .,", "en")])
    compare(spark, [("a a a a a a a", "en")] * 4 + [("long phrase here " * 30_000, "de"), ("one two. three", "en")] * 3)


def test_products_beyond_64_bits(spark):
    counts = {("en", ""): 6 * 10 ** 12, ("en", "a"): 10 ** 11, ("en", "b"): 10 ** 11 - 1, ("en", "a b"): 10 ** 11 - 3}
    frame = spark.createDataFrame([(*key, n) for key, n in counts.items()], "lang string, phrase string, times long")
    assert sorted(map(tuple, rank_phrases(frame).collect())) == plain_ranking(counts, 10)
