"""Benchmark passages in documents against a plain search, on word rows made up for the test."""

import random
import re

from tilefactor.llm.contamination import find_contamination

COLUMNS = ["doc_id", "n_words", "n_hit", "items", "contaminated", "matches"]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=13):
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), {}
        for item, passage in items:
            test = words_of(passage)
            size = min(window, len(test))
            windows = {tuple(test[k:k + size]) for k in range(len(test) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    for place in (k for k in range(len(test) - size + 1) if test[k:k + size] == words[at:at + size]):
                        length = size
                        while words[at + length:at + length + 1] == test[place + length:place + length + 1] != []:
                            length += 1
                        found.setdefault(str(item), []).append((-length, at, place))
        found.pop("None", None)
        best = [(item, at, place, -length) for item, (length, at, place) in sorted((i, min(m)) for i, m in found.items())]
        out.append((doc, len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words), best))
    return out


def check(spark, docs, items):
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(documents, benchmark).select(*COLUMNS).collect()
    found = [(*r[:-1], [tuple(m) for m in r.matches]) for r in found]
    assert sorted(found, key=repr) == sorted(plain(docs, items), key=repr)


def test_random_texts_with_planted_passages(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["the", "Cat,", "sat", "über", "mat.", "42", "dog-house"]) for _ in range(n))
    items = [(k, text(rng.choice([1, 3, 12, 13, 14, 40]))) for k in range(12)]
    docs = [(k, text(rng.randint(0, 60))) for k in range(60)]
    docs += [(100 + k, f"{text(rng.randint(0, 30))} {p}; {text(rng.randint(0, 400))} {p}") for k, (_, p) in enumerate(items)]
    check(spark, docs, items)


def test_blocks_of_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr("tilefactor.llm.contamination.BLOCK", 300)
    monkeypatch.setattr("tilefactor.llm.contamination.PAIRS", 3)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("a b c".split()) for _ in range(n))
    check(spark, [(k, text(40)) for k in range(9)], [(k % 11, text(rng.choice([2, 14, 30]))) for k in range(14)])


def test_odd_rows(spark):
    long = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    docs = [(1, None), (2, ""), (None, long), (3, "!?"), (4, long), (4, long), (5, "filler " * 50_000 + long),
            (6, long.rsplit(" ", 2)[0]), (7, "nu xi")]
    items = [(1, long), (1, "short one"), (None, long), (2, None), (3, ""), (10, long)]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, [], items)
