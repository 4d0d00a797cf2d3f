"""Near-duplicate groups against all pairs compared exactly, on texts made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.test_contamination import words_of
from tilefactor.llm.graph import connected_components
from tilefactor.llm.near_duplicates import bag_minhash, group_near_duplicates, multisets, outside_links


def shingles(text):
    words = words_of(text)
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def plain(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))
    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for i in range(len(rows)):
        for j in range(i):
            if words_of(rows[i][1]) == words_of(rows[j][1]) or similarity(sets[i], sets[j]) >= 0.8:
                parent[root(i)] = root(j)
    groups = {}
    for k in range(len(rows)):
        groups.setdefault(root(k), []).append(rows[k][0])
    ids = [groups[root(k)] for k in range(len(rows))]
    least = lambda members: min((m for m in members if m is not None), default=None)
    return sorted(((d, least(g), len(g)) for (d, _), g in zip(rows, ids)), key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    return sorted(((r.doc_id, r.group_id, r.group_size) for r in group_near_duplicates(docs).collect()), key=repr)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randint(0, 4000)}" for _ in range(n)]
    rows = []
    for _ in range(12):
        base = text(rng.randint(30, 300))
        for _ in range(rng.choice([1, 2, 6, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    assert found(spark, rows) == plain(rows)


def template_pages(pages, pairs):
    """Pages of 84 common and 11 own words, any two 0.78 similar; the first ones pair up by 3 more common words (0.84)."""
    common = " ".join(f"c{k}" for k in range(84))
    own = [[f"p{page}w{k}" for k in range(11)] for page in range(pages)]
    for page in range(1, 2 * pairs, 2):
        own[page][:3] = own[page - 1][:3]
    return [(page, f"{common} {' '.join(words)}") for page, words in enumerate(own)]


def test_similar_pages_among_many_that_almost_are(spark):
    rows = template_pages(300, 40)
    assert found(spark, rows) == plain(rows)


def test_similar_pages_of_a_large_crowd(spark):
    rows = template_pages(2500, 200)
    pairs = [(page, page - page % 2, 2) if page < 400 else (page, page, 1) for page in range(2500)]
    assert found(spark, rows) == sorted(pairs, key=repr)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "!!"), (None, "one two"), (4, "One, two."), (5, "one two three"), (5, "one two three"),
            (6, "again and again " * 20_000), (7, "again and again " * 20_001), (None, "alone in here"), (8, "a " * 300), (9, "a " * 200)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []


def test_signatures_estimate_weighted_similarity():
    a, b = "x y " * 40 + "p q r s t u v w", "x y " * 25 + "p q r s t u v w"
    keys, counts, _ = multisets(pa.array([a, b]))
    signatures = bag_minhash(keys, counts, 2, size=4000)
    assert abs(np.mean(signatures[0] == signatures[1]) - similarity(shingles(a), shingles(b))) < 0.03


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 400)] + [(1, 1), (7, 5), (7, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, 7, *range(200, 400)]}


def test_links_between_groups_leave_out_those_within_one():
    rng = np.random.default_rng(2)
    signatures = np.tile(rng.integers(0, 256, 96, dtype=np.uint8), (6, 1))
    for k in range(6):
        signatures[k, :6 * k] = k  # the first text differs most from the last
    groups = np.array([1, 1, 1, 2, 2, 3])
    apart = {(a, b) for a in range(6) for b in range(a, 6) if groups[a] != groups[b]}
    agree = lambda pair: (signatures[pair[0]] == signatures[pair[1]]).mean()
    assert set(outside_links(signatures, groups, 0.7, 6)) == {p for p in apart if agree(p) >= 0.7}
    closest = outside_links(signatures, groups, 0.5, 1)
    assert (2, 3) in closest and (3, 5) not in closest and set(closest) <= apart
