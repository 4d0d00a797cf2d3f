"""The filter audit against running every order of filters, on documents made up for the test."""

import re
from itertools import permutations

import numpy as np

from tilefactor.llm.filter_audit import audit_filters, bit_counts


def plain(docs, labels):
    texts = [text or "" for _, _, text in docs]
    fails = []
    for (doc, _, _), text in zip(docs, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [d for (d, _, _), other in zip(docs, texts, strict=True) if other == text and d is not None]
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                      "E": any(doc is None or d < doc for d in same)})
    good = {doc for doc, quality, _ in labels if quality == 1}
    toxic = {doc for doc, _, bad in labels if bad == 1}
    rows = []
    for part in {p or "" for _, p, _ in docs}:
        here = [k for k, (_, p, _) in enumerate(docs) if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        block = []
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [k for k in left if fails[k][name]]
                failing = [k for k in here if fails[k][name]]
                left = [k for k in left if not fails[k][name]]
                shapley[name] += len(gone)
                block.append([part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                              sum(sum(fails[k].values()) == 1 for k in failing),
                              sum(docs[k][0] in good for k in gone), sum(docs[k][0] in toxic for k in gone)])
        rows += [tuple([*row, shapley[row[1][row[2] - 1]]]) for row in block]
    return sorted(rows)


def audit(spark, docs, labels):
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, part string, text string, first int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return sorted(map(tuple, audit_filters(table, marks).collect()))


def test_equals_running_every_order(spark):
    varied = " ".join(f"word{k}" for k in range(250))
    docs = [(1, "en", varied), (2, "en", varied), (3, "de", varied), (4, None, varied + " #"), (5, "", "same " * 300),
            (6, "en", "SAME same " * 150), (7, "en", None), (8, "en", ""), (9, "de", "É" * 30 + " A"), (None, "de", varied),
            (None, "de", "only here"), (3, "de", varied), (10, "en", "a\x00b " * 199 + "a\x00c"), (11, "en", "\x0b".join(varied.split())),
            (12, "fr", "x" * 300_000 + "Y" * 9_000), (2, "de", "other $"), (13, "en", varied)]
    labels = [(1, 1, 0), (2, 1, None), (2, 0, 1), (6, None, 1), (7, 1, 1), (99, 1, 1), (None, 1, 1)]
    assert audit(spark, docs, labels) == plain(docs, [row for row in labels if row[0] is not None])
    assert audit(spark, [], labels) == []


def test_bit_counts_equal_a_plain_sum():
    for size in (0, 1, 2, 3, 5, 1000, 4097):
        words = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint32)
        assert bit_counts(words).tolist() == [int(((words >> k) & 1).sum()) for k in range(32)]
