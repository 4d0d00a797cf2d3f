"""Exact numbering across partitions, tiling laws, and packing of factor cells."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tilefactor.operators.factors import factor_problems, pack_factors, unpack_factors
from tilefactor.operators.numbering import sequence_numbers
from tilefactor.operators.tiling import assign_blocks


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_sequence_numbers_are_exact_within_groups(spark, parts):
    rng = np.random.default_rng(parts)
    # one group holds a third of the rows, and many rows repeat their sort key
    g = np.where(rng.random(3000) < 0.34, 7, rng.integers(0, 20, 3000))
    pdf = pd.DataFrame({"g": g, "x": rng.integers(-50, 50, 3000), "y": rng.random(3000).round(1)})
    got = sequence_numbers(spark.createDataFrame(pdf).repartition(4), ["x", "y"], ["g"],
                           name="p", num_partitions=parts).toPandas()
    for _, grp in got.groupby("g"):
        grp = grp.sort_values("p")
        assert list(grp.p) == list(range(len(grp)))
        keys = list(zip(grp.x, grp.y))
        assert keys == sorted(keys)


def test_sequence_numbers_without_groups(spark):
    df = spark.createDataFrame([(int(v),) for v in [5, -3, 10 ** 15, 0, 7, -10 ** 12]], "id long")
    got = {r["id"]: r["i"] for r in sequence_numbers(df, ["id"], name="i", num_partitions=3).collect()}
    assert got == {-10 ** 12: 0, -3: 1, 0: 2, 5: 3, 7: 4, 10 ** 15: 5}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_strata_partition_the_ratings_and_tiles_share_nothing(spark, cells, d):
    df = spark.createDataFrame([(i, j, 1.0) for i, j in cells], "i long, j long, rating double")
    rows = assign_blocks(df, d).collect()
    assert len(rows) == len(cells)
    for r in rows:
        assert r["stratum"] == (r["j"] - r["i"]) % d and r["block"] == r["i"] % d
    for s in range(d):
        tiles = {}
        for r in rows:
            if r["stratum"] == s:
                tiles.setdefault(r["block"], (set(), set()))
                tiles[r["block"]][0].add(r["i"])
                tiles[r["block"]][1].add(r["j"])
        blocks = list(tiles.values())
        for a in range(len(blocks)):
            for b in range(a + 1, len(blocks)):
                assert not blocks[a][0] & blocks[b][0] and not blocks[a][1] & blocks[b][1]


def test_pack_unpack_and_problems(spark):
    nan, inf = float("nan"), float("inf")
    # made up for the test: repeats, conflicts, out-of-range components and non-finite values
    cells = [(1, 0, 0.5), (1, 1, 0.25), (1, 1, 0.25), (1, 7, 9.0),
             (2, 0, 1.0), (2, 0, 2.0),
             (3, 0, nan), (3, 0, nan), (3, 2, 1.5),
             (4, 1, inf),
             (5, 0, 1.0), (5, 1, 1.0), (5, 2, 1.0)]
    df = spark.createDataFrame(cells, "id long, f int, value double")
    packed = {r["id"]: r for r in pack_factors(df, "id", 3).collect()}
    assert packed[1]["vec"] == [0.5, 0.25, 0.0] and packed[1]["n_missing"] == 1 and packed[1]["usable"]
    assert packed[2]["vec"] is None and not packed[2]["usable"]
    assert math.isnan(packed[3]["vec"][0]) and packed[3]["vec"][1:] == [0.0, 1.5]
    assert not packed[3]["usable"] and not packed[4]["usable"]
    assert packed[5]["vec"] == [1.0, 1.0, 1.0] and packed[5]["n_missing"] == 0
    unpacked = unpack_factors(pack_factors(df, "id", 3), "id")
    again = {r["id"]: r for r in pack_factors(unpacked, "id", 3).collect()}
    for key in (1, 4, 5):
        assert again[key]["vec"] == packed[key]["vec"] and again[key]["n_missing"] == 0
    assert 2 not in again
    problems = {r["id"]: r for r in factor_problems(df, "id", 3).collect()}
    assert (problems[1]["n_out_of_range"], problems[1]["n_repeated"], problems[1]["n_missing"]) == (1, 1, 1)
    assert problems[2]["conflict"] and not problems[1]["conflict"]
    assert problems[3]["n_repeated"] == 1 and problems[3]["n_non_finite"] == 1
    assert problems[4]["n_non_finite"] == 1
    assert not any([problems[5]["conflict"], problems[5]["n_missing"], problems[5]["n_repeated"]])
