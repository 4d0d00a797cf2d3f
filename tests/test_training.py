"""The DSGD trainer against hand-computed values and a brute-force serial loop."""

import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilefactor.operators.scoring import cell_loss
from tilefactor.operators.sgd import tile_losses
from tilefactor.plans import training
from tilefactor.plans.training import fit, index_ratings, prepare_cells, prepare_ratings

TINY = [(10, 3, 5.0), (10, 7, 3.0), (10, 9, 4.0), (20, 3, 4.0), (20, 9, 1.0), (35, 7, 2.0),
        (35, 9, 5.0)]
W0 = {10: [0.5, 0.25], 20: [0.75, 0.5], 35: [0.25, 1.0]}
H0 = {3: [0.5, 1.0], 7: [0.25, 0.5], 9: [1.0, 0.75]}
SCHEMA = "user_id long, title_id long, rating double"


def tiny(spark, rows=TINY):
    return spark.createDataFrame(rows, SCHEMA)


def starts(spark):
    u = spark.createDataFrame(list(W0.items()), "user_id long, vec array<double>")
    t = spark.createDataFrame(list(H0.items()), "title_id long, vec array<double>")
    return u, t


def vectors(model):
    return {(r["side"], r["id"]): list(r["vec"]) for r in model.vectors().collect()}


def seeded(seed, side, idx, k):
    return [int(hashlib.md5(f"{seed}:{side}:{idx}:{f}".encode()).hexdigest()[:8], 16) / 2 ** 32
            for f in range(k)]


def serial_sgd(rows, k, d, epochs, beta, lam, schedule, seed=42, start=None):
    """Plain serial loop in the order (epoch, stratum, block, i, j, rating)."""
    users = sorted({r[0] for r in rows})
    titles = sorted({r[1] for r in rows})
    ui = {u: x for x, u in enumerate(users)}
    tj = {t: x for x, t in enumerate(titles)}
    cells = [(ui[u], tj[t], v) for u, t, v in rows]
    n_i = np.bincount([c[0] for c in cells], minlength=len(users))
    n_j = np.bincount([c[1] for c in cells], minlength=len(titles))
    if start:
        W = np.array([start[0][u] for u in users], float)
        H = np.array([start[1][t] for t in titles], float)
    else:
        W = np.array([seeded(seed, "W", x, k) for x in range(len(users))])
        H = np.array([seeded(seed, "H", x, k) for x in range(len(titles))])
    nnz = len(cells)
    for t in range(epochs):
        for s in range(d):
            for b in range(d):
                tile = sorted(c for c in cells if c[0] % d == b and (c[1] - c[0]) % d == s)
                for p, (i, j, v) in enumerate(tile):
                    eps = (1000 + t * nnz + p) ** -beta if schedule == "update" else (101 + t) ** -beta
                    e = v - W[i] @ H[j]
                    W[i] = W[i] + eps * (2 * e * H[j] - 2 * (lam / n_i[i]) * W[i])
                    H[j] = H[j] + eps * (2 * e * W[i] - 2 * (lam / n_j[j]) * H[j])
    out = {("W", u): list(W[ui[u]]) for u in users}
    out.update({("H", t): list(H[tj[t]]) for t in titles})
    return out


def assert_vectors_close(actual, expected, tol=1e-9):
    assert set(actual) == set(expected)
    for key, vec in expected.items():
        assert np.allclose(actual[key], vec, rtol=tol, atol=tol), (key, actual[key], vec)


def test_start_loss_and_duplicate_modes(spark):
    ratings = tiny(spark)
    users, titles, stats = index_ratings(ratings)
    cells = prepare_cells(ratings, users, titles, 2, stats["m"], stats["n"])
    model = fit(ratings, k=2, d=2, epochs=0, beta=0.5, lam=0.5,
                start_users=starts(spark)[0], start_titles=starts(spark)[1])
    assert cell_loss(cells, model.factors, 3, 3) == pytest.approx(66.6328125, abs=1e-12)
    dup = tiny(spark, TINY + [(10, 3, 1.0)])
    users, titles, stats = index_ratings(dup)
    cells = prepare_cells(dup, users, titles, 2, stats["m"], stats["n"])
    assert cell_loss(cells, model.factors, 3, 3, "each") == pytest.approx(66.8828125, abs=1e-12)
    assert cell_loss(cells, model.factors, 3, 3, "sum") == pytest.approx(106.8828125, abs=1e-12)


def above(plan: str, part: str) -> list[str]:
    """The operators above the first plan line that holds ``part``."""
    lines = plan.split("\n")
    at = next(k for k, line in enumerate(lines) if part in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    out, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            level = depth(line)
            out.append(line.strip(" :+-*"))
    return out


@pytest.mark.parametrize("placement", ["cache", "table"])
def test_loss_by_tile_equals_the_joined_loss(spark, placement):
    rows = odd_rows() + odd_rows()[:9]
    prepared = prepare_ratings(tiny(spark, rows), 3, placement)
    factors = fit(None, k=2, d=3, epochs=1, beta=0.6, lam=0.1, schedule="update", prepared=prepared).factors
    for duplicates in ("each", "sum"):
        joined = cell_loss(prepared.cells, factors, prepared.m, prepared.n, duplicates)
        tiles = tile_losses(prepared.cells, factors, 3, range(3), 2, duplicates, placement == "cache")
        assert tiles.agg(F.sum("loss")).first()[0] == pytest.approx(joined, rel=1e-12)
        if placement == "cache":
            plan = tiles._jdf.queryExecution().executedPlan().toString()
            held = above(plan, "InMemoryTableScan [block")
            assert any("FlatMapCoGroups" in line for line in held) and not any("Exchange" in line for line in held)
    prepared.release()


def test_tracked_loss_is_the_same_without_broadcasts(spark):
    params = dict(k=2, d=3, epochs=2, beta=0.6, lam=0.1, schedule="update", track_loss=True)
    want = fit(tiny(spark, odd_rows()), **params).losses
    spark.conf.set("tilefactor.broadcast.maxBytes", "0")
    try:
        got = fit(tiny(spark, odd_rows()), **params).losses
    finally:
        spark.conf.unset("tilefactor.broadcast.maxBytes")
    assert [e for e, _ in got] == [-1, 0, 1]
    assert [x for _, x in got] == pytest.approx([x for _, x in want], rel=1e-12)


@pytest.mark.parametrize("epochs", [0, 2])
def test_only_the_final_loss(spark, epochs):
    params = dict(k=2, d=3, epochs=epochs, beta=0.6, lam=0.1, schedule="update", loss_duplicates="sum")
    every = fit(tiny(spark, odd_rows()), track_loss=True, **params).losses
    assert fit(tiny(spark, odd_rows()), track_loss="final", **params).losses == every[-1:]
    with pytest.raises(ValueError, match="track_loss"):
        fit(tiny(spark), track_loss="last", **params)


def test_one_update_uses_the_new_user_vector(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0)], SCHEMA)
    u = spark.createDataFrame([(1, [0.5, 0.25])], "user_id long, vec array<double>")
    t = spark.createDataFrame([(1, [0.5, 1.0])], "title_id long, vec array<double>")
    model = fit(ratings, k=2, d=1, epochs=1, beta=1.0, lam=0.5, schedule="update",
                start_users=u, start_titles=t)
    got = vectors(model)
    assert np.allclose(got[("W", 1)], [0.502, 0.25475], atol=1e-12)
    assert np.allclose(got[("H", 1)], [0.50201, 1.00027375], atol=1e-12)


@pytest.mark.parametrize("schedule,beta,losses,w0,h2", [
    ("update", 0.5, [37.773009350, 15.735255367], [1.165439542, 1.167407196], [1.343283490, 1.365832096]),
    ("epoch", 0.8, [44.111975829, 23.835068427], [1.048214977, 1.002052820], [1.279938605, 1.252038281]),
])
def test_two_epochs_match_hand_computed_values(spark, schedule, beta, losses, w0, h2):
    u, t = starts(spark)
    model = fit(tiny(spark), k=2, d=2, epochs=2, beta=beta, lam=0.5, schedule=schedule,
                track_loss=True, start_users=u, start_titles=t)
    got = dict(model.losses)
    assert got[-1] == pytest.approx(66.6328125)
    assert got[0] == pytest.approx(losses[0], abs=1e-8)
    assert got[1] == pytest.approx(losses[1], abs=1e-8)
    vec = vectors(model)
    assert np.allclose(vec[("W", 10)], w0, atol=1e-8)
    assert np.allclose(vec[("H", 9)], h2, atol=1e-8)


def odd_rows():
    # made up for the test: repeats, re-ratings, negative and sparse ids, half stars
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        u = int(rng.choice([-7, 3, 11, 12, 40, 41, 1000, 10 ** 12, 5, 6, 77, 78]))
        t = int(rng.choice([17, 17, 17, 2, 9, -3, 500, 501, 88, 10 ** 15]))
        rows.append((u, t, float(rng.choice([1, 2, 3, 3.5, 4, 5]))))
    rows += rows[:25]
    return rows


@pytest.mark.parametrize("schedule,beta,d,placement", [
    ("update", 0.6, 3, "cache"), ("epoch", 0.8, 2, "cache"), ("update", 0.6, 5, "cache"),
    ("update", 0.6, 3, "table")])
def test_parallel_fit_equals_serial_loop(spark, schedule, beta, d, placement):
    rows = odd_rows()
    expected = serial_sgd(rows, k=3, d=d, epochs=2, beta=beta, lam=0.1, schedule=schedule)
    ratings = tiny(spark, rows).repartition(7)
    model = fit(ratings, k=3, d=d, epochs=2, beta=beta, lam=0.1, schedule=schedule,
                check_finite=False, placement=placement)
    assert_vectors_close(vectors(model), expected)


def test_result_does_not_depend_on_input_order(spark):
    rows = odd_rows()
    a = vectors(fit(tiny(spark, rows), k=2, d=3, epochs=1, beta=0.6, lam=0.1, schedule="update"))
    shuffled = tiny(spark, list(reversed(rows))).repartition(5, "title_id")
    b = vectors(fit(shuffled, k=2, d=3, epochs=1, beta=0.6, lam=0.1, schedule="update"))
    assert_vectors_close(a, b, tol=0)


def test_zero_epochs_returns_start_vectors(spark):
    model = fit(tiny(spark), k=4, d=2, epochs=0, beta=0.6, lam=0.1)
    got = vectors(model)
    assert got[("W", 10)] == seeded(42, "W", 0, 4)
    assert got[("H", 9)] == seeded(42, "H", 2, 4)


def test_seeded_vector_matches_known_value(spark):
    model = fit(tiny(spark), k=4, d=1, epochs=0, beta=0.6, lam=0.1)
    assert vectors(model)[("W", 10)] == pytest.approx(
        [0.5554371455218643, 0.5219032680615783, 0.5246796584688127, 0.01411185716278851])


def test_untouched_vectors_pass_through_one_stratum(spark):
    model = fit(tiny(spark), k=2, d=2, epochs=1, beta=0.8, lam=0.5, strata=[0],
                start_users=starts(spark)[0], start_titles=starts(spark)[1])
    got = vectors(model)
    # stratum 0 at d=2 holds (10,3), (10,9), (35,9): user 20 and title 7 are not touched
    assert got[("W", 20)] == W0[20]
    assert got[("H", 7)] == H0[7]
    assert got[("W", 10)] != W0[10]


@pytest.mark.parametrize("kwargs", [dict(k=0), dict(d=0), dict(epochs=-1), dict(lam=-0.1),
                                    dict(schedule="hourly")])
def test_bad_parameters_are_rejected(spark, kwargs):
    params = dict(k=2, d=2, epochs=1, beta=0.6, lam=0.1)
    params.update(kwargs)
    with pytest.raises(ValueError):
        fit(tiny(spark), **params)


def test_empty_input_is_rejected(spark):
    with pytest.raises(ValueError):
        fit(spark.createDataFrame([], SCHEMA), k=2, d=2, epochs=1, beta=0.6, lam=0.1)


def test_divergence_fails_when_checked(spark):
    u, t = starts(spark)
    with pytest.raises(Exception, match="NaN or infinite"):
        fit(tiny(spark), k=2, d=2, epochs=6, beta=0.05, lam=0.5, schedule="epoch",
            start_users=u, start_titles=t)


def test_resumed_run_equals_uninterrupted_run(spark):
    rows = odd_rows()
    params = dict(k=2, d=3, epochs=3, beta=0.6, lam=0.1, schedule="update")
    full = vectors(fit(tiny(spark, rows), **params))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(epoch, loss):
        raise KeyboardInterrupt

    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            fit(tiny(spark, rows), state_dir=state, on_epoch=stop, **params)
    resumed = vectors(fit(tiny(spark, rows), state_dir=state, **params))
    assert_vectors_close(resumed, full, tol=0)
    with pytest.raises(ValueError):
        fit(tiny(spark, rows), state_dir=state, **dict(params, lam=0.2))


def test_a_saved_run_refuses_other_start_vectors(spark):
    u, t = starts(spark)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    params = dict(k=2, d=2, epochs=1, beta=0.6, lam=0.1, state_dir=state, start_titles=t)
    fit(tiny(spark), start_users=u, **params)
    with pytest.raises(ValueError, match="other parameters or input"):
        fit(tiny(spark), start_users=u.limit(1), **params)


def test_fine_tilings_keep_plans_short_and_factors_equal(spark, monkeypatch):
    steps = []
    real = training.sgd_stratum

    def counted(cells, factors, *args, **kwargs):
        out = real(cells, factors, *args, **kwargs)
        steps.append(out._jdf.queryExecution().logical().toString().count("FlatMapCoGroupsInArrow"))
        return out

    monkeypatch.setattr(training, "sgd_stratum", counted)
    params = dict(k=2, d=5, epochs=1, beta=0.6, lam=0.1, schedule="update")
    monkeypatch.setattr(training, "STRATA_PER_PLAN", 2)
    short = vectors(fit(tiny(spark, odd_rows()), **params))
    assert max(steps) == 2
    monkeypatch.setattr(training, "STRATA_PER_PLAN", 100)
    assert_vectors_close(vectors(fit(tiny(spark, odd_rows()), **params)), short, tol=0)


def test_planted_low_rank_loss_falls(spark):
    rng = np.random.default_rng(7)
    wu, ht = rng.random((60, 3)), rng.random((40, 3))
    rows = [(u, t, float(wu[u] @ ht[t])) for u in range(60) for t in range(40) if rng.random() < 0.4]
    model = fit(tiny(spark, rows), k=3, d=4, epochs=4, beta=0.6, lam=0.01, schedule="update",
                track_loss=True)
    losses = dict(model.losses)
    assert losses[3] < 0.25 * losses[-1]


def test_cells_are_placed_one_block_per_partition(spark):
    ratings = tiny(spark, odd_rows())
    users, titles, stats = index_ratings(ratings)
    cells = prepare_cells(ratings, users, titles, 3, stats["m"], stats["n"])
    per_part = cells.select(F.spark_partition_id().alias("p"), "block").distinct().collect()
    assert all(r["p"] == r["block"] for r in per_part)
    assert cells.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("contention", ["low", "hot title", "hot user", "hot titles and users", "repeated cells"])
def test_level_batches_equal_the_sequential_tile(contention):
    from tilefactor.operators.sgd import sgd_tile, sgd_tile_batched, tile_levels, update_levels
    rng = np.random.default_rng(11)
    n = 3000
    a = np.sort(rng.integers(0, 300, n))
    b = rng.integers(0, 300, n) if contention == "low" else np.where(rng.random(n) < 0.4, 0, rng.integers(0, 300, n))
    if contention == "hot titles and users":
        b = np.where(rng.random(n) < 0.3, 150, b)
    if contention in ("hot user", "hot titles and users"):
        a = np.where(rng.random(n) < 0.3, 7, a)
    if contention == "repeated cells":
        a, b = a // 30, b // 30
    v = rng.integers(1, 6, n).astype(float)
    order = np.lexsort((v, b, a))
    a, b, v = a[order], b[order], v[order]
    w, h = rng.random((300, 4)), rng.random((300, 4))
    reg_w, reg_h = rng.random(300) / 50, rng.random(300) / 50
    rates = (1000.0 + np.arange(n)) ** -0.6
    levels = update_levels(a, b, 300, 300)
    for x in range(200):
        deps = [levels[y] for y in range(x) if a[y] == a[x] or b[y] == b[x]]
        assert levels[x] == max(deps, default=0) + 1
    wl, hl = w.tolist(), h.tolist()
    sgd_tile(a, b, v, wl, hl, reg_w.tolist(), reg_h.tolist(), rates.tolist())
    for schedule in (levels, tile_levels(a, b)):
        wb, hb = w.copy(), h.copy()
        sgd_tile_batched(a, b, v, wb, hb, reg_w, reg_h, rates, schedule)
        np.testing.assert_array_equal(np.array(wl), wb)
        np.testing.assert_array_equal(np.array(hl), hb)


def test_a_hot_title_does_not_hold_up_the_rest_of_its_tile():
    from tilefactor.operators.sgd import tile_levels, update_levels
    rng = np.random.default_rng(5)
    a = np.sort(rng.integers(0, 4000, 30_000))
    b = np.where(rng.random(30_000) < 0.1, 250, rng.integers(0, 500, 30_000))
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    narrow = lambda levels: sum(n for n in np.bincount(levels) if n < 20)
    hot = (b == 250).sum()
    assert narrow(tile_levels(a, b)) < 1.1 * hot < narrow(update_levels(a, b, 4000, 500)) / 2


def test_finding_levels_is_quick_where_most_titles_are_heavy():
    from time import perf_counter

    from tilefactor.operators.sgd import sgd_tile, tile_levels
    rng = np.random.default_rng(2)
    n = 60_000
    a, b = (np.minimum(rng.zipf(1.5, n), 2000) - 1 for _ in range(2))
    order = np.lexsort((b, a))
    a, b, ones = a[order], b[order], np.ones(n)
    start = perf_counter()
    levels = tile_levels(a, b)
    found = perf_counter()
    sgd_tile(a, b, ones, [[0.1] * 4] * 2000, [[0.1] * 4] * 2000, [0.1] * 2000, [0.1] * 2000, 0.001)
    assert found - start < 2 * (perf_counter() - found)
    assert len(np.unique(levels)) == n


def test_progress_callback_sees_every_epoch(spark):
    seen = []
    model = fit(tiny(spark), k=2, d=2, epochs=3, beta=0.6, lam=0.1, schedule="update",
                track_loss=True, on_epoch=lambda epoch, loss: seen.append((epoch, loss)))
    assert seen == model.losses
    assert [e for e, _ in seen] == [-1, 0, 1, 2]


@pytest.mark.parametrize("part_rows", [1, 7, 1 << 18])
def test_parts_keep_order_and_whole_cells(monkeypatch, part_rows):
    import pyarrow as pa

    from tilefactor.operators import sgd
    rng = np.random.default_rng(8)
    rows = np.array(sorted(map(tuple, rng.integers(0, 6, (300, 3)).tolist())))
    cuts = [0, *sorted(rng.choice(np.arange(1, 300), 20, replace=False).tolist()), 300]
    packed = [{"piece": at, **{c: rows[at:end, k].tolist() for k, c in enumerate(("i", "j", "rating"))}}
              for at, end in zip(cuts, cuts[1:])]
    rng.shuffle(packed)
    monkeypatch.setattr(sgd, "PART_ROWS", part_rows)
    parts = [np.stack(part, axis=1) for part in sgd._parts(pa.Table.from_pylist(packed))]
    np.testing.assert_array_equal(np.concatenate(parts), rows)
    assert all((a[-1, :2] != b[0, :2]).any() for a, b in zip(parts, parts[1:]))
    assert len(parts) == 1 or part_rows < 300


def test_no_task_sorts_or_holds_single_ratings_of_a_block(spark, monkeypatch):
    monkeypatch.setattr(training, "SORTED_ROWS", 40)
    rows = odd_rows()
    prepared = prepare_ratings(tiny(spark, rows), 2)
    assert prepared.cells.count() < len(rows) / 10
    assert prepared.cells.agg(F.max(F.size("rating"))).first()[0] < len(rows) / 4
    model = fit(None, k=2, d=2, epochs=2, beta=0.6, lam=0.1, schedule="update", prepared=prepared)
    assert_vectors_close(vectors(model), serial_sgd(rows, k=2, d=2, epochs=2, beta=0.6, lam=0.1, schedule="update"))
    prepared.release()


def test_a_tile_needs_little_memory_beside_its_ratings_and_vectors():
    import tracemalloc

    import pyarrow as pa

    from tilefactor.operators.sgd import make_kernel
    rng = np.random.default_rng(4)
    n, users, titles = 200_000, 20_000, 5000
    i, j = np.sort(rng.integers(0, users, n)), rng.integers(0, titles, n)
    cuts = np.arange(0, n, 10_000)
    ratings = pa.table({"piece": np.arange(len(cuts)), **{name: [side[at:at + 10_000] for at in cuts] for name, side in
                                                          (("i", i), ("j", j), ("rating", np.full(n, 3.0)))}})
    factors = pa.table({"t": np.repeat(np.array([0, 1], np.int8), [users, titles]), "cnt": np.full(users + titles, 50),
                        "idx": np.append(np.arange(users), np.arange(titles)), "vec": [[0.5, 0.25]] * (users + titles)})
    tracemalloc.start()
    try:
        make_kernel(2, 0.1, 0.001, 0, n, 0.6)(ratings, factors)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 24 << 20


def test_the_working_memory_of_a_tile_is_returned():
    from tilefactor.operators.sgd import _tidy
    size = lambda: int(open("/proc/self/statm").read().split()[1]) * 4096
    last = []

    def work(ratings, factors):
        small = [np.ones(8000) for _ in range(2000)]  # 128 MB in blocks that malloc keeps when they are freed
        last.append(np.ones(8000))  # lies above them
        del small

    before = size()
    _tidy(work)(None, None)
    assert size() - before < 32 << 20
