"""Properties of the operators on small inputs built here, checked against
brute-force Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bidlens.operators.activity import auction_time_gaps
from bidlens.operators.profiling import late_bids
from bidlens.operators.ranking import ordered_positions
from bidlens.operators.scores import score_histogram
from bidlens.plans.features import FEATURES_63, bidder_features
from bidlens.plans.log_jobs import stratified_fold_ids
from bidlens.schema import BID_SCHEMA


def random_bids(n=400, bidders=12, seed=7, heavy=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        b = "hot" if heavy and rng.random() < 0.4 else f"b{rng.randrange(bidders)}"
        rows.append((i, b, rng.choice(["a1", "a2", "a3", None]) if rng.random() < 0.1
                     else rng.choice(["a1", "a2", "a3"]),
                     rng.choice(["m", "M", "m "]), f"d{rng.randrange(5)}",
                     rng.randrange(0, 10) * 52631 + rng.randrange(3) * 10**6,
                     rng.choice(["us", "de", None]), f"10.0.0.{rng.randrange(4)}",
                     rng.choice(["u1", "u2", None])))
    rows += rows[:15]  # re-delivered copies
    return rows


def collect_features(df, width):
    out = {}
    for r in bidder_features(df, bucket_width=width).collect():
        out[r["bidder_id"]] = [r[c] for c in FEATURES_63]
    return out


def test_features_ignore_order_partitioning_and_bucket_width(spark):
    rows = random_bids()
    base = collect_features(spark.createDataFrame(rows, BID_SCHEMA), 10**11)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    df2 = spark.createDataFrame(shuffled, BID_SCHEMA).repartition(7)
    for width in (10**11, 52631 * 2, 999_983):
        other = collect_features(df2, width)
        assert set(other) == set(base)
        for b in base:
            assert np.allclose(base[b], other[b], atol=1e-12), (b, width)


def test_gap_profile_shift_and_scale(spark):
    rows = random_bids(heavy=False)
    a = collect_features(spark.createDataFrame(rows, BID_SCHEMA), 10**11)
    moved = [r[:5] + (r[5] * 3 + 10**15,) + r[6:] for r in rows]
    b = collect_features(spark.createDataFrame(moved, BID_SCHEMA), 10**11)
    gap_idx = [FEATURES_63.index(c) for c in FEATURES_63[-4:]]
    for k in a:
        assert np.allclose([a[k][i] for i in gap_idx], [b[k][i] for i in gap_idx], atol=1e-12)


def test_gaps_exact_above_2_pow_53(spark):
    base = 2**60
    rows = [(i, "x", "a", "m", "d", base + t, "us", "1.1.1.1", "u")
            for i, t in enumerate([5, 1, 1, 9, 2])]
    got = auction_time_gaps(spark.createDataFrame(rows, BID_SCHEMA), bucket_width=3) \
        .orderBy("rank").collect()
    assert [r["gap"] for r in got] == [None, 0, 1, 3, 4]
    assert [r["time"] - base for r in got] == [1, 1, 2, 5, 9]


def test_ordered_positions_matches_window(spark):
    rng = random.Random(11)
    data = [(rng.choice(["g1", "g2", "g3"]), f"k{rng.randrange(10**6):07d}-{i}") for i in range(500)]
    df = spark.createDataFrame(data, "g STRING, k STRING")
    got = {(r["g"], r["k"]): r["position"] for r in
           ordered_positions(df, ["g"], ["k"], partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("k")
    exp = {(r["g"], r["k"]): r["p"] for r in
           df.select("g", "k", (F.row_number().over(w) - 1).alias("p")).collect()}
    assert got == exp


def test_late_bids_brute_force(spark):
    rows = random_bids(heavy=False)
    got = {r["bid_id"]: (r["earlier_max"], r["lateness"]) for r in
           late_bids(spark.createDataFrame(rows, BID_SCHEMA), partitions=5).collect()}
    distinct = sorted({r[0]: r for r in rows}.values())
    exp, running = {}, None
    for r in distinct:
        if running is not None and r[5] < running:
            exp[r[0]] = (running, running - r[5])
        running = r[5] if running is None else max(running, r[5])
    assert got == exp


def test_stratified_folds_brute_force(spark):
    for n_pos, n_neg, k in [(3, 17, 10), (23, 5, 4), (10, 10, 10)]:
        keys = [(f"p{i:03d}", 1.0) for i in range(n_pos)] + [(f"n{i:03d}", 0.0) for i in range(n_neg)]
        df = spark.createDataFrame(keys, "bidder_id STRING, outcome DOUBLE")
        got = {r[0]: r[2] for r in stratified_fold_ids(df, k).collect()}
        for label in (0.0, 1.0):
            ids = sorted(b for b, y in keys if y == label)
            n = len(ids)
            sizes = [n // k + (1 if f < n % k else 0) for f in range(k)]
            expect = [f for f, s in enumerate(sizes) for _ in range(s)]
            assert [got[b] for b in ids] == expect


def pav(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y)[order]
    ux = np.unique(xs)
    vals = [ys[xs == u].mean() for u in ux]
    w = [float((xs == u).sum()) for u in ux]
    blocks = [[v, wt, 1] for v, wt in zip(vals, w)]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            v = (blocks[i][0] * blocks[i][1] + blocks[i + 1][0] * blocks[i + 1][1])
            wt = blocks[i][1] + blocks[i + 1][1]
            blocks[i] = [v / wt, wt, blocks[i][2] + blocks[i + 1][2]]
            del blocks[i + 1]
            i = max(i - 1, 0)
        else:
            i += 1
    fitted = [b[0] for b in blocks for _ in range(b[2])]
    return ux, np.array(fitted)


def test_histogram_constant_scores(spark):
    df = spark.createDataFrame([(f"b{i}", 0.3) for i in range(4)], "bidder_id STRING, prediction DOUBLE")
    rows = score_histogram(df).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["n"] for r in rows) == 4
    assert rows[0]["bin_lo"] == pytest.approx(-0.2) and rows[-1]["bin_hi"] == pytest.approx(0.8)


def test_polynomial_terms_and_values(spark):
    from bidlens.plans.features import FEATURES_59, polynomial_long, polynomial_terms
    assert len(polynomial_terms(FEATURES_63)) == 2080
    assert len(polynomial_terms(FEATURES_59)) == 1830
    df = spark.createDataFrame([("e", 2.0, -1.0, 3.0)], "bidder_id STRING, a DOUBLE, b DOUBLE, c DOUBLE")
    got = dict((r["term"], r["value"]) for r in polynomial_long(df, ["a", "b", "c"]).collect())
    assert got == {"1": 1.0, "a": 2.0, "b": -1.0, "c": 3.0, "a*a": 4.0, "a*b": -2.0, "a*c": 6.0,
                   "b*b": 1.0, "b*c": -3.0, "c*c": 9.0}
