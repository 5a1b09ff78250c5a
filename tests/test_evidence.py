"""Evidence against bidders compared with brute force, on small random tables
made up for the tests, with hot groups split very finely."""

from __future__ import annotations

import os
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators.evaluation import blend_auc, cv_auc
from bidlens.operators.gaps import gap_statistics, numeric
from bidlens.operators.links import connected_components, linked_rings, rival_pairs
from bidlens.operators.rivalry import rivalry_profile
from bidlens.plans import score_jobs

BID = "bid_id long, bidder_id string, auction string, merchandise string, device string, time long, country string, ip string, url string"


@pytest.fixture(scope="module")
def log():
    pick = random.Random(7)
    rows = [(i, pick.choice("ABCDE"), pick.choice(["x", "x", "x", "y", "z"]), None, "d", pick.randrange(60), None,
             pick.choice(["1.2.3.4", "1.2.3.5", "unknown"]), "u") for i in range(400)]
    return rows + rows[:30] + [(900, "lone", "w", None, "d", 3, None, "9.9.9.9", "u")]


def brute_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components(spark):
    pick = random.Random(3)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    star = [("s999", f"s{i:03d}") for i in range(200)]
    loose = [(f"r{pick.randrange(90):02d}", f"r{pick.randrange(90):02d}") for _ in range(60)]
    edges = chain + star + loose + loose[:5] + [("own", "own")]
    got = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert sorted(map(tuple, got)) == sorted(brute_components(edges).items())
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_rings(spark):
    pick = random.Random(4)
    row = lambda i: (f"b{i:03d}", pick.choice(["all", None, f"p{pick.randrange(60)}"]) if i % 3 == 0 else f"p{pick.randrange(60)}",
                     f"p{pick.randrange(90)}")
    labelled = [(*row(i), pick.choice([0.0, 1.0])) for i in range(60)]
    scoring = [row(i) for i in range(50, 120)]
    schema = "bidder_id string, payment_account string, address string"
    got = linked_rings(spark.createDataFrame(labelled + labelled[:4], schema + ", outcome double"),
                       spark.createDataFrame(scoring, schema), ["payment_account", "address"]).collect()
    everyone = [r[:3] for r in labelled] + scoring
    # "~" keeps an account apart from an equal address, and sorts after all bidders.
    expected = brute_components([(r[0], r[0]) for r in everyone]
                                + [(r[0], f"~{at}{r[at]}") for r in everyone for at in (1, 2) if r[at] is not None])
    assert {r["bidder_id"]: r["ring_id"] for r in got} == {b: r for b, r in expected.items() if b[0] != "~"}
    robots, known = {r[0] for r in labelled if r[3] == 1}, {r[0] for r in labelled}
    for r in got:
        ring = {b for b, root in expected.items() if root == r["ring_id"] and b[0] != "~"}
        assert (r["ring_size"], r["n_labelled"], r["n_robots"]) == (len(ring), len(ring & known), len(ring & robots))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_rivalry(spark, log, width):
    auctions = {}
    for bid in sorted(set(log), key=lambda r: (r[5], r[0])):
        auctions.setdefault(bid[2], []).append((bid[1], bid[5]))
    expected = {}
    for bids in auctions.values():
        for i, (who, time) in enumerate(bids):
            own = expected.setdefault(who, [0, 0, []])
            own[0] += who not in {b for b, _ in bids[:i]}
            own[1] += i == len(bids) - 1
            own[2] += [time - t for b, t in bids[:i] if b != who][-1:]
    got = rivalry_profile(spark.createDataFrame(log, BID), width).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {
        who: (n, last, len(r), min(r, default=None), float(median(r)) if r else None) for who, (n, last, r) in expected.items()}


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_rival_pairs(spark, log, block):
    places = {(r[1], r[2], r[7]) for r in log if r[7] != "unknown"}
    expected = {}
    for a, auction, ip in places:
        for b in {w for w, x, y in places if (x, y) == (auction, ip) and w > a}:
            expected.setdefault((a, b), []).append((auction, ip))
    got = rival_pairs(spark.createDataFrame(log, BID), block).collect()
    assert sorted(map(tuple, got)) == sorted((*p, len({a for a, _ in v}), len({i for _, i in v})) for p, v in expected.items())


@pytest.mark.parametrize("width", [5, 1000])
def test_gaps_with_own_reducers(spark, log, width):
    second = lambda values: values[min(1, len(values) - 1)]
    got = gap_statistics(spark.createDataFrame(log, BID), {
        "own": (numeric(np.ptp), numeric(second)), "mixed": (F.max, numeric(np.median)), "builtin": (F.max, F.median)}, "device", width)
    times = {}
    for r in set(log):
        times.setdefault(r[1], []).append(r[5])
    gaps = {who: sorted(np.diff(sorted(t))) for who, t in times.items()}
    middle = {who: float(np.median(g)) if g else 0.0 for who, g in gaps.items()}
    assert {r["bidder_id"]: (r["own"], r["mixed"], r["builtin"]) for r in got.collect()} == {w: (0.0, m, m) for w, m in middle.items()}
    none = gap_statistics(spark.createDataFrame(log, BID), {"m": (F.avg, F.avg)}, "country").collect()
    assert len(none) == len(times) and {r["m"] for r in none} == {0.0}


def test_blends(spark, data_dir):
    pick = random.Random(9)
    rows = [(i % 4, float(pick.random() < 0.4), {r: round(pick.random(), 1) for r in "bca"}) for i in range(300)]
    table = spark.createDataFrame(rows, "fold int, label double, predictions map<string,double>")
    got = {r["members"]: r for r in blend_auc(table, ["c", "a", "b"]).collect()}
    assert sorted(got) == ["a", "a+b", "a+b+c", "a+c", "b", "b+c", "c"]
    for members, row in got.items():
        runs = members.split("+")
        pairs = [(f, y, round(sum(p[r] for r in runs) / len(runs), 12)) for f, y, p in rows]
        alone = cv_auc(spark.createDataFrame(pairs, "fold int, label double, score double")).first()
        assert row["n_folds"] == alone["n_folds"] == 4 and row["n_members"] == len(runs)
        assert row["auc"] == pytest.approx(alone["auc"], abs=1e-9)
    one_class = blend_auc(table.where("label = 0"), ["a", "b"]).collect()
    assert [(r["n_folds"], r["auc"]) for r in one_class] == [(0, None)] * 3
    assert score_jobs.blend_leaderboard(spark, os.path.join(data_dir, "sf0.001")).count() == 7
