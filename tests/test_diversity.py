"""Distinct value counts per bidder: one way for ordinary bidders, one for those
with too many bids for a task."""

from itertools import permutations

import numpy as np
import pytest

from bidlens.operators import diversity
from bidlens.schema import BID_SCHEMA, DIMENSIONS


@pytest.fixture(scope="module")
def log():
    # bids made up for the test: four bidders of very different size, nulls and repeated rows
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        who = "abcd"[min(3, int(rng.exponential(0.8)))]
        a, c, u, ip, d = (None if rng.random() < 0.1 else f"{name}{rng.integers(6)}" for name in DIMENSIONS)
        rows.append((i, who, a, "m", d, int(rng.integers(40)), c, ip, u))
    return rows + rows[:50] + [(1000, None, "auction1", "m", "device1", 3, "country1", "ip1", "url1")]


def expected(log):
    found = {}
    names = BID_SCHEMA.names
    for f1, f2 in [*permutations(DIMENSIONS, 2), *((d, "time") for d in DIMENSIONS)]:
        groups = {}
        for row in log:
            row = dict(zip(names, row))
            if row["bidder_id"] and row[f1]:
                groups.setdefault(row["bidder_id"], {}).setdefault(row[f1], set()).add(row[f2])
        for who, sets in groups.items():
            sizes = [len(s) for s in sets.values()]
            name = f"distinct_times_per_{f1}" if f2 == "time" else f"{f2}_per_{f1}"
            found[who, name + "_mean"], found[who, name + "_std"] = np.mean(sizes), np.std(sizes)
    return found


@pytest.mark.parametrize("most", [0, 200, 10_000])
def test_counts_do_not_depend_on_a_bidders_size(spark, log, most):
    rows = diversity.diversity_stats(spark.createDataFrame(log, BID_SCHEMA), most_in_task=most).collect()
    got = {(r["bidder_id"], c): r[c] for r in rows for c in r.asDict() if c != "bidder_id"}
    assert got == pytest.approx(expected(log))


def test_combinations_are_not_shuffled(spark, log):
    plan = diversity.diversity_stats(spark.createDataFrame(log, BID_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and plan.count("Exchange") == 3


def test_slices_keep_bidders_whole(monkeypatch, log):
    import pyarrow as pa
    monkeypatch.setattr(diversity, "_SLICE", 7)
    names = sorted(["a"] * 20 + ["b"] * 3 + ["c"] * 9 + ["d"] + ["e"] * 8)
    batches = pa.table({"bidder_id": names}).to_batches(max_chunksize=4)
    slices = [t["bidder_id"].to_pylist() for t in diversity._whole_bidders(iter(batches))]
    assert sum(slices, []) == names and len(slices) > 2
    assert all(not set(x) & set(y) for x, y in zip(slices, slices[1:]))
