"""The scoring recipes from log to submission, on a log made up for the test:
robots bid in quick bursts from many addresses, people slowly from a few. The
test knows who is a robot among the unlabelled bidders, too."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from bidlens.operators.evaluation import binary_auc
from bidlens.plans import model_jobs
from bidlens.schema import BID_SCHEMA, LABELLED_SCHEMA, SCORING_SCHEMA

RECIPES = [model_jobs.score_svm, model_jobs.score_svm_isotonic, model_jobs.score_svm_l2_sigmoid,
           model_jobs.score_svm_weighted, model_jobs.score_weighted_boosting, model_jobs.score_forest_sigmoid,
           model_jobs.score_forest_baseline, model_jobs.score_event_level]
# These fit hundreds of models and take minutes each: set SLOW_TESTS to run them.
SLOW = [model_jobs.score_bagged_boosting, model_jobs.score_blend, model_jobs.score_boosted_svm,
        model_jobs.score_boosted_svm_quick]


@pytest.fixture(scope="module")
def made_up_log(spark):
    pick, bids = random.Random(7), []
    robots = {f"b{i:03d}": i % 3 == 0 for i in range(120)}
    for bidder, robot in robots.items():
        at = pick.randrange(10_000)
        for _ in range(pick.randint(30, 50) if robot else pick.randint(8, 35)):
            at += pick.randint(1, 30) if robot else pick.randint(20, 2_000)
            ip = f"10.{pick.randrange(99)}.{pick.randrange(99)}.7" if robot else f"192.168.0.{pick.randrange(3)}"
            bids.append((len(bids), bidder, f"a{pick.randrange(12)}", "toys", f"d{pick.randrange(9)}", at,
                         pick.choice(["xa", "xb", "xc"]), ip, f"u{pick.randrange(20)}"))
    known = sorted(robots)[:80]
    folder = tempfile.mkdtemp(prefix="recipes-")
    rows = {"bids": (bids, BID_SCHEMA),
            "labelled_bidders": ([(b, "p", "a", float(robots[b])) for b in known], LABELLED_SCHEMA),
            "scoring_bidders": ([(b, "p", "a") for b in [*sorted(robots)[80:], "silent"]], SCORING_SCHEMA)}
    for name, (table, schema) in rows.items():
        spark.createDataFrame(table, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {b: robots[b] for b in sorted(robots)[80:]}


@pytest.mark.parametrize("recipe", RECIPES + (SLOW if os.environ.get("SLOW_TESTS") else []), ids=lambda r: r.__name__)
def test_recipe_finds_unlabelled_robots(spark, made_up_log, recipe):
    folder, robots = made_up_log
    got = {r["bidder_id"]: r["prediction"] for r in recipe(spark, folder).collect()}
    assert set(got) == {*robots, "silent"} and got["silent"] == 0.0
    assert all(0.0 <= p <= 1.0 for p in got.values())
    pairs = spark.createDataFrame([(float(r), got[b]) for b, r in robots.items()], "label double, score double")
    assert binary_auc(pairs) > 0.9
