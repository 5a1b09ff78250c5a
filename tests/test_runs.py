"""Published runs, saved models and first bids, on small random tables made up
for the tests and on the smallest stored ones."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from bidlens.models.learners import ForestLearner
from bidlens.plans import model_jobs
from bidlens.schema import MODEL_SCORES_SCHEMA
from bidlens.sources.tables import first_bids

from .test_evidence import BID


def run_rows(spark, run, scores):
    rows = [(run, f"b{i}", None, s, datetime(2020, 1, 1)) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, MODEL_SCORES_SCHEMA)


def test_first_bids(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice("AAAB"), "x", None, "d", pick.randrange(9), None, "i", "u") for i in range(80)]
    got = first_bids(spark.createDataFrame(rows + rows[:20], BID), 7).collect()
    expected = [r for who in "AB" for r in sorted((r for r in rows if r[1] == who), key=lambda r: (r[5], r[0]))[:7]]
    assert sorted(r["bid_id"] for r in got) == sorted(r[0] for r in expected)


def test_early_detection(spark, data_dir):
    learner = ForestLearner(num_trees=2, max_depth=2)
    got = model_jobs.early_detection_auc(spark, os.path.join(data_dir, "sf0.001"), (3, None), learner).collect()
    assert [r["first_n"] for r in got] == [3, None] and got[0]["n_bids"] < got[1]["n_bids"]
    assert len({r["n_folds"] for r in got}) == 1


def test_saved_model_scores_in_another_process(spark, data_dir):
    root, folder = os.path.join(data_dir, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="model-"), "saved")
    model_jobs.save_bidder_model(spark, root, folder)
    later = f"""
from bidlens.plans.model_jobs import score_with_saved_model
from bidlens.session import local_session
score_with_saved_model(local_session(2), {root!r}, {folder!r}).write.parquet({folder + "/later"!r})
"""
    subprocess.run([sys.executable, "-c", later], check=True, timeout=300, cwd=os.path.dirname(os.path.dirname(__file__)))
    rows = [sorted(map(tuple, spark.read.parquet(f"{folder}/{name}").collect())) for name in ("predictions", "later")]
    assert rows[0] == rows[1] and rows[0]
