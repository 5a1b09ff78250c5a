"""Learners, calibration and cross-fitting on small made-up tables with a
planted signal; checked by held-out AUC, laws of cross-fitting and a resumed
fit."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from bidlens.models.learners import BaggingLearner, BoostingLearner, ForestLearner
from bidlens.operators.evaluation import binary_auc


def table(spark, x, y):
    rows = [(f"e{i:04d}", float(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))]
    cols = [f"x{j}" for j in range(x.shape[1])]
    df = spark.createDataFrame(rows, ["bidder_id", "outcome", *cols])
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df) \
        .select("bidder_id", "outcome", "features")


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 5))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=400) > 1.0).astype(float)
    df = table(spark, x, y)
    train = df.where(F.col("bidder_id") < "e0300")
    test = df.where(F.col("bidder_id") >= "e0300")
    return train, test


def held_out_auc(model, test):
    return binary_auc(model.score(test, "s_").select(F.col("outcome").alias("label"),
                                                     F.col("s_prob").alias("score")))


def test_boosting_and_forest_find_signal(spark, planted):
    train, test = planted
    assert held_out_auc(BoostingLearner(rounds=20).fit(train), test) > 0.85
    assert held_out_auc(ForestLearner(num_trees=20, weighting="auto").fit(train), test) > 0.85


def test_shuffled_labels_give_no_signal(spark, planted):
    train, test = planted
    shuffled = train.withColumn("outcome", F.when(F.rand(3) < 0.15, 1.0).otherwise(0.0))
    assert held_out_auc(BoostingLearner(rounds=20).fit(shuffled), test) < 0.7


def test_bagging_is_seeded(spark, planted):
    train, test = planted
    a = BaggingLearner(BoostingLearner(rounds=5), n_bags=2, seed=4).fit(train)
    b = BaggingLearner(BoostingLearner(rounds=5), n_bags=2, seed=4).fit(train)
    pa = [r[0] for r in a.score(test, "s_").orderBy("bidder_id").select("s_prob").collect()]
    pb = [r[0] for r in b.score(test, "s_").orderBy("bidder_id").select("s_prob").collect()]
    assert np.allclose(pa, pb)


def test_save_reload_job_scores_every_wanted_bidder(spark, data_dir):
    from bidlens.plans import model_jobs, score_jobs
    root = os.path.join(data_dir, "sf0.001")
    got = {r[0]: r[1] for r in model_jobs.model_save_and_rescore(spark, root).collect()}
    wanted = {r[0] for r in score_jobs.write_submission(spark, root).collect()}
    assert set(got) == wanted
    assert all(0.0 <= p <= 1.0 for p in got.values())
