"""Hand-worked golden values on a nine-bid log (values worked out by hand
from the feature definitions; see the README for their meaning)."""

from __future__ import annotations

import pytest
from bidlens.operators import evaluation, splits
from bidlens.plans.features import bidder_features
from bidlens.plans.log_jobs import stratified_fold_ids
from bidlens.schema import BID_SCHEMA, LABELLED_SCHEMA

BIDS = [
    (1, "A", "a1", "m1", "d1", 0, "us", "10.0.0.1", "u1"),
    (2, "A", "a1", "m1", "d1", 10, None, "10.0.0.2", "u1"),
    (3, "A", "a1", "m1", "d2", 40, "de", "10.0.0.1", "u2"),
    (4, "A", "a2", "m1", "d1", 50, "us", "10.0.0.1", "u1"),
    (5, "B", "a1", "m2", "d3", 20, None, "10.0.1.1", "u3"),
    (6, "B", "a1", "m2", "d3", 20, None, "10.0.1.1", "u3"),
    (7, "C", "a2", "m1", "d4", 70, "fr", "10.0.2.1", "u4"),
    (8, "D", "a1", "m3", "d5", 30, "us", "10.0.3.1", "u5"),
    (9, "D", "a2", "m3", "d5", 30, "us", "10.0.3.2", "u5"),
    # a re-delivered copy of bid 9
    (9, "D", "a2", "m3", "d5", 30, "us", "10.0.3.2", "u5"),
]

EXPECTED = {
    "total_bids": {"A": 4, "B": 2, "C": 1, "D": 2},
    "n_country": {"A": 3, "B": 0, "C": 1, "D": 2},
    "country_per_auction_mean": {"A": 2, "B": 1, "C": 1, "D": 1},
    "country_per_auction_std": {"A": 1, "B": 0, "C": 0, "D": 0},
    "auction_per_country_mean": {"A": 1.5, "B": 0, "C": 1, "D": 2},
    "auction_per_country_std": {"A": 0.5, "B": 0, "C": 0, "D": 0},
    "distinct_times_per_auction_mean": {"A": 2, "B": 1, "C": 1, "D": 1},
    "distinct_times_per_auction_std": {"A": 1, "B": 0, "C": 0, "D": 0},
    "bids_per_auction_mean": {"A": 2, "B": 2, "C": 1, "D": 1},
    "bids_per_auction_std": {"A": 1, "B": 0, "C": 0, "D": 0},
    "mean_of_gap_means": {"A": 0.5, "B": 0, "C": 0, "D": 0},
    "mean_of_gap_stds": {"A": 0.25, "B": 0, "C": 0, "D": 0},
    "std_of_gap_means": {"A": 0.5, "B": 0, "C": 0, "D": 0},
    "std_of_gap_stds": {"A": 0.25, "B": 0, "C": 0, "D": 0},
}


@pytest.fixture(scope="module")
def bids(spark):
    return spark.createDataFrame(BIDS, BID_SCHEMA)


@pytest.mark.parametrize("width", [25, 10**11])
def test_golden_features(spark, bids, width):
    got = {r["bidder_id"]: r for r in bidder_features(bids, bucket_width=width).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    for col, per in EXPECTED.items():
        for b, v in per.items():
            assert got[b][col] == pytest.approx(v), (col, b)


def test_splits_and_submission(spark, bids):
    labelled = spark.createDataFrame([("A", "p", "x", 1.0), ("B", "p", "x", 0.0),
                                      ("X", "p", "x", 0.0)], LABELLED_SCHEMA)
    scoring = spark.createDataFrame([("C",), ("Y",)], "bidder_id STRING")
    train = {r[0] for r in splits.labelled_with_bids(bids, labelled).collect()}
    other = {r[0] for r in splits.unlabelled_with_bids(bids, labelled).collect()}
    assert train == {"A", "B"} and other == {"C", "D"}
    scores = spark.createDataFrame([("C", 0.7), ("D", 0.2)], "bidder_id STRING, prediction DOUBLE")
    sub = dict(splits.complete_predictions(scores, bids, labelled, scoring).collect())
    assert sub == {"C": 0.7, "D": 0.2, "Y": 0.0}


def test_folds_of_one_class(spark):
    df = spark.createDataFrame([(f"k{i}", 0.0) for i in range(8)], "bidder_id STRING, outcome DOUBLE")
    got = [r["fold"] for r in stratified_fold_ids(df, 3).orderBy("bidder_id").collect()]
    assert got == [0, 0, 0, 1, 1, 1, 2, 2]


def test_roc_fixture(spark):
    pairs = spark.createDataFrame([(0, 1.0, 0.9), (0, 1.0, 0.8), (0, 0.0, 0.8), (0, 0.0, 0.3)],
                                  "fold INT, label DOUBLE, score DOUBLE")
    pts = sorted((r["fpr"], r["tpr"]) for r in evaluation.roc_curve(pairs).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert evaluation.fold_auc(pairs).collect()[0]["auc"] == pytest.approx(0.875)
    assert evaluation.cv_auc(pairs).collect()[0]["auc"] == pytest.approx(0.872462, abs=1e-6)
