"""The feature plan moves the bid log once, and treats bidders of any size alike."""

import pytest
from pyspark.sql import functions as F

from bidlens.plans.features import bidder_features
from bidlens.schema import BID_SCHEMA
from tests.test_fixture import BIDS, EXPECTED


@pytest.mark.parametrize("width", [25, 10**11])
@pytest.mark.parametrize("most", [0, 3])
def test_large_bidders_have_the_same_features(spark, width, most):
    bids = spark.createDataFrame(BIDS, BID_SCHEMA)
    got = {r["bidder_id"]: r for r in bidder_features(bids, width, most_in_task=most).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    for column, values in EXPECTED.items():
        assert {b: got[b][column] for b in values} == pytest.approx(values), column


def test_both_branches_share_one_shuffle(spark, tmp_path):
    spark.createDataFrame(BIDS, BID_SCHEMA).write.parquet(str(tmp_path / "bids"))
    wide = bidder_features(spark.read.parquet(str(tmp_path / "bids")), spread=F.lit(1.0))
    wide.collect()
    plan = wide._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") == 1 + plan.count("ReusedExchange") and "ReusedExchange" in plan
