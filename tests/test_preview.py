"""The first bids of the log, and the profile of its tables."""

from bidlens.operators import profiling
from bidlens.operators.profiling import preview_bids
from bidlens.schema import BID_SCHEMA


def test_preview_shuffles_only_the_rows_it_shows(spark):
    # bids made up for the test, each delivered twice
    rows = [(i, f"bidder{i}", "a", "m", "d", i, "c", "ip", "u") for i in range(50, 0, -1)] * 2
    shown = preview_bids(spark.createDataFrame(rows, BID_SCHEMA), 3)
    assert [tuple(r) for r in shown.collect()] == sorted(set(rows))[:3]
    assert "LeftSemi" in shown._jdf.queryExecution().executedPlan().toString()


def test_profile_deals_rows_out_before_it_compares_them(spark):
    rows = spark.createDataFrame([(1, "a", 0.5), (1, "a", 0.5), (2, None, 0.5)], "id long, name string, x double")
    got = profiling.table_profile({"t": rows}).collect()
    assert {(r["n_rows"], r["n_distinct_rows"]) for r in got} == {(3, 2)} and len(got) == 3
    plan = profiling.table_profile({"t": rows.select("id", "name")})._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan
