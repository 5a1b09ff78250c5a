"""Tables whose rows are made in the order of their key are stored without a
sort of their own."""

from bidlens.plans.features import polynomial_long


def test_terms_come_in_the_order_of_their_names(spark):
    wide = spark.createDataFrame([("a", 2.0, 3.0), ("b", 0.5, 4.0)], "bidder_id string, y double, x double").coalesce(1)
    rows = [tuple(r) for r in polynomial_long(wide, ["y", "x"]).collect()]
    assert rows == sorted(rows)
    assert dict(r[1:] for r in rows[:6]) == {"1": 1.0, "y": 2.0, "x": 3.0, "y*y": 4.0, "y*x": 6.0, "x*x": 9.0}
