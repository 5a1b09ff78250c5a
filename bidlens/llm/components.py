"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.scan import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Per node ``u`` the least of itself and its partners ``v``."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``: the least node reachable) for every node that
    has a link ``u``-``v``. Nodes are of one orderable type; self-links and
    repeated links are harmless, nulls have no links.

    Alternating star contraction: every node first hands its larger partners,
    then its smaller ones, to the least node it knows. Each pass keeps at most
    one row per link, and the number of passes grows with the logarithm of the
    longest chain.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = stored(links, "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_to_least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = _to_least(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
        links = stored(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
