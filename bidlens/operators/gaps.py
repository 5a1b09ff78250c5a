"""Statistics of the time gaps between a bidder's bids, with reducers of the
caller's own.

A reducer turns many numbers into one. It is a function from a column to an
aggregate, such as ``F.median``; Spark merges these from parts, so one group may
hold a large share of the log. ``numeric`` makes a reducer of any Python
function; such a function needs all numbers of its group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bidlens.operators.activity import DEFAULT_BUCKET_WIDTH, ordered_distinct_bids
from bidlens.schema import ENTITY, TIME
from bidlens.sources.tables import bidders_with_bids

Reducer = Callable[[Column], Column]


def span(values: Column) -> Column:
    """The largest minus the smallest value."""
    return F.max(values) - F.min(values)


def numeric(function: Callable[[np.ndarray], float]) -> Reducer:
    """A reducer that calls ``function`` with the sorted numbers of a group."""
    @pandas_udf("double")
    def reduce(values: pd.Series) -> float:
        values = np.sort(values.dropna().to_numpy())
        return float(function(values)) if values.size else None

    reduce.is_numeric = True
    return reduce


def _reduced(rows: DataFrame, keys: list[str], columns: dict[str, tuple[Reducer, str]]) -> DataFrame:
    """One row per key with every reduced column, null for no numbers. Spark
    does not mix Python aggregates with its own, so they are joined."""
    python = {n for n, (reducer, _) in columns.items() if getattr(reducer, "is_numeric", False)}
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[
        r(F.col(c)).cast("double").alias(n) for n, (r, c) in columns.items() if n not in python])
    if python:
        own = rows.groupBy(*keys).agg(*[r(F.col(c).cast("double")).alias(n) for n, (r, c) in columns.items() if n in python])
        found = found.join(own, keys)
    return found.select(*keys, *columns)


def group_gaps(bids: DataFrame, group: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """(bidder, grp, gap) for each distinct bid with a non-null ``group``: the
    time since the bidder's previous bid there, null for the first one. Hot
    groups are split into time buckets; gaps across their edges come from the
    first and last time of each bucket."""
    rows = ordered_distinct_bids(bids.where(F.col(group).isNotNull() & F.col(ENTITY).isNotNull()), group, bucket_width)
    key = [ENTITY, "grp"]
    edges = rows.groupBy(*key, "bucket").agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*key).orderBy("bucket"))
    across = edges.select(*key, (F.col("first") - before).alias("gap"))
    return rows.where("gap is not null").select(*key, "gap").unionByName(across)


def gap_statistics(bids: DataFrame, statistics: dict[str, tuple[Reducer, Reducer]], group: str = "auction",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per bidder with a bid, one column per (outer, inner) pair of reducers:
    ``inner`` reduces the gaps of each group (0 for a single bid), ``outer`` the
    results of the bidder's groups (0 without groups)."""
    gaps = group_gaps(bids, group, bucket_width)
    inner = _reduced(gaps, [ENTITY, "grp"], {name: (pair[1], "gap") for name, pair in statistics.items()})
    inner = inner.na.fill(0.0, list(statistics))
    outer = _reduced(inner, [ENTITY], {name: (pair[0], name) for name, pair in statistics.items()})
    return bidders_with_bids(bids).join(outer, ENTITY, "left").na.fill(0.0, list(statistics))
