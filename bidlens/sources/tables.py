"""Readers for the auction tables stored as Parquet under one root folder.

Each table is ``<root>/<name>.parquet``. Readers only select and project, so
Catalyst pushes filters and column pruning into the Parquet scan. Removing
re-delivered copies is a separate, explicit step because it costs a shuffle
and several features do not need it (distinct counts ignore copies).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.schema import BID_COLUMNS, ENTITY, EVENT_ID, LABEL, TIME


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_bids(spark: SparkSession, root: str) -> DataFrame:
    """The raw bid log as delivered, re-delivered copies included."""
    return read_table(spark, root, "bids").select(*BID_COLUMNS)


def distinct_bids(bids: DataFrame) -> DataFrame:
    """One row per ``bid_id``. Copies of a bid are identical rows, so any one
    can be kept; the shuffle is hashed on ``bid_id``, which spreads evenly
    even when one bidder owns a large share of the log."""
    return bids.dropDuplicates([EVENT_ID])


def first_bids(bids: DataFrame, n: int | None) -> DataFrame:
    """Each bidder's first ``n`` distinct bids by time, equal times by bid_id;
    all distinct bids when None. Up to ``n`` bids a bidder leave each task before
    the shuffle (Spark does so for n to 1,000), so a very active bidder does not
    arrive whole in one."""
    bids = distinct_bids(bids)
    if n is None:
        return bids
    order = Window.partitionBy(ENTITY).orderBy(TIME, EVENT_ID)
    return bids.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= n).drop("_at")


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Labelled roster, one row per bidder (exact repeats collapse)."""
    return (read_table(spark, root, "labelled_bidders")
            .select(ENTITY, LABEL).dropDuplicates([ENTITY]))


def read_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring roster keys, one row per bidder."""
    return read_table(spark, root, "scoring_bidders").select(ENTITY).dropDuplicates([ENTITY])


def read_model_scores(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stored score rows, exact repeats collapsed; optionally one run only.
    The run filter is pushed into the Parquet scan."""
    df = read_table(spark, root, "model_scores")
    if run is not None:
        df = df.where(F.col("run") == F.lit(run))
    return df.dropDuplicates(["run", ENTITY])


def bidders_with_bids(bids: DataFrame) -> DataFrame:
    """Distinct bidder keys of the log (partial aggregation keeps the shuffle
    to one row per bidder per input partition)."""
    return bids.select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
