"""Ingestion jobs: load raw files with a declared schema, validate, remove
re-delivered copies and write clean tables plus a quarantine of rejected rows
with the reason.

Outputs are written with ``mode('overwrite')`` to fixed paths under the
job's folder, so running the job again (also after a stop part way, which
leaves no committed output) produces the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.schema import BID_COLUMNS, ENTITY, EVENT_ID, LABEL, TIME
from bidlens.session import new_run_dir
from bidlens.sources.tables import table_path

# Schema used to read delimited files: every field as text, so that malformed
# numbers reach validation instead of failing the read.
RAW_BID_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BID_COLUMNS])


def read_raw_bids(spark: SparkSession, path: str, fmt: str = "parquet",
                  header: bool = True) -> DataFrame:
    """Raw bids from Parquet, or from CSV with or without a header row
    (columns in the declared order)."""
    if fmt == "csv":
        return (spark.read.schema(RAW_BID_SCHEMA).option("header", str(header).lower())
                .option("mode", "PERMISSIVE").csv(path))
    return spark.read.parquet(path).select(*BID_COLUMNS)


def validate_bids(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine). A row is rejected when bid_id, bidder_id or time
    is missing, or bid_id or time is not a whole number. Clean rows keep their
    stored values; one row per bid_id remains."""
    bid = F.col(EVENT_ID).try_cast("bigint")
    tm = F.col(TIME).try_cast("bigint")
    reason = (F.when(F.col(EVENT_ID).isNull(), F.lit("missing bid_id"))
              .when(F.col(ENTITY).isNull(), F.lit("missing bidder_id"))
              .when(F.col(TIME).isNull(), F.lit("missing time"))
              .when(bid.isNull(), F.lit("bid_id is not a whole number"))
              .when(tm.isNull(), F.lit("time is not a whole number")))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        *[F.col(c).cast("string").alias(c) for c in BID_COLUMNS], "reason")
    typed = tagged.where(F.col("reason").isNull()).select(
        bid.alias(EVENT_ID), F.col(ENTITY).cast("string"),
        *[F.col(c).cast("string") for c in ["auction", "merchandise", "device"]],
        tm.alias(TIME), *[F.col(c).cast("string") for c in ["country", "ip", "url"]])
    # Dealt out first: copies would else be looked for in every input split, too, which sorts it whole in memory.
    return typed.repartition(EVENT_ID).dropDuplicates([EVENT_ID]), quarantine


def ingest_bids(spark: SparkSession, root: str, out_dir: str | None = None,
                fmt: str = "parquet", header: bool = True,
                source: str | None = None) -> DataFrame:
    """Write ``clean`` (one row per valid bid_id) and ``quarantine`` under
    ``out_dir`` and return the clean table read back."""
    out_dir = out_dir or new_run_dir(spark, "ingest_bids")
    raw = read_raw_bids(spark, source or table_path(root, "bids"), fmt, header)
    clean, quarantine = validate_bids(raw)
    clean.sortWithinPartitions(EVENT_ID).write.mode("overwrite").parquet(
        os.path.join(out_dir, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "clean"))


def validate_rosters(labelled: DataFrame, scoring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) over both rosters. Exact repeats collapse. A bidder
    with an outcome other than 0 or 1, with differing rows, or in both
    rosters is quarantined with the reason."""
    rows = (labelled.select(ENTITY, F.lit("labelled").alias("roster"),
                            F.col(LABEL).cast("double").alias(LABEL), "payment_account", "address")
            .unionByName(scoring.select(ENTITY, F.lit("scoring").alias("roster"),
                                        F.lit(None).cast("double").alias(LABEL),
                                        "payment_account", "address"))
            .distinct())
    per_key = rows.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("roster").alias("n_rosters"),
        F.count_if((F.col("roster") == "labelled")
                   & (F.col(LABEL).isNull() | ~F.col(LABEL).isin(0.0, 1.0))).alias("n_bad"))
    reason = (F.when(F.col(ENTITY).isNull(), F.lit("missing bidder_id"))
              .when(F.col("n_bad") > 0, F.lit("outcome is not 0 or 1"))
              .when(F.col("n_rosters") > 1, F.lit("in both rosters"))
              .when(F.col("n_rows") > 1, F.lit("conflicting rows for one bidder")))
    tagged = rows.join(per_key, ENTITY, "left").withColumn("reason", reason)
    cols = [ENTITY, "roster", LABEL, "payment_account", "address"]
    return (tagged.where(F.col("reason").isNull()).select(*cols),
            tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))


def ingest_rosters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "ingest_rosters")
    labelled = spark.read.parquet(table_path(root, "labelled_bidders"))
    scoring = spark.read.parquet(table_path(root, "scoring_bidders"))
    clean, quarantine = validate_rosters(labelled, scoring)
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "rosters"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "rosters"))
