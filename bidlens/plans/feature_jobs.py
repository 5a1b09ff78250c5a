"""Feature jobs: each reads the tables under ``root`` and returns (and, where
the job's output is a stored block or feature set, writes) one result.

Block jobs compute only the branch they need; ``build_feature_blocks`` runs
the fused plan once and writes all seven blocks from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.diversity import diversity_stats
from bidlens.operators.profiling import category_profile
from bidlens.plans.features import (BIDS_PER_AUCTION_COLUMNS, BLOCKS, FEATURES_59, FEATURES_63,
                                    GAP_COLUMNS, PAIR_COLUMNS, TIME_MEAN_COLUMNS, TIME_STD_COLUMNS,
                                    bidder_features, feature_set, l2_normalize, null_audit,
                                    polynomial_long, standardize, to_long)
from bidlens.schema import DIMENSIONS, ENTITY, EVENT_ID, LABEL, TOTALS_COLUMNS
from bidlens.session import new_run_dir
from bidlens.sources.store import read_block, write_and_reload, write_block
from bidlens.sources.tables import bidders_with_bids, distinct_bids, read_bids, read_labelled


def _store(spark: SparkSession, df: DataFrame, name: str, key) -> DataFrame:
    return write_and_reload(spark, df, new_run_dir(spark, name), key)


def _fill_over_bidders(bids: DataFrame, part: DataFrame, cols: list[str]) -> DataFrame:
    base = bidders_with_bids(bids)
    return (base.join(part, ENTITY, "left")
            .select(ENTITY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]))


# ---- blocks -----------------------------------------------------------------

def total_bids_block(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bids per bidder, written as the total_bids block."""
    bids = read_bids(spark, root)
    block = (bids.select(ENTITY, EVENT_ID).where(F.col(ENTITY).isNotNull())
             .groupBy(ENTITY).agg(F.count_distinct(EVENT_ID).alias("total_bids")))
    return _store(spark, block, "total_bids_block", ENTITY)


def totals_block(spark: SparkSession, root: str) -> DataFrame:
    """Per bidder, distinct bids with a non-NULL value in each totals column."""
    bids = distinct_bids(read_bids(spark, root))
    block = (bids.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY)
             .agg(*[F.count(c).alias(f"n_{c}") for c in TOTALS_COLUMNS]))
    return _store(spark, block, "totals_block", ENTITY)


def pair_diversity_block(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of distinct f2 per f1 group, all 20 pairs."""
    bids = read_bids(spark, root)
    stats = diversity_stats(bids, DIMENSIONS, with_time=False)
    return _store(spark, _fill_over_bidders(bids, stats, PAIR_COLUMNS), "pair_diversity_block",
                  ENTITY)


def distinct_time_std_block(spark: SparkSession, root: str) -> DataFrame:
    bids = read_bids(spark, root)
    stats = diversity_stats(bids, DIMENSIONS, with_time=True, with_pairs=False)
    return _store(spark, _fill_over_bidders(bids, stats, TIME_STD_COLUMNS),
                  "distinct_time_std_block", ENTITY)


def distinct_time_mean_block(spark: SparkSession, root: str) -> DataFrame:
    bids = read_bids(spark, root)
    stats = diversity_stats(bids, DIMENSIONS, with_time=True, with_pairs=False)
    return _store(spark, _fill_over_bidders(bids, stats, TIME_MEAN_COLUMNS),
                  "distinct_time_mean_block", ENTITY)


def bids_per_auction_block(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of distinct bids per auction entered."""
    bids = read_bids(spark, root)
    per_group = (bids.where(F.col("auction").isNotNull())
                 .groupBy(ENTITY, "auction").agg(F.count_distinct(EVENT_ID).alias("n")))
    stats = per_group.groupBy(ENTITY).agg(
        F.avg("n").alias("bids_per_auction_mean"), F.stddev_pop("n").alias("bids_per_auction_std"))
    return _store(spark, _fill_over_bidders(bids, stats, BIDS_PER_AUCTION_COLUMNS),
                  "bids_per_auction_block", ENTITY)


def gap_profile_block(spark: SparkSession, root: str) -> DataFrame:
    """Four statistics of per-auction time gaps in units of the global spread."""
    act = bidder_features(read_bids(spark, root), with_diversity=False)
    return _store(spark, act.select(ENTITY, *GAP_COLUMNS), "gap_profile_block", ENTITY)


def category_profile_table(spark: SparkSession, root: str) -> DataFrame:
    prof = category_profile(read_bids(spark, root))
    return _store(spark, prof, "category_profile", [ENTITY, "column_name", "value"])


def build_feature_blocks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Feature generation job: compute the fused feature table once, write
    each of the seven blocks as a keyed table under ``out_dir``, check every
    block for NULL or NaN cells (failing if any) and return (block, n_rows,
    n_columns) read back from the written blocks."""
    out_dir = out_dir or new_run_dir(spark, "feature_blocks")
    wide = bidder_features(read_bids(spark, root))
    staged = os.path.join(out_dir, "_features")
    write_block(wide, out_dir, "_features", ENTITY)
    wide = spark.read.parquet(staged)
    rows = []
    for name, cols in BLOCKS.items():
        write_block(wide.select(ENTITY, *cols), out_dir, name, ENTITY)
        block = read_block(spark, out_dir, name)
        audit = null_audit(block, cols).agg(F.sum("n_missing")).collect()[0][0]
        if audit:
            raise ValueError(f"block {name} has {audit} NULL or NaN cells")
        rows.append(block.agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(name).alias("block"), "n_rows",
                            F.lit(len(cols)).alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("block", F.col("n_rows").cast("long"), F.col("n_columns").cast("int"))


# ---- feature sets -------------------------------------------------------------

def _features(spark: SparkSession, root: str, n: int) -> DataFrame:
    return feature_set(read_bids(spark, root), read_labelled(spark, root), n)


def features_17(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _features(spark, root, 17), "features_17", ENTITY)


def features_46(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _features(spark, root, 46), "features_46", ENTITY)


def features_59(spark: SparkSession, root: str) -> DataFrame:
    long = to_long(_features(spark, root, 59), FEATURES_59)
    return _store(spark, long.select(ENTITY, "feature", LABEL, "value"), "features_59",
                  [ENTITY, "feature"])


def features_63(spark: SparkSession, root: str) -> DataFrame:
    long = to_long(_features(spark, root, 63), FEATURES_63)
    return _store(spark, long.select(ENTITY, "feature", LABEL, "value"), "features_63",
                  [ENTITY, "feature"])


def features_63_wide(spark: SparkSession, root: str) -> DataFrame:
    """The labelled 63-feature set in wide form (no write)."""
    return _features(spark, root, 63)


def _poly(spark: SparkSession, root: str, n: int) -> DataFrame:
    """Sorted by bidder before the expansion: sorting some two thousand rows a
    bidder would store them all once more."""
    cols = {59: FEATURES_59, 63: FEATURES_63}[n]
    z = standardize(_features(spark, root, n).drop(LABEL), cols)
    return polynomial_long(z.sortWithinPartitions(ENTITY), cols)


def features_59_poly(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _poly(spark, root, 59), "features_59_poly", None)


def features_63_poly(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _poly(spark, root, 63), "features_63_poly", None)


def standardized_features_63(spark: SparkSession, root: str) -> DataFrame:
    z = standardize(_features(spark, root, 63), FEATURES_63)
    return to_long(z, FEATURES_63).select(ENTITY, "feature", LABEL, "value")


def normalized_features_63(spark: SparkSession, root: str) -> DataFrame:
    unit = l2_normalize(_features(spark, root, 63), FEATURES_63)
    return to_long(unit, FEATURES_63).select(ENTITY, "feature", LABEL, "value")


def feature_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return null_audit(_features(spark, root, 63), FEATURES_63)

