"""Positions of rows in sorted order without funnelling a group through one task.

A window ``row_number()`` over a whole column (or over one large class) runs
in a single task. Here the rows are range-partitioned on the sort key, so each
partition holds a contiguous run of the order; every row takes its index
inside its partition, and a small table of per-partition counts (one row per
partition and group) supplies the number of rows in earlier partitions. The
range-partitioned rows are checkpointed so that both uses see the same
partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_dir


def ordered_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      position: str = "position", total: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row within its
    ``group_cols`` group when sorted ascending by ``order_cols`` (ties broken
    arbitrarily, so pass a unique order). Optionally add the group size as
    ``total``. Group columns must not be NULL."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint())
    counts = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    counts = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    if total:
        wg = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
        counts = counts.withColumn(total, F.sum("_n").over(wg))
    # The count table has one row per (range partition, group): its size is
    # bounded by partitions x groups, independent of the data volume.
    out = ranged.join(F.broadcast(counts), ["_pid", *group_cols])
    out = out.withColumn(position, (F.col("_offset") + F.col("_idx") - F.col("_first")).cast("long"))
    return out.drop("_pid", "_idx", "_first", "_n", "_offset")


def running_totals(df: DataFrame, group_cols: list[str], order: list, sum_cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` for each of ``sum_cols``: the running sum in ``order``
    (Column sort expressions, ties kept apart only if ``order`` separates
    them) within each ``group_cols`` group, from the first row up to and
    including the current one. Same scheme as ``ordered_positions``: local
    running sums inside range partitions plus a small table of per-partition
    totals for the earlier partitions."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    w = (Window.partitionBy("_pid", *group_cols).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_l_{c}") for c in sum_cols])
    totals = ranged.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wp = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols, *[
        F.coalesce(F.sum(f"_t_{c}").over(wp), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    # One row per (range partition, group): bounded by partitions x groups.
    out = local.join(F.broadcast(offsets), ["_pid", *group_cols])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.col(f"_l_{c}"))
    return out.drop("_pid", *[f"_l_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols])
