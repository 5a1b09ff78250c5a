"""Per-bid activity branch of the feature plan: bid counts, non-NULL counts,
bids per auction and the time-gap profile.

All of these need each bid once, in time order inside its (bidder, auction)
group. One window does both jobs: rows are ordered by (time, bid_id), so
re-delivered copies of a bid sit next to each other and are dropped by
comparing with the previous row, and the previous row's time gives the gap.

Bids of ordinary bidders are dealt out by bidder once (``dealing``), and all of
this happens where they then lie.

Skew: a single bidder, or one bidder inside one popular auction, can hold a
large share of the log. For such bidders the window is partitioned by
(bidder, auction, time bucket), which splits a hot group into contiguous time
ranges that run as separate tasks. Gaps that cross a bucket boundary are
recovered from a small per-bucket summary (first and last time), so the result
is exact whatever the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.dealing import DealtBids
from bidlens.schema import ENTITY, EVENT_ID, TIME, TOTALS_COLUMNS

# Width of the time ranges that split one (bidder, auction) group across
# tasks. Any positive width gives the same result; smaller widths split hot
# groups more finely at the cost of more boundary rows.
DEFAULT_BUCKET_WIDTH = 100_000_000_000


def _bucket(width: int | None) -> Column:
    # floor of a division by a positive constant is monotone in time, so each
    # bucket is a contiguous time range.
    if width is None:
        return F.lit(0).cast("long")
    return F.floor(F.col(TIME) / F.lit(float(width))).cast("long")


def ordered_distinct_bids(bids: DataFrame, group: str = "auction",
                          bucket_width: int | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each distinct bid once, with ``gap`` = time minus the previous distinct
    bid's time in the same (bidder, group, bucket); NULL for the first bid of
    a bucket. Carries non-NULL flags of the totals columns. Without a width,
    a group is one bucket."""
    flags = [F.col(c).isNotNull().cast("long").alias(f"nn_{c}") for c in TOTALS_COLUMNS]
    rows = bids.select(ENTITY, F.col(group).alias("grp"), EVENT_ID, TIME,
                       _bucket(bucket_width).alias("bucket"), *flags)
    w = Window.partitionBy(ENTITY, "grp", "bucket").orderBy(TIME, EVENT_ID)
    rows = (rows
            .withColumn("prev_id", F.lag(EVENT_ID).over(w))
            .withColumn("prev_time", F.lag(TIME).over(w)))
    return (rows
            .where(~F.col(EVENT_ID).eqNullSafe(F.col("prev_id")))
            .withColumn("gap", F.col(TIME) - F.col("prev_time"))
            .drop("prev_id", "prev_time"))


def bucket_summary(bids: DataFrame, group: str = "auction",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per (bidder, group, time bucket) from a single pass of the
    window: distinct bids, non-NULL counts, first and last time, and the
    count, mean and population variance of the gaps inside the bucket and of
    the times themselves. Everything later runs on this much smaller table."""
    ordered = ordered_distinct_bids(bids, group, bucket_width)
    t = F.col(TIME).cast("double")
    return ordered.groupBy(ENTITY, "grp", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"nn_{c}").alias(f"n_{c}") for c in TOTALS_COLUMNS],
        F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"),
        F.count("gap").alias("g_n"), F.avg("gap").alias("g_mean"),
        F.var_pop("gap").alias("g_var"),
        F.avg(t).alias("t_mean"), F.var_pop(t).alias("t_var"))


def groups_from_buckets(buckets: DataFrame, center: float = 0.0) -> DataFrame:
    """``group_activity`` of bidders of any size. Merge bucket summaries into one row per (bidder, group): the gap from
    each bucket's first bid to the previous bucket's last bid is added as one
    more gap, and gap moments are combined exactly with the parallel
    (deviation) form of the variance. The window runs over bucket rows only,
    and the aggregation reuses its partitioning."""
    w = Window.partitionBy(ENTITY, "grp").orderBy("bucket")
    whole = Window.partitionBy(ENTITY, "grp")
    rows = buckets.withColumn("bgap", F.col("first_time") - F.lag("last_time").over(w))
    cn = F.col("g_n") + F.when(F.col("bgap").isNotNull(), 1).otherwise(0)
    cs = F.coalesce(F.col("g_n") * F.col("g_mean"), F.lit(0.0)) + \
        F.coalesce(F.col("bgap").cast("double"), F.lit(0.0))
    rows = (rows.withColumn("_N", F.sum(cn).over(whole))
            .withColumn("_S", F.sum(cs).over(whole)))
    mean = F.when(F.col("_N") > 0, F.col("_S") / F.col("_N"))
    rows = rows.withColumn("_mean", mean)
    dev = (F.coalesce(F.col("g_var") * F.col("g_n"), F.lit(0.0))
           + F.coalesce(F.col("g_n") * (F.col("g_mean") - F.col("_mean")) ** 2, F.lit(0.0))
           + F.coalesce((F.col("bgap") - F.col("_mean")) ** 2, F.lit(0.0)))
    off = F.col("t_mean") - F.lit(center)
    return rows.groupBy(ENTITY, "grp").agg(
        F.sum("n").alias("n_bids"),
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in TOTALS_COLUMNS],
        F.first("_N").alias("n_gaps"), F.first("_mean").alias("gap_mean"),
        F.when(F.first("_N") > 0, F.sqrt(F.sum(dev) / F.first("_N"))).alias("gap_std"),
        F.sum(F.when(F.col("t_mean").isNotNull(), F.col("n"))).alias("t_n"),
        F.sum(F.col("n") * off).alias("t_sum"),
        F.sum(F.col("n") * (F.col("t_var") + off * off)).alias("t_squares"))


def group_activity(bids: DataFrame, group: str = "auction", center: float = 0.0) -> DataFrame:
    """One row per (bidder, group value), NULL group included: distinct bid
    count, non-NULL counts of the totals columns, and the count, mean and
    population std of the time gaps between consecutive distinct bids. Also the
    number of times, and the sums of their distances to ``center`` and of the
    squares of these. Bids dealt out by bidder are not shuffled again."""
    off = F.col(TIME).cast("double") - F.lit(center)
    return ordered_distinct_bids(bids, group, None).groupBy(ENTITY, "grp").agg(
        F.count(F.lit(1)).alias("n_bids"),
        *[F.sum(f"nn_{c}").alias(f"n_{c}") for c in TOTALS_COLUMNS],
        F.count("gap").alias("n_gaps"), F.avg("gap").alias("gap_mean"), F.stddev_pop("gap").alias("gap_std"),
        F.count(TIME).alias("t_n"), F.sum(off).alias("t_sum"), F.sum(off * off).alias("t_squares"))


def spread_from_sums(bidders: DataFrame, center: float) -> float | None:
    """Population std of time over all distinct bids, from the sums per bidder.
    A ``center`` near the mean keeps the sums exact enough."""
    n, known, total, squares = bidders.agg(*[F.sum(c) for c in ("total_bids", "t_n", "t_sum", "t_squares")]).first()
    if not known:
        return None
    mean = (total + known * center) / n - center
    return (max(0.0, squares - 2 * mean * total + known * mean ** 2) / n) ** 0.5


def bidder_activity(dealt: DealtBids, bucket_width: int = DEFAULT_BUCKET_WIDTH, center: float = 0.0) -> DataFrame:
    """Per bidder: the total_bids, totals, bids-per-auction and gap-profile
    features, gaps in ticks, with the sums for ``spread_from_sums``. Groups with
    a NULL auction count towards bid totals only."""
    found = _bidder_sums(group_activity(dealt.whole, center=center))
    if dealt.large is not None:
        found = found.unionByName(_bidder_sums(groups_from_buckets(
            bucket_summary(dealt.large, bucket_width=bucket_width), center)))
    return found


def _bidder_sums(groups: DataFrame) -> DataFrame:
    def over_groups(fn, c: str, name: str) -> Column:
        value = F.when(F.col("grp").isNotNull(), F.coalesce(F.col(c), F.lit(0)))
        return F.coalesce(fn(value), F.lit(0.0)).alias(name)

    return groups.groupBy(ENTITY).agg(
        F.sum("n_bids").alias("total_bids"),
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in TOTALS_COLUMNS],
        over_groups(F.avg, "n_bids", "bids_per_auction_mean"),
        over_groups(F.stddev_pop, "n_bids", "bids_per_auction_std"),
        over_groups(F.avg, "gap_mean", "mean_of_gap_means"),
        over_groups(F.avg, "gap_std", "mean_of_gap_stds"),
        over_groups(F.stddev_pop, "gap_mean", "std_of_gap_means"),
        over_groups(F.stddev_pop, "gap_std", "std_of_gap_stds"),
        *[F.sum(c).alias(c) for c in ("t_n", "t_sum", "t_squares")])


def auction_time_gaps(bids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Within each (bidder, auction), distinct bids sorted by time: rank,
    time and gap to the previous bid (NULL at rank 1).

    Ranks are local row numbers inside a time bucket plus the number of bids
    in earlier buckets of the group, taken from the small bucket summary, so a
    hot group is still spread over many tasks."""
    ordered = ordered_distinct_bids(bids.where(F.col("auction").isNotNull()), "auction",
                                    bucket_width)
    w = Window.partitionBy(ENTITY, "grp", "bucket").orderBy(TIME, EVENT_ID)
    ordered = ordered.withColumn("local_rank", F.row_number().over(w))
    buckets = (ordered.groupBy(ENTITY, "grp", "bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.max(TIME).alias("last_time")))
    wb = Window.partitionBy(ENTITY, "grp").orderBy("bucket")
    buckets = buckets.select(
        ENTITY, "grp", "bucket",
        F.coalesce(F.sum("n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lag("last_time").over(wb).alias("prev_last"))
    joined = ordered.join(buckets, [ENTITY, "grp", "bucket"])
    gap = F.when(F.col("local_rank") == 1, F.col(TIME) - F.col("prev_last")).otherwise(F.col("gap"))
    return joined.select(
        ENTITY, F.col("grp").alias("auction"),
        (F.col("offset") + F.col("local_rank")).cast("int").alias("rank"),
        F.col(TIME), gap.alias("gap"))
