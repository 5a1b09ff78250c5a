"""Profiles and audits of the bid log and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.diversity import group_distinct_count, nested_distinct_stat
from bidlens.schema import BID_COLUMNS, ENTITY, EVENT_ID, PROFILE_COLUMNS, TIME
from bidlens.session import checkpoint_dir


def category_profile(bids: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """(bidder_id, column_name, value, share, mean_time): each bidder's share
    of distinct bids per value of each column (NULL is a value), and the
    bidder's mean bid time. Counts are aggregated per (bidder, column, value)
    before anything is keyed on the bidder alone."""
    rows = bids.select(EVENT_ID, ENTITY, TIME, *columns).dropDuplicates([EVENT_ID])
    per_bidder = rows.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n_bids"),
                                          F.avg(TIME).alias("mean_time"))
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
               for c in columns]
    counts = (rows.select(ENTITY, F.inline(F.array(*structs)))
              .groupBy(ENTITY, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(per_bidder, ENTITY)
            .select(ENTITY, "column_name", "value",
                    (F.col("n") / F.col("n_bids")).alias("share"), "mean_time"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_null, n_rows) in one aggregation pass."""
    columns = columns or df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_null"),
                 F.col("__rows").cast("long").alias("n_rows")) for c in columns])))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_distinct_rows) for every
    column of every table. Column names and types come from the schemas; the
    two counts are aggregations over the data. Rows are dealt out before equal
    ones are looked for, so that no task holds all rows of an input split."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        n_rows = df.select(F.count(F.lit(1))).scalar()
        n_distinct = df.repartition(*df.columns).distinct().select(F.count(F.lit(1))).scalar()
        meta = F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for f in df.schema.fields]))
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"), meta,
            n_rows.cast("long").alias("n_rows"), n_distinct.cast("long").alias("n_distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_bids(bids: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` distinct bids with the smallest bid_id. The ids are found
    first, so that only the rows of those n are shuffled and sorted."""
    ids = bids.select(F.col(EVENT_ID).alias("_id")).distinct().orderBy("_id").limit(n)
    rows = bids.select(*BID_COLUMNS).join(F.broadcast(ids), F.col(EVENT_ID).eqNullSafe(F.col("_id")), "left_semi")
    return rows.dropDuplicates([EVENT_ID]).orderBy(EVENT_ID).limit(n)


def approx_bidder_diversity(bids: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimates of distinct non-NULL auctions, devices, countries,
    addresses and referrers per bidder, with Spark's DataSketches HLL
    aggregate: small counts are kept as an exact coupon list, large ones as
    a 2^k-bucket sketch (relative std error about 1.04 / 2^(k/2)). Sketches
    merge map-side, so a heavy bidder costs one small sketch per task. The
    sketch skips empty strings, so every value gets a leading character."""
    spec = [("auction", "approx_auctions"), ("device", "approx_devices"),
            ("country", "approx_countries"), ("ip", "approx_ips"), ("url", "approx_urls")]
    agg = bids.groupBy(ENTITY).agg(
        *[F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), lg_config_k).alias(a) for c, a in spec])
    return agg.select(ENTITY, *[F.coalesce(F.hll_sketch_estimate(a).cast("double"), F.lit(0.0))
                                .alias(a) for _, a in spec])


def approx_bid_count_quantiles(bids: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of distinct bids per bidder (rank error about
    n / accuracy)."""
    counts = (bids.select(ENTITY, EVENT_ID).groupBy(ENTITY)
              .agg(F.count_distinct(EVENT_ID).alias("c")))
    q = counts.agg(F.percentile_approx("c", list(qs), accuracy).alias("v"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("q"),
                                          F.col("v").alias("value")))) \
        .select(F.col("q").cast("double"), F.col("value").cast("long"))


def late_bids(bids: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bids whose time is below the largest time of any bid with a smaller
    bid_id (arrival order), with that maximum and the lateness.

    The running maximum over the whole log is computed without a global
    window: rows are range-partitioned on bid_id and checkpointed, each
    partition takes its own running maximum, and a table with one row per
    partition supplies the maximum of all earlier partitions."""
    spark = bids.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (bids.select(EVENT_ID, ENTITY, TIME).dropDuplicates([EVENT_ID])
              .repartitionByRange(n, EVENT_ID)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    w = Window.partitionBy("_pid").orderBy(EVENT_ID).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(TIME).over(w))
    wp = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, so this table is tiny whatever the log size.
    part_max = (ranged.groupBy("_pid").agg(F.max(TIME).alias("_pmax"))
                .withColumn("_prior", F.max("_pmax").over(wp)).select("_pid", "_prior"))
    out = local.join(F.broadcast(part_max), "_pid")
    earlier = F.greatest(F.col("_local_max"), F.col("_prior"))
    return (out.withColumn("earlier_max", earlier)
            .where(F.col(TIME) < F.col("earlier_max"))
            .select(EVENT_ID, ENTITY, TIME, "earlier_max",
                    (F.col("earlier_max") - F.col(TIME)).alias("lateness")))


def ips_per_bidder_auction(bids: DataFrame) -> DataFrame:
    return group_distinct_count(bids, "auction", "ip").withColumnRenamed("n", "n_ips")


def multi_country_auctions(bids: DataFrame) -> DataFrame:
    """(bidder, auction) pairs with more than one distinct country (NULL is a
    value): a HAVING filter on the distinct count."""
    return (group_distinct_count(bids, "auction", "country")
            .where(F.col("n") > 1).withColumnRenamed("n", "n_countries"))


def auctions_per_country_stats(bids: DataFrame) -> DataFrame:
    """Mean and population std of distinct auctions per country group; bidders
    without a known country are absent."""
    return nested_distinct_stat(bids, "country", "auction")


def shared_address_profile(bids: DataFrame, column: str = "ip") -> DataFrame:
    """Per bidder: distinct non-NULL addresses used (``n_ips``), how many of
    them other bidders also used (``n_shared_ips``), and the largest and mean
    number of bidders per address over the bidder's addresses.

    Counts per address come from the distinct (bidder, address) pairs, so no
    pair of bidders is ever formed; the join back on the address is a plain
    equi-join that adaptive execution splits when one address is very common.
    """
    pairs = bids.select(ENTITY, column).where(F.col(column).isNotNull()).distinct()
    per_value = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_k"))
    return (pairs.join(per_value, column)
            .groupBy(ENTITY)
            .agg(F.count(F.lit(1)).alias("n_ips"),
                 F.count_if(F.col("_k") > 1).alias("n_shared_ips"),
                 F.max("_k").alias("max_bidders_per_ip"),
                 F.avg("_k").alias("mean_bidders_per_ip")))


def shared_value_profile(bids: DataFrame, columns: list[str]) -> DataFrame:
    """Per bidder and column: distinct non-NULL values used, how many of them
    other bidders use too, and the largest and mean number of users per value.
    Users are counted once per value, so no pair of bidders is formed."""
    cells = bids.where(F.col(ENTITY).isNotNull()).select(ENTITY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    used = cells.where(F.col("value").isNotNull()).distinct()
    users = used.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("users"))
    return used.join(users, ["column_name", "value"]).groupBy(ENTITY, "column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("users") > 1).alias("n_shared"),
        F.max("users").alias("max_bidders"), F.avg("users").alias("mean_bidders"))


def robot_impact(bids: DataFrame, robots: DataFrame) -> DataFrame:
    """Per auction: distinct bids and bidders, the ``robots`` (bidder_id) among
    them, the share of bids they placed and whether the last bid is theirs.
    Bids are counted per (auction, bidder) first, so a popular auction arrives
    as one row for each of its bidders."""
    rows = bids.where(F.col("auction").isNotNull()).groupBy("auction", ENTITY).agg(
        F.count_distinct(EVENT_ID).alias("n"), F.max(F.struct(TIME, EVENT_ID)).alias("last"))
    marked = robots.select(ENTITY, F.lit(True).alias("robot")).distinct()
    rows = rows.join(marked, ENTITY, "left").withColumn("robot", F.coalesce("robot", F.lit(False)))
    return rows.groupBy("auction").agg(
        F.sum("n").alias("n_bids"), F.count(ENTITY).alias("n_bidders"), F.count_if("robot").alias("n_robots"),
        (F.sum(F.when(F.col("robot"), F.col("n")).otherwise(0)) / F.sum("n")).alias("robot_bid_share"),
        F.max_by("robot", "last").alias("last_by_robot"))
