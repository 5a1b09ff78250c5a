"""How bidders react to each other within an auction.

A popular auction is split into time buckets that run as separate tasks. Each
bucket hands on only its last bid and the last one by somebody else: enough to
answer, for the bids that follow, when another bidder bid last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.activity import DEFAULT_BUCKET_WIDTH
from bidlens.schema import ENTITY, EVENT_ID, TIME


def _with_others_last(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the time of the nearest earlier row by a different bidder."""
    order = Window.partitionBy(*keys).orderBy(TIME, EVENT_ID)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Set where a bidder takes over; it holds until the next one does.
    taken = F.when(F.lag(ENTITY).over(order) != F.col(ENTITY), F.lag(TIME).over(order))
    return (rows.withColumn("_taken", taken)
            .withColumn("others_last", F.last("_taken", ignorenulls=True).over(upto)).drop("_taken"))


def bid_responses(bids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each distinct bid with ``response``: its time minus that of the nearest
    earlier bid by another bidder in the auction (equal times by bid_id), or
    null if there is none."""
    bucket = F.floor(F.col(TIME) / F.lit(float(bucket_width))).cast("long")
    rows = bids.where(F.col("auction").isNotNull() & F.col(ENTITY).isNotNull()).select(EVENT_ID, ENTITY, "auction", TIME, bucket.alias("bucket"))
    key = ["auction", "bucket"]
    order = Window.partitionBy(*key).orderBy(TIME, EVENT_ID)
    rows = (rows.withColumn("_before", F.lag(EVENT_ID).over(order))
            .where(~F.col(EVENT_ID).eqNullSafe(F.col("_before"))).drop("_before"))
    rows = _with_others_last(rows, key)
    bid = F.struct(TIME, EVENT_ID, ENTITY)
    last = rows.groupBy(*key).agg(F.max(bid).alias("last"))
    # The last bid of each bidder in a bucket, then the latest by somebody else.
    own_last = rows.groupBy(*key, ENTITY).agg(F.max(F.struct(TIME, EVENT_ID)).alias("at"))
    rival = (own_last.join(last, key).where(F.col(ENTITY) != F.col(f"last.{ENTITY}"))
             .groupBy(*key).agg(F.max(F.struct(F.col(f"at.{TIME}"), F.col(f"at.{EVENT_ID}"), ENTITY)).alias("rival")))
    ends = last.join(rival, key, "left").select(*key, F.inline(F.array_compact(F.array("rival", "last"))))
    ends = _with_others_last(ends, ["auction"])
    state = ends.groupBy(*key).agg(F.max(F.struct(TIME, EVENT_ID, ENTITY, "others_last")).alias("state"))
    earlier = Window.partitionBy("auction").orderBy("bucket")
    state = state.select(*key, F.lag("state").over(earlier).alias("state"))
    carried = F.when(F.col(f"state.{ENTITY}") != F.col(ENTITY), F.col(f"state.{TIME}")).otherwise(F.col("state.others_last"))
    return rows.join(state, key).select(
        EVENT_ID, ENTITY, "auction", TIME, (F.col(TIME) - F.coalesce("others_last", carried)).alias("response"))


def rivalry_profile(bids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per bidder: auctions entered, auctions whose last bid is theirs, and
    their responses to other bidders (count, smallest, median)."""
    responses = bid_responses(bids, bucket_width)
    profile = responses.groupBy(ENTITY).agg(F.count("response").alias("n_responses"), F.min("response").alias("min_response"),
                                            F.median("response").alias("median_response"))
    winners = (responses.groupBy("auction").agg(F.max(F.struct(TIME, EVENT_ID, ENTITY)).alias("last"))
               .groupBy(F.col(f"last.{ENTITY}").alias(ENTITY)).agg(F.count(F.lit(1)).alias("n_last")))
    entered = bids.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY).agg(F.count_distinct("auction").alias("n_auctions"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (entered.join(profile, ENTITY, "left").join(winners, ENTITY, "left")
            .select(ENTITY, "n_auctions", none("n_last"), none("n_responses"), "min_response", "median_response"))
