"""Splits a bid log by the size of its bidders.

The bids of ordinary bidders are shuffled once, by bidder. Spark then groups and
sorts them by bidder, or by bidder and anything else, without another shuffle,
and branches of one query that read all columns share it. A bidder with more
bids than one task should hold stays apart, for operators that spread it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.schema import ENTITY

# Bidders with more bids than this are worked on by many tasks together. Any
# number gives the same result.
MOST_IN_TASK = 1_000_000


@dataclass
class DealtBids:
    whole: DataFrame         # bids of ordinary bidders, dealt out by bidder
    large: DataFrame | None  # bids of the others, as they lie


def deal_out(bids: DataFrame, most_in_task: int | None = None) -> DealtBids:
    most = MOST_IN_TASK if most_in_task is None else most_in_task
    names = [r[0] for r in bids.groupBy(ENTITY).count().where(F.col("count") > most).select(ENTITY).collect()]
    if not names:
        return DealtBids(bids.repartition(ENTITY), None)
    large = F.when(F.col(ENTITY).isNull(), F.lit(None in names)).otherwise(
        F.col(ENTITY).isin([n for n in names if n is not None]))
    return DealtBids(bids.where(~large).repartition(ENTITY), bids.where(large))
