"""Training and scoring splits, roster checks, labels and class weights.

All joins are equi-joins on bidder_id. Membership tests are semi and anti
joins, so a bidder's many bids are never multiplied by the roster, and the
rosters are deduplicated first (their repeats are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.schema import ENTITY, EVENT_ID, LABEL
from bidlens.sources.tables import bidders_with_bids


def labelled_with_bids(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Training split: labelled bidders with at least one bid, and outcome."""
    labels = labelled.select(ENTITY, LABEL).dropDuplicates([ENTITY])
    return labels.join(bidders_with_bids(bids), ENTITY, "left_semi")


def unlabelled_with_bids(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Scoring split: bidders with bids outside the labelled roster, with
    their number of distinct bids."""
    counts = (bids.select(ENTITY, EVENT_ID).where(F.col(ENTITY).isNotNull())
              .groupBy(ENTITY).agg(F.count_distinct(EVENT_ID).alias("n_bids")))
    return counts.join(labelled.select(ENTITY), ENTITY, "left_anti")


def roster_without_bids(bids: DataFrame, labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Roster bidders who never bid, tagged with the roster they are in."""
    roster = (labelled.select(ENTITY, F.lit("labelled").alias("roster"))
              .unionByName(scoring.select(ENTITY, F.lit("scoring").alias("roster")))
              .groupBy(ENTITY).agg(F.min("roster").alias("roster")))
    return roster.join(bidders_with_bids(bids), ENTITY, "left_anti")


def labelled_bid_rows(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every distinct bid of a labelled bidder, with the bidder's outcome.
    Many-to-one join against the deduplicated roster, so no bid is doubled."""
    labels = labelled.select(ENTITY, LABEL).dropDuplicates([ENTITY])
    rows = bids.select(EVENT_ID, ENTITY).dropDuplicates([EVENT_ID])
    return rows.join(labels, ENTITY).select(EVENT_ID, ENTITY, LABEL)


def complete_predictions(scores: DataFrame, bids: DataFrame, labelled: DataFrame,
                         scoring: DataFrame) -> DataFrame:
    """Submission rows: every bidder with a bid outside the labelled roster
    (bidders in neither roster included) and every scoring-roster bidder
    without bids; prediction from ``scores`` (bidder_id, prediction) or 0.0.
    """
    active = bidders_with_bids(bids)
    to_score = active.join(labelled.select(ENTITY), ENTITY, "left_anti")
    no_bids = (scoring.select(ENTITY).dropDuplicates([ENTITY])
               .join(active, ENTITY, "left_anti"))
    wanted = to_score.unionByName(no_bids).dropDuplicates([ENTITY])
    scored = scores.select(ENTITY, "prediction").dropDuplicates([ENTITY])
    return (wanted.join(scored, ENTITY, "left")
            .select(ENTITY, F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction")))


def label_base_rate(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Share of robots among labelled bidders with bids ('bidder') and among
    their distinct bids ('bid')."""
    train = labelled_with_bids(bids, labelled)
    per_bidder = train.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col(LABEL) == 1.0).alias("positives"))
    rows = labelled_bid_rows(bids, labelled)
    per_bid = rows.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(LABEL) == 1.0).alias("positives"))
    both = (per_bidder.select(F.lit("bidder").alias("level"), "n", "positives")
            .unionByName(per_bid.select(F.lit("bid").alias("level"), "n", "positives")))
    return both.select("level", F.col("n").cast("long"), F.col("positives").cast("long"),
                       F.when(F.col("n") > 0, F.col("positives") / F.col("n")).alias("rate"))


def class_weights(bids: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per outcome: bidder count n, inverse-frequency ``auto_weight``
    (normalized to mean 1 over the training rows), ``pos_scale`` (negatives /
    positives for the positive class) and the boosting ``row_weight``
    (n_train + n_other) / n_train * pos_scale. Inputs are aggregated to a
    handful of numbers before any combination."""
    train = labelled_with_bids(bids, labelled)
    per_class = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    n_train = train.select(F.count(F.lit(1))).scalar()
    n_other = unlabelled_with_bids(bids, labelled).select(F.count(F.lit(1))).scalar()
    n_pos = train.select(F.count_if(F.col(LABEL) == 1.0)).scalar()
    n_neg = train.select(F.count_if(F.col(LABEL) == 0.0)).scalar()
    pos_scale = F.when(F.col(LABEL) == 1.0, n_neg / n_pos).otherwise(F.lit(1.0))
    return per_class.select(
        F.col(LABEL), F.col("n").cast("long"),
        (2.0 * (n_train - F.col("n")) / n_train).alias("auto_weight"),
        pos_scale.alias("pos_scale"),
        ((n_train + n_other) / n_train * pos_scale).alias("row_weight"))
