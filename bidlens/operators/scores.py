"""Operations on stored score tables (run, bidder_id, fold, prediction):
snapping, histograms, score bands, blends and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import SCORE_BANDS, score_band, snap_score
from bidlens.schema import ENTITY, LABEL


def snap_scores(scores: DataFrame) -> DataFrame:
    return scores.select(ENTITY, "prediction", snap_score(F.col("prediction")).alias("snapped"))


def score_histogram(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins between the minimum and maximum prediction (widened
    by 0.5 on each side when they are equal); the last bin is closed. Every
    bin is listed, empty ones with n = 0."""
    lo_hi = scores.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi"))
    bounds = lo_hi.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    b = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("prediction") - lo) / width).cast("int"), F.lit(bins - 1))
    counts = scores.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("bin_lo"),
                    (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .where(lo.isNotNull()))


def score_band_counts(scores: DataFrame) -> DataFrame:
    """(run, band, n) for all four snapping bands, empty bands with 0."""
    per_run = scores.groupBy("run").agg(
        *[F.count_if(score_band(F.col("prediction")) == F.lit(b)).alias(b) for b in SCORE_BANDS])
    return per_run.select("run", F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).cast("long").alias("n")) for b in SCORE_BANDS])))


def score_band_rows(scores: DataFrame, lo: float = 0.01, hi: float = 0.5) -> DataFrame:
    return (scores.where((F.col("prediction") >= lo) & (F.col("prediction") <= hi))
            .select(ENTITY, "prediction"))


def blend_scores(scores: DataFrame, runs: list[str] | None = None) -> DataFrame:
    """Unweighted mean prediction per bidder over the chosen runs."""
    if runs is not None:
        scores = scores.where(F.col("run").isin(runs))
    return scores.groupBy(ENTITY).agg(F.count_distinct("run").cast("int").alias("n_runs"),
                                      F.avg("prediction").alias("prediction"))


def score_accuracy(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per run: labelled bidders scored, how many have class (prediction >
    0.5) equal to their outcome, and the share."""
    labels = labelled.select(ENTITY, LABEL).dropDuplicates([ENTITY])
    cls = F.when(F.col("prediction") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    agg = (scores.join(labels, ENTITY)
           .groupBy("run").agg(F.count(F.lit(1)).alias("n"),
                               F.count_if(cls == F.col(LABEL)).alias("n_correct")))
    return agg.select("run", F.col("n").cast("long"), F.col("n_correct").cast("long"),
                      (F.col("n_correct") / F.col("n")).alias("accuracy"))


def calibration_bands(scores: DataFrame, labelled: DataFrame, bands: int = 10) -> DataFrame:
    """Per run and score band with held-out labelled bidders: their number,
    their mean prediction and the share of robots among them."""
    edges = F.array(*[F.lit(b / bands) for b in range(1, bands)])
    band = F.size(F.filter(edges, lambda e: e <= F.col("prediction"))).alias("band")
    pairs = scores.where(F.col("fold").isNotNull()).join(labelled.select(ENTITY, LABEL), ENTITY)
    return pairs.groupBy("run", band).agg(F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean_prediction"),
                                          F.avg((F.col(LABEL) == 1.0).cast("int")).alias("robot_share"))


def predicted_positives(scores: DataFrame, bidders: DataFrame) -> DataFrame:
    """Per run: how many of ``bidders`` it scores, how many of them it takes for
    robots (prediction above 0.5), their share and the mean prediction."""
    chosen = scores.join(bidders.select(ENTITY, F.lit(True).alias("wanted")), ENTITY, "left").where
    counts = chosen("wanted").groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") > 0.5).alias("n_predicted"),
                                                 F.avg("prediction").alias("mean_prediction"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return scores.select("run").distinct().join(counts, "run", "left").select(
        "run", none("n"), none("n_predicted"), (F.col("n_predicted") / F.col("n")).alias("predicted_rate"), "mean_prediction")
