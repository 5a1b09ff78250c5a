"""Jobs over stored model runs: ROC analysis, accuracy, calibration maps,
post-processing and the submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.models.calibration import fit_isotonic, fit_sigmoid
from bidlens.operators import evaluation, scores, splits
from bidlens.plans.features import materialize
from bidlens.plans.log_jobs import stratified_folds
from bidlens.schema import ENTITY, LABEL
from bidlens.session import new_run_dir
from bidlens.sources.store import write_csv
from bidlens.sources.tables import read_bids, read_labelled, read_model_scores, read_scoring

DEFAULT_EVAL_RUN = "svm_isotonic_r3"
DEFAULT_SUBMISSION_RUN = "boost_sigmoid_r7"


def fold_pairs(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    """(fold, label, score) for the run's labelled rows with a fold."""
    return held_out_pairs(read_model_scores(spark, root, run), read_labelled(spark, root))


def held_out_pairs(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    return rows.where(F.col("fold").isNotNull()).join(labelled, ENTITY).select(
        F.col("fold").cast("int").alias("fold"), F.col(LABEL).alias("label"),
        F.col("prediction").alias("score"))


def roc_curve_by_fold(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    return evaluation.roc_curve(fold_pairs(spark, root, run))


def roc_on_grid(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    return evaluation.roc_grid(fold_pairs(spark, root, run))


def mean_roc(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    return evaluation.mean_roc(fold_pairs(spark, root, run))


def cv_auc_from_scores(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    res = evaluation.cv_auc(fold_pairs(spark, root, run))
    return res.select(F.lit(run).alias("run"), "n_folds", "auc")


def fold_auc(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    return evaluation.fold_auc(fold_pairs(spark, root, run))


def score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return scores.score_accuracy(read_model_scores(spark, root), read_labelled(spark, root))


def isotonic_calibration(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    """Monotone map fitted on the run's labelled out-of-fold scores, applied
    to every bidder the run scores."""
    pairs = fold_pairs(spark, root, run)
    model = fit_isotonic(pairs, "score", "label")
    rows = read_model_scores(spark, root, run).select(ENTITY, "prediction")
    return model.apply(rows, "prediction", "calibrated").select(ENTITY, "prediction", "calibrated")


def sigmoid_calibration(spark: SparkSession, root: str, run: str = DEFAULT_EVAL_RUN) -> DataFrame:
    """Platt sigmoid fitted on the run's labelled out-of-fold scores."""
    pairs = fold_pairs(spark, root, run)
    model = fit_sigmoid(pairs, "score", "label")
    rows = read_model_scores(spark, root, run).select(ENTITY, "prediction")
    return model.apply(rows, "prediction", "calibrated").select(ENTITY, "prediction", "calibrated")


def snap_scores(spark: SparkSession, root: str, run: str = DEFAULT_SUBMISSION_RUN,
                out_dir: str | None = None) -> DataFrame:
    """Snap the run's predictions and write the snapped submission CSV
    (header bidder_id,prediction)."""
    snapped = scores.snap_scores(read_model_scores(spark, root, run))
    out_dir = out_dir or new_run_dir(spark, "snapped_submission")
    write_csv(snapped.select(ENTITY, F.col("snapped").alias("prediction")), out_dir)
    return snapped


def score_histogram(spark: SparkSession, root: str, run: str = DEFAULT_SUBMISSION_RUN) -> DataFrame:
    return scores.score_histogram(read_model_scores(spark, root, run))


def score_band_counts(spark: SparkSession, root: str) -> DataFrame:
    return scores.score_band_counts(read_model_scores(spark, root))


def score_band_rows(spark: SparkSession, root: str, run: str = DEFAULT_SUBMISSION_RUN,
                    lo: float = 0.01, hi: float = 0.5) -> DataFrame:
    return scores.score_band_rows(read_model_scores(spark, root, run), lo, hi)


def blend_scores(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    return scores.blend_scores(read_model_scores(spark, root), runs)


def write_submission(spark: SparkSession, root: str, run: str = DEFAULT_SUBMISSION_RUN,
                     out_dir: str | None = None) -> DataFrame:
    """Complete prediction file for a stored run: every bidder to score,
    0.0 where the run has no score; written as CSV and returned."""
    preds = splits.complete_predictions(
        read_model_scores(spark, root, run), read_bids(spark, root), read_labelled(spark, root),
        read_scoring(spark, root))
    out_dir = out_dir or new_run_dir(spark, "submission")
    write_csv(preds, out_dir)
    return spark.read.option("header", "true").schema("bidder_id STRING, prediction DOUBLE") \
        .csv(out_dir)


def calibration_bands(spark: SparkSession, root: str) -> DataFrame:
    return scores.calibration_bands(read_model_scores(spark, root), read_labelled(spark, root))


def predicted_positive_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the share of unlabelled bidders taken for robots, beside the
    share of robots among labelled bidders with bids."""
    bids, labelled = read_bids(spark, root), read_labelled(spark, root)
    base = splits.labelled_with_bids(bids, labelled).select(F.avg((F.col(LABEL) == 1.0).cast("int"))).scalar()
    found = scores.predicted_positives(read_model_scores(spark, root), splits.unlabelled_with_bids(bids, labelled))
    return found.withColumn("base_rate", base)


def blend_leaderboard(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    """Cross-validated AUC of every blend of stored runs, over the labelled
    bidders whom all of them held out."""
    stored = read_model_scores(spark, root)
    runs = sorted(runs or [r["run"] for r in stored.select("run").distinct().collect()])
    held = (stored.where(F.col("run").isin(runs) & F.col("fold").isNotNull()).groupBy(ENTITY)
            .agg(F.map_from_entries(F.collect_list(F.struct("run", "prediction"))).alias("predictions"))
            .where(F.size("predictions") == len(runs)))
    folds = stratified_folds(spark, root).select(ENTITY, "fold", F.col(LABEL).alias("label"))
    common = materialize(folds.join(held, ENTITY))
    return evaluation.blend_auc(common, runs).select(
        "members", "n_members", F.lit(common.count()).alias("n_bidders"), "n_folds", "auc")
