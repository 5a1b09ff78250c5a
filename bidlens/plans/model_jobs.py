"""Model jobs: single learners, ensembles, calibration and the scoring recipes.

Each job builds its feature table with the feature plan, assembles one
vector column, checkpoints it (so every fit reads stored rows instead of
re-running the feature plan), trains on labelled bidders with bids and scores
the others. Recipes also write a submission CSV and a small report table
(cross-validated AUC, training accuracy) in their run folder.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.models.boosting import BaggedBoostingLearner
from bidlens.models.crossfit import cross_fit
from bidlens.models.kernel_svm import AdaBoostLearner, KernelSvmLearner
from bidlens.models.learners import WEIGHT, BoostingLearner, ForestLearner, with_weight
from bidlens.models.parallel import run_parallel
from bidlens.operators import splits
from bidlens.operators.encoding import event_vectors, sparse_vectors
from bidlens.operators.evaluation import binary_auc, cv_auc
from bidlens.plans.features import (FEATURE_SETS, feature_set, l2_normalize, materialize,
                                    polynomial_array, standardize)
from bidlens.plans.log_jobs import stratified_fold_ids
from bidlens.plans.score_jobs import held_out_pairs
from bidlens.schema import ENTITY, LABEL
from bidlens.session import new_run_dir
from bidlens.sources.history import ScoreHistory
from bidlens.sources.store import write_csv
from bidlens.sources.tables import first_bids, read_bids, read_labelled, read_model_scores, read_scoring

log = logging.getLogger(__name__)
SEED = 1234


@dataclass
class ModelData:
    rows: DataFrame     # bidder_id, outcome (NULL when unlabelled), features
    train: DataFrame    # labelled rows
    unlabelled: DataFrame
    n_other: int


def model_data(spark: SparkSession, root: str, n_features: int = 63,
               transform: str | None = "standardize") -> ModelData:
    """Feature vectors for all bidders with bids. ``transform``:
    'standardize' (population z-score over all bidders), 'normalize' (unit
    rows), 'poly' (standardized degree-2 expansion) or None (raw)."""
    return feature_vectors(read_bids(spark, root), read_labelled(spark, root), n_features, transform)


def feature_vectors(bids: DataFrame, labelled: DataFrame, n_features: int, transform: str | None) -> ModelData:
    cols = FEATURE_SETS[n_features]
    wide = feature_set(bids, labelled, n_features)
    if transform in ("standardize", "poly"):
        wide = standardize(wide, cols)
    elif transform == "normalize":
        wide = l2_normalize(wide, cols)
    if transform == "poly":
        rows = poly_vectors(wide, cols)
    else:
        rows = VectorAssembler(inputCols=cols, outputCol="features").transform(
            wide.select(ENTITY, LABEL, *[F.col(c).cast("double").alias(c) for c in cols])
        ).select(ENTITY, LABEL, "features")
    rows = materialize(rows)
    train = rows.where(F.col(LABEL).isNotNull())
    unlabelled = rows.where(F.col(LABEL).isNull())
    n_other = unlabelled.count()
    return ModelData(rows, train, unlabelled, n_other)


def poly_vectors(z: DataFrame, cols: list[str]) -> DataFrame:
    """Degree-2 expansion (bias, linear, squares, cross terms) as one vector,
    then z-scored per term over all rows with the population std (a constant
    term becomes 0). MLlib's scaler divides by the sample std, so its output
    is rescaled by sqrt(n / (n - 1))."""
    names, values = polynomial_array(cols)
    vec = z.select(ENTITY, LABEL, array_to_vector(values).alias("_poly"))
    model = StandardScaler(inputCol="_poly", outputCol="_scaled", withMean=True,
                           withStd=True).fit(vec)
    n = vec.count()
    factor = (n / (n - 1)) ** 0.5 if n > 1 else 1.0
    scaled = model.transform(vec)
    rescale = ElementwiseProduct(scalingVec=DenseVector([factor] * len(names)),
                                 inputCol="_scaled", outputCol="features")
    return rescale.transform(scaled).select(ENTITY, LABEL, "features")


def _folds(data: ModelData, k: int = 10) -> DataFrame:
    return materialize(stratified_fold_ids(data.train.select(ENTITY, LABEL), k))


def _submission(spark: SparkSession, root: str, scores: DataFrame, job: str,
                report: dict | None = None) -> DataFrame:
    preds = splits.complete_predictions(scores, read_bids(spark, root),
                                        read_labelled(spark, root), read_scoring(spark, root))
    out = new_run_dir(spark, job)
    write_csv(preds, os.path.join(out, "submission"))
    if report:
        log.info("%s report: %s", job, report)
        write_report(spark, out, report)
    return spark.read.option("header", "true").schema("bidder_id STRING, prediction DOUBLE") \
        .csv(os.path.join(out, "submission"))


def write_report(spark: SparkSession, folder: str, report: dict) -> None:
    rows = [(k, float(v) if v is not None else None) for k, v in report.items()]
    spark.createDataFrame(rows, "metric STRING, value DOUBLE").write.mode("overwrite").parquet(os.path.join(folder, "report"))


def _unlabelled_scores(model, data: ModelData) -> DataFrame:
    return model.score(data.unlabelled, "s_").select(ENTITY, F.col("s_prob").alias("prediction"))


def _auc_value(res) -> float | None:
    row = res.auc().collect()[0]
    return row["auc"]


# ---- single learners on the standardized 63 features ---------------------------

def forest_learner() -> ForestLearner:
    return ForestLearner(num_trees=100, subset="all", weighting="auto", seed=SEED)


def boosting_learner() -> BoostingLearner:
    return BoostingLearner(rounds=100, max_depth=3, step=0.1, seed=SEED)


def random_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 63)
    return _unlabelled_scores(forest_learner().fit(data.train), data)


def gradient_boosting_scores(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 63)
    return _unlabelled_scores(boosting_learner().fit(data.train), data)


def kernel_svm_scores(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 63)
    return _unlabelled_scores(KernelSvmLearner(c=1.0, seed=SEED).fit(data.train), data)


def weighted_boosting_scores(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 63)
    learner = BoostingLearner(rounds=40, max_depth=3, step=0.1, weighting="boost", seed=SEED)
    return _unlabelled_scores(learner.fit(data.train, None, data.n_other), data)


def bagged_boosting_scores(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 63)
    learner = BaggedBoostingLearner(seed=SEED)
    return _unlabelled_scores(learner.fit(data.train), data)


def adaboost_svm_scores(spark: SparkSession, root: str, rounds: int = 50,
                        state_dir: str | None = None) -> DataFrame:
    """A fit that was stopped goes on from its last round when it is given the
    same ``state_dir``; by default each fit has a new one."""
    data = model_data(spark, root, 63)
    learner = AdaBoostLearner(KernelSvmLearner(weighting="auto", platt_folds=0, seed=SEED),
                              rounds=rounds, state_dir=state_dir or new_run_dir(spark, "adaboost_state"))
    return _unlabelled_scores(learner.fit(data.train), data)


def cross_fitted_calibration(spark: SparkSession, root: str, learner=None,
                             method: str = "isotonic", k: int = 10) -> DataFrame:
    data = model_data(spark, root, 63)
    res = cross_fit(learner or boosting_learner(), data.train, _folds(data, k), method,
                    data.n_other)
    return res.predict(data.unlabelled).select(ENTITY, "prediction")


def cross_validated_auc(spark: SparkSession, root: str, learner=None, k: int = 10) -> DataFrame:
    data = model_data(spark, root, 63)
    res = cross_fit(learner or boosting_learner(), data.train, _folds(data, k), None,
                    data.n_other)
    row = res.auc().collect()[0]
    return spark.createDataFrame([(row["n_folds"], row["auc"])], "n_folds INT, auc DOUBLE")


def save_bidder_model(spark: SparkSession, root: str, folder: str) -> None:
    """Fit standardization (on all bidders with bids) and a class-weighted
    100-tree forest on the 63 features, and save them as one ``PipelineModel``
    in ``folder``/model, with its predictions beside it."""
    cols = FEATURE_SETS[63]
    wide = materialize(_wide_features(spark, root))
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembler.transform(wide))
    train = with_weight(wide.where(F.col(LABEL).isNotNull()), "auto", 0, None)
    forest = RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, numTrees=100,
                                    featureSubsetStrategy="all", maxDepth=12, seed=SEED)
    model = PipelineModel(stages=[assembler, scaler, forest.fit(scaler.transform(assembler.transform(train)))])
    model.save(os.path.join(folder, "model"))
    _probabilities(model, wide).write.parquet(os.path.join(folder, "predictions"))


def score_with_saved_model(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """(bidder_id, prediction) for bidders without a label, by the model that
    an earlier job saved in ``folder``."""
    wide = _wide_features(spark, root)
    return _probabilities(PipelineModel.load(os.path.join(folder, "model")), wide)


def _wide_features(spark: SparkSession, root: str) -> DataFrame:
    wide = feature_set(read_bids(spark, root), read_labelled(spark, root), 63)
    return wide.select(ENTITY, LABEL, *[F.col(c).cast("double").alias(c) for c in FEATURE_SETS[63]])


def _probabilities(model: PipelineModel, wide: DataFrame) -> DataFrame:
    scored = model.transform(wide.where(F.col(LABEL).isNull()))
    return scored.select(ENTITY, vector_to_array("probability")[1].alias("prediction"))


def model_save_and_rescore(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save a bidder model, then load it in a session of its own and score;
    fails unless the predictions equal those made before saving."""
    folder = folder or new_run_dir(spark, "bidder_model")
    save_bidder_model(spark, root, folder)
    later = os.path.join(folder, "rescored")
    score_with_saved_model(spark.newSession(), root, folder).write.parquet(later)
    before, after = (spark.read.parquet(os.path.join(folder, name)) for name in ("predictions", "rescored"))
    changed = before.join(after.withColumnRenamed("prediction", "after"), ENTITY, "full").where(~F.col("prediction").eqNullSafe(F.col("after")))
    if changed.count():
        raise AssertionError("predictions changed after reloading the model")
    return _submission(spark, root, after, "model_save_and_rescore")


# ---- runs kept for evaluation ---------------------------------------------------

def score_held_out(data: ModelData, folds: DataFrame, learner) -> DataFrame:
    """(bidder_id, fold, prediction): labelled bidders by a model of the other
    folds, the others (fold null) by one of all labelled bidders. Where a model
    would learn from one class only, that class is the prediction."""
    rows = materialize(data.rows.join(folds.select(ENTITY, "fold"), ENTITY, "left"))
    train = rows.where(F.col(LABEL).isNotNull())
    counts = {r["fold"]: (r["n"], r["p"]) for r in train.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1.0).alias("p")).collect()}
    only, models = {}, [*sorted(counts), None]
    for k in models:
        n, p = (sum(c[i] for f, c in counts.items() if f != k) for i in (0, 1))
        if p in (0, n):
            only[k] = float(p > 0)
    wanted = [k for k in models if k not in only]
    fitted = dict(zip(wanted, learner.fit_folds(train, wanted))) if wanted else {}
    found = []
    for k in models:
        held = rows.where(F.col("fold").eqNullSafe(F.lit(k)))
        scored = fitted[k].score(held, "s_") if k in fitted else held.withColumn("s_prob", F.lit(only[k]))
        found.append(scored.select(ENTITY, F.col("fold").cast("int").alias("fold"), F.col("s_prob").alias("prediction")))
    return reduce(DataFrame.unionByName, found)


def publish_model_run(spark: SparkSession, root: str, run: str = "boost_63", learner=None,
                      history: str | None = None) -> DataFrame:
    """Score every bidder with ``learner`` (boosted trees by default) on the
    standardized 63 features, publish the scores as ``run`` in the score history
    and report their cross-validated AUC. ``history`` is the folder of an
    earlier history; a new one starts with the stored runs. Returns the
    published rows."""
    stored = ScoreHistory(spark, history or new_run_dir(spark, "score_history"))
    if not stored.version():
        stored.publish(read_model_scores(spark, root))
    data = model_data(spark, root, 63)
    scores = score_held_out(data, _folds(data), learner or BaggedBoostingLearner(bags=1, seed=SEED))
    stored.publish(scores.select(F.lit(run).alias("run"), ENTITY, "fold", "prediction", F.current_timestamp().alias("scored_at")))
    rows = stored.read(run)
    auc = cv_auc(held_out_pairs(rows, read_labelled(spark, root))).first()["auc"]
    log.info("publish_model_run report: run %s, ten-fold AUC %s", run, auc)
    write_report(spark, new_run_dir(spark, "publish_model_run"), {"cv_auc": auc})
    return rows


def early_detection_auc(spark: SparkSession, root: str, first: tuple[int | None, ...] = (10, 100, None), learner=None) -> DataFrame:
    """Cross-validated AUC when every bidder is judged by its first bids only,
    one row per number of bids (null: all of them)."""
    bids, labelled = read_bids(spark, root), read_labelled(spark, root)
    folds = materialize(stratified_fold_ids(splits.labelled_with_bids(bids, labelled)))
    rows = []
    for n in first:
        kept = first_bids(bids, n)
        data = feature_vectors(kept, labelled, 63, "standardize")
        auc = cross_fit(learner or forest_learner(), data.train, folds, None).auc().first()
        rows.append((n, kept.count(), auc["n_folds"], auc["auc"]))
    return spark.createDataFrame(rows, "first_n long, n_bids long, n_folds int, auc double")


# ---- recipes -------------------------------------------------------------------

def _recipe(spark, root, job, n_features, transform, learner, method, k=10):
    data = model_data(spark, root, n_features, transform)
    folds = _folds(data, k)
    res = cross_fit(learner, data.train, folds, method, data.n_other)
    report = {"cv_auc": _auc_value(res), "n_folds": k}
    scores = res.predict(data.unlabelled).select(ENTITY, "prediction")
    return _submission(spark, root, scores, job, report)


def score_svm(spark: SparkSession, root: str) -> DataFrame:
    """Default kernel SVM on the raw 46 features: ten-fold AUC, then a refit
    on all labels, its training accuracy, and the submission."""
    data = model_data(spark, root, 46, None)
    learner = KernelSvmLearner(c=1.0, gamma=1.0 / 46, seed=SEED)
    margin_only = KernelSvmLearner(c=1.0, gamma=1.0 / 46, probability=False, seed=SEED)
    res = cross_fit(margin_only, data.train, _folds(data, 10), None)
    final = learner.fit(data.train)
    train_scored = final.score(data.train, "t_")
    acc = train_scored.select(F.avg((F.when(F.col("t_prob") > 0.5, 1.0).otherwise(0.0)
                                     == F.col(LABEL)).cast("double"))).collect()[0][0]
    report = {"cv_auc": _auc_value(res), "train_accuracy": acc}
    return _submission(spark, root, _unlabelled_scores(final, data), "score_svm", report)


def score_svm_isotonic(spark: SparkSession, root: str) -> DataFrame:
    return _recipe(spark, root, "score_svm_isotonic", 46, None,
                   KernelSvmLearner(c=1.0, probability=False, seed=SEED), "isotonic")


def score_svm_l2_sigmoid(spark: SparkSession, root: str) -> DataFrame:
    return _recipe(spark, root, "score_svm_l2_sigmoid", 46, "normalize",
                   KernelSvmLearner(c=1.0, probability=False, seed=SEED), "sigmoid")


def score_svm_weighted(spark: SparkSession, root: str) -> DataFrame:
    return _recipe(spark, root, "score_svm_weighted", 59, "standardize",
                   KernelSvmLearner(c=1.0, gamma=0.1, weighting="auto", probability=False,
                                    seed=SEED), "isotonic")


def score_weighted_boosting(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 59, "standardize")
    learner = BoostingLearner(rounds=40, max_depth=3, step=0.1, weighting="boost", seed=SEED)
    model = learner.fit(data.train, None, data.n_other)
    return _submission(spark, root, _unlabelled_scores(model, data), "score_weighted_boosting")


def score_bagged_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Main recipe: standardized degree-2 expansion of the 63 features,
    ten-fold cross-fitted sigmoid calibration over bags of 10 boosted-tree
    ensembles (100 trees, depth 3, rate 0.1, 400 candidate terms per split)."""
    learner = BaggedBoostingLearner(candidates=400, seed=SEED)
    return _recipe(spark, root, "score_bagged_boosting", 63, "poly", learner, "sigmoid")


def score_blend(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 59, "standardize")
    folds = _folds(data, 10)
    learners = [KernelSvmLearner(c=1.0, gamma=0.1, weighting="auto", probability=False,
                                 seed=SEED),
                forest_learner(), boosting_learner()]
    results = run_parallel(lambda lr: cross_fit(lr, data.train, folds, "isotonic", data.n_other),
                           learners, workers=3)
    scored = data.unlabelled
    for i, res in enumerate(results):
        scored = res.predict(scored, f"p{i}")
    blend = scored.select(ENTITY, ((F.col("p0") + F.col("p1") + F.col("p2")) / 3).alias("prediction"))
    report = {f"cv_auc_member_{i}": _auc_value(r) for i, r in enumerate(results)}
    held = results[0].held_out("p0")
    for i, res in enumerate(results[1:], 1):
        held = held.join(res.held_out(f"p{i}").select(ENTITY, f"p{i}"), ENTITY)
    held = held.select("fold", "label", ((F.col("p0") + F.col("p1") + F.col("p2")) / 3).alias("score"))
    report["cv_auc"] = cv_auc(held).first()["auc"]
    return _submission(spark, root, blend, "score_blend", report)


def score_forest_sigmoid(spark: SparkSession, root: str) -> DataFrame:
    return _recipe(spark, root, "score_forest_sigmoid", 63, "standardize", forest_learner(),
                   "sigmoid")


def score_boosted_svm(spark: SparkSession, root: str) -> DataFrame:
    learner = AdaBoostLearner(KernelSvmLearner(c=100.0, weighting="auto", platt_folds=0,
                                               seed=SEED), rounds=50)
    return _recipe(spark, root, "score_boosted_svm", 46, "standardize", learner, "isotonic")


def score_boosted_svm_quick(spark: SparkSession, root: str) -> DataFrame:
    data = model_data(spark, root, 46, "standardize")
    learner = AdaBoostLearner(KernelSvmLearner(c=1.0, weighting="auto", platt_folds=0,
                                               seed=SEED), rounds=50)
    res = cross_fit(learner, data.train, _folds(data, 2), "isotonic", data.n_other)
    scores = res.predict(data.unlabelled).select(ENTITY, "prediction")
    return _submission(spark, root, scores, "score_boosted_svm_quick")


def score_forest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Default 10-tree forest (square root of the features per split) on the
    raw 17 features, with training accuracy."""
    data = model_data(spark, root, 17, None)
    model = ForestLearner(num_trees=10, subset="sqrt", weighting=None, seed=SEED).fit(data.train)
    scored = model.score(data.train, "t_")
    acc = scored.select(F.avg((F.when(F.col("t_prob") > 0.5, 1.0).otherwise(0.0)
                               == F.col(LABEL)).cast("double"))).collect()[0][0]
    return _submission(spark, root, _unlabelled_scores(model, data), "score_forest_baseline",
                       {"train_accuracy": acc})


def score_event_level(spark: SparkSession, root: str) -> DataFrame:
    """Per-bid forest over sparse bid vectors (one-hot categories, address
    octets, time), trained on bids of labelled bidders; a bidder's prediction
    is the mean over their bids."""
    rows, size = event_vectors(read_bids(spark, root))
    labels = read_labelled(spark, root).select(ENTITY, LABEL)
    vec = sparse_vectors(rows.join(labels, ENTITY, "left"), size, new_run_dir(spark, "bid_vectors"))
    # Each labelled bidder weighs the same in total, however many bids it placed.
    per_bidder_n = vec.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("_nb"))
    train = (vec.where(F.col(LABEL).isNotNull()).join(per_bidder_n, ENTITY)
             .withColumn("_bw", 1.0 / F.col("_nb")))
    forest = ForestLearner(num_trees=10, subset="sqrt", weighting=None, max_depth=10, seed=SEED)
    # Held-out check: a fifth of the labelled bidders (by key hash, so all of
    # a bidder's bids fall on one side) is scored by a forest fitted on the rest.
    held = F.pmod(F.xxhash64(F.col(ENTITY), F.lit(SEED)), F.lit(5)) == 0
    probe = forest.fit(train.where(~held), "_bw").score(train.where(held), "h_")
    per_bidder = probe.groupBy(ENTITY).agg(F.avg("h_prob").alias("score"),
                                           F.first(LABEL).alias("label"))
    report = {"held_out_bidder_auc": binary_auc(per_bidder)}
    model = forest.fit(train, "_bw")
    others = vec.where(F.col(LABEL).isNull())
    per_bid = model.score(others, "s_")
    scores = per_bid.groupBy(ENTITY).agg(F.avg("s_prob").alias("prediction"))
    return _submission(spark, root, scores, "score_event_level", report)
