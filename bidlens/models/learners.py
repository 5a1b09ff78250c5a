"""Learners on a distributed training table of (bidder_id, outcome,
features vector[, weight]).

Every fitted model scores a DataFrame by adding two columns, ``<p>margin``
and ``<p>prob`` (robot probability), where ``<p>`` is a caller-chosen prefix.
Prefixes let many members score the same rows in one chain of projections,
so ensembles need no joins. Models with a natural margin (boosted trees,
SVM, their ensembles) report it; a forest reports its probability as margin.

Fits are MLlib jobs over the cached/checkpointed training table; only model
parameters and a few counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.models.parallel import fit_slot, run_parallel
from bidlens.schema import ENTITY, LABEL

FEATURES = "features"
WEIGHT = "weight"


def class_weights(n: int, p: int, scheme: str | None, n_other: int = 0) -> tuple[float, float]:
    """Weights of negative and positive rows among ``n`` with ``p`` positives.

    ``auto``: 2 * (n - n_c) / n per class (inverse frequency, mean 1).
    ``boost``: (n + n_other) / n, times negatives / positives for positives.
    ``None``: 1.0.
    """
    if scheme is None:
        return 1.0, 1.0
    if scheme == "auto":
        return (2.0 * p / n, 2.0 * (n - p) / n) if n else (1.0, 1.0)
    if scheme == "boost":
        base = (n + n_other) / n if n else 1.0
        return base, base * ((n - p) / p if p else 1.0)
    raise ValueError(f"unknown weighting {scheme}")


def class_weight_column(train: DataFrame, scheme: str | None, n_other: int = 0) -> Column:
    """Weight expression for the training rows."""
    if scheme is None:
        return F.lit(1.0)
    n, p = train.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1.0)).first()
    negative, positive = class_weights(n, p, scheme, n_other)
    return F.when(F.col(LABEL) == 1.0, F.lit(positive)).otherwise(F.lit(negative))


def with_weight(train: DataFrame, scheme: str | None, n_other: int,
                 sample_weight: str | None) -> DataFrame:
    w = class_weight_column(train, scheme, n_other)
    if sample_weight:
        w = w * F.col(sample_weight)
    return train.withColumn(WEIGHT, w.cast("double"))


def _second(vec_col: str) -> Column:
    return vector_to_array(F.col(vec_col)).getItem(1)


@dataclass
class TreeScorer:
    model: object
    has_margin: bool

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        tmp = f"_{prefix}t"
        m = self.model.copy()
        m.setFeaturesCol(FEATURES)
        m.setPredictionCol(f"{tmp}pred").setProbabilityCol(f"{tmp}probv") \
            .setRawPredictionCol(f"{tmp}raw")
        out = m.transform(df)
        prob = _second(f"{tmp}probv")
        margin = _second(f"{tmp}raw") if self.has_margin else prob
        return (out.withColumn(f"{prefix}prob", prob).withColumn(f"{prefix}margin", margin)
                .drop(f"{tmp}pred", f"{tmp}probv", f"{tmp}raw"))


@dataclass
class ForestLearner:
    """MLlib random forest; ``subset`` is the features tried per split
    ('all', 'sqrt', or a count). Depth is capped (MLlib limit 30)."""
    num_trees: int = 100
    subset: str = "all"
    max_depth: int = 12
    weighting: str | None = "auto"
    seed: int = 1234

    def fit(self, train: DataFrame, sample_weight: str | None = None, n_other: int = 0):
        data = with_weight(train, self.weighting, n_other, sample_weight)
        rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
                                    numTrees=self.num_trees, featureSubsetStrategy=self.subset,
                                    maxDepth=self.max_depth, seed=self.seed)
        with fit_slot():
            return TreeScorer(rf.fit(data), has_margin=False)


@dataclass
class BoostingLearner:
    """MLlib gradient-boosted trees with logistic loss."""
    rounds: int = 100
    max_depth: int = 3
    step: float = 0.1
    subset: str = "all"
    weighting: str | None = None
    seed: int = 1234

    def fit(self, train: DataFrame, sample_weight: str | None = None, n_other: int = 0):
        data = with_weight(train, self.weighting, n_other, sample_weight)
        gbt = GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
                            maxIter=self.rounds, maxDepth=self.max_depth, stepSize=self.step,
                            featureSubsetStrategy=self.subset, seed=self.seed)
        with fit_slot():
            return TreeScorer(gbt.fit(data), has_margin=True)


@dataclass
class BaggedScorer:
    members: list

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        out = df
        for i, m in enumerate(self.members):
            out = m.score(out, f"{prefix}b{i}_")
        n = len(self.members)
        prob = sum((F.col(f"{prefix}b{i}_prob") for i in range(n)), F.lit(0.0)) / n
        margin = sum((F.col(f"{prefix}b{i}_margin") for i in range(n)), F.lit(0.0)) / n
        out = out.withColumn(f"{prefix}prob", prob).withColumn(f"{prefix}margin", margin)
        return out.drop(*[f"{prefix}b{i}_{s}" for i in range(n) for s in ("prob", "margin")])


def resample(rows: DataFrame, seed: int) -> DataFrame:
    """Bootstrap resample of ``rows`` by bidder."""
    draw = F.pmod(F.xxhash64(ENTITY, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    upto = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(12)]
    times = sum((F.when(draw >= p, 1).otherwise(0) for p in upto), F.lit(0))
    return (rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy"))


@dataclass
class BaggingLearner:
    """Average of ``n_bags`` base models, each fitted on a bootstrap resample:
    a row is drawn a Poisson(1) number of times, fixed by a hash of its bidder,
    the bag and the seed, whatever the order of the rows."""
    base: object
    n_bags: int = 10
    seed: int = 1234

    def fit(self, train: DataFrame, sample_weight: str | None = None, n_other: int = 0):
        def one(i):
            return self.base.fit(resample(train, self.seed + i), sample_weight, n_other)
        return BaggedScorer(run_parallel(one, range(self.n_bags)))
