"""ROC analysis of scored, labelled rows grouped by cross-validation fold.

Input is a table of (fold, label, score). Rows are first aggregated to one
row per (fold, distinct score) with positive and negative counts, so the
windows that follow run over distinct scores, not over rows. Every rate is
kept as integer counts until the last step, which makes grid comparisons
exact: grid point i/99 is compared with FP/N as i*N against 99*FP.

Interpolation on the 100-point grid needs no join: each curve segment from
(FP0, TP0) to (FP1, TP1) covers the grid indices i with
99*FP0 <= i*N < 99*FP1, which are generated directly with ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.ranking import running_totals

GRID_POINTS = 100


def curve_points(pairs: DataFrame) -> DataFrame:
    """Per kept fold (both classes present) and distinct score: cumulative
    true and false positives at threshold >= score (tp, fp), the previous
    point's counts (tp0, fp0; the origin for the highest score) and the
    fold's totals P and N. Running counts use distributed prefix sums, so a
    large fold is not funnelled through one task."""
    per_score = pairs.groupBy("fold", "score").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") != 1.0).alias("neg"))
    totals = per_score.groupBy("fold").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) \
        .where((F.col("P") > 0) & (F.col("N") > 0))
    kept = per_score.join(totals.select("fold"), "fold", "left_semi")
    run = running_totals(kept, ["fold"], [F.col("score").desc()], ["pos", "neg"])
    # The totals table has one row per fold (the number of folds is a parameter).
    return (run.join(F.broadcast(totals), "fold")
            .select("fold", "score",
                    F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "P", "N",
                    (F.col("cum_pos") - F.col("pos")).alias("tp0"),
                    (F.col("cum_neg") - F.col("neg")).alias("fp0")))


def roc_curve(pairs: DataFrame) -> DataFrame:
    """(fold, threshold, fpr, tpr) at every distinct score, plus the origin
    row (threshold NULL, 0, 0) per kept fold."""
    pts = curve_points(pairs)
    points = pts.select("fold", F.col("score").alias("threshold"),
                        (F.col("fp") / F.col("N")).alias("fpr"),
                        (F.col("tp") / F.col("P")).alias("tpr"))
    origin = (pts.select("fold").distinct()
              .select("fold", F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return points.unionByName(origin)


def roc_grid(pairs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """(fold, grid_index, fpr, tpr): each kept fold's curve read at
    x_i = i/(points-1) by linear interpolation; where several curve points
    share fpr = x_i the highest tpr is used, and the last index is 1."""
    last = points - 1
    pts = curve_points(pairs)
    # ceil(last*FP/N) in exact integer arithmetic.
    lo = F.expr(f"({last} * fp0 + N - 1) div N")
    hi = F.expr(f"({last} * fp + N - 1) div N")
    seg = pts.select("fold", "tp0", "fp0", "tp", "fp", "P", "N",
                     lo.cast("int").alias("i_lo"), (hi - 1).cast("int").alias("i_hi"))
    seg = seg.where(F.col("i_hi") >= F.col("i_lo"))
    grid = seg.select("*", F.explode(F.sequence("i_lo", "i_hi")).alias("grid_index"))
    frac = ((F.col("grid_index") * F.col("N") - F.lit(last) * F.col("fp0"))
            / (F.lit(last) * (F.col("fp") - F.col("fp0"))))
    tpr = (F.col("tp0") + (F.col("tp") - F.col("tp0")) * frac) / F.col("P")
    inner = grid.where(F.col("grid_index") < last).select(
        "fold", F.col("grid_index").cast("int"), (F.col("grid_index") / last).alias("fpr"),
        tpr.alias("tpr"))
    ends = (pts.select("fold").distinct()
            .select("fold", F.lit(last).cast("int").alias("grid_index"), F.lit(1.0).alias("fpr"),
                    F.lit(1.0).alias("tpr")))
    return inner.unionByName(ends)


def mean_roc(pairs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """(grid_index, fpr, mean_tpr): mean over kept folds of the grid curves,
    with mean_tpr forced to 0 at the first and 1 at the last index."""
    last = points - 1
    g = roc_grid(pairs, points).groupBy("grid_index").agg(F.avg("tpr").alias("m"))
    return g.select(
        "grid_index", (F.col("grid_index") / last).alias("fpr"),
        F.when(F.col("grid_index") == 0, F.lit(0.0))
        .when(F.col("grid_index") == last, F.lit(1.0)).otherwise(F.col("m")).alias("mean_tpr"))


def trapezoid_area(curve: DataFrame, x: str, y: str) -> DataFrame:
    """One-row area under a curve of (x, y) points ordered by x; the curve
    here has a fixed, small number of points (the grid)."""
    w = Window.orderBy(x)
    seg = curve.select(((F.col(x) - F.lag(x).over(w)) * (F.col(y) + F.lag(y).over(w)) / 2)
                       .alias("a"))
    return seg.agg(F.sum("a").alias("auc"))


def cv_auc(pairs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """(n_folds, auc): area under the mean interpolated ROC curve; auc is NULL
    when no fold has both classes."""
    m = mean_roc(pairs, points)
    area = trapezoid_area(m, "fpr", "mean_tpr").select("auc").scalar()
    n_folds = (pairs.groupBy("fold")
               .agg(F.count_if(F.col("label") == 1.0).alias("p"),
                    F.count_if(F.col("label") != 1.0).alias("n"))
               .where((F.col("p") > 0) & (F.col("n") > 0))
               .select(F.count(F.lit(1)).cast("int")).scalar())
    return pairs.sparkSession.range(1).select(
        n_folds.alias("n_folds"),
        F.when(n_folds > 0, area).cast("double").alias("auc"))


def fold_auc(pairs: DataFrame) -> DataFrame:
    """(fold, n_pos, n_neg, auc): exact trapezoid area under each kept fold's
    curve, summed from integer segment counts (equal to the share of
    positive-negative pairs ranked correctly, ties counting one half)."""
    pts = curve_points(pairs)
    area = ((F.col("fp") - F.col("fp0")) * (F.col("tp") + F.col("tp0"))).cast("double")
    return pts.groupBy("fold").agg(
        F.first("P").cast("long").alias("n_pos"), F.first("N").cast("long").alias("n_neg"),
        (F.sum(area) / (2.0 * F.first("P") * F.first("N"))).alias("auc"))


def binary_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Exact single-curve AUC of a scored table, as a Python float (a small
    summary returned to the caller)."""
    pairs = scored.select(F.lit(0).alias("fold"), F.col(label).cast("double").alias("label"),
                          F.col(score).cast("double").alias("score"))
    row = fold_auc(pairs).select("auc").collect()
    return float(row[0][0]) if row else float("nan")


def blend_auc(scores: DataFrame, runs: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Cross-validated AUC of every blend of stored runs, in one pass.

    ``scores`` has ``fold``, ``label`` and ``predictions``, which maps each run to
    its score. A blend is a bit mask over the runs; its curves are kept apart by
    numbering (blend, fold) instead of fold. Returns ``members``, ``n_members``,
    ``n_folds`` (those with both classes) and ``auc``, null without any."""
    runs = sorted(runs)
    chosen = lambda mask: F.array(*[F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(r)) for i, r in enumerate(runs)])
    rows = scores.withColumn("blend", F.explode(F.sequence(F.lit(1), F.lit((1 << len(runs)) - 1))))
    members = F.array_compact(chosen(F.col("blend")))
    total = F.aggregate(members, F.lit(0.0), lambda acc, run: acc + F.element_at("predictions", run))
    pairs = rows.select((F.col("blend") * 1_000_000 + F.col("fold")).alias("fold"), "label",
                        F.round(total / F.size(members), 12).alias("score"))
    last = points - 1
    grid = roc_grid(pairs, points).withColumn("blend", F.floor(F.col("fold") / 1_000_000).cast("int"))
    mean = grid.groupBy("blend", "grid_index").agg(F.avg("tpr").alias("tpr"), F.count(F.lit(1)).alias("folds"))
    inner = F.when((F.col("grid_index") > 0) & (F.col("grid_index") < last), F.col("tpr"))
    # The mean curve runs from 0 to 1, so the trapezoids add up to this.
    areas = mean.groupBy("blend").agg(((F.sum(inner) + 0.5) / last).alias("auc"), F.max("folds").cast("int").alias("n_folds"))
    blends = scores.sparkSession.range(1, 1 << len(runs)).select(F.col("id").cast("int").alias("blend"))
    return blends.join(areas, "blend", "left").select(
        F.array_join(F.array_compact(chosen(F.col("blend"))), "+").alias("members"),
        F.bit_count("blend").cast("int").alias("n_members"), F.coalesce("n_folds", F.lit(0)).alias("n_folds"), "auc")
