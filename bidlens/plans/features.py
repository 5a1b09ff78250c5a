"""Per-bidder feature blocks and the feature sets built from them.

The fused plan has two branches over the bid log, joined on bidder_id:

* activity (``operators.activity``): one window over distinct bids gives bid
  counts, non-NULL counts, bids per auction and gap statistics;
* diversity (``operators.diversity``): distinct value counts for all 20
  ordered dimension pairs and the 5 distinct-time counts in one pass.

Both branches read the log from the same shuffle by bidder_id and end in an
aggregation by it, so the join adds no exchange of the bid log. Every
bidder with a bid appears in the activity branch; the diversity branch is
left-joined and filled with 0 (a bidder whose grouping column is always
NULL has no group for it).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.activity import DEFAULT_BUCKET_WIDTH, bidder_activity, spread_from_sums
from bidlens.operators.dealing import deal_out
from bidlens.operators.diversity import diversity_stats, pair_columns, pair_feature_names
from bidlens.schema import BID_COLUMNS, DIMENSIONS, ENTITY, EVENT_ID, LABEL, TIME, TOTALS_COLUMNS
from bidlens.session import checkpoint_dir

# Columns of the seven blocks, in listed order.
TOTAL_BIDS_COLUMNS = ["total_bids"]
TOTALS_BLOCK_COLUMNS = [f"n_{c}" for c in TOTALS_COLUMNS]
PAIR_COLUMNS = pair_columns(DIMENSIONS)
TIME_STD_COLUMNS = [f"distinct_times_per_{d}_std" for d in DIMENSIONS]
TIME_MEAN_COLUMNS = [f"distinct_times_per_{d}_mean" for d in DIMENSIONS]
BIDS_PER_AUCTION_COLUMNS = ["bids_per_auction_mean", "bids_per_auction_std"]
GAP_COLUMNS = ["mean_of_gap_means", "mean_of_gap_stds", "std_of_gap_means", "std_of_gap_stds"]

BLOCKS = {
    "total_bids_block": TOTAL_BIDS_COLUMNS,
    "totals_block": TOTALS_BLOCK_COLUMNS,
    "pair_diversity_block": PAIR_COLUMNS,
    "distinct_time_std_block": TIME_STD_COLUMNS,
    "distinct_time_mean_block": TIME_MEAN_COLUMNS,
    "bids_per_auction_block": BIDS_PER_AUCTION_COLUMNS,
    "gap_profile_block": GAP_COLUMNS,
}

COUNTS = TOTAL_BIDS_COLUMNS + TOTALS_BLOCK_COLUMNS

FEATURES_17 = TOTAL_BIDS_COLUMNS + [
    f"{f2}_per_{f1}_{s}" for f1, f2 in pair_feature_names(DIMENSIONS)
    if f1 in ("auction", "country") for s in ("mean", "std")]
FEATURES_46 = TOTAL_BIDS_COLUMNS + PAIR_COLUMNS + TIME_STD_COLUMNS
FEATURES_59 = FEATURES_46 + TOTALS_BLOCK_COLUMNS + BIDS_PER_AUCTION_COLUMNS + TIME_MEAN_COLUMNS
FEATURES_63 = FEATURES_59 + GAP_COLUMNS

FEATURE_SETS = {17: FEATURES_17, 46: FEATURES_46, 59: FEATURES_59, 63: FEATURES_63}


def bidder_features(bids: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    with_diversity: bool = True, with_activity: bool = True,
                    spread: Column | None = None, group_dims: list[str] | None = None,
                    with_time: bool = True, most_in_task: int | None = None) -> DataFrame:
    """Wide table: one row per bidder with a bid and all 63 feature columns
    (no NULL values). Either branch can be left out when a caller needs only
    the other one; the bidder list then comes from the remaining branch.
    ``spread`` overrides the global time spread that scales the gap features
    (by default computed from ``bids``)."""
    diversity = partial(diversity_stats, bids, DIMENSIONS, with_time=with_time, group_dims=group_dims,
                        most_in_task=most_in_task)
    if not with_activity:
        base = bids.select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
        joined = base.join(diversity(), ENTITY, "left")
        return joined.select(ENTITY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in joined.columns if c != ENTITY])
    # Both branches read every column, so that they share the shuffle.
    dealt = deal_out(bids.select(*BID_COLUMNS), most_in_task)
    center = 0.0 if spread is not None else bids.select(F.avg(TIME)).first()[0] or 0.0
    found = bidder_activity(dealt, bucket_width, center)
    if with_diversity:
        found = found.join(diversity(dealt=dealt), ENTITY, "left")
    if spread is None:
        found = materialize(found)
        spread = F.lit(spread_from_sums(found, center)).cast("double")
    scale = F.when(spread != 0, spread)
    return found.select(ENTITY, *[
        F.coalesce(F.col(c) / scale if c in GAP_COLUMNS else F.col(c), F.lit(0.0) if c not in COUNTS else F.lit(0)).alias(c)
        for c in found.columns if c not in (ENTITY, "t_n", "t_sum", "t_squares")])


def attach_labels(features: DataFrame, labelled: DataFrame) -> DataFrame:
    """Left join of the (deduplicated) labelled roster: outcome is NULL for
    bidders outside it; labelled bidders without bids drop out. The join
    strategy is Catalyst's: a roster under the broadcast threshold is
    broadcast after its size is measured, a larger one is sort-merge joined."""
    labels = labelled.select(ENTITY, LABEL).dropDuplicates([ENTITY])
    return features.join(labels, ENTITY, "left")


def _with_total_bids(bids: DataFrame, features: DataFrame) -> DataFrame:
    """Adds the number of distinct bids, the one activity column that the
    smaller feature sets have."""
    totals = (bids.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY)
              .agg(F.count_distinct(EVENT_ID).alias(TOTAL_BIDS_COLUMNS[0])))
    return features.join(totals, ENTITY)


def feature_set(bids: DataFrame, labelled: DataFrame, n_features: int,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Wide labelled feature set with 17, 46, 59 or 63 columns in their
    listed order: bidder_id, outcome, features."""
    cols = FEATURE_SETS[n_features]
    if n_features == 17:
        # Only groups by auction and by country, and no distinct-time counts.
        wide = _with_total_bids(bids, bidder_features(
            bids, bucket_width, with_activity=False, group_dims=["auction", "country"], with_time=False))
    elif n_features == 46:
        wide = _with_total_bids(bids, bidder_features(bids, bucket_width, with_activity=False))
    else:
        wide = bidder_features(bids, bucket_width)
    return attach_labels(wide, labelled).select(ENTITY, LABEL, *cols)


def to_long(wide: DataFrame, features: list[str], ids: list[str] | None = None) -> DataFrame:
    """(ids..., feature, value DOUBLE) with one row per entity and feature."""
    ids = ids if ids is not None else [c for c in (ENTITY, LABEL) if c in wide.columns]
    cast = wide.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(ids, features, "feature", "value")


def column_stats(wide: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of every feature column, from one aggregation
    pass; the result is 2 numbers per column, returned to the driver."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = wide.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def standardize(wide: DataFrame, features: list[str],
                stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """z-score each feature over all rows: (x - mean) / population std, and 0
    when the std is 0 (a constant column). Other columns pass through. The
    input is checkpointed first so the statistics pass and the output share
    one computation of the features."""
    if stats is None:
        wide = materialize(wide)
        stats = column_stats(wide, features)
    keep = [c for c in wide.columns if c not in features]
    out = []
    for c in features:
        m, s = stats[c]
        if m is None or not s:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out.append(z.alias(c))
    return wide.select(*keep, *out)


def l2_normalize(wide: DataFrame, features: list[str]) -> DataFrame:
    """Scale each row's features to unit Euclidean length; an all-zero row
    stays zero. Row-local, so no shuffle."""
    norm = F.sqrt(F.aggregate(F.array(*[F.col(c).cast("double") for c in features]),
                              F.lit(0.0), lambda acc, x: acc + x * x))
    keep = [c for c in wide.columns if c not in features]
    with_norm = wide.withColumn("_norm", norm)
    return with_norm.select(*keep, *[
        F.when(F.col("_norm") == 0, F.lit(0.0)).otherwise(F.col(c).cast("double") / F.col("_norm"))
        .alias(c) for c in features])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared checkpoint folder, cutting
    its lineage so later passes read the stored rows instead of recomputing
    the plan (and survive lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def polynomial_terms(features: list[str]) -> list[tuple[str, tuple[str, ...]]]:
    """Degree-2 expansion terms in order: bias '1', each column, then 'a*b'
    for a at or before b in column order. Width (d + 1)(d + 2) / 2."""
    terms: list[tuple[str, tuple[str, ...]]] = [("1", ())]
    terms += [(c, (c,)) for c in features]
    for i, a in enumerate(features):
        for b in features[i:]:
            terms.append((f"{a}*{b}", (a, b)))
    return terms


def polynomial_pairs(features: list[str]) -> list[tuple[str, int, int]]:
    """(term, i, j) with 1-based positions into [1.0, x_1, ..., x_d]: the
    term's value is v[i] * v[j], where position 1 is the constant 1."""
    index = {c: k + 2 for k, c in enumerate(features)}
    out = []
    for name, parts in polynomial_terms(features):
        if not parts:
            out.append((name, 1, 1))
        elif len(parts) == 1:
            out.append((name, index[parts[0]], 1))
        else:
            out.append((name, index[parts[0]], index[parts[1]]))
    return out


def polynomial_array(features: list[str], by_name: bool = False):
    """(term names, Column array of term values) for the degree-2 expansion,
    built as one ``transform`` over a literal array of index pairs so the
    expression stays small whatever the number of terms. ``by_name`` sorts the
    terms by name."""
    pairs = sorted(polynomial_pairs(features)) if by_name else polynomial_pairs(features)
    base = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in features])
    lit_pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for _, i, j in pairs])
    # The outer transform has one element: it makes the array of inputs once a row, not once a term.
    values = F.transform(F.array(base), lambda x: F.transform(
        lit_pairs, lambda p: F.element_at(x, p["i"]) * F.element_at(x, p["j"])))[0]
    return [t for t, _, _ in pairs], values


def polynomial_long(wide: DataFrame, features: list[str]) -> DataFrame:
    """(bidder_id, term, value) for every degree-2 term, generated row-locally
    by zipping the literal term names with the computed values. Rows keep the
    order of ``wide``, and a bidder's terms come in the order of their names."""
    names, values = polynomial_array(features, by_name=True)
    terms = F.array(*[F.lit(n) for n in names])
    return wide.select(ENTITY, F.inline(F.arrays_zip(terms.alias("term"), values.alias("value"))))


def polynomial_vector_columns(wide: DataFrame, features: list[str], prefix: str = "") -> DataFrame:
    """Wide form of the expansion: one column per term (named by term)."""
    cols = []
    for name, parts in polynomial_terms(features):
        if not parts:
            value = F.lit(1.0)
        elif len(parts) == 1:
            value = F.col(parts[0]).cast("double")
        else:
            value = F.col(parts[0]).cast("double") * F.col(parts[1]).cast("double")
        cols.append(value.alias(prefix + name))
    keep = [c for c in wide.columns if c not in features]
    return wide.select(*keep, *cols)


def null_audit(wide: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n_missing, n_rows): NULL or NaN cells per column, counted
    in a single aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        col = F.col(c)
        missing = col.isNull() | F.isnan(col.cast("double"))
        aggs.append(F.count_if(missing).alias(c))
    one = wide.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_missing"),
                 F.col("__rows").cast("long").alias("n_rows")) for c in columns])))
