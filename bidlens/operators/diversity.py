"""Diversity branch of the feature plan: how many distinct values of one
column a bidder shows inside groups of another.

For an ordered pair (f1, f2) the per-group number is the count of distinct f2
values (NULL counting as one more value) among the bidder's bids sharing a
non-NULL f1 value. The distinct (bidder, f1 value, f2 value) combinations are
the same set for (f1, f2) and (f2, f1), so the plan forms each unordered pair
once and reads both directions off it.

The log is shuffled once, by bidder, and sorted by bidder inside each task.
There the combinations of all pairs are formed on arrays of some hundred
thousand bids (``_counts_in_task``), so they are never shuffled or stored.

A bidder with very many bids does not go whole into one task (``dealing``). Its
bids become one narrow row per unordered pair, repeats are removed by a
``groupBy`` over the full combination, and a second ``groupBy`` counts them
(``group_value_counts``). Those shuffle keys include the grouped value, so the
bidder is spread over many tasks.

Mean and population std are then taken per bidder and grouping column, and one
last ``groupBy(bidder)`` sets them side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.dealing import DealtBids, deal_out
from bidlens.schema import DIMENSIONS, ENTITY, TIME

# Bids whose combinations are formed at once, rounded up to whole bidders.
_SLICE = 200_000


def pair_feature_names(dims: list[str] = DIMENSIONS) -> list[tuple[str, str]]:
    """Ordered (f1, f2) pairs in block column order: grouping column f1 in
    ``dims`` order, then counted column f2 in ``dims`` order."""
    return [(f1, f2) for f1 in dims for f2 in dims if f1 != f2]


def pair_columns(dims: list[str] = DIMENSIONS) -> list[str]:
    cols = []
    for f1, f2 in pair_feature_names(dims):
        cols += [f"{f2}_per_{f1}_mean", f"{f2}_per_{f1}_std"]
    return cols


def _directions(dims: list[str], with_time: bool, with_pairs: bool = True,
                group_dims: list[str] | None = None):
    """(unordered pair id, column a, column b or None for time) and the map from
    direction id to (group column, counted column). ``group_dims`` limits the
    grouping columns (and so the pairs that need forming)."""
    groups = set(group_dims or dims)
    pairs = []
    directions = {}
    if with_pairs:
        for pid, (a, b) in enumerate(combinations(dims, 2)):
            if a not in groups and b not in groups:
                continue
            pairs.append((pid, a, b))
            if a in groups:
                directions[2 * pid] = (a, b)
            if b in groups:
                directions[2 * pid + 1] = (b, a)
    if with_time:
        base = len(dims) * (len(dims) - 1) // 2
        for k, d in enumerate(dims):
            if d not in groups:
                continue
            pid = base + k
            pairs.append((pid, d, None))
            directions[2 * pid] = (d, TIME)
    return pairs, directions


def group_value_counts(bids: DataFrame, dims: list[str] = DIMENSIONS,
                       with_time: bool = True, with_pairs: bool = True,
                       group_dims: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Long table (bidder_id, direction, key, n): for each direction (f1, f2),
    each bidder's non-NULL f1 value ``key`` and the number ``n`` of distinct
    f2 values among those bids. Returns the table and the direction map."""
    pairs, directions = _directions(dims, with_time, with_pairs, group_dims)
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("long")
    structs = []
    for pid, a, b in pairs:
        structs.append(F.struct(
            F.lit(pid).alias("pair"),
            F.col(a).alias("a"),
            (F.col(b) if b else null_str).alias("b"),
            (F.col(TIME).cast("long") if b is None else null_long).alias("t")))
    exploded = (bids.select(ENTITY, F.inline(F.array(*structs)))
                .where(F.col("a").isNotNull() | F.col("b").isNotNull()))
    combos = exploded.select(ENTITY, "pair", "a", "b", "t").distinct()
    keyed = combos.select(
        ENTITY,
        F.inline(F.array(
            F.struct((F.col("pair") * 2).alias("direction"), F.col("a").alias("key")),
            F.struct((F.col("pair") * 2 + 1).alias("direction"), F.col("b").alias("key")),
        ))).where(F.col("key").isNotNull())
    counts = keyed.groupBy(ENTITY, "direction", "key").agg(F.count(F.lit(1)).alias("n"))
    return counts, directions


def _whole_bidders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Slices of a log sorted by bidder that never part a bidder's bids."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < _SLICE or held[0][ENTITY][0] == batch[ENTITY][-1]:
            continue
        names = batch[ENTITY].dictionary_encode().indices.to_numpy()
        last = int(np.searchsorted(names, names[-1]))
        held[-1] = batch.slice(0, last)
        yield pa.Table.from_batches(held)
        held, rows = [batch.slice(last)], batch.num_rows - last
    if rows:
        yield pa.Table.from_batches(held)


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A number for each row's value, NULL being a value too, and the values."""
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _counts_in_task(dims: list[str], pairs: list, directions: dict):
    """A function for ``mapInArrow`` over a log sorted by bidder: one row per
    bidder, grouping column (its place in ``dims``) and non-NULL value there,
    with the number of distinct values of each counted column."""
    counted = [*dims, TIME]

    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bidder, bidders = _codes(table[ENTITY])
        # Each value of a column becomes one number per bidder that has it.
        place, owner, known = {}, {}, {}
        for c in {c for _, a, b in pairs for c in (a, b or TIME)}:
            code, values = _codes(table[c])
            found, place[c] = np.unique(bidder * len(values) + code, return_inverse=True)
            owner[c] = found // len(values)
            known[c] = values.is_valid().to_numpy(zero_copy_only=False)[found % len(values)]
        numbers = {}
        for pid, a, b in pairs:
            b = b or TIME
            both = np.sort(place[a] * len(owner[b]) + place[b])
            both = both[np.diff(both, prepend=-1) > 0]
            for d, f1, at in ((2 * pid, a, both // len(owner[b])), (2 * pid + 1, b, both % len(owner[b]))):
                if d in directions:
                    numbers[directions[d]] = np.bincount(at, minlength=len(owner[f1]))
        for i, f1 in enumerate(dims):
            if any((f1, f2) in numbers for f2 in counted):
                keep = known[f1]
                n = int(keep.sum())
                yield pa.RecordBatch.from_arrays(
                    [bidders.take(pa.array(owner[f1][keep])), pa.array(np.full(n, i, np.int32))]
                    + [pa.array(numbers[f1, f2][keep], pa.int64()) if (f1, f2) in numbers else pa.nulls(n, pa.int64())
                       for f2 in counted], [ENTITY, "grouped", *[f"n_{c}" for c in counted]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (b.filter(b[ENTITY].is_valid()) for b in batches)
        for table in _whole_bidders(b for b in named if b.num_rows):
            yield from count(table)

    return run


def _group_counts(dealt: DealtBids, dims: list[str], with_time: bool, with_pairs: bool,
                  group_dims: list[str] | None) -> tuple[DataFrame, dict]:
    """(bidder_id, grouped, n_<column>...) with one or more rows for each of a
    bidder's values of the grouping column ``dims[grouped]``; each count stands
    in one of them. Returns the table and the direction map."""
    pairs, directions = _directions(dims, with_time, with_pairs, group_dims)
    counted = [*dims, TIME]
    schema = f"{ENTITY} string, grouped int, " + ", ".join(f"n_{c} long" for c in counted)
    counts = dealt.whole.sortWithinPartitions(ENTITY).mapInArrow(_counts_in_task(dims, pairs, directions), schema)
    if dealt.large is not None:
        large = dealt.large.where(F.col(ENTITY).isNotNull())
        spread, _ = group_value_counts(large, dims, with_time, with_pairs, group_dims)
        at = {f2: [d for d, (_, c) in directions.items() if c == f2] for f2 in counted}
        grouped = F.element_at(F.create_map(*[F.lit(x) for d, (f1, _) in directions.items() for x in (d, dims.index(f1))]),
                               F.col("direction"))
        counts = counts.unionByName(spread.where(F.col("direction").isin(list(directions))).select(
            ENTITY, grouped.alias("grouped"),
            *[F.when(F.col("direction").isin(at[c]), F.col("n")).alias(f"n_{c}") for c in counted]))
    return counts, directions


def _name(f1: str, f2: str) -> str:
    return f"distinct_times_per_{f1}" if f2 == TIME else f"{f2}_per_{f1}"


def diversity_stats(bids: DataFrame, dims: list[str] = DIMENSIONS, with_time: bool = True,
                    reducers: dict[str, Callable[[Column], Column]] | None = None,
                    with_pairs: bool = True, group_dims: list[str] | None = None,
                    most_in_task: int | None = None, dealt: DealtBids | None = None) -> DataFrame:
    """Per bidder with at least one group: ``<f2>_per_<f1>_<stat>`` and
    ``distinct_times_per_<f1>_<stat>`` for every direction, where ``stat`` runs
    over ``reducers`` (default mean and population std). Directions for which
    the bidder has no group are NULL; callers fill them.

    ``reducers`` maps a suffix to any aggregate of a Column, so callers can
    plug in other statistics, including a grouped-aggregate pandas UDF.
    ``dealt`` is ``bids`` already dealt out, for callers that share it.
    """
    reducers = reducers or {"mean": F.avg, "std": F.stddev_pop}
    if dealt is None:
        needed = bids.where(F.col(ENTITY).isNotNull()).select(ENTITY, *dims, *([TIME] if with_time else []))
        dealt = deal_out(needed, most_in_task)
    counts, directions = _group_counts(dealt, dims, with_time, with_pairs, group_dims)
    by_column = counts.groupBy(ENTITY, "grouped").agg(*[
        fn(F.col(f"n_{c}")).cast("double").alias(f"{c}_{suffix}")
        for c in dict.fromkeys(f2 for _, f2 in directions.values()) for suffix, fn in reducers.items()])
    return by_column.groupBy(ENTITY).agg(*[
        F.max(F.when(F.col("grouped") == dims.index(f1), F.col(f"{f2}_{suffix}"))).alias(f"{_name(f1, f2)}_{suffix}")
        for _, (f1, f2) in sorted(directions.items()) for suffix in reducers])


def group_distinct_count(bids: DataFrame, f1: str, f2: str) -> DataFrame:
    """(bidder_id, f1, n): distinct f2 values (NULL counts as a value) among
    the bidder's bids with that non-NULL f1 value.

    Distinct combinations are formed first with ``groupBy`` (no per-group set
    in memory), then counted per group with partial aggregation."""
    return (bids.where(F.col(f1).isNotNull())
            .select(ENTITY, f1, f2).distinct()
            .groupBy(ENTITY, f1).agg(F.count(F.lit(1)).alias("n")))


def nested_distinct_stat(bids: DataFrame, f1: str, f2: str,
                         reducers: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Per bidder with a non-NULL f1 group: statistics over groups of the
    distinct f2 count; bidders without a group are absent."""
    reducers = reducers or {"mean": F.avg, "std": F.stddev_pop}
    counts = group_distinct_count(bids, f1, f2)
    return counts.groupBy(ENTITY).agg(
        *[fn(F.col("n")).cast("double").alias(f"{f2}s_per_{f1}_{s}") for s, fn in reducers.items()])
