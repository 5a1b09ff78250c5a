"""Whitens embedding vectors: uncorrelated components of equal variance.

Covariances come from variances alone: those of every dimension and of every
sum of two dimensions, since var(a + b) = var(a) + var(b) + 2 cov(a, b).
Entries are scaled to whole numbers first, so the sums of squares are exact
however the table is split into tasks, and the components do not depend on it.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.scan import release_memory

SLICE_ROWS = 4096


def whole_numbers(vectors: DataFrame, key: str, column: str, scale: int, shift: int) -> DataFrame:
    """``key`` and ``x``, the entries times ``scale``, rounded down, plus
    ``shift``. Rows whose vector is null, empty or holds null or non-finite
    entries are left out."""
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = F.coalesce(F.forall(column, fine), F.lit(False)) & (F.size(column) > 0)
    return vectors.where(usable).select(
        key, F.transform(column, lambda c: (F.floor(c.cast("double") * scale) + shift).cast("long")).alias("x"))


def _slices(batches):
    """Matrices of whole numbers, and their batches, of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _squares(values: np.ndarray) -> np.ndarray:
    """Squares that may be added up over a slice without overflow."""
    large = values.size and max(abs(int(values.max())), abs(int(values.min()))) >= 1 << 24
    return (values.astype(object) if large else values) ** 2


def centred_squares(x: DataFrame, n: int, sums: list[int]) -> tuple[list[int], dict[tuple[int, int], int]]:
    """The exact sum of (n * v - total of v) squared over all rows, for v each
    dimension and each sum of two dimensions."""
    size = len(sums)
    base = np.array([s // n for s in sums])
    rest = [s % n for s in sums]  # the total of what is left above the base
    pairs = [(i, i) for i in range(size)] + [(i, j) for i in range(size) for j in range(i + 1, size)]

    def scan(batches):
        squares, totals, rows = Counter(), np.zeros(size, object), 0
        for _, values in _slices(batches):
            y = np.ascontiguousarray((values - base).T)
            rows += y.shape[1]
            totals += y.sum(axis=1)
            for i in range(size):
                squares[i, i] += int(_squares(y[i]).sum())
                for j, s in enumerate(_squares(y[i + 1:] + y[i]).sum(axis=1), i + 1):
                    squares[i, j] += int(s)
        found = []
        for i, j in pairs if rows else []:
            total, all_rows = (totals[i], rest[i]) if i == j else (totals[i] + totals[j], rest[i] + rest[j])
            found.append(Decimal(n * n * squares[i, j] - 2 * n * int(total) * all_rows + rows * all_rows ** 2))
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(found)), pa.int32()),
                                          "squares": pa.array(found, pa.decimal128(38, 0))})
        release_memory()

    found = x.select("x").mapInArrow(scan, "at int, squares decimal(38,0)").groupBy("at").agg(F.sum("squares")).collect()
    by_pair = {pairs[at]: int(total) for at, total in found}
    return [by_pair[i, i] for i in range(size)], {p: v for p, v in by_pair.items() if p[0] != p[1]}


def covariance(n: int, own: list[int], together: dict[tuple[int, int], int]) -> np.ndarray:
    found = np.diag([v / n ** 3 for v in own])
    for (i, j), both in together.items():
        found[i, j] = found[j, i] = (both - own[i] - own[j]) / (2 * n ** 3)
    return found


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", scale: int = 64,
           shift: int = 1_000_000, components: int = 32) -> DataFrame:
    """One row per usable vector and component, the strongest first:
    ``component`` (from 1), ``n`` (vectors), ``deviation`` (the vector's squared
    distance from the mean times n squared, exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened values is from the identity).

    Vectors of another length than most are left out like unusable ones. A
    component without variance has null in ``whitened``. An empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    key_type = vectors.select(key).schema[0].dataType.simpleString()
    schema = (f"`{key}` {key_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    x = whole_numbers(vectors, key, column, scale, shift)
    cells = x.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "value"))
    found = cells.groupBy("size", "at").agg(F.count("at").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")).collect()
    if not found:
        return spark.createDataFrame([], schema)
    n, size = max((r["n"], r["size"]) for r in found)
    sums = [int(r["sum"]) for r in sorted((r for r in found if r["size"] == size), key=lambda r: r["at"])]
    x = x.where(F.size("x") == size)
    cov = covariance(n, *centred_squares(x, n, sums))
    strength, axes = np.linalg.eigh(cov)
    order = np.argsort(-strength)[:components]
    strength, axes = strength[order], axes[:, order]
    total = float(np.trace(cov))
    flat = strength <= 1e-12 * total
    basis = axes / np.sqrt(np.where(flat, 1.0, strength))
    basis[:, flat] = 0
    base, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    project = lambda values: ((values - base) - rest / n) @ basis

    def products(batches):
        total = np.zeros((len(order), len(order)))
        for _, values in _slices(batches):
            white = project(values)
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(total.size), pa.int32()), "sum": pa.array(total.ravel())})

    seen = np.zeros(len(order) ** 2)
    for at, value in x.select("x").mapInArrow(products, "at int, sum double").groupBy("at").agg(F.sum("sum")).collect():
        seen[at] = value / n
    wanted = np.diag((~flat).astype(float))
    error = float(np.abs(seen.reshape(wanted.shape) - wanted).max())
    explained = strength / total if total else np.zeros(len(order))

    def rows(batches):
        k = len(order)
        for part, values in _slices(batches):
            away = n * (values - base).astype(object) - rest if n >= 1 << 24 else n * (values - base) - rest
            squares = (away.astype(object) if np.abs(away).max() >= 1 << 27 else away) ** 2
            white = pa.array(project(values).ravel(), mask=np.tile(flat, len(values)))
            at = pa.array(np.repeat(np.arange(len(values)), k))
            deviation = pa.array([Decimal(int(v)) for v in squares.sum(axis=1)], pa.decimal128(38, 0))
            tile = lambda v, t: pa.array(np.tile(v, len(values)), t)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(at), tile(np.arange(1, k + 1), pa.int32()), tile(np.full(k, n), pa.int64()),
                 deviation.take(at), white, tile(explained, pa.float64()), tile(np.full(k, error), pa.float64())],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])
        release_memory()

    return x.mapInArrow(rows, schema)
