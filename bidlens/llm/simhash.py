"""Near-duplicates by SimHash: exact search for fingerprints that differ in a
few bits.

Fingerprints are compared tile against tile by exclusive-or and bit counts.
Two fingerprints within ``radius`` bits have bit counts that differ by at most
``radius``, also when the counts of their parts are taken one by one and the
differences summed; tile pairs beyond that are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.components import connected_components
from bidlens.llm.scan import append_columns, stored

TILE = 512
LOW_HALF = 0xFFFFFFFF


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words joined by single spaces (the whole
    text if it has fewer words), A-Z lower-cased."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], seed) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())),
                       np.uint64, n)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    lanes = np.uint64(0x0001000100010001)
    counts = np.zeros((16, 4), np.int64)
    for at in range(0, hashes.size, 0xFFFF):  # a 16-bit lane counts no further
        part = hashes[at:at + 0xFFFF]
        for bit in range(16):
            total = ((part >> np.uint64(bit)) & lanes).sum(dtype=np.uint64)
            counts[bit] += np.array([total], "<u8").view("<u2")
    bits = counts.T.reshape(64) * 2 > hashes.size
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, column: str = "text", shingle: int = 3, name: str = "fingerprint",
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the SimHash of their texts as a long; 0 without words."""
    def compute(texts: pa.Array) -> list:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        prints = [majority(shingle_hashes(t.as_buffer().to_pybytes(), shingle)) for t in texts]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return append_columns(docs, column, [T.StructField(name, T.LongType())], compute, drop)


def _part_counts(prints: np.ndarray, part_bits: int) -> np.ndarray:
    """Bit counts of each fingerprint's parts."""
    parts = prints.astype("<u8").view(f"<u{part_bits // 8}").reshape(prints.size, -1)
    return np.bitwise_count(parts).astype(np.int16)


def _tiled(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that puts fingerprints of like part counts together, and the least
    and largest counts of each tile."""
    counts = _part_counts(prints, 16)
    order = np.lexsort(counts.T)
    heads = np.arange(0, prints.size, TILE)
    return order, np.minimum.reduceat(counts[order], heads), np.maximum.reduceat(counts[order], heads)


class _Forest:
    """Joins positions into groups; each group is named by one member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.parent[at]
        while (self.parent[root] != root).any():
            root = self.parent[root]
        self.parent[at] = root
        return root

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while a.size:
            x, y = self.roots(a), self.roots(b)
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            self.parent[np.maximum(x, y)] = np.minimum(x, y)


def tile_links(own: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``radius`` bits among ``own`` or
    between ``own`` and ``others``: a spanning forest, not every pair."""
    both = np.concatenate([own, others])
    forest = _Forest(both.size)
    left, left_least, left_most = _tiled(own)
    sides = [(left, left_least, left_most, 0)]
    if others.size:
        sides.append((*_tiled(others), own.size))
    for i in range(left_least.shape[0]):
        a = left[i * TILE:(i + 1) * TILE]
        for order, least, most, shift in sides:
            gap = np.maximum(0, np.maximum(least - left_most[i], left_least[i] - most)).sum(axis=1)
            near = np.flatnonzero(gap <= radius)
            for j in near[near >= i] if not shift else near:
                b = order[j * TILE:(j + 1) * TILE] + shift
                x, y = np.nonzero(np.bitwise_count(both[a][:, None] ^ both[b][None, :]) <= radius)
                forest.join(a[x], b[y])
    root = forest.roots(np.arange(both.size))
    linked = np.flatnonzero(root != np.arange(both.size))
    return both[linked], both[root[linked]]


def near_links(prints: DataFrame, radius: int, tile_rows: int = 50_000) -> DataFrame:
    """Links ``u``-``v`` that connect all distinct ``fingerprint`` values within
    ``radius`` bits of each other.

    Values are grouped by the bit counts of their halves (at most 33 x 33
    groups, cut further into shares of about ``tile_rows``). Each share meets
    only the groups whose counts lie within the radius, once per pair.
    """
    spark = prints.sparkSession
    half = lambda shift: F.bit_count(F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit(LOW_HALF)))
    cells = prints.select("fingerprint", half(32).cast("int").alias("high"), half(0).cast("int").alias("low"))
    shares = {(r["high"], r["low"]): -(-r["count"] // tile_rows)
              for r in cells.groupBy("high", "low").count().collect()}
    # where the values of a group go: (group, group they meet in, its shares)
    meet = [(h, l, h + i, l + j, shares[h + i, l + j])
            for h, l in shares for i in range(-radius, radius + 1) for j in range(-radius, radius + 1)
            if abs(i) + abs(j) <= radius and (i, j) >= (0, 0) and (h + i, l + j) in shares]
    places = spark.createDataFrame(meet, "high int, low int, at_high int, at_low int, shares int")
    own_share = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30))
    dealt = (cells.join(F.broadcast(places), ["high", "low"])
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .withColumn("home", (F.col("high") == F.col("at_high")) & (F.col("low") == F.col("at_low")))
             .withColumn("mine", F.when(F.col("home"), F.pmod(own_share, "shares").cast("int")))
             .where("not home or share <= mine")
             .select("at_high", "at_low", "share", "fingerprint",
                     F.coalesce(F.col("share") == F.col("mine"), F.lit(False)).alias("own")))

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        own = table.column("own").to_numpy()
        u, v = tile_links(values[own], values[~own], radius) if own.any() else (values[:0], values[:0])
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return dealt.groupBy("at_high", "at_low", "share").applyInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, column: str = "text", key: str = "doc_id", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """(``key``, ``fingerprint`` long, ``component_id``) per row of ``docs``.

    Documents link where their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links. Equal
    fingerprints are one node, so thousands of copies cost no pairs. Null and
    empty texts have fingerprint 0 and link like any other. Rows with a null
    key stay and never name a component unless no member has a key.
    """
    prints = stored(fingerprints(docs.select(key, column), column, shingle, drop=(column,)), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    parts = connected_components(near_links(nodes.select("fingerprint"), radius))
    named = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(key, "fingerprint", "component_id")
