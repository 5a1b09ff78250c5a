"""Benchmark decontamination by winnowing.

A benchmark item leaks into a document where ``span`` consecutive words of the
item (or all words of a shorter item) stand in the document. Both sides keep
the smallest hash of every ``span - gram + 1`` neighbouring word ``gram``s, so
a shared passage of ``span`` words always shares a kept hash. Documents are
matched with the items on these, and every match is extended to all shared
windows of ``span`` words around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.scan import append_columns, find_words, lists, mix, spread, word_bytes

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]

FIELDS = [T.StructField("n_words", T.LongType()),
          T.StructField("hit_words", T.ArrayType(T.IntegerType())),
          T.StructField("items", T.ArrayType(T.StringType()))]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words."""
    out = np.zeros(max(0, words.size - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + out.size]
    return mix(out)


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions holding the smallest hash of a window (all of equal ones)."""
    if grams.size < window:
        return np.flatnonzero(grams == grams.min()) if grams.size else np.empty(0, np.int64)
    n = grams.size - window + 1
    least = grams[:n].copy()
    for i in range(1, window):
        np.minimum(least, grams[i:i + n], out=least)
    kept = np.zeros(grams.size, bool)
    for i in range(window):
        kept[i:i + n] |= grams[i:i + n] == least
    return np.flatnonzero(kept)


def hashes_at(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``gram_hashes(words, n)`` at some places only."""
    out = np.zeros(starts.size, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[starts + i]
    return mix(out)


@dataclass
class ItemIndex:
    """The words of a block of item texts with the ids of each, the kept hashes
    of all, and every text's distinct windows of ``span`` words, by hash."""

    names: list[list[str]]
    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    span: int
    gram: int

    @classmethod
    def build(cls, rows: list[tuple], span: int, gram: int) -> ItemIndex:
        found = find_words(pa.array([r[1] for r in rows], pa.string()), word_bytes(SEPARATORS))
        words, offsets = found.hashes, found.offsets
        hashes, windows, owners = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
        for item, (low, high) in enumerate(zip(offsets, offsets[1:])):
            if high - low >= span:
                grams = gram_hashes(words[low:high], gram)
                hashes.append(grams[winnow(grams, span - gram + 1)])
                windows.append(np.unique(gram_hashes(words[low:high], span)))
                owners.append(np.full(windows[-1].size, item, np.int32))
        all_windows = np.concatenate(windows)
        order = np.argsort(all_windows, kind="stable")
        return cls([r[0] for r in rows], words, offsets, np.unique(np.concatenate(hashes)),
                   all_windows[order], np.concatenate(owners)[order], span, gram)

    def short_items(self):
        """(length, hashes of whole items, items) for items under ``span`` words."""
        length = np.diff(self.offsets)
        for n in np.unique(length[(length > 0) & (length < self.span)]):
            items = np.flatnonzero(length == n)
            whole = np.array([gram_hashes(self.words[self.offsets[i]:self.offsets[i + 1]], int(n))[0]
                              for i in items], np.uint64)
            order = np.argsort(whole, kind="stable")
            yield int(n), whole[order], items[order]


def _matches(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (of ``wanted``, of ``sorted_hashes``) of equal hashes."""
    low = np.searchsorted(sorted_hashes, wanted, "left")
    high = np.searchsorted(sorted_hashes, wanted, "right")
    some = np.flatnonzero(high > low)
    count = (high - low)[some]
    return np.repeat(some, count), spread(low[some], count)


def _among(sorted_hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_hashes, wanted)
    found = at < sorted_hashes.size
    found[found] = sorted_hashes[at[found]] == wanted[found]
    return found


def find_items(words: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a shared passage, and the (text, item) pairs sharing
    one. Matches are extended by looking up the windows around them, so
    repetitive texts take no longer than others."""
    hit = np.zeros(words.size, bool)
    found = [np.empty((0, 2), np.int64)]
    span, reach = index.span, index.span - index.gram + 1
    grams = gram_hashes(words, index.gram)
    kept = winnow(grams, reach)
    kept = kept[_among(index.hashes, grams[kept])]
    if kept.size:
        near = np.zeros(words.size + 1, bool)
        for back in range(reach):
            near[np.maximum(kept - back, 0)] = True
        starts = np.flatnonzero(near)
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + span <= offsets[np.minimum(text + 1, offsets.size - 1)]
        starts, text = starts[inside], text[inside]
        windows = hashes_at(words, starts, span)
        shared = _among(index.windows, windows)
        starts, text, windows = starts[shared], text[shared], windows[shared]
        for i in range(span):
            hit[starts + i] = True
        order = np.lexsort((windows, text))
        text, windows = text[order], windows[order]
        new = np.r_[True, (np.diff(text) != 0) | (windows[1:] != windows[:-1])][:text.size]
        text, windows = text[new], windows[new]
        a, b = _matches(index.windows, windows)
        found.append(np.stack([text[a], index.owners[b]], axis=1))
    for n, whole, items in index.short_items():
        a, b = _matches(whole, gram_hashes(words, n))
        text = np.searchsorted(offsets, a, "right") - 1
        inside = a + n <= offsets[text + 1]
        a, b, text = a[inside], b[inside], text[inside]
        hit[spread(np.unique(a), np.full(np.unique(a).size, n))] = True
        found.append(np.stack([text, items[b]], axis=1))
    return hit, np.unique(np.concatenate(found), axis=0)


def _scan(docs: DataFrame, column: str, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(texts: pa.Array) -> list:
        block = shared.value
        words = find_words(texts, word_bytes(SEPARATORS))
        offsets = words.offsets
        hit, found = find_items(words.hashes, offsets, block)
        at = np.flatnonzero(hit)
        bounds = np.searchsorted(at, offsets)
        inside = at - offsets[np.searchsorted(offsets, at, "right") - 1]
        items: list[set] = [set() for _ in range(len(texts))]
        for text, item in found.tolist():
            items[text].update(block.names[item])
        return [np.diff(offsets), lists(bounds, pa.array(inside.astype(np.int32))), [sorted(x) for x in items]]

    return append_columns(docs, column, FIELDS, compute)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, column: str = "text", span: int = 10,
                      gram: int = 5, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (places of the words inside
    passages shared with an item) and ``items`` (ids of those items, sorted).

    ``benchmark`` holds ``item_id`` and ``text``. It is sent to the tasks in
    blocks of about ``block_bytes`` of text, one scan of the documents each,
    so its size does not matter for memory. A null text has no words, an item
    without words never occurs, repeated items count once by id, and an empty
    benchmark hits nothing. The new columns replace input columns of their name.
    """
    items = (benchmark.where("text is not null").groupBy("text")
             .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("ids")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    scans = []
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).select("ids", "text").collect()
        scans.append(_scan(docs, column, ItemIndex.build([tuple(r) for r in rows], span, gram)))
    if n == 1:
        return scans[0]
    # what a text shares depends on the text alone, so the other blocks' finds are joined by it
    key = F.sha2(F.col(column), 256)
    rest = None
    for scan in scans[1:]:
        part = (scan.where(F.size("items") > 0).select(key.alias("_key"), "hit_words", "items")
                .dropDuplicates(["_key"]))
        rest = part if rest is None else rest.unionByName(part)
    rest = rest.groupBy("_key").agg(F.flatten(F.collect_list("hit_words")).alias("_words"),
                                    F.flatten(F.collect_list("items")).alias("_items"))
    union = lambda a, b: F.array_sort(F.when(F.col(b).isNull(), F.col(a)).otherwise(F.array_union(a, b)))
    return (scans[0].withColumn("_key", key).join(rest, "_key", "left")
            .withColumn("hit_words", union("hit_words", "_words"))
            .withColumn("items", union("items", "_items")).drop("_key", "_words", "_items"))
