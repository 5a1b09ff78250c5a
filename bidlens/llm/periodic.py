"""Finds stretches of a text that repeat themselves and cuts them to one period.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word extends. Every run has a root that is the longest Lyndon word
at some position, under the order of the words or its reverse, so there are two
candidates per position. A candidate is extended in both directions by longest
common extensions, read in constant time from suffix trees of the words and of
the reversed words.

A long run repeats its first sixteen words. Stretches without such repeats are
ruled out by hashes first; the trees are built for the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bidlens.llm.scan import SPACES, append_columns, find_words, mix, word_bytes

WORD = regex.compile(r"[^\x20\x09-\x0D]+")
GRAM = 16
END = -1  # stands after the last word and is smaller than all of them


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers from 0 on. Leaf i (in the order
    the leaves are made) is the suffix that starts at i."""

    def __init__(self, letters: list[int]):
        text = [*letters, END]
        size = self.size = len(text)
        children, start, end, link, leaf = [{}], [0], [0], [0], [-1]
        node = edge = length = rest = leaves = 0
        for i, letter in enumerate(text):
            rest += 1
            waiting = 0  # an inner node that still lacks its suffix link
            while rest:
                if not length:
                    edge = i
                below = children[node]
                at = below.get(text[edge])
                if at is None:
                    below[text[edge]] = len(start)
                    made = node
                else:
                    width = end[at] - start[at]
                    if length >= width:
                        edge += width
                        length -= width
                        node = at
                        continue
                    middle = start[at] + length
                    if text[middle] == letter:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    made = len(start)
                    below[text[edge]] = made
                    children.append({text[middle]: at, letter: made + 1})
                    start.append(start[at])
                    end.append(middle)
                    link.append(0)
                    leaf.append(-1)
                    start[at] = middle
                children.append(None)
                start.append(i)
                end.append(size)
                link.append(0)
                leaf.append(leaves)
                leaves += 1
                if waiting:
                    link[waiting] = made
                waiting = made
                rest -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - rest + 1
        self.children, self.leaf = children, leaf
        self.width = [b - a for a, b in zip(start, end)]

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of their letters, or of reversed letters,
        and the depth of the highest node passed on the way to each leaf: the
        length of what it shares with the leaf before it."""
        order, shared = [], []
        stack, turn = [(0, 0)], -1
        children, leaf, width = self.children, self.leaf, self.width
        while stack:
            node, depth = stack.pop()
            if turn < 0:
                turn = depth
            if leaf[node] >= 0:
                order.append(leaf[node])
                shared.append(turn)
                turn = -1
                continue
            depth += width[node]
            below = sorted(children[node].items(), reverse=not reverse)
            if reverse and below[0][0] == END:
                below.append(below.pop(0))
            stack += [(child, depth) for _, child in below]
        return np.array(order), np.array(shared, np.int32)


class Extensions:
    """How far two suffixes agree: the least shared depth between their leaves."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(order.size, np.int64)
        self.rank[order] = np.arange(order.size)
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= order.size:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions a and b, different everywhere."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(a.size, np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at] + 1], self.least[k][high[at] + 1 - (1 << k)])
        return found


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The longest Lyndon word at each position ends where the next smaller
    suffix starts."""
    ranks = rank.tolist()
    lengths, smaller = [0] * (len(ranks) - 1), [len(ranks) - 1]
    for i in range(len(ranks) - 2, -1, -1):
        while ranks[smaller[-1]] > ranks[i]:
            smaller.pop()
        lengths[i] = smaller[-1] - i
        smaller.append(i)
    return np.array(lengths)


def runs(letters: list[int], least: int = 2, times: int = 2) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` letters and
    ``times`` (2 or more) periods, in this order."""
    n = len(letters)
    if n < 2:
        return np.empty((0, 3), np.int64)
    tree = SuffixTree(letters)
    order, shared = tree.tour()
    forward = Extensions(order, shared)
    turned = np.empty(n + 1, np.int64)
    turned[tree.tour(reverse=True)[0]] = np.arange(n + 1)
    del tree
    backward = Extensions(*SuffixTree(letters[::-1]).tour())
    found = []
    for rank in (forward.rank, turned):
        period = lyndon_lengths(rank)
        at = np.flatnonzero(period * times <= n)
        period = period[at]
        right = forward.length(at, at + period)
        left = backward.length(n - at, n - at - period)
        length = left + period + right
        keep = length >= np.maximum(least, times * period)
        found.append(np.c_[at - left, length, period][keep])
    return np.unique(np.concatenate(found), axis=0)


def repeating_stretches(hashes: np.ndarray, offsets: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of words, inside single texts, outside of which no run of
    ``least`` words and three periods can lie: those covered by repeated
    sequences of ``GRAM`` words."""
    if hashes.size < least:
        return []
    grams, width = hashes, 1
    while width < GRAM:
        grams = mix(grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:])
        width *= 2
    of = np.searchsorted(offsets, np.arange(grams.size), "right")
    inside = np.arange(grams.size) + GRAM <= offsets[np.minimum(of, offsets.size - 1)]
    at = np.flatnonzero(inside)
    group = of[at]
    while True:
        key = mix(grams[at] ^ mix(group.astype(np.uint64)))
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        repeated = np.zeros(at.size, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        before = at.size
        at = at[repeated]
        if not at.size:
            return []
        # A run lies in one stretch: look for the repeats within it only.
        new = np.r_[True, (np.diff(at) > GRAM) | (np.diff(group[repeated]) > 0)]
        group = np.cumsum(new)
        if at.size == before:
            break
    first = at[new]
    last = at[np.r_[new[1:], True]] + GRAM
    return [(a, b) for a, b in zip(first.tolist(), last.tolist()) if b - a >= least]


def find_runs(docs: DataFrame, column: str = "text", least: int = 24, name: str = "runs",
              collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, which replace
    columns of these names. ``runs`` lists (start, length, period), in words, of
    every run of at least ``least`` words (24 or more) and three periods;
    ``collapsed`` is the text, its words joined by one space, without the words
    that some run holds after its first period. Null and empty texts have no
    words, no runs and an empty ``collapsed``."""
    if least < 24:
        raise ValueError("runs of fewer than 24 words are not looked for")
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    fields = [T.StructField("n_words", T.LongType()), T.StructField(name, T.ArrayType(run)), T.StructField(collapsed, T.StringType())]

    def compute(texts: pa.Array) -> list:
        words = find_words(texts, word_bytes(SPACES), fold=False)
        stretches: dict[int, list] = {}
        for a, b in repeating_stretches(words.hashes, words.offsets[1:], least):
            text = int(np.searchsorted(words.offsets, a, "right")) - 1
            stretches.setdefault(text, []).append((a - int(words.offsets[text]), b - int(words.offsets[text])))
        found, short = [], []
        for i, text in enumerate(texts.to_pylist()):
            own = WORD.findall(text or "")
            inside = []
            for a, b in stretches.get(i, []):
                numbers: dict[str, int] = {}
                letters = [numbers.setdefault(w, len(numbers)) for w in own[a:b]]
                inside += [(s + a, length, p) for s, length, p in runs(letters, least, 3).tolist()]
            found.append([dict(zip(("start", "length", "period"), r)) for r in sorted(inside)])
            if inside:
                kept = np.ones(len(own), bool)
                for start, length, period in inside:
                    kept[start + period:start + length] = False
                own = [own[k] for k in np.flatnonzero(kept)]
            short.append(" ".join(own))
        return [np.diff(words.offsets), found, short]

    return append_columns(docs, column, fields, compute)
