"""Packs tokenized documents into training sequences of a fixed window.

A task gathers blocks of documents. In each block, combinations of up to four
length classes that fill a window are enumerated, and non-negative least
squares finds how often to repeat each one to use up the block's histogram of
lengths. The counts are rounded down, the combinations take whole documents,
and the documents left over fill the gaps and further windows, cut where
needed.
"""

from __future__ import annotations

import itertools
import json
import os
from collections import deque
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bidlens.llm.scan import SPACES, byte_slices, find_words, release_memory, spread, word_bytes

CLASSES = 32
DEEPEST = 4


# Letter, digit and symbol runs as the tokenizer splits them, and the line ends
# that part the words. The tokenizer itself takes words that ``_unusual`` marks.
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")


def _unusual(data: np.ndarray) -> np.ndarray:
    """Marks UTF-8 bytes of characters other than ``!-~`` and U+00A1 to U+017F,
    and starts of what may be a special token."""
    marked = (data < 0x21) | (data == 0x7F) | (data >= 0xC6)
    marked[:-1] |= (data[:-1] == 0xC2) & (data[1:] <= 0xA0) | (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    return marked


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: its own where it has one, else the next from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """Token ids of whole texts, each distinct word encoded once. For byte-pair
    tokenizers that lower-case, drop white space and mark word ends."""

    def __init__(self, definition: str, end_id: int, most_words: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.definition = definition
        bare = json.loads(definition)
        bare |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.merger = Tokenizer.from_str(json.dumps(bare))
        suffix, vocabulary = bare["model"]["end_of_word_suffix"], bare["model"]["vocab"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.characters = _byte_characters()
        del self.characters[ord(" ")]  # parts the runs
        self.end_id, self.most_words = end_id, most_words
        self._clear_runs()
        self._clear_words()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer as it is, for the few words that are not plain."""
        return Tokenizer.from_str(self.definition)

    def _clear_runs(self) -> None:
        self.runs = {"\n": 0}
        self.run_ids, self.run_starts, self.run_counts = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _clear_words(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes, and where their words stand below
        # entry 0 stands for the end of a text
        self.ids, self.starts, self.counts = np.array([self.end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _merge(self, runs: list[str]) -> None:
        """Learns the ids of runs, many in one call."""
        lines = [" ".join(runs[i:i + 100]).encode().decode("latin-1").translate(self.characters) for i in range(0, len(runs), 100)]
        # the tokenizer's own results take over 100 bytes a token, so a few lines at a time
        ids = np.concatenate([np.array([i for e in self.merger.encode_batch_fast(lines[at:at + 100], add_special_tokens=False)
                                        for i in e.ids], np.uint32) for at in range(0, len(lines), 100)])
        ends = np.flatnonzero(self.last[ids]) + 1
        if ends.size != len(runs):
            raise ValueError("the tokenizer does not mark the end of every word")
        self.runs.update(zip(runs, range(len(self.runs), len(self.runs) + len(runs))))
        self.run_starts = np.r_[self.run_starts, self.run_ids.size + np.r_[0, ends[:-1]]]
        self.run_counts = np.r_[self.run_counts, np.diff(ends, prepend=0)]
        self.run_ids = np.r_[self.run_ids, ids]

    def _add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        known, place = np.r_[self.known, hashes], np.r_[self.place, self.starts.size + np.arange(hashes.size)]
        order = np.argsort(known)
        self.known, self.place = known[order], place[order]
        self.starts = np.r_[self.starts, self.ids.size + np.cumsum(counts) - counts]
        self.counts, self.ids = np.r_[self.counts, counts], np.r_[self.ids, ids]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Learns the words at ``starts`` in ``data``."""
        marked = np.r_[0, np.cumsum(_unusual(data))]
        odd = marked[starts + lengths] > marked[starts]
        if odd.any():
            texts = [data[a:a + n].tobytes().decode() for a, n in zip(starts[odd].tolist(), lengths[odd].tolist())]
            found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            self._add(hashes[odd], np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found]))
            hashes, starts, lengths = hashes[~odd], starts[~odd], lengths[~odd]
        if not hashes.size:
            return
        lines = np.full(int(lengths.sum()) + lengths.size, ord("\n"), np.uint8)  # a word in each
        lines[spread(np.cumsum(lengths + 1) - lengths - 1, lengths)] = data[spread(starts, lengths)]
        runs = RUNS.findall(lines.tobytes().decode().lower())
        if len(self.runs) > self.most_words:
            self._clear_runs()
        new = set(runs).difference(self.runs)
        if new:
            self._merge(list(new))
        of = np.fromiter(map(self.runs.__getitem__, runs), np.int64, len(runs))
        counts = self.run_counts[of]
        self._add(hashes, self.run_ids[spread(self.run_starts[of], counts)], np.diff(np.cumsum(counts)[of == 0], prepend=0))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, then the end id."""
        words = find_words(texts, word_bytes(SPACES), fold=False)
        if self.known.size > self.most_words:
            self._clear_words()
        distinct, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(distinct, self.known, assume_unique=True)]
        if new.size:
            self._learn(words.hashes[new], words.data, words.starts[new], words.lengths[new])
        at = self.place[np.searchsorted(self.known, distinct)][of]
        at = np.insert(at, words.offsets[1:], 0)
        ends = words.offsets[1:] + np.arange(1, len(texts) + 1)
        count = self.counts[at]
        upto = np.cumsum(count)
        ids = self.ids[spread(self.starts[at], count)]
        return np.split(ids, upto[ends[:-1] - 1])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|`` (active-set method)."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * (1 + abs(b).max()):
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            wish = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (wish > 0).all():
                x[:] = 0
                x[at] = wish
                break
            low = wish <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - wish[low], 1e-300))
            x[at] += step * (wish - x[at])
            active[at[(x[at] <= 1e-12) & low]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


@lru_cache(1)
def combinations() -> list[tuple[int, ...]]:
    """Up to ``DEEPEST`` length classes, largest first, that fill a window."""
    return [c for n in range(1, DEEPEST + 1)
            for c in itertools.combinations_with_replacement(range(CLASSES, 0, -1), n) if sum(c) == CLASSES]


def pack(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """(text, start, length, sequence, offset) of every piece. All sequences
    are full, but for a few last ones whose lengths are powers of two."""
    pieces, sequences = [], 0
    classes: list[deque] = [deque() for _ in range(CLASSES + 1)]
    rest = []
    for text, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((text, start, window, sequences, 0))
            sequences += 1
        if length % window:
            rest.append((length % window, text, length - length % window))
    for length, text, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        classes[-(-length * CLASSES // window)].append((text, start, length))
    fills = combinations()
    made = np.array([[c.count(k) for c in fills] for k in range(1, CLASSES + 1)], float)
    repeats = nonnegative_least_squares(made, np.array([len(q) for q in classes[1:]], float))
    windows = []
    for fill, times in zip(fills, np.floor(repeats + 1e-6).astype(int).tolist()):
        for _ in range(times):
            if any(len(classes[k]) < fill.count(k) for k in fill):
                break
            windows.append([classes[k].popleft() for k in fill])
    left = deque(piece for q in reversed(classes) for piece in q)
    waiting = deque(windows)
    while waiting or left:
        row = waiting.popleft() if waiting else []
        room = window - sum(p[2] for p in row)
        while room and (left or waiting):
            if not left:  # nothing is left to fill gaps with: take the last combination apart
                left.extend(waiting.pop())
            text, start, length = left.popleft()
            row.append((text, start, min(room, length)))
            if length > room:
                left.appendleft((text, start + room, length - room))
            room -= row[-1][2]
        if room:
            left.extend(row)
            break
        offset = 0
        for text, start, length in row:
            pieces.append((text, start, length, sequences, offset))
            offset += length
        sequences += 1
    total = sum(p[2] for p in left)
    while total:
        size, offset = 1 << (total.bit_length() - 1), 0
        while offset < size:
            text, start, length = left.popleft()
            used = min(length, size - offset)
            pieces.append((text, start, used, sequences, offset))
            if length > used:
                left.appendleft((text, start + used, length - used))
            offset += used
        sequences += 1
        total -= size
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, column: str = "text", key: str = "doc_id",
                   window: int = 4096, end_id: int = 2, block_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: ``key``, ``start`` (tokens of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``tokens`` (little-endian 32-bit ids).

    ``tokenizer`` is the path of a word-based tokenizer definition that the
    caller can read. Every document ends with ``end_id``, so null and empty
    texts are one token long. Blocks of ``block_tokens`` are packed on their
    own inside a task: nothing is shuffled, and a task that is run again
    returns the same sequences.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    key_type = docs.select(key).schema[0].dataType
    schema = (f"`{key}` {key_type.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, tokens binary")

    def rows(keys: list, texts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([t.size for t in texts], window)
        text, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        data = [texts[t][s:s + n].astype("<u4").tobytes() for t, s, n, *_ in pieces]
        sizes = np.array([t.size for t in texts])
        batch = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(keys).take(pa.array(text)), *map(pa.array, (start, length, sizes[text], sequence + first, offset)),
             pa.array(data, pa.binary())], names=[key, "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
        return batch, first + int(sequence[-1]) + 1

    def run(batches):
        words = WordTokenizer(definition.value, end_id)
        first = TaskContext.get().partitionId() << 40
        keys, texts, held = [], [], 0
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = words.encode(part.column("text"))
                keys.append(part.column(0))
                texts += found
                held += sum(t.size for t in found)
                if held >= block_tokens:
                    made, first = rows(keys, texts, first)
                    yield made
                    keys, texts, held = [], [], 0
        if texts:
            yield rows(keys, texts, first)[0]
        del words, keys, texts
        release_memory()

    return docs.select(key, docs[column].alias("text")).mapInArrow(run, schema)
