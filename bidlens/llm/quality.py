"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, yet often just some passages are bad. Every
passage is encoded by the shape of its characters and by how it repeats
itself. From the labels of documents, the model learns an embedding of
passages and gated attention weights that say which ones count; the document's
score is read off the weighted sum of its passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.scan import SPACES, append_columns, find_words, mix, word_bytes

PASSAGE_WORDS = 64
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n",
         ".,;:'\"-", "!?", "|", "#$%&*@^~=+_", "()[]{}<>/\\`"]


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)  # the last kind: beyond ASCII, or control
    for kind, characters in enumerate(KINDS):
        table[[ord(c) for c in characters]] = kind
    return table


_KIND = _kinds()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers per passage of ``PASSAGE_WORDS`` words, and the
    offsets of each text's passages. A text without words has one passage."""
    words = find_words(texts, word_bytes(SPACES))
    count = np.diff(words.offsets)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    offsets = np.r_[0, np.cumsum(passages)]
    n, k = int(offsets[-1]), len(KINDS) + 1
    text = np.repeat(np.arange(count.size), count)
    place = np.arange(text.size) - words.offsets[text]
    of = offsets[text] + place // PASSAGE_WORDS
    size = np.maximum(np.bincount(of, minlength=n), 1)
    mean = lambda x: np.bincount(of, weights=x, minlength=n) / size

    def repeated(items: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Marks what stands earlier in the same passage or text."""
        again = np.ones(items.size, bool)
        again[np.unique(mix(items + within.astype(np.uint64)), return_index=True)[1]] = False
        return again

    twins = words.hashes.copy()
    twins[1:] = mix(words.hashes[1:] * np.uint64(3) + words.hashes[:-1])
    same = np.r_[False, words.hashes[1:] == words.hashes[:-1]][:text.size]
    length = np.minimum(words.lengths, 40).astype(float)
    shape = [mean(length), np.sqrt(np.maximum(mean(length ** 2) - mean(length) ** 2, 0)), mean(same),
             mean(repeated(words.hashes, of)), mean(repeated(twins, text)), np.log1p(size),
             np.log1p(np.repeat(count, passages))]
    pairs = np.zeros((n, k * k))
    if words.data.size > 1 and text.size:
        heads = np.flatnonzero(np.r_[True, np.diff(of) != 0])
        spans = np.diff(words.starts[heads], append=words.data.size)
        at = np.repeat(of[heads], spans)
        kind = _KIND[words.data[words.starts[0]:]].astype(np.int64)
        pairs = np.bincount(at[:-1] * k * k + kind[:-1] * k + kind[1:], minlength=n * k * k).reshape(n, k * k)
        pairs = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    return np.column_stack([*shape, pairs]).astype(np.float32), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class AttentionModel:
    """Embeds passages, weighs them by gated attention and scores the sum."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        w, heads, count = self.weights, offsets[:-1], np.diff(offsets)
        h = np.tanh(x @ w["embed"] + w["embed_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        a = (t * g) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, heads), count))
        a /= np.repeat(np.add.reduceat(a, heads), count)
        z = np.add.reduceat(a[:, None] * h, heads)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def score(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward((x - self.center) / self.scale, offsets)["p"].astype(float)

    @classmethod
    def fit(cls, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray, width: int = 24, passes: int = 40,
            batch: int = 64, rate: float = 0.004, decay: float = 1e-3, seed: int = 11) -> AttentionModel:
        """Adam on the log loss of document labels, in batches of documents."""
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        model = cls(x.mean(axis=0), x.std(axis=0) + 0.02, {
            "embed": draw(x.shape[1], width), "embed_bias": np.zeros(width, np.float32),
            "tanh": draw(width, width), "gate": draw(width, width), "attend": draw(width), "out": draw(width),
            "out_bias": np.zeros(1, np.float32)})
        x = (x - model.center) / model.scale
        w, count, step = model.weights, np.diff(offsets), 0
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for _ in range(passes):
            order = random.permutation(labels.size)
            for at in range(0, labels.size, batch):
                chosen = order[at:at + batch]
                rows = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in chosen])
                bounds = np.r_[0, np.cumsum(count[chosen])]
                v, own = x[rows], np.repeat(np.arange(chosen.size), count[chosen])
                f = model._forward(v, bounds)
                error = (f["p"] - labels[chosen]) / chosen.size
                dz = error[:, None] * w["out"]
                da = (dz[own] * f["h"]).sum(axis=1)
                da = f["a"] * (da - np.add.reduceat(f["a"] * da, bounds[:-1])[own])
                dt = da[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
                dg = da[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
                dh = (f["a"][:, None] * dz[own] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
                slopes = {"embed": v.T @ dh, "embed_bias": dh.sum(axis=0), "tanh": f["h"].T @ dt,
                          "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ da, "out": f["z"].T @ error,
                          "out_bias": error.sum(keepdims=True)}
                step += 1
                for k, slope in slopes.items():
                    slope = slope + decay * w[k]
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope ** 2 - second[k])
                    w[k] -= (rate * first[k] / (1 - 0.9 ** step)
                             / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", column: str = "text",
                key: str = "doc_id", fit_rows: int = 4000) -> AttentionModel:
    """The model learned from documents whose ``key`` has a 0/1 ``label``.

    Fits on all passages of at most ``fit_rows`` labelled documents, picked by a
    hash of the key. Rows with a null key or label are not learned from.
    Without any labelled document all scores are 0.5.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).cast("float").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(fit_rows))

    def encode(texts: pa.Array) -> list:
        x, offsets = encode_passages(texts)
        return [[x[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]]

    chosen = docs.select(key, column).join(F.broadcast(picked), key).dropDuplicates([key])
    rows = append_columns(chosen.select("_label", column), column, [T.StructField("_rows", T.BinaryType())],
                          encode, drop=(column,)).collect()
    width = encode_passages(pa.array([""]))[0].shape[1]
    bags = sorted((r["_rows"], r["_label"]) for r in rows)
    if not bags:
        zero = np.zeros((2, width), np.float32)
        model = AttentionModel.fit(zero, np.array([0, 1, 2]), np.array([0, 1], np.float32), rate=0.0)
        model.weights["out"][:] = 0
        return model
    parts = [np.frombuffer(b, np.float32).reshape(-1, width) for b, _ in bags]
    return AttentionModel.fit(np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])],
                              np.array([y for _, y in bags], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability (``name``) that a text is of label 1. Null
    and empty texts are scored as one passage without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        return [pa.array(shared.value.score(*encode_passages(texts)))]

    return append_columns(docs, column, [T.StructField(name, T.DoubleType())], compute)
