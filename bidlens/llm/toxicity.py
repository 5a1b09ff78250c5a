"""Toxicity by a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other alphabets and digits
standing for letters. Terms are word beginnings (or whole words) that labelled
toxic documents use far more than others do; a term's weight is its log odds.
A phrase known from clean documents cancels the term inside it. A document's
summed weight is normalised by its length and turned into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.overlap import gram_hashes
from bidlens.llm.scan import SPACES, append_columns, find_words, stored, word_bytes

# Characters that are read as another letter: Cyrillic, then Greek, then digits and signs.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
              "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "ɡ": "g", "ӏ": "l",
              "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
              "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
WIDE = {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
_FOLD = str.maketrans(LOOKALIKES | WIDE)
_WORD = re.compile(r"[^\W\d_]+")

SHORTEST, LONGEST = 4, 8


def fold(text: str) -> str:
    """The folded words of a text with one space around each."""
    return f" {' '.join(_WORD.findall(text.lower().translate(_FOLD)))} "


def sketch(texts: pa.Array) -> list:
    """The least hash of each text's three-word runs; near copies mostly share it."""
    words = find_words(texts, word_bytes(SPACES))
    grams, ends = words.hashes.copy(), words.offsets[1:]
    runs = gram_hashes(words.hashes, 3)
    inside = np.arange(runs.size) + 3 <= np.repeat(ends, np.diff(words.offsets))[:runs.size]
    grams[:runs.size][inside] = runs[inside]
    for back in (1, 2):  # the last two words start no run, unless the text has no more
        at = (ends - back)[np.diff(words.offsets) >= 3]
        grams[at] = np.iinfo(np.uint64).max
    least = np.zeros(len(texts), np.uint64)
    some = np.diff(words.offsets) > 0
    if some.any():
        least[some] = np.minimum.reduceat(grams, words.offsets[:-1][some])
    return [pa.array(least.view(np.int64))]


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic fit (Newton steps)."""
    a = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p) + 1e-9)[:, None]).T @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


@dataclass
class Lexicon:
    """Weights of terms, phrases that cancel a term, and the calibration."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    intercept: float = 0.0
    _automaton: ahocorasick.Automaton = field(default=None, repr=False)

    def _build(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            machine.add_word(f" {term}", weight)
        for phrase in self.exceptions:
            machine.add_word(f" {phrase}", None)
        if len(machine):
            machine.make_automaton()
        return machine

    def density(self, text: str | None) -> float:
        """Log of the summed weights per word."""
        if self._automaton is None:
            self._automaton = self._build()
        folded = fold(text or "")
        found: dict[int, float] = {}
        clean = set()
        for end, weight in self._automaton.iter(folded) if len(self._automaton) else ():
            if weight is None:
                clean.add(end)
            else:
                found[end] = weight
        total = sum(w for end, w in found.items() if end not in clean)
        return math.log(1e-3 + total / (folded.count(" ") + 20))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.intercept))))

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", column: str = "text",
                  key: str = "doc_id", fit_rows: int = 6000, odds: float = 100.0, support: int = 6,
                  exceptions: tuple[str, ...] = ()) -> Lexicon:
    """The lexicon learned from documents whose ``key`` has a 0/1 ``label``.

    Fits on at most ``fit_rows`` labelled documents, picked by a hash of the
    key. A term needs ``odds`` times the share of toxic documents and must
    follow ``support`` different words in them; near copies are learned from
    once, so that they do not make the other words of a toxic text toxic. ``exceptions`` adds phrases that
    never count. Null keys and labels are ignored; without toxic examples the
    lexicon is empty and every score is near 0.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(fit_rows))
    rows = stored(docs.select(key, column).join(F.broadcast(picked), key).dropDuplicates([key])
                  .select(F.col(key).cast("string").alias("doc"), F.col("_label").alias("toxic"),
                          F.col(column).alias("text")), "toxicity")

    def pairs(texts: pa.Array) -> list:
        split = [fold(t or "").split() for t in texts.to_pylist()]
        return [[[{"word": w, "before": b} for b, w in {*zip(["", *s], s)}] for s in split]]

    pair = T.StructType([T.StructField("word", T.StringType()), T.StructField("before", T.StringType())])
    alone = (append_columns(rows, "text", [T.StructField("sketch", T.LongType())], sketch)
             .dropDuplicates(["toxic", "sketch"]))
    words = append_columns(alone, "text", [T.StructField("pairs", T.ArrayType(pair))], pairs, drop=("text",))
    starts = F.array_distinct(F.concat(
        F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: F.substring("p.word", F.lit(1), n)),
        F.array(F.concat("p.word", F.lit(" ")))))
    terms = (words.select("doc", "toxic", F.explode("pairs").alias("p"))
             .select("doc", "toxic", "p.before", F.explode(starts).alias("term"))
             .where(F.length("term") >= SHORTEST))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    counts = (terms.groupBy("term", "before").agg(
                  F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
              .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"),
                                   F.count_if(F.col("bad") > 0).alias("places")))
    ratio = (F.col("bad") + 0.1) / bad / ((F.col("good") + 0.5) / good)
    kept = (counts.where((F.col("places") >= support) & (ratio >= odds))
            .select("term", F.log(ratio).alias("weight"), "good").orderBy("term"))
    found = {r["term"]: r for r in kept.collect()}
    shorter = lambda t: any(t[:n] in found for n in range(SHORTEST, len(t)))
    weights = {t: float(r["weight"]) for t, r in found.items() if not shorter(t)}
    phrases = list(exceptions)
    if mixed := [t for t in weights if found[t]["good"] > 0]:
        phrases += [f"{r['before']} {r['term']}" for r in
                    terms.where(F.col("term").isin(mixed) & (F.col("before") != "")).groupBy("before", "term")
                    .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count("*").alias("all"))
                    .where("bad = 0 and all >= 2").orderBy("before", "term").collect()]
    lexicon = Lexicon(weights, [" ".join(fold(p).split()) if p in exceptions else p for p in phrases])
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    dense = append_columns(rows, "text", [T.StructField("density", T.DoubleType())],
                           lambda texts: [[shared.value.density(t) for t in texts.to_pylist()]], drop=("text",))
    points = sorted((r["density"], r["toxic"]) for r in dense.select("density", "toxic").collect())
    x, y = (np.array(v, float) for v in zip(*points)) if points else (np.zeros(1), np.zeros(1))
    lexicon.slope, lexicon.intercept = logistic(x, y)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability (``name``) that a text is toxic. Null and
    empty texts hold no terms and score as clean."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(texts: pa.Array) -> list:
        return [[shared.value.score(t) for t in texts.to_pylist()]]

    return append_columns(docs, column, [T.StructField(name, T.DoubleType())], compute)
