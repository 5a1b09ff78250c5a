"""Finds personal data and the words that give it away.

Email and network addresses, payment cards and phone numbers are found by
their form. Other words can reveal them even after removal: a name that occurs
only in texts with one address tells which address stood there. How much a term
discloses an entity is their pointwise mutual information over the corpus's
documents as a share of the entity's own information: 1 when the term determines
the entity. Terms past one threshold are generalised, past a higher one removed,
wherever they occur.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.scan import append_columns, find_words, lists, stored, word_bytes

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Terms are runs of letters; every character beyond ASCII counts as one.
TERM = re.compile(r"[A-Za-z\u0080-\U0010FFFF]{3,}")
TERM_SEPARATORS = [b for b in range(128) if not chr(b).isalpha()]
NEAR_CHARACTERS = 60

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])
FOUND = T.StructType([T.StructField("entity", T.LongType()), T.StructField("place", T.LongType())])


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def find_personal(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by kind and then start."""
    found = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _entities(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Each piece of personal data with a digest of the terms around it."""
    rows = []
    for _, start, end in spans:
        low, high = max(0, start - NEAR_CHARACTERS), min(len(text), end + NEAR_CHARACTERS)
        near = [m[0].lower() for m in TERM.finditer(text, low, high)
                if (low == 0 or m.start() > low) and (high == len(text) or m.end() < high)
                and not any(m.start() < e and s < m.end() for _, s, e in spans)]
        rows.append({"entity": xxhash.xxh64_intdigest(text[start:end].lower()) >> 1,
                     "place": xxhash.xxh64_intdigest(" ".join(near)) >> 1})
    return rows


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a space for each piece of personal data."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        out.append(text[at:max(at, start)])
        at = max(at, end)
    return " ".join([*out, text[at:]])


def _distinct_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text, and the texts' offsets."""
    words = find_words(pa.array(texts, pa.string()), word_bytes(TERM_SEPARATORS))
    of = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    order = np.lexsort((words.hashes, of))
    terms, of = words.hashes[order], of[order]
    new = np.r_[True, (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])][:terms.size]
    return terms[new].view(np.int64), np.searchsorted(of[new], np.arange(len(texts) + 1))


def document_terms(docs: DataFrame, column: str) -> DataFrame:
    """(``text_key``, ``found``, ``terms``): per document the digest of its text,
    its personal data and its distinct other terms."""
    def find(texts: pa.Array) -> list:
        texts = [t or "" for t in texts.to_pylist()]
        spans = [find_personal(t) for t in texts]
        terms, offsets = _distinct_terms([_without(t, s) if s else t for t, s in zip(texts, spans)])
        return [[_entities(t, s) for t, s in zip(texts, spans)], lists(offsets, pa.array(terms))]

    keyed = docs.select(F.col(column).alias("text"), F.sha2(column, 256).alias("text_key"))
    return append_columns(keyed, "text", [T.StructField("found", T.ArrayType(FOUND)),
                                          T.StructField("terms", T.ArrayType(T.LongType()))], find, drop=("text",))


def disclosing_terms(rows: DataFrame, n_docs: int, least_places: int, generalise: float) -> DataFrame:
    """(``term``, ``share``): terms that disclose an entity, with the largest
    mutual information of the two as a share of the entity's information.
    Pairs need ``least_places`` different surroundings of the entity, so copies
    of one text prove nothing."""
    mentions = stored(rows.where(F.size("found") > 0).withColumn("doc", F.monotonically_increasing_id())
                      .select("doc", "found", "terms"), "privacy")
    places = mentions.select("doc", F.inline(F.array_distinct("found")))
    entities = (places.groupBy("entity").agg(F.count_distinct("doc").alias("n_entity"), F.count_distinct("place").alias("places"))
                .where(F.col("places") >= least_places).drop("places"))
    # one row per surrounding; the first of a document counts the document
    first = F.row_number().over(Window.partitionBy("doc", "entity").orderBy("place")) == 1
    seen = places.join(entities.select("entity"), "entity").withColumn("first", first.cast("int"))
    pairs = stored(seen.join(mentions.select("doc", "terms"), "doc").select("entity", "place", "first", F.explode("terms").alias("term"))
                   .groupBy("entity", "term").agg(F.sum("first").alias("together"), F.count_distinct("place").alias("places"))
                   .where(F.col("places") >= least_places), "privacy")
    counts = (rows.select(F.explode("terms").alias("term")).join(pairs.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.count("*").alias("n_term")))
    total = float(max(1, n_docs))
    information = F.log(F.lit(total) / F.col("n_entity"))
    mutual = F.log(F.col("together") * total / (F.col("n_term") * F.col("n_entity")))
    return (pairs.join(entities, "entity").join(counts, "term")
            .groupBy("term").agg(F.max(mutual / F.greatest(information, F.lit(1e-9))).alias("share"))
            .where(F.col("share") >= generalise))


def _redact(text: str, spans: list[dict]) -> str:
    """The text with each run of overlapping spans replaced by its first kind;
    removed terms leave nothing."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out.append(text[at:span["start"]])
            out.append("" if span["kind"] == "removed" else f"[{span['kind'].upper()}]")
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def sanitize(docs: DataFrame, column: str = "text", least_places: int = 3, generalise: float = 0.8,
             remove: float = 0.95) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end in code points): personal data
    by kind and start, then the terms that disclose it, as ``term`` where they
    are to be generalised and ``removed`` where they are to go.

    Null and empty texts have no spans. ``spans`` replaces an input column of
    its name. See ``redact`` for the cleaned texts.
    """
    rows = document_terms(docs, column)
    shares = stored(disclosing_terms(rows, docs.count(), least_places, generalise), "privacy")
    telling = stored(rows.select("text_key", F.explode("terms").alias("term")).join(shares, "term").groupBy("text_key")
                     .agg(F.collect_set("term").alias("_terms"), F.collect_set(F.when(F.col("share") >= remove, F.col("term"))).alias("_gone")),
                     "privacy")

    def find(texts: pa.Array, terms: pa.Array, gone: pa.Array) -> list:
        found = []
        for text, known, removed in zip(texts.to_pylist(), terms.to_pylist(), gone.to_pylist()):
            spans = find_personal(text or "")
            if known:
                known, removed, taken = set(known), set(removed), sorted((s, e) for _, s, e in spans)
                words, at, free = [], 0, 0
                for m in TERM.finditer(text):
                    while at < len(taken) and taken[at][0] < m.end():
                        free, at = max(free, taken[at][1]), at + 1
                    if m.start() >= free:
                        words.append(m)
                hashes = find_words(pa.array([m[0] for m in words], pa.string()), word_bytes(TERM_SEPARATORS)).hashes
                spans += sorted(("removed" if h in removed else "term", *m.span())
                                for m, h in zip(words, hashes.view(np.int64).tolist()) if h in known)
            found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
        return [found]

    keyed = docs.withColumn("_key", F.sha2(column, 256))
    joined = keyed.join(telling.withColumnRenamed("text_key", "_key"), "_key", "left")
    return append_columns(joined, column, [T.StructField("spans", T.ArrayType(SPAN))], find,
                          drop=("_key", "_terms", "_gone"), also=("_terms", "_gone"))


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the ``spans`` of their texts replaced by kinds in brackets,
    less the spans. Null texts stay null."""
    def clean(texts: pa.Array, spans: pa.Array) -> list:
        return [[t if not s else _redact(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())]]

    done = append_columns(docs, column, [T.StructField("_clean", T.StringType())], clean, drop=("spans",), also=("spans",))
    return done.withColumn(column, F.col("_clean")).drop("_clean")
