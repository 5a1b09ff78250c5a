"""Document fingerprints by I-Match with randomised lexicons.

Very common terms say little about a document and very rare ones change with
every edit. Only terms within a band of document frequencies are kept. The
distinct kept terms of a document are sorted and hashed, once for the whole
lexicon and once for each of many random subsets of it: an edit spoils the
subsets that hold a changed term and leaves the others as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fingerprint holds one number per subset: the subset's own in the upper half,
# the hash of its terms in the lower half. Subset 0 is the whole lexicon.
# The first 6 bits of a term's hash deal it to one of 64 subsets, so every term
# is in one. Long texts also share sparser subsets, as (density, how many, first bit).
DENSE_BITS = 6
SPARSE = [(256, 24, 0), (1024, 24, 8)]


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))


def learn_band(docs: DataFrame, column: str = "text", least: float = 0.001, most: float = 0.1) -> DataFrame:
    """The lexicon: hashes of the terms that ``least`` to ``most`` of all
    documents contain.

    A document of n distinct terms can put no more than n / ``least`` terms
    over the threshold, so the lexicon does not grow with the corpus.
    """
    n = docs.count()
    # the outer form, as Spark would split the texts twice to rule out empty arrays for the other
    terms = docs.select(F.explode_outer(distinct_terms(F.col(column))).alias("term")).where("term <> ''")
    return (terms.groupBy(F.xxhash64("term").alias("term")).count()
            .where((F.col("count") >= max(2, least * n)) & (F.col("count") <= max(2, most * n))).select("term"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _print(subset: Column, terms: Column) -> Column:
    return F.shiftleft(subset.cast("long"), 32).bitwiseOR(F.xxhash64(terms).bitwiseAND(F.lit(0xFFFFFFFF)))


def _dense(terms: Column) -> Column:
    """Prints of the subsets that sorted ``terms`` fall into: runs of equal first bits."""
    subset = lambda at: F.shiftright(F.get(terms, at), 64 - DENSE_BITS)
    places = F.sequence(F.lit(0), F.size(terms) - 1)
    starts = F.filter(places, lambda at: (at == 0) | (subset(at) != subset(at - 1)))
    return _with(starts, lambda starts: F.transform(starts, lambda at, i: _print(
        subset(at) + (1 << DENSE_BITS - 1) + 1,
        F.slice(terms, at + 1, F.coalesce(F.get(starts, i + 1), F.size(terms)) - at))))


def _sparse(terms: Column, density: int, count: int, bit: int, first: int) -> Column:
    subset = lambda term: F.shiftright(term, bit).bitwiseAND(F.lit(density - 1))
    return _with(F.filter(terms, lambda t: subset(t) < count), lambda some: F.transform(
        F.array_distinct(F.transform(some, subset)),
        lambda i: _print(i + first, F.filter(some, lambda t: subset(t) == i))))


def fingerprint(texts: DataFrame, lexicon: DataFrame, keys: list[str], column: str = "text",
                also: tuple[str, ...] = (), most_broadcast: int = 2_000_000) -> DataFrame:
    """(``keys``, ``also``, ``prints``): a number for the whole lexicon and for each of its
    subsets of which a text has terms. Rows of equal keys must be equal in their
    texts and the columns in ``also``, which are only carried along. A text without kept 
    terms, null and empty included, has one print, of the text itself.

    Where the ``keys`` include the columns by which ``texts`` are dealt to
    tasks, nothing is shuffled, unless ``lexicon`` (stored, as it is read twice)
    has over ``most_broadcast`` terms of 8 bytes: then the terms are.
    """
    # The empty term, which no subset holds, keeps texts without kept terms and brings all that the text has but once.
    kept = lexicon.select(F.col("term").alias("_kept")).union(lexicon.sparkSession.range(1).select(F.xxhash64(F.lit(""))))
    if lexicon.count() <= most_broadcast:
        kept = F.broadcast(kept)
    text = F.coalesce(column, F.lit(""))
    found = (texts.select(*keys, F.struct(F.xxhash64(text).alias("_text"), *also).alias("_once"),
                          F.array_union(distinct_terms(text), F.array(F.lit(""))).alias("_all"))
             .select(*keys, "_once", F.explode_outer("_all").alias("_term"))
             .select(*keys, F.when(F.col("_term") == "", F.col("_once")).alias("_once"), F.xxhash64("_term").alias("_term"))
             .join(kept, F.col("_term") == F.col("_kept"))
             .groupBy(*keys).agg(F.max("_once").alias("_once"),
                                 F.collect_list(F.when(F.col("_once").isNull(), F.col("_term"))).alias("_terms")))
    first, sparse = (1 << DENSE_BITS) + 1, []
    for density, count, bit in SPARSE:
        sparse.append((density, count, bit, first))
        first += count
    prints = _with(F.sort_array("_terms"), lambda terms: F.concat(
        F.array(_print(F.lit(0), terms)), _dense(terms), *[_sparse(terms, *of) for of in sparse]))
    alone = F.array(_print(F.lit(0), F.col("_once._text")))
    return found.select(*keys, *[F.col(f"_once.{c}") for c in also], F.when(F.size("_terms") > 0, prints).otherwise(alone).alias("prints"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets of which either text has terms."""
    subsets = F.array_distinct(F.transform(F.array_union(a, b), lambda p: F.shiftright(p, 32)))
    return F.size(F.array_intersect(a, b)) / F.size(subsets)
