"""Corpus jobs over the tables in a folder, one per operator, with the
settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.overlap import benchmark_overlap
from bidlens.llm.packing import pack_documents
from bidlens.llm.pitman_yor import score_texts
from bidlens.llm.privacy import KINDS, sanitize
from bidlens.llm.quality import fit_quality, score_quality
from bidlens.llm.simhash import near_duplicates
from bidlens.llm.token_counts import count_tokens
from bidlens.llm.toxicity import learn_lexicon, score_toxicity
from bidlens.llm.whitening import whiten
from bidlens.sources.tables import read_table


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in training sequences of 4,096 tokens: one row per piece,
    with its place in the document and in the sequence."""
    pieces = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def held_out() -> Column:
    """Marks the fifth of the documents whose labels no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability of good quality and the verdict at 0.3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~held_out()))
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability of being toxic and the verdict at 0.5."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, root, "labels").where(~held_out()))
    return (score_toxicity(docs, lexicon)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log probability under a language model learned from
    six sevenths of the documents, and under plain word counts."""
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select("doc_id", "text", F.coalesce(rest == 2, F.lit(False)).alias("held_out")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of personal data by kind, a digest of where it
    stands, and all spans, those of disclosing terms included."""
    found = sanitize(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(of(KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in passages of ten or more words
    shared with benchmark items, and which items those are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Per document: its bytes and tokens, and whether it has over ``limit``
    tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, tokenizer).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per vector and each of the 32 strongest components: the whitened value."""
    found = whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
