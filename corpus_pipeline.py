"""Cleans the documents of a corpus and packs them into training sequences.

Each stage reads what the stage before it wrote and returns the documents it
keeps; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.jobs import default_tokenizer
from bidlens.llm.overlap import benchmark_overlap
from bidlens.llm.packing import pack_documents
from bidlens.llm.privacy import redact, sanitize
from bidlens.llm.quality import fit_quality, score_quality
from bidlens.llm.scan import stored
from bidlens.llm.simhash import near_duplicates
from bidlens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject (score 0.3 or more)."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, name="_score").where("_score >= 0.3").drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.
    Repeated rows of it count as copies; rows without an id stay."""
    groups = near_duplicates(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and what discloses it replaced."""
    clean = redact(sanitize(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training sequences of 4,096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [("quality classifier", drop_low_quality), ("SimHash near-dedup", drop_near_duplicates),
          ("benchmark decontamination", drop_contaminated), ("PII", remove_personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
