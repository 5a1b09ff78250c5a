"""Keyed Parquet tables and CSV files written by jobs.

A feature block or feature set is written as a table keyed by the entity,
so later jobs join blocks by key rather than by row position. Rows are
sorted by key inside each file, which gives tight min/max statistics for
filter pushdown on the key without an extra shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_keyed_table(df: DataFrame, path: str, key: list[str] | str | None) -> None:
    """``key`` is None for rows that already come in the order of their key."""
    if key is None:
        df.write.mode("overwrite").parquet(path)
        return
    keys = [key] if isinstance(key, str) else list(key)
    df.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_block(df: DataFrame, root: str, name: str, key: list[str] | str) -> str:
    """Write a named block under ``root`` and return its path; read it back
    with ``read_block(spark, root, name)``."""
    path = os.path.join(root, name)
    write_keyed_table(df, path, key)
    return path


def read_block(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, name))


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> str:
    """Write CSV with a header and no index column. ``single_file`` funnels
    the rows through one task and is meant for small submission files. White
    space around values is kept."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", str(header).lower()) \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     key: list[str] | str | None) -> DataFrame:
    """Write ``df`` as a keyed table and return the table read back, so the
    caller's result is exactly what was stored."""
    write_keyed_table(df, path, key)
    return read_keyed_table(spark, path)
