"""Shared fixtures: one local Spark session with its own checkpoint folder,
and the folder of test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bids", "labelled_bidders", "scoring_bidders", "model_scores"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="bidlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(folder, "checkpoints"))
               .config("spark.bidlens.outputDir", os.path.join(folder, "output"))
               .getOrCreate())
    session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Same multiset of rows; floats equal within a relative or absolute
    tolerance (NaN equals NaN)."""
    def value(x):
        return x.item() if hasattr(x, "item") else x

    def sort_key(r):
        out = []
        for x in r:
            x = value(x)
            if isinstance(x, float):
                out.append((1, "f", float(f"{x:.6g}") if x == x else 0.0))
            elif x is None:
                out.append((0, "", 0))
            else:
                out.append((1, type(x).__name__, x))
        return tuple(out)

    a = sorted((tuple(value(x) for x in r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(value(x) for x in r) for r in duck_rows), key=sort_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif x != x and y != y:
                    continue
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True
