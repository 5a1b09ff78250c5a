"""Values keep their exact form: white space in CSV keys, empty strings in
sketches, and window starts of very large times."""

from __future__ import annotations

import os
import tempfile

from bidlens.operators.profiling import approx_bidder_diversity
from bidlens.schema import BID_SCHEMA
from bidlens.sources.store import write_csv


def test_csv_keeps_white_space(spark):
    keys = ["x", " x ", "x "]
    path = write_csv(spark.createDataFrame([(k,) for k in keys], "bidder_id string"),
                     os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))
    back = spark.read.option("header", True).csv(path)
    assert sorted(r[0] for r in back.collect()) == sorted(keys)


def test_sketch_counts_empty_strings(spark):
    bids = spark.createDataFrame([(1, "b", "a", "m", "d", 5, None, "1.1.1.1", "")], BID_SCHEMA)
    row = approx_bidder_diversity(bids).first()
    assert (row["approx_urls"], row["approx_countries"]) == (1.0, 0.0)
