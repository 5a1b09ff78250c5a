"""Laws of jobs whose output is not fixed exactly: approximate counts and
quantiles stay within their stated error, calibration maps are monotone and
in [0, 1], and the table profile agrees with plain counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidlens.plans import log_jobs, score_jobs
from bidlens.sources.tables import read_bids


def test_approx_diversity_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["bidder_id"]: r for r in log_jobs.approx_bidder_diversity(spark, root).collect()}
    bids = read_bids(spark, root)
    exact = bids.groupBy("bidder_id").agg(*[F.count_distinct(c).alias(c) for c in
                                            ["auction", "device", "country", "ip", "url"]])
    names = {"auction": "approx_auctions", "device": "approx_devices",
             "country": "approx_countries", "ip": "approx_ips", "url": "approx_urls"}
    for r in exact.collect():
        for c, a in names.items():
            est = approx[r["bidder_id"]][a]
            if r[c] == 0:
                assert est == 0
            else:
                assert abs(est - r[c]) <= 0.05 * r[c], (r["bidder_id"], c, est, r[c])


def test_approx_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["q"]: r["value"] for r in log_jobs.approx_bid_count_quantiles(spark, root).collect()}
    counts = sorted(r[0] for r in read_bids(spark, root).groupBy("bidder_id")
                    .agg(F.count_distinct("bid_id")).select(F.col("count(DISTINCT bid_id)"))
                    .collect())
    n = len(counts)
    for q, v in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_calibration_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (score_jobs.isotonic_calibration, score_jobs.sigmoid_calibration):
        rows = sorted((r["prediction"], r["calibrated"]) for r in job(spark, root).collect())
        assert all(0.0 <= c <= 1.0 for _, c in rows)
        assert all(b[1] >= a[1] - 1e-12 for a, b in zip(rows, rows[1:])), job.__name__


def test_table_profile_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    prof = log_jobs.table_profile(spark, root).collect()
    bids = spark.read.parquet(os.path.join(root, "bids.parquet"))
    rows = [r for r in prof if r["table_name"] == "bids"]
    assert len(rows) == 9
    assert {r["n_rows"] for r in rows} == {bids.count()}
    assert {r["n_distinct_rows"] for r in rows} == {bids.distinct().count()}
    types = {r["column_name"]: r["data_type"] for r in prof if r["table_name"] == "model_scores"}
    assert types == {"run": "string", "bidder_id": "string", "fold": "int",
                     "prediction": "double", "scored_at": "timestamp"}
