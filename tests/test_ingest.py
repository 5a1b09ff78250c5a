"""Ingestion from delimited files with and without a header: invalid rows
go to the quarantine with a reason, copies collapse, and a rerun gives the
same table. The rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

from bidlens.plans.ingest import ingest_bids, validate_bids, validate_rosters
from bidlens.schema import BID_SCHEMA, LABELLED_SCHEMA, SCORING_SCHEMA

ROWS = [
    "1,b1,a1,mobile,phone1,100,us,1.2.3.4,u1",
    "2,b1,a1,mobile,phone1,120,,1.2.3.4,u1",
    "2,b1,a1,mobile,phone1,120,,1.2.3.4,u1",
    "3,,a1,mobile,phone1,130,us,1.2.3.4,u1",
    "4.5,b2,a2,home goods,phone2,140,de, 1.2.3.4 ,u2",
    "5,b2,a2,home goods,phone2,abc,de,unknown,u2",
    "6,b2,a2,Home Goods ,phone2,150,de,1.2.3,u2",
]
HEADER = "bid_id,bidder_id,auction,merchandise,device,time,country,ip,url"


def write_csv(folder, header):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("\n".join(([HEADER] if header else []) + ROWS) + "\n")
    return folder


def test_ingest_csv_with_and_without_header(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    for header in (True, False):
        src = write_csv(os.path.join(base, f"src_{header}"), header)
        out = os.path.join(base, f"out_{header}")
        clean = ingest_bids(spark, base, out_dir=out, fmt="csv", header=header, source=src)
        first = sorted(clean.collect())
        rows = {r["bid_id"]: r for r in first}
        assert sorted(rows) == [1, 2, 6]
        assert rows[2]["country"] is None and rows[6]["merchandise"] == "Home Goods "
        reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine"))
                         .collect())
        assert reasons == ["bid_id is not a whole number", "missing bidder_id",
                           "time is not a whole number"]
        again = ingest_bids(spark, base, out_dir=out, fmt="csv", header=header, source=src)
        assert sorted(again.collect()) == first


def test_roster_conflicts_are_quarantined(spark):
    labelled = spark.createDataFrame(
        [("x", "p1", "a1", 1.0), ("x", "p1", "a1", 1.0), ("y", "p2", "a2", 0.0),
         ("y", "p2", "a2", 1.0), ("z", "p3", "a3", 2.0), ("w", "p4", "a4", 0.0)], LABELLED_SCHEMA)
    scoring = spark.createDataFrame([("w", "p4", "a4"), ("v", "p5", "a5")], SCORING_SCHEMA)
    clean, quarantine = validate_rosters(labelled, scoring)
    assert sorted((r["bidder_id"], r["roster"]) for r in clean.collect()) == [
        ("v", "scoring"), ("x", "labelled")]
    assert {r["bidder_id"] for r in quarantine.collect()} == {"y", "z", "w"}


def test_copies_are_dealt_out_before_they_are_dropped(spark):
    raw = spark.createDataFrame([(1, "A", "a", "m", "d", 5, "us", "i", "u")] * 3, BID_SCHEMA)
    clean, _ = validate_bids(raw)
    assert clean.count() == 1
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
