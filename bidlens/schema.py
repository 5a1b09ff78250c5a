"""Column names and schemas of the auction tables.

The bid log is one row per bid; ``bidder_id`` is the entity every feature is
keyed on. The five "dimensions" are the categorical columns whose diversity
inside a bidder's activity is profiled.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "bidder_id"
EVENT_ID = "bid_id"
TIME = "time"
LABEL = "outcome"

# Dimensions used by the pairwise diversity and distinct-time features, in
# the order their feature columns are listed.
DIMENSIONS = ["auction", "country", "url", "ip", "device"]

# Columns whose non-NULL bid counts form the totals block, in column order.
TOTALS_COLUMNS = ["auction", "merchandise", "device", "country", "url", "ip"]

# Categorical columns that are label- and one-hot encoded, in vector order.
CATEGORICAL_COLUMNS = ["auction", "merchandise", "device", "country", "url"]

# Columns profiled per bidder as shares of their bids.
PROFILE_COLUMNS = ["auction", "merchandise", "device", "country"]

BID_COLUMNS = ["bid_id", "bidder_id", "auction", "merchandise", "device",
               "time", "country", "ip", "url"]

BID_SCHEMA = T.StructType([
    T.StructField("bid_id", T.LongType()),
    T.StructField("bidder_id", T.StringType()),
    T.StructField("auction", T.StringType()),
    T.StructField("merchandise", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
])

LABELLED_SCHEMA = T.StructType([
    T.StructField("bidder_id", T.StringType()),
    T.StructField("payment_account", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("outcome", T.DoubleType()),
])

SCORING_SCHEMA = T.StructType([
    T.StructField("bidder_id", T.StringType()),
    T.StructField("payment_account", T.StringType()),
    T.StructField("address", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("bidder_id", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])
