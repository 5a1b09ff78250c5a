"""Jobs over the bid log and the rosters: encodings, splits, audits,
profiles and fold assignment. Each takes (spark, root) and returns a
DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import encoding, profiling, splits
from bidlens.operators.activity import auction_time_gaps as _auction_time_gaps
from bidlens.operators.ranking import ordered_positions
from bidlens.schema import ENTITY, LABEL
from bidlens.sources.tables import (bidders_with_bids, read_bids, read_labelled, read_scoring,
                                    read_table)


def ip_octets(spark: SparkSession, root: str) -> DataFrame:
    return encoding.bid_ip_octets(read_bids(spark, root))


def zscored_bid_times(spark: SparkSession, root: str) -> DataFrame:
    return encoding.zscored_times(read_bids(spark, root))


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    return encoding.category_codes(read_bids(spark, root)).select("column_name", "value", "code")


def bid_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return encoding.one_hot_long(read_bids(spark, root))


def bid_event_vectors(spark: SparkSession, root: str) -> DataFrame:
    return encoding.event_vector_entries(read_bids(spark, root))


def labelled_bids(spark: SparkSession, root: str) -> DataFrame:
    return splits.labelled_bid_rows(read_bids(spark, root), read_labelled(spark, root))


def roster_bidders_without_bids(spark: SparkSession, root: str) -> DataFrame:
    return splits.roster_without_bids(read_bids(spark, root), read_labelled(spark, root),
                                      read_scoring(spark, root))


def sorted_bidders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bidders with bids and their 0-based position in ascending
    key order (distributed ranking, no single-task window)."""
    ids = bidders_with_bids(read_bids(spark, root))
    return ordered_positions(ids, [], [ENTITY]).select(ENTITY, "position")


def preview_bids(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return profiling.preview_bids(read_bids(spark, root), n)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    names = ["bids", "labelled_bidders", "scoring_bidders", "model_scores"]
    return profiling.table_profile({n: read_table(spark, root, n) for n in names})


def bid_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(read_bids(spark, root))


def ips_per_bidder_auction(spark: SparkSession, root: str) -> DataFrame:
    return profiling.ips_per_bidder_auction(read_bids(spark, root))


def auctions_per_country_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.auctions_per_country_stats(read_bids(spark, root))


def multi_country_auctions(spark: SparkSession, root: str) -> DataFrame:
    return profiling.multi_country_auctions(read_bids(spark, root))


def auction_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _auction_time_gaps(read_bids(spark, root))


def labelled_bidders_with_bids(spark: SparkSession, root: str) -> DataFrame:
    return splits.labelled_with_bids(read_bids(spark, root), read_labelled(spark, root))


def unlabelled_bidders_with_bids(spark: SparkSession, root: str) -> DataFrame:
    return splits.unlabelled_with_bids(read_bids(spark, root), read_labelled(spark, root))


def label_base_rate(spark: SparkSession, root: str) -> DataFrame:
    return splits.label_base_rate(read_bids(spark, root), read_labelled(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return splits.class_weights(read_bids(spark, root), read_labelled(spark, root))


def stratified_fold_ids(train: DataFrame, k: int = 10) -> DataFrame:
    """Assign k folds per class without shuffling: within each outcome,
    bidders in ascending key order are cut into k contiguous runs, the first
    (n mod k) runs one longer. Positions come from distributed ranking."""
    ranked = ordered_positions(train.select(ENTITY, LABEL), [LABEL], [ENTITY],
                               position="p", total="n_c")
    q = F.floor(F.col("n_c") / k)
    r = F.col("n_c") - q * k
    long_runs = r * (q + 1)
    fold = (F.when(F.col("p") < long_runs, F.floor(F.col("p") / (q + 1)))
            .otherwise(r + F.floor((F.col("p") - long_runs) / q)))
    return ranked.select(ENTITY, LABEL, fold.cast("int").alias("fold"))


def stratified_folds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    train = splits.labelled_with_bids(read_bids(spark, root), read_labelled(spark, root))
    return stratified_fold_ids(train, k)


def approx_bidder_diversity(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_bidder_diversity(read_bids(spark, root))


def approx_bid_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_bid_count_quantiles(read_bids(spark, root))


def late_bid_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.late_bids(read_bids(spark, root))


def shared_address_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shared_address_profile(read_bids(spark, root))
