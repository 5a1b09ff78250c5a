"""bidlens: per-bidder behaviour features, models and scoring on Spark."""
