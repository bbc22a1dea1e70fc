"""Approximate queries: distinct words, heavy hitters, length quantiles, sampled shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import sketches as sk
from revlens.operators.sentiment import with_product
from revlens.plans import reviews as rv
from revlens.sources.tables import read_table


def approx_distinct_words(spark: SparkSession, tables_dir: str, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct words per product, from a fixed-size sketch per product."""
    return sk.approx_distinct_words(rv.tokens(spark, tables_dir), relative_sd)


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words that make up at least ``share`` of a sentiment's token occurrences."""
    return sk.heavy_hitter_words(rv.tokens(spark, tables_dir), share)


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per product."""
    return sk.length_quantiles(with_product(read_table(spark, tables_dir, "reviews")), accuracy)


def sampled_sentiment_mix(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """Catalogue-wide sentiment shares estimated from a one-percent row sample."""
    return sk.sampled_sentiment_mix(read_table(spark, tables_dir, "reviews"), fraction, seed)
