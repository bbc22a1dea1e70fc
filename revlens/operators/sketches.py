"""Approximate and sampled answers with bounded memory per group.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size buffer per group that merges across
map partitions, so a hot product costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.sentiment import label_sentiment


def approx_distinct_words(tokens: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated number of distinct words per product (HyperLogLog++, ``relative_sd`` error)."""
    return (tokens.groupBy("product_name")
            .agg(F.approx_count_distinct("word", relative_sd).cast("long").alias("est_distinct_words")))


def heavy_hitter_words(tokens: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of a sentiment's token occurrences.

    Counts come from a map-side-combined aggregate, so the reported counts
    are exact; the per-sentiment totals are three rows joined back.
    """
    counts = tokens.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("sentiment").agg(F.sum("est_count").alias("total"))
    return (counts.join(F.broadcast(totals), "sentiment")
            .where(F.col("est_count") >= F.col("total") * share)
            .select("sentiment", "word", "est_count"))


def length_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of text length (code points) per product."""
    q = F.percentile_approx(F.length("review_text"), [0.5, 0.9, 0.99], accuracy)
    return (reviews.where(F.col("review_text").isNotNull())
            .groupBy("product_name").agg(q.alias("q"))
            .select("product_name", F.col("q")[0].alias("p50_chars"), F.col("q")[1].alias("p90_chars"),
                    F.col("q")[2].alias("p99_chars")))


def sampled_sentiment_mix(reviews: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Sentiment shares estimated from a random sample of the rows of a Parquet table.

    A row is drawn by a hash of the seed, its file's name and its place in
    the file, so the same seed and files give the same sample however the
    scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chance = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    sampled = label_sentiment(reviews.where(chance < fraction))
    per = sampled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("sampled_rows"))
    everything = Window.partitionBy()
    return per.withColumn("est_share", F.col("sampled_rows") / F.sum("sampled_rows").over(everything))
