"""Per-product and per-value profiles of landed reviews.

All are single-pass aggregates over labelled reviews: per-row facts such
as "yields a token" or "number of deleted characters" are computed with
array and string expressions in the row, so no explode or join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE
from revlens.functions.text import deleted_char_count, is_blank, token_array

PLAIN_RATINGS = ("1", "2", "3", "4", "5")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def rating_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per product and integer rating; unreadable ratings form the null group."""
    return labelled.groupBy("product_name", "rating_int").agg(F.count(F.lit(1)).alias("n_reviews"))


def sentiment_mix(labelled: DataFrame) -> DataFrame:
    """Per product: rows per sentiment, unrated rows and the positive share."""
    sent = F.col("sentiment")
    return (labelled.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 _count_if(sent == POSITIVE).alias("n_positive"),
                 _count_if(sent == NEUTRAL).alias("n_neutral"),
                 _count_if(sent == NEGATIVE).alias("n_negative"),
                 _count_if(F.col("rating_int").isNull()).alias("n_unrated"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_reviews")))


def invalid_rating_values(labelled: DataFrame) -> DataFrame:
    """Each raw rating value other than a plain '1'..'5', with what labelling makes of it."""
    raw = F.col("star_rating")
    return (labelled.where(raw.isNull() | ~raw.isin(*PLAIN_RATINGS))
            .groupBy("star_rating")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.first("rating_int").alias("rating_int"),
                 F.first("sentiment").alias("sentiment")))


def products_without_keywords(labelled: DataFrame) -> DataFrame:
    """Products whose reviews yield no token at all."""
    has_token = F.size(token_array("review_text")) > 0
    return (labelled.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 _count_if(F.col("review_text").isNull()).alias("n_null_text"),
                 F.max(F.coalesce(has_token, F.lit(False))).alias("any_token"))
            .where(~F.col("any_token"))
            .drop("any_token"))


def review_length_profile(labelled: DataFrame) -> DataFrame:
    """Per product: row counts, missing and blank texts, lengths and surviving tokens."""
    text = F.col("review_text")
    return (labelled.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 _count_if(text.isNull()).alias("n_null_text"),
                 _count_if(is_blank(text)).alias("n_blank_text"),
                 F.avg(F.length(text)).alias("avg_chars"),
                 F.max(F.length(text)).alias("max_chars"),
                 F.sum(F.coalesce(F.size(token_array(text)), F.lit(0))).cast("long").alias("n_tokens")))


def normalization_loss(labelled: DataFrame) -> DataFrame:
    """Per product: code points of all texts and how many normalisation deletes."""
    text = F.col("review_text")
    return (labelled.groupBy("product_name")
            .agg(F.sum(F.length(text)).cast("long").alias("n_chars"),
                 F.sum(deleted_char_count(text)).cast("long").alias("n_deleted"))
            .withColumn("n_chars", F.coalesce("n_chars", F.lit(0).cast("long")))
            .withColumn("n_deleted", F.coalesce("n_deleted", F.lit(0).cast("long")))
            .withColumn("deleted_share",
                        F.when(F.col("n_chars") > 0, F.col("n_deleted") / F.col("n_chars"))))


def most_criticized_products(mix: DataFrame, min_reviews: int = 20, k: int = 100) -> DataFrame:
    """Top k products by negative share among those with at least ``min_reviews`` rows.

    The global ranking window gets a partial top-k before its single-
    partition exchange, so only k rows per map partition move.
    """
    win = Window.orderBy(F.desc("negative_share"), F.desc("n_reviews"), F.asc("product_name"))
    return (mix.where(F.col("n_reviews") >= min_reviews)
            .withColumn("negative_share", F.col("n_negative") / F.col("n_reviews"))
            .withColumn("rank", F.row_number().over(win))
            .where(F.col("rank") <= k)
            .select("rank", "product_name", "n_reviews", "n_negative", "negative_share"))


def duplicate_landed_rows(labelled: DataFrame) -> DataFrame:
    """Per product: rows, distinct rows, rows landed more than once and the extra copies.

    A repeat is an exact copy of (object_key, review_seq, star_rating,
    review_text); every count over landed rows includes the extra copies.
    """
    copies = (labelled.groupBy("product_name", "object_key", "review_seq", "star_rating", "review_text")
              .agg(F.count(F.lit(1)).alias("copies")))
    return (copies.groupBy("product_name")
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 _count_if(F.col("copies") > 1).alias("n_repeated_rows"),
                 F.sum(F.col("copies") - 1).cast("long").alias("n_extra_rows")))
