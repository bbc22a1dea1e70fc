"""Rating -> sentiment -> tokens -> word counts: the heart of the summary transform.

Each step is a DataFrame -> DataFrame function over native expressions, so
the whole chain from the Parquet scan to the partial aggregate runs in one
whole-stage-codegen span; the only shuffle is the count's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.keys import product_from_path
from revlens.functions.ratings import rating_int, sentiment_of
from revlens.functions.text import STOP_WORDS, is_token, word_pieces


def with_product(reviews: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ``product_name``, the stem of the review's raw file key."""
    return reviews.withColumn("product_name", product_from_path(key_col))


def label_sentiment(reviews: DataFrame, rating_col: str = "star_rating") -> DataFrame:
    """Add ``rating_int`` and ``sentiment`` (positive > 3, neutral = 3, else negative)."""
    return (reviews
            .withColumn("rating_int", rating_int(rating_col))
            .withColumn("sentiment", sentiment_of("rating_int")))


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with product, integer rating and sentiment."""
    return label_sentiment(with_product(reviews))


def tokenize(labelled: DataFrame, text_col: str = "review_text", keep=("object_key", "review_seq"),
             stop_words=STOP_WORDS) -> DataFrame:
    """One row per surviving token occurrence, tagged with product and sentiment.

    Text is normalised (non-letters deleted, lower-cased), split on single
    spaces, and empty pieces and stop words are dropped. Null text gives no row.
    """
    cols = [*keep, "product_name", "sentiment"]
    return (labelled
            .select(*cols, F.explode(word_pieces(text_col)).alias("word"))
            .where(is_token("word", stop_words)))


def word_counts(tokens: DataFrame, keys=("product_name", "sentiment")) -> DataFrame:
    """Token occurrences per key and word (map-side partial count, then final count)."""
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("word_count"))
