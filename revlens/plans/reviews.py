"""Queries over the landed reviews table: labels, tokens, counts, keywords, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import keywords as kw
from revlens.operators import aspects, phrases, profiles
from revlens.operators import duplicates as dup
from revlens.operators.sentiment import labelled_reviews, tokenize, word_counts
from revlens.session import materialize
from revlens.sources.tables import read_table


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_reviews(read_table(spark, tables_dir, "reviews"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(labelled(spark, tables_dir))


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(tokens(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products with at least one landed review row."""
    return labelled(spark, tables_dir).select("product_name").distinct()


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed review with its integer rating and sentiment label."""
    return labelled(spark, tables_dir).select(
        "object_key", "review_seq", "product_name", "star_rating", "rating_int", "sentiment")


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per surviving word token of every landed review."""
    return tokens(spark, tables_dir).select("object_key", "review_seq", "product_name", "sentiment", "word")


def sentiment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per product, sentiment and word."""
    return counts(spark, tables_dir).select("product_name", "sentiment", "word", "word_count")


def keywords_by_max_count(spark: SparkSession, tables_dir: str, max_count: int = 10) -> DataFrame:
    """The rare-word keyword rule: words counted at most ``max_count`` times."""
    return kw.keywords_by_max_count(counts(spark, tables_dir), max_count).select(
        "product_name", "sentiment", "word", "word_count")


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words per product and sentiment, ties broken by word."""
    return kw.top_keywords(counts(spark, tables_dir), k).select(
        "product_name", "sentiment", "rank", "word", "word_count")


def top_keywords_with_ties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent words per product and sentiment, all ties at the cut-off kept."""
    return kw.top_keywords(counts(spark, tables_dir), k, ties="keep").select(
        "product_name", "sentiment", "word", "word_count", "rank")


def keyword_lists(spark: SparkSession, tables_dir: str, max_count: int = 10) -> DataFrame:
    """Per product, the three keyword lists the summary transform selects."""
    selected = kw.keywords_by_max_count(counts(spark, tables_dir), max_count)
    return kw.keyword_lists(selected, products(spark, tables_dir))


def products_without_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with reviews whose texts yield no token."""
    return profiles.products_without_keywords(labelled(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows per product and integer rating."""
    return profiles.rating_distribution(labelled(spark, tables_dir))


def sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product sentiment counts and positive share."""
    return profiles.sentiment_mix(labelled(spark, tables_dir))


def invalid_rating_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating values other than a plain 1 to 5 and what they become."""
    return profiles.invalid_rating_values(labelled(spark, tables_dir))


def review_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product counts of missing and blank texts, lengths and tokens."""
    return profiles.review_length_profile(labelled(spark, tables_dir))


def normalization_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product share of characters the word normalisation deletes."""
    return profiles.normalization_loss(labelled(spark, tables_dir))


def most_criticized_products(spark: SparkSession, tables_dir: str,
                             min_reviews: int = 20, k: int = 100) -> DataFrame:
    """The products with the largest negative share among those with enough reviews."""
    return profiles.most_criticized_products(profiles.sentiment_mix(labelled(spark, tables_dir)),
                                             min_reviews, k)


def negated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words right after a negator, per product and sentiment."""
    return phrases.negated_words(labelled(spark, tables_dir))


def sentiment_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent surviving token pairs per product and sentiment."""
    return phrases.bigram_counts(labelled(spark, tables_dir))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Reviews in which two of a product's top keywords occur together."""
    top = kw.top_keywords(counts(spark, tables_dir), k)
    return phrases.keyword_cooccurrence(labelled(spark, tables_dir), top)


def distinctive_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words per product with the highest tf-idf against the catalogue."""
    return kw.distinctive_keywords(tokens(spark, tables_dir), k)


def catalogue_top_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words per sentiment over the whole catalogue."""
    return kw.catalogue_top_keywords(counts(spark, tables_dir), k)


def contested_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Words among a product's top keywords for both happy and unhappy buyers."""
    return kw.contested_keywords(kw.top_keywords(counts(spark, tables_dir), k))


def cross_product_duplicate_texts(spark: SparkSession, tables_dir: str, min_chars: int = 30) -> DataFrame:
    """Long review texts that occur under at least two products."""
    return dup.cross_product_duplicate_texts(labelled(spark, tables_dir), min_chars)


def duplicate_text_clusters(spark: SparkSession, tables_dir: str, min_chars: int = 30) -> DataFrame:
    """Products linked, directly or through others, by shared long review texts."""
    return dup.duplicate_text_clusters(labelled(spark, tables_dir), min_chars)


def near_duplicate_reviews(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of reviews of one file whose word sets nearly coincide, found by MinHash LSH."""
    from revlens.operators.near_duplicates import near_duplicate_pairs

    return near_duplicate_pairs(read_table(spark, tables_dir, "reviews"), threshold)


def duplicate_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, review rows that landed more than once and the extra rows they add."""
    return profiles.duplicate_landed_rows(labelled(spark, tables_dir))


def keyword_trend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top keywords of each UTC month with their change of rank since the month before."""
    month = F.trunc(F.to_utc_timestamp("loaded_at", F.current_timezone()), "month")
    words = tokenize(labelled(spark, tables_dir).withColumn("month", month), keep=("month",))
    return kw.keyword_trend(materialize(word_counts(words, ("product_name", "sentiment", "month"))), k)


def keyword_quotes(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Up to n reviews behind each top keyword, as the buyers wrote them."""
    return kw.keyword_quotes(labelled(spark, tables_dir), materialize(top_keywords(spark, tables_dir)), n)


def aspect_opinions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reviews praise and criticise per product and aspect, with the words they use most."""
    return aspects.aspect_opinions(labelled(spark, tables_dir))
