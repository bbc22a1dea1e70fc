"""Word pairs inside one review: negations, bigrams and keyword co-occurrence.

Pairs are built inside each row with higher-order array functions, so a
review's tokens never leave its row until the final per-pair count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import NEGATORS, STOP_WORDS, token_array, word_pieces
from revlens.session import spread


def adjacent_pairs(arr: Column) -> Column:
    """Array of (first, second) structs for each adjacent pair of an array.

    ``arr`` should be a column reference: it is read twice (whole and
    shifted by one), never once per element.
    """
    pairs = F.zip_with(arr, F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return F.filter(pairs, lambda p: p["second"].isNotNull())


def negated_words(labelled: DataFrame, negators=NEGATORS, stop_words=STOP_WORDS) -> DataFrame:
    """Per product and sentiment: how often each word directly follows a negator.

    Stop words are kept when pairing (the negators are stop words), and the
    negated word itself must not be a stop word.
    """
    pieces = F.filter(word_pieces("review_text"), lambda w: w != "")
    hits = F.filter(adjacent_pairs(F.col("pieces")),
                    lambda p: p["first"].isin(list(negators)) & ~p["second"].isin(list(stop_words)))
    return (labelled.select("product_name", "sentiment", pieces.alias("pieces"))
            .select("product_name", "sentiment", F.explode(hits).alias("pair"))
            .groupBy("product_name", "sentiment", F.col("pair.second").alias("word"))
            .agg(F.count(F.lit(1)).alias("n")))


def bigram_counts(labelled: DataFrame) -> DataFrame:
    """Counts of adjacent surviving tokens per product and sentiment.

    Most pairs are rare, so a task's first count holds nearly one entry per pair it reads. Reviews are
    dealt out to more tasks than the files have splits, which keeps that table small.
    """
    return (spread(labelled.select("product_name", "sentiment", "review_text"))
            .select("product_name", "sentiment", token_array("review_text").alias("toks"))
            .select("product_name", "sentiment", F.explode(adjacent_pairs(F.col("toks"))).alias("pair"))
            .groupBy("product_name", "sentiment",
                     F.col("pair.first").alias("first_word"), F.col("pair.second").alias("second_word"))
            .agg(F.count(F.lit(1)).alias("n")))


def keyword_cooccurrence(labelled: DataFrame, top: DataFrame) -> DataFrame:
    """Reviews in which two of the product's top keywords appear together.

    A product's keyword set (at most 3k words) is joined to its reviews;
    AQE broadcasts it when small and splits the hot product's partition
    otherwise. Each review emits the unordered pairs of its matched words.
    """
    keyword_sets = (top.groupBy("product_name")
                    .agg(F.array_sort(F.collect_set("word")).alias("keywords")))
    matched = (labelled.select("product_name", "review_text")
               .join(keyword_sets, "product_name")
               .select("product_name",
                       F.array_sort(F.array_intersect(token_array("review_text"), F.col("keywords")))
                       .alias("hits"))
               .where(F.size("hits") >= 2))
    pairs = F.flatten(F.transform(
        F.col("hits"),
        lambda a, i: F.transform(F.slice(F.col("hits"), i + 2, F.size("hits")),
                                 lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))))
    return (matched.select("product_name", F.explode(pairs).alias("pair"))
            .groupBy("product_name", "pair.word_a", "pair.word_b")
            .agg(F.count(F.lit(1)).alias("n_reviews")))
