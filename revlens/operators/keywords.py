"""Keyword selection over word counts.

Two readings of "keywords" exist: the rare-word filter the summary
transform applies (``keywords_by_max_count``) and the k most frequent words
its documentation describes (``top_keywords``). Both are per product and
sentiment; top-k uses a ranking window that Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle, so at most k rows per
group and map partition are shuffled, however hot the product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE
from revlens.functions.text import token_array


def keywords_by_max_count(counts: DataFrame, max_count: int = 10) -> DataFrame:
    """Every word counted at most ``max_count`` times (no limit on how many)."""
    return counts.where(F.col("word_count") <= max_count)


def top_keywords(counts: DataFrame, k: int = 10, keys=("product_name", "sentiment"),
                 ties: str = "break") -> DataFrame:
    """The k most frequent words per group.

    ``ties="break"``: rank = row number by count desc, then word asc.
    ``ties="keep"``: rank = 1 + number of words with a strictly larger count,
    so words tied at the cut-off are all kept.
    """
    if ties == "break":
        win = Window.partitionBy(*keys).orderBy(F.desc("word_count"), F.asc("word"))
        rank = F.row_number().over(win)
    elif ties == "keep":
        win = Window.partitionBy(*keys).orderBy(F.desc("word_count"))
        rank = F.rank().over(win)
    else:
        raise ValueError(f"ties must be 'break' or 'keep', not {ties!r}")
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def _ordered_words(sentiment: str) -> Column:
    """Words of one sentiment, count descending then word ascending."""
    entry = F.when(F.col("sentiment") == sentiment,
                   F.struct((-F.col("word_count")).alias("neg_count"), F.col("word").alias("word")))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda s: s["word"])


def keyword_lists(selected: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product of ``products`` with its three keyword arrays.

    ``selected`` holds the chosen (product_name, sentiment, word,
    word_count) rows. Lists are ordered by count descending then word, and
    are ``[]`` (never null) for a sentiment without keywords. One aggregate
    with conditional ``collect_list`` replaces a pivot; the outer join
    keeps products whose reviews leave no token.
    """
    lists = (selected.groupBy("product_name")
             .agg(_ordered_words(POSITIVE).alias("positive_keywords"),
                  _ordered_words(NEGATIVE).alias("negative_keywords"),
                  _ordered_words(NEUTRAL).alias("neutral_keywords")))
    empty = F.array().cast("array<string>")
    return (products.select("product_name").join(lists, "product_name", "left")
            .select("product_name",
                    *[F.coalesce(F.col(c), empty).alias(c)
                      for c in ("positive_keywords", "negative_keywords", "neutral_keywords")]))


def contested_keywords(top: DataFrame) -> DataFrame:
    """Words in a product's top keywords for both positive and negative reviews."""
    pos = top.where(F.col("sentiment") == POSITIVE).select(
        "product_name", "word", F.col("word_count").alias("positive_count"))
    neg = top.where(F.col("sentiment") == NEGATIVE).select(
        "product_name", "word", F.col("word_count").alias("negative_count"))
    return pos.join(neg, ["product_name", "word"], "inner")


def catalogue_top_keywords(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words per sentiment over all products, with product spread."""
    per_word = (counts.groupBy("sentiment", "word")
                .agg(F.sum("word_count").alias("word_count"),
                     F.count(F.lit(1)).alias("n_products")))
    win = Window.partitionBy("sentiment").orderBy(F.desc("word_count"), F.asc("word"))
    return (per_word.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= k)
            .select("sentiment", "rank", "word", "word_count", "n_products"))


def distinctive_keywords(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The k words per product with the highest tf-idf against the whole catalogue.

    tf = word occurrences in the product / all its token occurrences;
    idf = ln(N / df) with df the number of products using the word and N
    the number of products with tokens. N is a scalar subquery, so no
    cross join or single-partition window is needed.
    """
    per_word = tokens.groupBy("product_name", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = per_word.groupBy("product_name").agg(F.sum("n").alias("total"))
    doc_freq = per_word.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_products = totals.select(F.count(F.lit(1))).scalar()
    scored = (per_word.join(totals, "product_name").join(doc_freq, "word")
              .withColumn("score", (F.col("n") / F.col("total"))
                          * F.ln(n_products.cast("double") / F.col("df"))))
    win = Window.partitionBy("product_name").orderBy(F.desc("score"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= k)
            .select("product_name", "rank", "word", "score"))


def keyword_trend(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words per product, sentiment and month, with their rank the month before.

    ``counts`` feeds several branches, so pass a stored table. The earlier rank is among all words
    of that month: for each top word, the words placed up to it are counted, so that no task sorts
    all words of a hot product.
    """
    group = ["product_name", "sentiment", "month"]
    top = top_keywords(counts, k, group)
    before = top.select("product_name", "sentiment", F.add_months("month", -1).alias("month"), "word")
    place = F.struct((-F.col("word_count")).alias("less"), F.col("word").alias("word"))
    asked = counts.join(before, [*group, "word"]).groupBy(*group).agg(F.collect_list(place).alias("asked"))
    earlier = (counts.join(asked, group)
               .select(*group, F.explode(F.filter("asked", lambda a: place <= a)["word"]).alias("word"))
               .groupBy(*group, "word").agg(F.count(F.lit(1)).cast("int").alias("prev_rank"))
               .withColumn("month", F.add_months("month", 1)))
    return (top.join(earlier, [*group, "word"], "left")
            .select(*group, "rank", "word", "word_count", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")))


def keyword_quotes(labelled: DataFrame, top: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` reviews that use each keyword of ``top``, by position in their file, then text.

    Equal texts of a product and sentiment count once, at their first position. Texts are dealt to
    slots by their hash and each slot notes its first position. The n-th of these lies no earlier
    than the last quote, since texts of different slots differ; only reviews up to there are
    compared as texts, so that no task sorts or keeps all texts of a hot product.
    """
    group = ["product_name", "sentiment"]
    written = labelled.where(F.col("review_text").isNotNull()).select(*group, "review_seq", "review_text")

    def using(words: DataFrame) -> DataFrame:
        """Reviews up to the ``last`` position of each word they use; the hint streams them past the words unsorted."""
        sought = words.groupBy(*group).agg(
            F.collect_list("word").alias("words"), F.map_from_entries(F.collect_list(F.struct("word", "last"))).alias("lasts"),
            F.when(~F.bool_or(F.col("last").isNull()), F.max("last")).alias("end"))
        return (written.join(sought.hint("shuffle_hash"), group).where(F.col("end").isNull() | (F.col("review_seq") <= F.col("end")))
                .select(*group, "review_seq", "review_text", "lasts", F.explode(F.array_intersect("words", token_array("review_text"))).alias("word"))
                .where(F.coalesce(F.col("review_seq") <= F.element_at("lasts", F.col("word")), F.lit(True))).drop("lasts"))

    slot = F.pmod(F.xxhash64("review_text"), F.lit(16 * n))
    firsts = (using(top.withColumn("last", F.lit(None).cast("long")))
              .groupBy(*group, "word", slot.alias("slot")).agg(F.min("review_seq").alias("first")))
    last = firsts.groupBy(*group, "word").agg(F.get(F.array_sort(F.collect_list("first")), F.lit(n - 1)).alias("last"))
    used = using(last).groupBy(*group, "word", "review_text").agg(F.min("review_seq").alias("review_seq"))
    order = Window.partitionBy(*group, "word").orderBy("review_seq", "review_text")
    quotes = used.withColumn("quote_no", F.row_number().over(order)).where(F.col("quote_no") <= n)
    return (quotes.join(top.select(*group, "rank", "word"), [*group, "word"])
            .select(*group, "rank", "word", "quote_no", "review_seq", "review_text"))
