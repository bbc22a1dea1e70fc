"""Versions of raw review files: current version, quarantine, changes, drift.

Version bookkeeping runs on narrow columns (bucket, key, time, id) and only
then meets the bodies through a join on ``file_id``, so file bodies are
never shuffled just to find an ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.keys import product_from_path
from revlens.functions.text import STOP_WORDS
from revlens.operators import keywords as kw
from revlens.operators.sentiment import label_sentiment, tokenize, word_counts
from revlens.sources.review_json import explode_elements, with_body_check

VERSION_KEY = ("bucket", "object_key")


def latest_versions(files: DataFrame) -> DataFrame:
    """The current version of each (bucket, object_key): latest written_at, then larger file_id."""
    return (files.groupBy(*VERSION_KEY)
            .agg(F.max(F.struct("written_at", "file_id")).alias("cur"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select(*VERSION_KEY, F.col("cur.file_id").alias("file_id"),
                    F.col("cur.written_at").alias("written_at"), "n_versions"))


def current_files(files: DataFrame) -> DataFrame:
    """Review-file rows of current versions only (bodies included)."""
    current_ids = latest_versions(files).select("file_id")
    return files.join(current_ids, "file_id", "left_semi")


def unreadable_files(files: DataFrame) -> DataFrame:
    """The versions among ``files`` whose body is not a JSON array, with the ``problem``."""
    return with_body_check(files).where(F.col("problem").isNotNull())


def corrupt_files(files: DataFrame) -> DataFrame:
    """Every version whose body is not strict JSON or not an array, with whether it is current."""
    current_ids = latest_versions(files).select("file_id", F.lit(True).alias("is_current"))
    return (unreadable_files(files).join(current_ids, "file_id", "left")
            .select("file_id", "object_key", "written_at", F.col("problem").alias("reason"),
                    F.coalesce("is_current", F.lit(False)).alias("is_current")))


def file_rows(files: DataFrame) -> DataFrame:
    """Element rows of the given versions, with product from the key."""
    return (explode_elements(files, keep=("file_id", "object_key"))
            .withColumn("product_name", product_from_path("object_key"))
            .select("file_id", "object_key", "product_name", "review_seq", "star_rating", "review_text"))


def read_current_rows(files: DataFrame) -> DataFrame:
    """Element rows of the current version of every raw review file."""
    return file_rows(current_files(files))


def version_chain(files: DataFrame) -> DataFrame:
    """Each version with the id of the version it replaced (narrow columns only)."""
    order = Window.partitionBy(*VERSION_KEY).orderBy("written_at", "file_id")
    narrow = files.select(*VERSION_KEY, "file_id", "written_at")
    return (narrow.withColumn("prev_file_id", F.lag("file_id").over(order))
            .withColumn("is_current", F.lead("file_id").over(order).isNull()))


def file_changes(files: DataFrame) -> DataFrame:
    """Reviews added and removed by each version against the one it replaced.

    Texts are compared exactly as distinct non-null values; both versions
    must be readable arrays.
    """
    checked = with_body_check(files).where(F.col("problem").isNull())
    texts = (checked.select("file_id", F.from_json("body", "array<struct<review_text:string>>",
                                                   {"allowSingleQuotes": "false"}).alias("els"))
             .select("file_id", F.size("els").cast("long").alias("n_elements"),
                     F.array_distinct(F.filter(F.transform("els", lambda e: e["review_text"]),
                                               lambda t: t.isNotNull())).alias("texts")))
    chain = version_chain(files).where(F.col("prev_file_id").isNotNull())
    prev = texts.select(F.col("file_id").alias("prev_file_id"),
                        F.col("n_elements").alias("prev_n_elements"), F.col("texts").alias("prev_texts"))
    return (chain.join(texts, "file_id").join(prev, "prev_file_id")
            .select("file_id", "prev_file_id", "object_key", "n_elements", "prev_n_elements",
                    F.size(F.array_except("texts", "prev_texts")).cast("long").alias("n_added"),
                    F.size(F.array_except("prev_texts", "texts")).cast("long").alias("n_removed")))


def text_spans(files: DataFrame) -> DataFrame:
    """Since when each review text stood in its file, and when it vanished.

    One row per unbroken series of readable versions that hold the text;
    ``valid_to`` is null while it still stands. Unreadable versions are
    passed over.
    """
    readable = with_body_check(files).where(F.col("problem").isNull()).select("file_id", "body")
    order = Window.partitionBy(*VERSION_KEY).orderBy("written_at", "file_id")
    versions = (files.select(*VERSION_KEY, "file_id", "written_at").join(readable.select("file_id"), "file_id", "left_semi")
                .withColumn("nth", F.row_number().over(order)).withColumn("replaced_at", F.lead("written_at").over(order)))
    texts = (explode_elements(readable, keep=("file_id",))
             .where(F.col("review_text").isNotNull()).select("file_id", "review_text").distinct())
    held = versions.join(texts, "file_id")
    series = F.col("nth") - F.row_number().over(Window.partitionBy(*VERSION_KEY, "review_text").orderBy("nth"))
    first, last = F.min(F.struct("nth", "file_id", "written_at")), F.max(F.struct("nth", "replaced_at"))
    return (held.withColumn("series", series).groupBy(*VERSION_KEY, "review_text", "series").agg(first.alias("first"), last.alias("last"))
            .select(*VERSION_KEY, "review_text", F.col("first.file_id").alias("from_file_id"),
                    F.col("first.written_at").alias("valid_from"), F.col("last.replaced_at").alias("valid_to")))


def _version_top_keywords(rows: DataFrame, k: int, stop_words=STOP_WORDS) -> DataFrame:
    labelled = label_sentiment(rows)
    toks = tokenize(labelled, keep=("file_id",), stop_words=stop_words)
    counts = word_counts(toks, keys=("file_id", "product_name", "sentiment"))
    return kw.top_keywords(counts, k, keys=("file_id", "product_name", "sentiment"))


def keyword_drift(files: DataFrame, k: int = 10) -> DataFrame:
    """Top positive and negative keywords that entered or left with the current version."""
    chain = version_chain(files).where(F.col("is_current") & F.col("prev_file_id").isNotNull())
    readable = with_body_check(files).where(F.col("problem").isNull()).select("file_id")
    pairs = (chain.join(readable, "file_id", "left_semi")
             .join(readable.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id", "left_semi")
             .select(*VERSION_KEY, F.col("file_id").alias("cur_id"), F.col("prev_file_id").alias("prev_id")))
    ids = (pairs.select(*VERSION_KEY, F.col("cur_id").alias("file_id"), F.lit("cur").alias("side"))
           .unionByName(pairs.select(*VERSION_KEY, F.col("prev_id").alias("file_id"), F.lit("prev").alias("side"))))
    rows = file_rows(files.join(ids.select("file_id"), "file_id", "left_semi"))
    top = (_version_top_keywords(rows, k).where(F.col("sentiment").isin("positive", "negative"))
           .join(ids, "file_id")
           .select(*VERSION_KEY, "product_name", "sentiment", "word", "side"))
    return (top.groupBy(*VERSION_KEY, "product_name", "sentiment", "word")
            .agg(F.collect_set("side").alias("sides"))
            .where(F.size("sides") == 1)
            .select(*VERSION_KEY, "product_name", "sentiment", "word",
                    F.when(F.get("sides", 0) == "cur", F.lit("entered")).otherwise(F.lit("left")).alias("change")))


def standing_versions(files: DataFrame) -> DataFrame:
    """Per bucket and product, the latest version that yields at least one row.

    Unreadable versions and empty arrays never replace a summary, so the
    standing version is the last one (written_at, then file_id) with rows.
    """
    with_rows = (with_body_check(files).where(F.col("problem").isNull())
                 .withColumn("n", F.json_array_length("body"))
                 .where(F.col("n") > 0)
                 .withColumn("product_name", product_from_path("object_key")))
    return (with_rows.groupBy("bucket", "product_name")
            .agg(F.max(F.struct("written_at", "file_id")).alias("v"))
            .select("bucket", "product_name", F.col("v.file_id").alias("file_id"), F.col("v.written_at").alias("written_at")))
