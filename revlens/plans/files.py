"""Queries over raw review file versions: current versions, quarantine, rows, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.keys import product_from_path as product_of_key
from revlens.operators import files as fv
from revlens.operators import keywords as kw
from revlens.operators.sentiment import label_sentiment, tokenize, word_counts
from revlens.session import new_work_path
from revlens.sources.publish import publish
from revlens.sources.salvage import salvaged_elements
from revlens.sources.sinks import quarantine_files
from revlens.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_files")


def product_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product of every raw review file: its key's base name without the last extension."""
    return _files(spark, tables_dir).select("file_id", "object_key",
                                            product_of_key("object_key").alias("product_name"))


def latest_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every raw review file and how many versions it has."""
    return fv.latest_versions(_files(spark, tables_dir))


def corrupt_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of versions whose body is not a readable JSON array."""
    return fv.corrupt_files(_files(spark, tables_dir))


def read_review_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Element rows of the current version of every raw review file; unreadable ones go to the quarantine."""
    files = _files(spark, tables_dir)
    quarantine(fv.current_files(files), store)
    return fv.read_current_rows(files)


def quarantine(files: DataFrame, store: str | None = None) -> None:
    """Publish an entry ``quarantine/<file_id>.json`` in the bucket of each unreadable version of ``files``."""
    publish(quarantine_files(fv.unreadable_files(files)), store or new_work_path(files.sparkSession, "review-store"))


def salvage_review_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Reviews from broken raw review files: the complete elements before the first fault.

    Covers every version whose body is no valid JSON, and puts all unreadable versions on the quarantine list.
    """
    files = _files(spark, tables_dir)
    quarantine(files, store)
    return salvaged_elements(files)


def review_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews each version added and removed against the version it replaced."""
    return fv.file_changes(_files(spark, tables_dir))


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each review stood in its raw file, when it vanished, and whether it came back."""
    return fv.text_spans(_files(spark, tables_dir))


def keyword_drift(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top keywords that entered or left a product between its last two file versions."""
    return fv.keyword_drift(_files(spark, tables_dir), k)


def upsert_summaries(spark: SparkSession, tables_dir: str, max_count: int = 10) -> DataFrame:
    """Final summary store when every version is applied in write order, replacing per bucket and product."""
    files = _files(spark, tables_dir)
    standing = fv.standing_versions(files)
    rows = fv.file_rows(files.join(standing.select("file_id"), "file_id", "left_semi"))
    counts = word_counts(tokenize(label_sentiment(rows), keep=("file_id",)), keys=("file_id", "product_name", "sentiment"))
    # A version stands for one bucket and product, so its id takes the place of the product here.
    selected = kw.keywords_by_max_count(counts, max_count).drop("product_name").withColumnRenamed("file_id", "product_name")
    lists = kw.keyword_lists(selected, standing.select(F.col("file_id").alias("product_name")))
    return (standing.join(lists.withColumnRenamed("product_name", "file_id"), "file_id")
            .select("bucket", "product_name", "file_id", "written_at",
                    "positive_keywords", "negative_keywords", "neutral_keywords"))
