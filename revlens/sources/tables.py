"""Declared schemas and readers for the workload's input tables.

Every table is read with its schema declared, never inferred, so a reader
sees the same columns whatever the files hold, and Parquet column pruning
and filter pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HARVEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("bucket", T.StringType()),
])

REVIEW_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

REVIEW_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("review_seq", T.LongType()),
    T.StructField("star_rating", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

OBJECT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("error_text", T.StringType()),
])

SCHEMAS = {
    "harvest_runs": HARVEST_RUNS,
    "review_pages": REVIEW_PAGES,
    "review_files": REVIEW_FILES,
    "reviews": REVIEWS,
    "object_events": OBJECT_EVENTS,
    "model_replies": MODEL_REPLIES,
    "harvest_landings": REVIEWS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
