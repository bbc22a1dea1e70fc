"""From raw documents to token ids: quality, repeated lines, near-duplicates, benchmark leaks, encoding.

``STAGES`` lists the stages in order. Each takes the documents that the stage before it kept and
returns those that it keeps, in the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, line_dedup, quality, sentencepiece_codec, simhash
from revlens.llm.queries import tokenizer_model
from revlens.llm.tables import read, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids of the column ``doc_id`` of ``rejected``; rows without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(),
                     F.col("doc_id") == F.col("_rejected"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts: of good form and not insulting."""
    return _without(docs, quality.score_quality(docs, reject_insults=True).where("not keep"))


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that repeat earlier ones; those left without text go."""
    cut = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contaminated(docs, read(spark, tables_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode(docs, tokenizer_model(spark))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unique_lines),
    ("simhash near-dedup", unique_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
