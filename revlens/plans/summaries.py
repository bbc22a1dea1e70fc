"""Summary queries: model requests and prompts, recorded replies, summary documents.

Queries that call a language model take ``model_factory``: a callable that
returns a ``str -> str`` completion function, created once per partition
on the executors. The caller owns the client and its credentials.

Queries that make summary documents also publish them. ``store`` is the
folder that holds the buckets; without one, the files go to the work folder.
``ledger`` is a folder of earlier model replies to reuse and add to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import keys
from revlens.operators import keywords as kw
from revlens.operators import summaries as sm
from revlens.operators.files import current_files, file_rows, unreadable_files
from revlens.operators.sentiment import label_sentiment, tokenize, with_product, word_counts
from revlens.plans import harvest as hv
from revlens.plans import reviews as rv
from revlens.session import materialize, new_work_path
from revlens.sources.publish import publish
from revlens.sources.sinks import quarantine_files, raw_review_files, summary_files, write_summaries
from revlens.sources.tables import read_table


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")


def summary_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Pros request per product with positive keywords and a Cons request per product with negative ones."""
    return sm.summary_requests(rv.keyword_lists(spark, tables_dir))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model prompt of every summary request."""
    return sm.build_prompts(summary_requests(spark, tables_dir))


def generate_summaries(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                       max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """Each prompt sent once to the caller's model, with its raw reply or error."""
    return sm.generate_summaries(build_prompts(spark, tables_dir), model_factory, max_parallel_calls, ledger)


def clean_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary lines of every recorded successful model reply."""
    return sm.clean_summaries(_replies(spark, tables_dir))


def summary_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing lines of each product and section, or the fallback line of a failed call."""
    return sm.summary_fallback(_replies(spark, tables_dir))


def model_reply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model calls, failures and the standing call's outcome per product and section."""
    return sm.model_reply_failures(_replies(spark, tables_dir))


def _published(docs: DataFrame, store: str | None, others: DataFrame | None = None) -> DataFrame:
    """Keep the summaries, publish their documents together with ``others``, and return them."""
    docs = materialize(docs)
    files = summary_files(docs)
    publish(files if others is None else files.unionByName(others), store or new_work_path(docs.sparkSession, "review-store"))
    return docs


def assemble_summaries(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None,
                       store: str | None = None) -> DataFrame:
    """One summary document per reviewed product from its keyword lists and recorded replies."""
    lists = rv.keyword_lists(spark, tables_dir)
    sections = sm.summary_fallback(_replies(spark, tables_dir)).select("product_name", "section", "lines")
    return _published(sm.assemble(lists, sections, as_of), store)


def _lists_from_rows(rows: DataFrame, selection: str, max_count: int = 10, k: int = 10) -> DataFrame:
    """Keyword lists of review rows: the rare-word rule (``max_count``) or the top k (``top``)."""
    labelled = label_sentiment(rows)
    counts = word_counts(tokenize(labelled, keep=()))
    if selection == "max_count":
        selected = kw.keywords_by_max_count(counts, max_count)
    elif selection == "top":
        selected = kw.top_keywords(counts, k)
    else:
        raise ValueError(f"selection must be 'max_count' or 'top', not {selection!r}")
    products = labelled.select("product_name").distinct()
    return kw.keyword_lists(selected, products)


def summarize_products(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                       as_of: dt.datetime | str | None = None, selection: str = "max_count",
                       max_parallel_calls: int | None = None, store: str | None = None, ledger: str | None = None) -> DataFrame:
    """The summary transform over landed reviews: one document per product."""
    lists = _lists_from_rows(with_product(read_table(spark, tables_dir, "reviews")), selection)
    return _published(sm.summarize(lists, model_factory, as_of, max_parallel_calls, ledger), store)


def summarize_products_top_k(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                             as_of: dt.datetime | str | None = None, max_parallel_calls: int | None = None,
                             store: str | None = None, ledger: str | None = None) -> DataFrame:
    """Summary documents whose keyword lists hold the ten most frequent words."""
    return summarize_products(spark, tables_dir, model_factory, as_of, "top", max_parallel_calls, store, ledger)


def summarize_file_rows(rows: DataFrame, model_factory: sm.ModelFactory, as_of=None, selection: str = "max_count",
                        max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """Summary documents from raw-file element rows, with the bucket each file lives in."""
    buckets = rows.groupBy("product_name").agg(F.min("bucket").alias("bucket"))
    lists = _lists_from_rows(rows, selection)
    docs = sm.summarize(lists, model_factory, as_of, max_parallel_calls, ledger)
    return docs.join(buckets, "product_name")


def summarize_each_file(rows: DataFrame, model_factory: sm.ModelFactory, as_of=None,
                        max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """One summary document per raw file of ``rows``, never mixing files of one product name.

    Files are told apart by ``file_id``, which stands in for the product until the documents are done.
    """
    named = rows.groupBy(F.col("file_id").cast("string").alias("file")).agg(
        F.min("bucket").alias("bucket"), F.min("product_name").alias("product"))
    lists = _lists_from_rows(rows.withColumn("product_name", F.col("file_id").cast("string")), "max_count")
    docs = sm.summarize(lists, model_factory, as_of, max_parallel_calls, ledger)
    return (docs.withColumnRenamed("product_name", "file").join(named, "file").drop("file")
            .withColumnRenamed("product", "product_name"))


def summarize_review_files(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                           as_of: dt.datetime | str | None = None, selection: str = "max_count",
                           max_parallel_calls: int | None = None, store: str | None = None, ledger: str | None = None) -> DataFrame:
    """The summary transform over the current version of every raw review file."""
    current = current_files(read_table(spark, tables_dir, "review_files"))
    rows = file_rows(current).join(current.select("file_id", "bucket"), "file_id")
    docs = summarize_file_rows(rows, model_factory, as_of, selection, max_parallel_calls, ledger)
    return _published(docs, store, quarantine_files(unreadable_files(current))).select(*SUMMARY_COLUMNS)


def summarize_harvests(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                       as_of: dt.datetime | str | None = None, max_parallel_calls: int | None = None,
                       store: str | None = None, ledger: str | None = None) -> DataFrame:
    """From stored review pages to published raw review files and one summary document for each.

    The files and the documents are published as one set, so a summary never
    stands beside a raw file that it does not belong to.
    """
    reviews = materialize(hv.standing_reviews(hv.collected_reviews(spark, tables_dir)))
    file_key = keys.raw_key("product_name")
    # A run fills one raw file at most, so its id tells files apart.
    rows = reviews.select(F.col("run_id").alias("file_id"), "bucket", F.col("star_rating").cast("string").alias("star_rating"),
                          "review_text", keys.product_from_path(file_key).alias("product_name"))
    docs = (summarize_each_file(rows, model_factory, as_of, max_parallel_calls, ledger)
            .withColumn("object_key", file_key))
    return (_published(docs, store, raw_review_files(reviews)).select("bucket", "object_key", *SUMMARY_COLUMNS))


def backfill_summaries(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                       max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """Summary lines for every raw file version ever written, asking the model once for each distinct prompt."""
    files = read_table(spark, tables_dir, "review_files")
    rows = file_rows(files).withColumn("product_name", F.col("file_id").cast("string"))
    requests = materialize(sm.summary_requests(_lists_from_rows(rows, "max_count")))
    replies = sm.generate_summaries(sm.build_prompts(requests), model_factory, max_parallel_calls, ledger)
    lines = replies.select("product_name", "section", sm.section_lines("reply_text", "error_text").alias("summary_lines"))
    asked = (requests.withColumn("file_id", F.col("product_name").cast("long"))
             .withColumn("prompt", F.sha2(F.concat_ws("\n", "section", F.to_json("keywords")), 256))
             .join(files.select("file_id", "written_at"), "file_id"))
    source = asked.groupBy("prompt").agg(F.min(F.struct("written_at", "file_id")).alias("first"))
    return (asked.join(source, "prompt").join(lines, ["product_name", "section"])
            .select("file_id", "section", "keywords", F.col("first.file_id").alias("source_file_id"),
                    (F.col("first.file_id") == F.col("file_id")).alias("is_new_prompt"), "summary_lines"))


SUMMARY_COLUMNS = ("product_name", "last_updated_utc", "positive_keywords", "negative_keywords",
                   "neutral_keywords", "pros", "cons")


def publish_review_file_summaries(spark: SparkSession, tables_dir: str, model_factory: sm.ModelFactory,
                                  store_root: str, as_of: dt.datetime | str | None = None,
                                  layout: str = "objects", max_parallel_calls: int | None = None) -> DataFrame:
    """Summarise the current version of every raw file and write ``summaries/<product>.json``.

    Files land in each file's bucket under ``store_root``; a product with
    no readable rows writes nothing, so its previous summary stays.
    Returns the written summaries (with ``bucket``).
    """
    current = current_files(read_table(spark, tables_dir, "review_files"))
    rows = file_rows(current).join(current.select("file_id", "bucket"), "file_id")
    docs = materialize(summarize_file_rows(rows, model_factory, as_of, max_parallel_calls=max_parallel_calls))
    write_summaries(docs, store_root, layout)
    return docs


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products' Pros and Cons summaries are not needed, missing, failed or fine."""
    return sm.summary_coverage(rv.keyword_lists(spark, tables_dir), _replies(spark, tables_dir))


def summary_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing model replies that are older than the product's newest landed review or raw file version."""
    def newest(table: str, time: str, name: str) -> DataFrame:
        return (with_product(read_table(spark, tables_dir, table)).groupBy("product_name").agg(F.max(time).alias(name)))

    standing = sm.standing_calls(_replies(spark, tables_dir)).select("product_name", "section", F.col("last.requested_at").alias("requested_at"))
    return (standing.join(newest("reviews", "loaded_at", "newest_review_at"), "product_name", "left")
            .join(newest("review_files", "written_at", "newest_file_at"), "product_name", "left")
            .where("newest_review_at > requested_at or newest_file_at > requested_at"))


def summary_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line of the standing summaries, how many of its words occur in the reviews that it sums up."""
    reviews = label_sentiment(with_product(read_table(spark, tables_dir, "reviews")))
    return sm.summary_grounding(sm.summary_fallback(_replies(spark, tables_dir)), reviews)
