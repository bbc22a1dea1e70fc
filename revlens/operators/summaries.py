"""Summaries: model requests, prompts, the model call, reply cleaning, documents.

Only the model call runs Python (a UDF, one client per
partition); everything around it is native expressions and joins. Each
distinct prompt is sent once. Its reply goes into a ledger as soon as it
arrives, so a task that is tried again repeats no completed call.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_reply_lines, is_token, normalize_text
from revlens.session import materialize, new_work_path, qualified, ship_package
from revlens.sources.replies import ReplyLedger

PROS = "Pros"
CONS = "Cons"
FALLBACK_PREFIX = "Could not generate summary due to an API error: "

# The prompt sent for one section. Arguments: the section as written, the
# keywords joined by ", ", the section in upper case. Review text is never sent.
PROMPT_TEMPLATE = (
    "Acting as a helpful assistant to shoppers, answer with a concise bulleted list: the main %1$s of one product.\n"
    "Your only evidence is the words that its buyers used, given between the two dashed lines.\n"
    "---\n"
    "%2$s\n"
    "---\n"
    "SUMMARY OF %3$s:\n"
)

ModelFactory = Callable[[], Callable[[str], str]]


def summary_requests(lists: DataFrame) -> DataFrame:
    """A Pros request per product with positive keywords, a Cons request per product with negative ones."""
    both = F.array(F.struct(F.lit(PROS).alias("section"), F.col("positive_keywords").alias("keywords")),
                   F.struct(F.lit(CONS).alias("section"), F.col("negative_keywords").alias("keywords")))
    return (lists.select("product_name", F.inline(both))
            .where(F.size("keywords") > 0))


def build_prompts(requests: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Prompt per request: section, keywords joined by ', ' and the upper-cased section."""
    keyword_text = F.array_join("keywords", ", ")
    return requests.select(
        "product_name", "section", keyword_text.alias("keyword_text"),
        F.format_string(template, F.col("section"), keyword_text, F.upper("section")).alias("prompt"))


def _call_model(model_factory: ModelFactory, ledger_uri: str):
    """A UDF that gives a prompt's reply or error; row by row, as thousands of long prompts would fill a worker."""
    ledgers, models = [], []

    @F.udf(returnType="struct<reply_text:string,error_text:string>", useArrow=False)
    def call(prompt):
        if not ledgers:
            ledgers.append(ReplyLedger(ledger_uri))
        reply, error = ledgers[0].find(prompt), None
        if reply is None:
            try:
                if not models:
                    models.append(model_factory())
                reply = models[0](prompt)
                reply = None if reply is None else str(reply)
            except Exception as exc:  # a failed call becomes content, never a job failure
                error = str(exc)
            if reply is not None:
                ledgers[0].keep(prompt, reply)
        return reply, error

    return call.asNondeterministic()


def generate_summaries(prompts: DataFrame, model_factory: ModelFactory,
                       max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """The raw reply to each prompt, or the error message of its call.

    Equal prompts share one call. Calls are spread over ``max_parallel_calls``
    partitions (default: the shuffle partition count), which bounds how many
    run at once. ``ledger`` is a folder of completed calls on shared storage:
    a reply found there is used instead of a call. Without one, the ledger
    lasts for this run.
    """
    spark = prompts.sparkSession
    ship_package(spark)
    n = max_parallel_calls or int(spark.conf.get("spark.sql.shuffle.partitions"))
    uri = qualified(spark, ledger or new_work_path(spark, "model-replies"))
    asked = materialize(prompts.select("product_name", "section", "prompt", F.sha2("prompt", 256).alias("key")))
    distinct = asked.groupBy("key").agg(F.first("prompt").alias("prompt")).repartition(n, "key")
    replies = materialize(distinct.select("key", _call_model(model_factory, uri)("prompt").alias("call")).select("key", "call.*"))
    return asked.join(replies, "key").select("product_name", "section", "reply_text", "error_text")


def clean_summaries(replies: DataFrame) -> DataFrame:
    """Summary lines of every successful reply."""
    return (replies.where(F.col("reply_text").isNotNull())
            .select("reply_id", "product_name", "section", clean_reply_lines("reply_text").alias("lines")))


def section_lines(reply_text: Column | str, error_text: Column | str) -> Column:
    """Cleaned lines of a reply, or the one fallback line of a failed call."""
    reply_text = F.col(reply_text) if isinstance(reply_text, str) else reply_text
    error_text = F.col(error_text) if isinstance(error_text, str) else error_text
    fallback = F.array(F.concat(F.lit(FALLBACK_PREFIX), F.coalesce(error_text, F.lit(""))))
    return F.when(reply_text.isNull(), fallback).otherwise(clean_reply_lines(reply_text))


def standing_calls(replies: DataFrame) -> DataFrame:
    """Per (product, section): call counts and the standing call (latest requested_at, then reply_id)."""
    return (replies.groupBy("product_name", "section")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(F.col("reply_text").isNull(), F.lit(1))).alias("n_failed"),
                 F.max(F.struct("requested_at", "reply_id", "reply_text", "error_text")).alias("last")))


def summary_fallback(replies: DataFrame) -> DataFrame:
    """The lines that stand for each product and section."""
    last = standing_calls(replies)
    return last.select("product_name", "section", F.col("last.reply_id").alias("reply_id"),
                       F.col("last.reply_text").isNull().alias("failed"),
                       section_lines("last.reply_text", "last.error_text").alias("lines"))


def model_reply_failures(replies: DataFrame) -> DataFrame:
    """Calls, failures and whether the standing call failed, per product and section."""
    last = standing_calls(replies)
    failed = F.col("last.reply_text").isNull()
    return last.select("product_name", "section", "n_calls", "n_failed", failed.alias("final_failed"),
                       F.when(failed, F.col("last.error_text")).alias("final_error"))


def as_of_text(as_of: dt.datetime | str | None = None) -> str:
    """The run time printed ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC (naive times are UTC).

    It is a parameter of the run, so it is formatted once on the driver.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def assemble(lists: DataFrame, sections: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One summary row per product of ``lists``.

    ``sections`` holds (product_name, section, lines). Pros appear only
    when positive keywords exist, cons only with negative ones; anything
    absent is ``[]``.
    """
    empty = F.array().cast("array<string>")
    pivoted = (sections.groupBy("product_name")
               .agg(F.first(F.when(F.col("section") == PROS, F.col("lines")), ignorenulls=True).alias("pros_lines"),
                    F.first(F.when(F.col("section") == CONS, F.col("lines")), ignorenulls=True).alias("cons_lines")))
    has_pos = F.size("positive_keywords") > 0
    has_neg = F.size("negative_keywords") > 0
    return (lists.join(pivoted, "product_name", "left")
            .select("product_name", F.lit(as_of_text(as_of)).alias("last_updated_utc"),
                    "positive_keywords", "negative_keywords", "neutral_keywords",
                    F.when(has_pos, F.coalesce("pros_lines", empty)).otherwise(empty).alias("pros"),
                    F.when(has_neg, F.coalesce("cons_lines", empty)).otherwise(empty).alias("cons")))


def summarize(lists: DataFrame, model_factory: ModelFactory, as_of: dt.datetime | str | None = None,
              max_parallel_calls: int | None = None, ledger: str | None = None) -> DataFrame:
    """Keyword lists -> model calls for Pros and Cons -> one summary row per product."""
    lists = materialize(lists)  # read by the prompts and by the documents
    prompts = build_prompts(summary_requests(lists))
    generated = generate_summaries(prompts, model_factory, max_parallel_calls, ledger)
    sections = generated.select("product_name", "section",
                                section_lines("reply_text", "error_text").alias("lines"))
    return assemble(lists, sections, as_of)


def summary_document(summaries: DataFrame) -> Column:
    """The nested summary document of one row, fields in their published order."""
    return F.struct(
        F.col("product_name"), F.col("last_updated_utc"),
        F.struct("positive_keywords", "negative_keywords", "neutral_keywords").alias("generation_inputs"),
        F.struct("pros", "cons").alias("summary"))


def summary_coverage(lists: DataFrame, replies: DataFrame) -> DataFrame:
    """Per product and section: ``not_needed``, ``missing``, ``failed`` or ``ok``.

    A section is needed when its keyword list is non-empty; its status then
    follows the standing recorded call (latest requested_at, then reply_id).
    """
    last = standing_calls(replies).select("product_name", "section",
                                          F.col("last.reply_text").isNull().alias("failed"))
    pivoted = (last.groupBy("product_name")
               .agg(F.max(F.when(F.col("section") == PROS, F.col("failed").cast("int"))).alias("pros_failed"),
                    F.max(F.when(F.col("section") == CONS, F.col("failed").cast("int"))).alias("cons_failed")))

    def status(keywords: str, failed: str) -> Column:
        return (F.when(F.size(keywords) == 0, F.lit("not_needed"))
                .when(F.col(failed).isNull(), F.lit("missing"))
                .when(F.col(failed) == 1, F.lit("failed"))
                .otherwise(F.lit("ok")))

    return (lists.join(pivoted, "product_name", "left")
            .select("product_name", status("positive_keywords", "pros_failed").alias("pros_status"),
                    status("negative_keywords", "cons_failed").alias("cons_status")))


def summary_grounding(standing: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per summary line, how many of its words buyers used in the reviews that the line sums up.

    ``standing`` holds the standing replies with their ``lines``; Pros are held against positive
    reviews, Cons against negative ones. Words are the keyword tokens, also split at tabs and line
    breaks. The share is null for a line without words.
    """
    def words(text: str) -> Column:
        return F.array_distinct(F.filter(F.split(normalize_text(text), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: is_token(w)))

    sentiment = F.when(F.col("section") == PROS, "positive").when(F.col("section") == CONS, "negative")
    lines = (standing.where(~F.col("failed")).withColumn("sentiment", sentiment).where("sentiment is not null")
             .select("product_name", "section", "sentiment", F.posexplode("lines").alias("line_no", "line"))
             .withColumn("words", words("line")))
    said = labelled.select("product_name", "sentiment", F.explode(words("review_text")).alias("word")).distinct()
    key = ["product_name", "section", "line_no"]
    found = (lines.select(*key, "sentiment", F.explode("words").alias("word")).join(said, ["product_name", "sentiment", "word"])
             .groupBy(*key).agg(F.count("*").alias("n")))
    n_words, n_found = F.size("words").cast("long"), F.coalesce("n", F.lit(0).cast("long"))
    return (lines.join(found, key, "left")
            .select(*key, "line", n_words.alias("n_words"), n_found.alias("n_found"),
                    F.when(n_words > 0, n_found / n_words).alias("found_share")))
