"""Semantics on small made-up rows: keyword choice, dedup, walks, events and summaries."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from revlens.operators import keywords, summaries
from revlens.operators.sentiment import labelled_reviews, tokenize, word_counts

COUNTS = "product_name string, sentiment string, word string, word_count long"


def test_max_count_keeps_rare_words(spark):
    counts = spark.createDataFrame([("p", "positive", "a", 11), ("p", "positive", "b", 10), ("p", "positive", "c", 1)], COUNTS)
    assert sorted(r.word for r in keywords.keywords_by_max_count(counts).collect()) == ["b", "c"]


def test_top_k_ties(spark):
    counts = spark.createDataFrame([("p", "positive", "b", 5), ("p", "positive", "c", 5), ("p", "positive", "d", 1)], COUNTS)
    assert [r.word for r in keywords.top_keywords(counts, 1).collect()] == ["b"]
    assert sorted(r.word for r in keywords.top_keywords(counts, 1, ties="keep").collect()) == ["b", "c"]


def events(spark, bodies):
    at = dt.datetime(2025, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)], "event_id long, received_at timestamp, body string")


def record(key, bucket="lake"):
    return {"eventTime": "2025-03-01T11:00:00.000Z", "eventName": "ObjectCreated:Put",
            "s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


LISTS = "product_name string, positive_keywords array<string>, negative_keywords array<string>, neutral_keywords array<string>"


def test_neutral_only_and_stop_words_only_products(spark):
    # Made-up reviews: one product rated 3 only, one whose texts are only stop words.
    rows = [("raw-reviews/mid.json", 0, "3", "biasa saja"), ("raw-reviews/mid.json", 1, "3", "lumayan"),
            ("raw-reviews/stop.json", 0, "5", "dan yang di"), ("raw-reviews/stop.json", 1, "1", None)]
    df = spark.createDataFrame(rows, "object_key string, review_seq long, star_rating string, review_text string")
    labelled = labelled_reviews(df)
    selected = keywords.keywords_by_max_count(word_counts(tokenize(labelled)))
    lists = keywords.keyword_lists(selected, labelled.select("product_name").distinct())
    assert summaries.summary_requests(lists).count() == 0

    def model_factory():
        def complete(prompt):
            raise AssertionError("no request should reach the model")
        return complete

    docs = {r.product_name: r for r in summaries.summarize(lists, model_factory, "2025-01-02T03:04:05").collect()}
    assert docs["mid"].neutral_keywords == ["biasa", "lumayan", "saja"]
    assert docs["mid"].pros == [] and docs["mid"].cons == []
    stop = docs["stop"]
    assert (stop.positive_keywords, stop.negative_keywords, stop.neutral_keywords, stop.pros, stop.cons) == ([], [], [], [], [])


def test_failed_call_becomes_one_fallback_line(spark):
    lists = spark.createDataFrame([("p", ["cepat"], ["rusak"], [])], LISTS)

    def model_factory():
        def complete(prompt):
            if "Cons" in prompt:
                raise ValueError("boom")
            return "**Fast** delivery"
        return complete

    doc = summaries.summarize(lists, model_factory, "2025-01-02T03:04:05").first()
    assert doc.pros == ["Fast delivery"]
    assert doc.cons == ["Could not generate summary due to an API error: boom"]


def test_prompt_layout(spark):
    lists = spark.createDataFrame([("p", ["cepat", "100%"], [], [])], LISTS)
    prompt = summaries.build_prompts(summaries.summary_requests(lists)).first()
    lines = prompt.prompt.split("\n")
    assert prompt.keyword_text == "cepat, 100%"
    start = lines.index("---")
    assert lines[start + 1] == "cepat, 100%" and lines[start + 2] == "---"
    assert prompt.prompt.rstrip().endswith("SUMMARY OF PROS:")
    assert "main Pros" in prompt.prompt
