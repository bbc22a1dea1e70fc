"""Keyword trends, quotes and landing gaps against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from revlens.functions.text import STOP_WORDS
from revlens.operators import keywords
from revlens.plans import reviews


def words_of(text):
    return [w for w in re.sub("[^A-Za-z \t\n\x0b\f\r]", "", text or "").lower().split(" ") if w and w not in STOP_WORDS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def test_keyword_trend(spark, tables):
    counts = defaultdict(Counter)
    for r in reviews.labelled(spark, tables).collect():
        month = r["loaded_at"] and (r["loaded_at"].year, r["loaded_at"].month)
        counts[r["product_name"], r["sentiment"], month].update(words_of(r["review_text"]))
    ranks = {g: {w: i for i, (w, _) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0])), 1)} for g, c in counts.items()}
    want = set()
    for (product, sentiment, month), rank in ranks.items():
        past = month and ((month[0], month[1] - 1) if month[1] > 1 else (month[0] - 1, 12))
        for word, place in rank.items():
            if place <= 10:
                old = ranks.get((product, sentiment, past), {}).get(word) if month else None
                want.add((product, sentiment, month, place, word, counts[product, sentiment, month][word], old, old and old - place))
    got = [(r[0], r[1], r[2] and (r[2].year, r[2].month), *r[3:]) for r in reviews.keyword_trend(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[6] for r in got)


def test_keyword_quotes(spark, tables):
    first = {}
    for r in reviews.labelled(spark, tables).where("review_text is not null").collect():
        key = r["product_name"], r["sentiment"], r["review_text"]
        first[key] = min(first.get(key, r["review_seq"]), r["review_seq"])
    using = defaultdict(list)
    for (product, sentiment, text), seq in first.items():
        for word in set(words_of(text)):
            using[product, sentiment, word].append((seq, text))
    want = {(t["product_name"], t["sentiment"], t["rank"], t["word"], i, *quote) for t in reviews.top_keywords(spark, tables).collect()
            for i, quote in enumerate(sorted(using[t["product_name"], t["sentiment"], t["word"]])[:3], 1)}
    got = [tuple(r) for r in reviews.keyword_quotes(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_quotes_of_a_hot_product_stream_past_the_keywords(spark):
    made_up = [("lamp", "positive", i, "bagus" if i < 50 else f"bagus {'x' * (i % 40)}") for i in range(400)]
    reviews_of_one = spark.createDataFrame(made_up, "product_name string, sentiment string, review_seq long, review_text string")
    top = spark.createDataFrame([("lamp", "positive", 1, "bagus")], "product_name string, sentiment string, rank int, word string")
    quotes = keywords.keyword_quotes(reviews_of_one, top)
    assert [(r["quote_no"], r["review_seq"], r["review_text"]) for r in quotes.orderBy("quote_no").collect()] == [
        (1, 0, "bagus"), (2, 50, "bagus " + "x" * 10), (3, 51, "bagus " + "x" * 11)]
    assert quotes._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") >= 2
