"""Properties: tokens match a plain-Python reading, and results do not depend on partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions.text import STOP_WORDS
from revlens.operators import keywords
from revlens.operators.sentiment import labelled_reviews, tokenize, word_counts

SCHEMA = "object_key string, review_seq long, star_rating string, review_text string"
# Generated review rows are made up for the test: short strings over letters, white space,
# punctuation, an accented letter, an emoji and a few real words.
ALPHABET = st.sampled_from(list("abcXYZ  \t\n\r\x0b\x0c,.!é👍5-") + ["dan", "tidak", "Bagus", "cepat"])
TEXTS = st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join))
RATINGS = st.sampled_from([None, "1", "3", "4", "5", "4.7", " 2", "x", ""])
ROWS = st.lists(st.tuples(st.sampled_from(["raw-reviews/a.json", "raw-reviews/b.c.json"]), RATINGS, TEXTS),
                min_size=1, max_size=25)


def python_counts(rows):
    counts = Counter()
    for key, rating, text in rows:
        product = key.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        try:
            value = int(float(rating.strip())) if rating is not None else None
        except ValueError:
            value = None
        sentiment = "positive" if value is not None and value > 3 else "neutral" if value == 3 else "negative"
        if text is None:
            continue
        for word in re.sub(r"[^A-Za-z \t\n\x0b\x0c\r]", "", text).lower().split(" "):
            if word and word not in STOP_WORDS:
                counts[(product, sentiment, word)] += 1
    return counts


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_word_counts_match_python_and_ignore_partitioning(spark, rows):
    data = [(k, i, r, t) for i, (k, r, t) in enumerate(rows)]
    expected = python_counts(rows)
    for parts in (1, 4):
        df = spark.createDataFrame(data, SCHEMA).repartition(parts)
        got = {(r.product_name, r.sentiment, r.word): r.word_count
               for r in word_counts(tokenize(labelled_reviews(df))).collect()}
        assert got == dict(expected)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_catalogue_run_equals_per_product_runs(spark, rows):
    data = [(k, i, r, t) for i, (k, r, t) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)

    def lists(frame):
        labelled = labelled_reviews(frame)
        chosen = keywords.top_keywords(word_counts(tokenize(labelled)), 3)
        return {r.product_name: tuple(r[1:]) for r in
                keywords.keyword_lists(chosen, labelled.select("product_name").distinct()).collect()}

    together = lists(df)
    alone = {}
    for key in {k for k, _r, _t in rows}:
        alone.update(lists(df.where(df.object_key == key)))
    assert together == alone
