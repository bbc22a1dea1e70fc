"""Phrase counts deal a large file out to many tasks; normalisation covers every character."""

from __future__ import annotations

import sys

from revlens.functions.text import normalize_text
from revlens.operators import phrases


def _reviews(spark, n=60):
    rows = [("lamp", "positive", i, f"bagus cepat kata{chr(97 + i % 26)}") for i in range(n)]
    return spark.createDataFrame(rows, "product_name string, sentiment string, review_seq long, review_text string").coalesce(1)


def test_pairs_of_one_file_are_counted_in_many_tasks(spark):
    counts = phrases.bigram_counts(_reviews(spark))
    assert "Repartition 8, true" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.first_word, r.second_word): r.n for r in counts.collect()}[("bagus", "cepat")] == 60


def test_normalisation_keeps_ascii_letters_and_white_space_only(spark):
    every = "".join(chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF)
    kept = "".join(c for c in every if c in " \t\n\x0b\f\r" or (c.isascii() and c.isalpha())).lower()
    got = spark.createDataFrame([(every,)], "text string").select(normalize_text("text").alias("t")).first()
    assert got.t == kept
