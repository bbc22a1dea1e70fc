"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.functions import keys, ratings, text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rating_cast_and_sentiment(spark):
    raw = ["5", "4", "4.7", "10", "3", "3.9", "2", "0", None, "x", "", " 5", "five", "2.5", "NaN", "-0.5"]
    got = one_col(spark, raw, lambda c: F.struct(ratings.rating_int(c), ratings.sentiment_of(ratings.rating_int(c))))
    assert [tuple(g) for g in got] == [
        (5, "positive"), (4, "positive"), (4, "positive"), (10, "positive"), (3, "neutral"), (3, "neutral"),
        (2, "negative"), (0, "negative"), (None, "negative"), (None, "negative"), (None, "negative"),
        (5, "positive"), (None, "negative"), (2, "negative"), (None, "negative"), (0, "negative")]


def test_tokens(spark):
    cases = {"Bagus, CEPAT!": ["bagus", "cepat"], "bagus,cepat": ["baguscepat"], "café 100% 👍": ["caf"],
             "bagus\nmantap": ["bagus\nmantap"], "oke dan\n": ["oke", "dan\n"], "tidak bagus": ["bagus"],
             "dan  yang": [], "": [], None: []}
    got = one_col(spark, list(cases), lambda c: F.coalesce(text.token_array(c), F.array().cast("array<string>")))
    assert got == list(cases.values())


def test_strip_and_blank(spark):
    got = one_col(spark, ["  a b \t\n", " x　", "   ", "", None],
                  lambda c: F.struct(text.strip_ws(c), text.is_blank(c)))
    assert [tuple(g) for g in got] == [("a b", False), ("x", False), ("", True), ("", True), (None, None)]


def test_reply_lines(spark):
    got = one_col(spark, ["Intro:\n\n*   **Fast** delivery\n", "***", "  a\r\nb  "], text.clean_reply_lines)
    assert got == [["Intro:", "", "   Fast delivery"], [""], ["a\r", "b"]]


def test_product_from_path(spark):
    got = one_col(spark, ["r/a.b.json", "r/.hidden", "r/noext", "raw-reviews/madu&lemon +1%.json", "x..json", "..."],
                  keys.product_from_path)
    assert got == ["a.b", ".hidden", "noext", "madu&lemon +1%", "x.", "..."]


def test_product_from_url(spark):
    urls = ["https://shop.example/store/soap-1/review/", "https://shop.example/store/soap-1",
            "https://shop.example", "solo", "https://h/s/p/review?x=a/b"]
    df = spark.createDataFrame([(u, dt.datetime(2025, 1, 2, 3, 4, 5)) for u in urls], "url string, ts timestamp")
    got = [r[0] for r in df.select(keys.product_from_url("url", "ts", "UTC")).collect()]
    assert got == ["soap-1", "store", "", "unknown-product-20250102030405", "review?x=a"]


def test_form_decode(spark):
    got = one_col(spark, ["a+b%2Bc", "caf%C3%A9", "100%zz", "x%2", "%ff"], keys.form_decode)
    assert got == ["a b+c", "café", "100%zz", "x%2", "�"]


def test_star_from_label(spark):
    got = one_col(spark, ["bintang 5", "bintang 4.5", "bintang", "", None, "bintang 10", "٣ bintang 2"],
                  ratings.star_from_label)
    assert got == [5, 4, None, None, None, 10, 2]
