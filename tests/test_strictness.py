"""Inputs that a lenient reader would take for valid. All are made up for the test."""

import pytest
from revlens.functions.ratings import rating_int
from revlens.functions.strict_json import is_json
from revlens.operators.sketches import sampled_sentiment_mix


def test_only_one_whole_json_value_counts(spark):
    good = ["[]", " {\"a\": [1, \"x\"]} ", "1", "\"]\"", "null", "[[], {}]"]
    bad = [None, "", "[] ]", "[], []", "{'a': 1}", "{} x", "[", "[1", "NaN", "[]] , [", "{\"Records\": []} trailing"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(is_json("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_ratings_are_cut_not_rounded(spark):
    given = {"4.9999999": 4, " .99999999 ": 0, "-1.9999999": -1, "4.": 4, "1e1": 10, "5": 5, "4.5.1": None, ".": None, "x": None, None: None}
    rows = spark.createDataFrame([(k,) for k in given], "r string").select("r", rating_int("r"))
    assert {r[0]: r[1] for r in rows.collect()} == given


CARD = '<article class="css-15m2bcr">{}</article>'
TEXT = '<span data-testid="lblItemUlasan">{}</span>'


def test_sample_does_not_depend_on_the_splits_of_the_scan(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("'raw-reviews/x.json' object_key", "id review_seq", "cast(id % 5 + 1 as string) star_rating",
                                          "'t' review_text", "current_timestamp() loaded_at")
    rows.coalesce(1).write.option("parquet.block.size", 20_000).parquet(str(tmp_path / "reviews"))
    found = []
    for splits in ("1", "16"):
        spark.conf.set("spark.sql.files.minPartitionNum", splits)
        found.append(sorted(sampled_sentiment_mix(spark.read.parquet(str(tmp_path / "reviews")), 0.01, 17).collect()))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1]
