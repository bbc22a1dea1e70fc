"""Approximate queries hold their error bounds against exact DuckDB answers."""

from __future__ import annotations

import math

from compare import duck
from revlens.plans import check_sql, sketches


def test_length_quantiles(spark, sf001):
    got = {r[0]: r[1:] for r in sketches.approx_review_length_quantiles(spark, sf001).collect()}
    lengths = {}
    for product, n_chars in duck(sf001).sql(check_sql("review_lengths")).fetchall():
        lengths.setdefault(product, []).append(n_chars)
    assert got.keys() == lengths.keys()
    for product, values in lengths.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9, 0.99), got[product]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sample_does_not_depend_on_cluster_size(spark, sf001):
    from revlens.operators.sketches import sampled_sentiment_mix
    from revlens.sources.tables import read_table

    raw = read_table(spark, sf001, "reviews")
    first = sorted(sampled_sentiment_mix(raw, 0.01, 17).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(sampled_sentiment_mix(read_table(spark, sf001, "reviews"), 0.01, 17).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again
