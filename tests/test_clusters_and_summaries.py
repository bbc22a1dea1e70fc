"""Copied-text clusters against union-find, and summary documents against their laws."""

from __future__ import annotations

from compare import duck, normalized_rows, spark_rows
from revlens.operators.duplicates import duplicate_text_clusters
from revlens.operators.sentiment import labelled_reviews
from revlens.plans import reviews

SHARED_TEXTS = r"""
SELECT DISTINCT regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
       regexp_replace(review_text, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g') AS text
FROM reviews WHERE review_text IS NOT NULL
"""


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return [(n, min(g), len(g)) for g in groups.values() for n in g]


def test_clusters_match_union_find(spark, sf001):
    by_text = {}
    for product, text in duck(sf001).sql(SHARED_TEXTS).fetchall():
        if len(text) >= 30:
            by_text.setdefault(text, set()).add(product)
    pairs = [(min(ps), p) for ps in by_text.values() if len(ps) >= 2 for p in ps]
    assert pairs
    assert spark_rows(reviews.duplicate_text_clusters(spark, sf001)) == normalized_rows(union_find(pairs))


def test_long_chain_settles(spark):
    # Made-up rows: product i shares one long text with product i + 1, a chain of 40 products.
    rows = []
    for i in range(40):
        text = f"this exact long review text is shared by neighbours number {i:03d}"
        rows += [(f"raw-reviews/p{i:03d}.json", 0, "5", text), (f"raw-reviews/p{i + 1:03d}.json", 1, "5", "  " + text)]
    df = spark.createDataFrame(rows, "object_key string, review_seq long, star_rating string, review_text string")
    got = duplicate_text_clusters(labelled_reviews(df)).collect()
    assert len(got) == 41
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("p000", 41)}
