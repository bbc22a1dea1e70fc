"""Near-duplicate pairs against an all-pairs comparison of the same word sets."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from revlens.functions.text import token_array
from revlens.plans import reviews


def test_recall_and_precision(spark, sf001):
    got = {(r.object_key, r.seq_a, r.seq_b): r.est_similarity
           for r in reviews.near_duplicate_reviews(spark, sf001).collect()}
    sets = (reviews.labelled(spark, sf001)
            .select("object_key", "review_seq", F.array_distinct(token_array("review_text")).alias("w"))
            .dropDuplicates(["object_key", "review_seq"]).where(F.size("w") >= 5).collect())
    by_key = {}
    for r in sets:
        by_key.setdefault(r.object_key, []).append((r.review_seq, frozenset(r.w)))
    true_pairs = set()
    exact = {}
    for key, items in by_key.items():
        items.sort()
        for (sa, wa), (sb, wb) in itertools.combinations(items, 2):
            j = len(wa & wb) / len(wa | wb)
            if j >= 0.6:
                exact[(key, sa, sb)] = j
            if j >= 0.8:
                true_pairs.add((key, sa, sb))
    assert true_pairs, "the tables hold near-duplicates"
    assert len(true_pairs & got.keys()) >= 0.9 * len(true_pairs)
    for pair, sim in got.items():
        assert pair in exact and abs(exact[pair] - sim) < 1e-9
