"""Contradictory ratings against a plain Python version. All reviews are made up for the test."""

import math
import random

import pytest

from revlens.operators.contradictions import contradictory_reviews

SCHEMA = "object_key string, review_seq long, stars int, review_text string"


def expected(rows, min_words, margin):
    rows = {r for r in rows if r[2] is not None and r[2] != 3}
    words = {r: set((r[3] or "").split()) for r in rows}
    out = set()
    for row in rows:
        others = [r for r in rows if r != row]
        good, bad = [r for r in others if r[2] >= 4], [r for r in others if r[2] <= 2]
        usual = math.log((len(good) + 1) / (len(bad) + 1))
        praise = usual + sum(math.log((sum(w in words[r] for r in good) + 1) / (sum(w in words[r] for r in bad) + 1)) - usual
                             for w in words[row])
        if len(words[row]) >= min_words and (-praise if row[2] >= 4 else praise) > margin:
            out.add(row)
    return out


@pytest.mark.parametrize("margin", [0.0, 2.0])
def test_matches_plain_python(spark, margin):
    rng = random.Random(2)
    nice, nasty, plain = ["bagus", "cepat", "rapi", "wangi"], ["rusak", "lambat", "bocor", "palsu"], ["barang", "kurir", "toko", "botol", "warna"]
    rows = []
    for i in range(160):
        stars = rng.choice([1, 2, 3, 4, 5, 5, None])
        likes = (stars or 3) >= 4 if i % 10 else (stars or 3) < 4
        rows.append((f"k{i % 3}", i, stars, " ".join(rng.choices(plain + (nice if likes else nasty) * 2, k=rng.randrange(12)))))
    rows += [("k0", 900, 5, None), ("k0", 901, 1, ""), (None, None, 1, "bagus cepat rapi wangi barang"), *rows[:20]]
    found = contradictory_reviews(spark.createDataFrame(rows, SCHEMA), min_words=4, margin=margin).collect()
    want = expected(rows, 4, margin)
    assert len(found) == len(want) > 3 and {tuple(r) for r in found} == want


def test_empty_table(spark):
    assert contradictory_reviews(spark.createDataFrame([], SCHEMA)).count() == 0
