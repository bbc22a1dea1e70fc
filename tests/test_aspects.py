"""Aspects and opinions against labels given by hand. All reviews are made up for the test."""

from revlens.operators import aspects
from revlens.operators.sentiment import labelled_reviews

# Stars, text, and what a reader takes from it: + praises, - criticises.
LABELLED = [
    (5, "pengiriman cepat, kemasan rapi", "delivery+ packaging+"),
    (5, "harga murah dan penjual ramah", "price+ seller+"),
    (5, "kurir cepat, penjual ramah", "delivery+ seller+"),
    (5, "kualitas bagus. harga murah", "quality+ price+"),
    (5, "Kemasan rapi! pengiriman cepat", "packaging+ delivery+"),
    (4, "penjual ramah, harga murah", "seller+ price+"),
    (5, "kurir cepat", "delivery+"),
    (4, "bahan halus, kemasan rapi", "quality+ packaging+"),
    (5, "bahan halus, kualitas bagus", "quality+"),
    (5, "pengiriman cepat tapi kemasan penyok", "delivery+ packaging-"),
    (1, "pengiriman lambat, kemasan penyok", "delivery- packaging-"),
    (1, "kurir lambat. penjual galak", "delivery- seller-"),
    (1, "harga mahal, kualitas jelek", "price- quality-"),
    (2, "penjual galak, pengiriman lambat", "seller- delivery-"),
    (1, "kemasan penyok; harga mahal", "packaging- price-"),
    (2, "kurir lambat, kemasan penyok", "delivery- packaging-"),
    (1, "kualitas jelek, penjual galak", "quality- seller-"),
    (1, "bahan jelek, harga mahal", "quality- price-"),
    (2, "kemasan tidak rapi", "packaging-"),
    (1, "pengiriman tidak cepat, penjual tidak ramah", "delivery- seller-"),
    (3, "cepat", "delivery+"),
    (3, "ramah namun mahal", "seller+ price-"),
    (5, "mantap", ""),
    (1, "kecewa", ""),
]


def rows(spark, texts):
    return labelled_reviews(spark.createDataFrame(
        [(f"raw-reviews/soap-{i % 2}.json", i, str(stars) if stars else None, text) for i, (stars, text) in enumerate(texts)],
        "object_key string, review_seq long, star_rating string, review_text string"))


def test_hand_labelled_reviews(spark):
    labelled = rows(spark, [(s, t) for s, t, _ in LABELLED])
    clauses = aspects._clauses(labelled).cache()
    lexicon = aspects.learn_lexicon(clauses, min_support=2).cache()
    learned = {r["word"]: r["aspect"] for r in lexicon.collect()}
    assert learned["kurir"] == "delivery" and learned["ramah"] == "seller"
    text = labelled.selectExpr("xxhash64(object_key, review_seq, rating_int, review_text) review", "review_seq")
    found = {(r["review_seq"], r["aspect"] + "+-"[r["side"] == aspects.CRITICISM])
             for r in aspects.find_opinions(clauses, lexicon).join(text, "review").collect()}
    wanted = {(i, label) for i, (_, _, labels) in enumerate(LABELLED) for label in labels.split()}
    assert len(found & wanted) >= 0.9 * len(found), found - wanted
    assert len(found & wanted) >= 0.9 * len(wanted), wanted - found


def test_report_counts_each_review_once(spark):
    texts = [(s, t) for s, t, _ in LABELLED]
    once = rows(spark, [*texts, (5, None), (5, ""), (None, "!!"), (5, "cepat " * 3000)])
    report = aspects.aspect_opinions(once.union(once), min_support=2).collect()
    assert len({(r["product_name"], r["aspect"], r["side"]) for r in report}) == len(report) > 8
    for r in report:
        counts = [o["n_reviews"] for o in r["opinions"]]
        assert counts == sorted(counts, reverse=True) and max(counts) <= r["n_reviews"] <= sum(counts)
    slow = [r for r in report if (r["aspect"], r["side"]) == ("delivery", "criticism")]
    assert sum(r["n_reviews"] for r in slow) == 5
    assert aspects.aspect_opinions(once.limit(0)).count() == 0


def test_words_are_dealt_out_once_to_find_opinions(spark):
    clauses = aspects._clauses(rows(spark, [(s, t) for s, t, _ in LABELLED])).localCheckpoint()
    lexicon = spark.createDataFrame([("cepat", True, "delivery")], "word string, praises boolean, aspect string")
    plan = aspects.find_opinions(clauses, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
