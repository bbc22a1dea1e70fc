"""What buyers praise and criticise, per aspect of buying: quality, price, seller, packaging, delivery.

Nothing but a few words naming each aspect is given. Opinion words are learned from stars: a word
that stands far more often in good reviews than in bad ones praises, the reverse criticises. Opinion
words and the things they speak of then find each other in the graph of neighbouring words. "fast"
stands mostly beside words of delivery, so it speaks of delivery; "courier" stands beside such
opinions, so it names delivery too. Words that go with every aspect alike stay without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import NEGATIVE, POSITIVE
from revlens.functions.text import NEGATORS, STOP_WORDS
from revlens.session import materialize

ASPECT_SEEDS = {
    "quality": ("kualitas", "quality", "bahan", "material"),
    "price": ("harga", "price"),
    "seller": ("penjual", "seller", "toko", "shop"),
    "packaging": ("kemasan", "packing", "packaging"),
    "delivery": ("pengiriman", "delivery", "shipping"),
}
TURNING_WORDS = (*NEGATORS, "bukan", "kurang", "not", "no", "never")
# Marks and contrasting words end a clause; an opinion never reaches past them.
_CLAUSE_END = r"(?U)[^\p{L}\p{N}\s]+|\R|\b(?:tapi|tetapi|namun|sayangnya|but|however|although)\b"
PRAISE, CRITICISM = "praise", "criticism"


def _clauses(labelled: DataFrame) -> DataFrame:
    """``(review, product_name, good, clause, words)``; ``words`` are ``{word, turned}`` in order.

    Rows that repeat a review exactly are one review. ``good`` is null without a clear rating.
    """
    good = F.when(F.col("sentiment") == POSITIVE, True).when(F.col("sentiment") == NEGATIVE, False)
    reviews = labelled.where(F.col("review_text").isNotNull()).select(
        F.xxhash64("object_key", "review_seq", "rating_int", "review_text").alias("review"), "product_name",
        good.alias("good"), "review_text").repartition("review").dropDuplicates(["review"])
    said = F.filter(F.split("text", r"(?U)\s+"), lambda w: w != "")
    before = lambda i: F.get("said", i - 1)
    words = F.transform("said", lambda w, i: F.struct(w.alias("word"), F.coalesce(before(i).isin(*TURNING_WORDS), F.lit(False)).alias("turned")))
    silent = [*STOP_WORDS, *TURNING_WORDS]
    return (reviews.select("review", "product_name", "good", F.posexplode(F.split(F.lower("review_text"), _CLAUSE_END)).alias("clause", "text"))
            .select("review", "product_name", "good", "clause", said.alias("said"))
            # Exploding the one array keeps the filter below from building the words a second time.
            .select("review", "product_name", "good", "clause", F.explode(F.array(F.filter(words, lambda w: ~w["word"].isin(silent)))).alias("words"))
            .where(F.size("words") > 0))


def opinion_words(clauses: DataFrame, min_support: int, min_odds: float) -> DataFrame:
    """``(word, praises)`` of words whose odds of praise are ``min_odds`` times the usual, or that part of them.

    A word after a negation counts for the other side.
    """
    heard = (clauses.where("good is not null").select("review", "good", F.explode("words").alias("w"))
             .select("review", "w.word", (F.col("good") != F.col("w.turned")).alias("praise")).distinct())
    counts = heard.groupBy("word").agg(F.count_if("praise").alias("up"), F.count_if(~F.col("praise")).alias("down"))
    usual = clauses.where("good is not null").select("review", "good").distinct().agg(
        ((F.count_if("good") + 1) / (F.count_if(~F.col("good")) + 1)).alias("usual"))
    # Half a review on either side keeps rare words from looking certain.
    odds = (F.col("up") + 0.5) / (F.col("down") + 0.5) / F.col("usual")
    return (counts.where(F.col("up") + F.col("down") >= min_support).join(F.broadcast(usual)).withColumn("odds", odds)
            .where((F.col("odds") >= min_odds) | (F.col("odds") <= 1 / min_odds))
            .select("word", (F.col("odds") > 1).alias("praises")))


def _neighbours(clauses: DataFrame, reach: int) -> DataFrame:
    """How often two different words stand within ``reach`` words of each other, both ways round."""
    words = F.col("words")["word"]
    near = F.flatten(F.transform(words, lambda a, i: F.transform(F.slice(words, i + 2, F.lit(reach)),
                                                                  lambda b: F.struct(a.alias("word"), b.alias("other")))))
    pairs = (clauses.select(F.explode(near).alias("p")).select("p.*").where("word != other")
             .groupBy("word", "other").agg(F.count("*").alias("n")))
    return pairs.union(pairs.select("other", "word", "n")).groupBy("word", "other").agg(F.sum("n").alias("n"))


def learn_lexicon(clauses: DataFrame, seeds: dict = ASPECT_SEEDS, reach: int = 3, min_support: int = 5,
                  min_odds: float = 2.0, min_share: float = 0.6, rounds: int = 3) -> DataFrame:
    """``(word, praises, aspect)``: opinion words have ``praises``, words naming an aspect have none.

    A word belongs to an aspect when at least ``min_share`` of its neighbours of known aspect do,
    counting one unknown neighbour more than there are, and ``min_support`` such neighbours stand by.
    """
    spark = clauses.sparkSession
    given = spark.createDataFrame([(w, a) for a, words in seeds.items() for w in words], "word string, aspect string")
    opinions = materialize(opinion_words(clauses, min_support, min_odds).join(F.broadcast(given), "word", "left_anti"))
    graph = _neighbours(clauses, reach)
    # Edges run between an opinion and a thing only: two opinions side by side say nothing of their subject.
    edges = materialize(graph.join(opinions.select("word"), "word", "left_semi")
                        .join(opinions.select(F.col("word").alias("other")), "other", "left_anti")
                        .select(F.col("word").alias("opinion"), F.col("other").alias("thing"), "n"))

    def belonging(known: DataFrame, side: str, other: str) -> DataFrame:
        votes = (edges.join(known.withColumnRenamed("word", other), other)
                 .groupBy(F.col(side).alias("word"), "aspect").agg(F.sum("n").alias("n")))
        return (votes.groupBy("word").agg(F.max_by("aspect", F.struct("n", "aspect")).alias("aspect"),
                                          F.max("n").alias("most"), F.sum("n").alias("all"))
                .where((F.col("all") >= min_support) & (F.col("most") >= min_share * (F.col("all") + 1)))
                .select("word", "aspect"))

    things = given
    for _ in range(rounds):
        special = materialize(belonging(things, "opinion", "thing"))
        things = materialize(given.union(belonging(special, "thing", "opinion").join(F.broadcast(given), "word", "left_anti")))
    return (opinions.join(special, "word", "left").select("word", "praises", "aspect")
            .union(things.select("word", F.lit(None).cast("boolean"), "aspect")))


def _subject(opinion: Column, things: Column, reach: int) -> Column:
    """The aspect named nearest to an opinion; of two as near, the opinion's own, then the earlier."""
    named = F.filter(things, lambda t: F.abs(t["pos"] - opinion["pos"]) <= reach)
    ranked = F.transform(named, lambda t: F.struct(F.abs(t["pos"] - opinion["pos"]).alias("far"),
                                                   (~t["aspect"].eqNullSafe(opinion["aspect"])).alias("foreign"), t["pos"], t["aspect"].alias("aspect")))
    return F.coalesce(F.array_min(ranked)["aspect"], opinion["aspect"])


def find_opinions(clauses: DataFrame, lexicon: DataFrame, reach: int = 3) -> DataFrame:
    """``(review, product_name, aspect, side, opinion)``, each once a review.

    An opinion speaks of the aspect named within ``reach`` words in its clause, else of its own
    aspect; with neither it is left out. A negation right before an opinion turns its side.
    The lexicon goes to every task, and only its words are dealt out, once, by review.
    """
    spoken = (clauses.select("review", "product_name", "clause", F.posexplode("words").alias("pos", "w"))
              .select("review", "product_name", "clause", "pos", "w.*").join(F.broadcast(lexicon), "word").repartition("review"))
    item = F.struct("pos", "word", "turned", "praises", "aspect")
    opinion, thing = F.when(F.col("praises").isNotNull(), item), F.when(F.col("praises").isNull(), item)
    found = F.transform("opinions", lambda o: F.struct(
        _subject(o, F.col("things"), reach).alias("aspect"),
        F.when(o["praises"] != o["turned"], PRAISE).otherwise(CRITICISM).alias("side"), o["word"].alias("opinion")))
    return (spoken.groupBy("review", "product_name", "clause").agg(F.collect_list(opinion).alias("opinions"), F.collect_list(thing).alias("things"))
            .select("review", "product_name", F.explode(found).alias("f")).select("review", "product_name", "f.*")
            .where("aspect is not null").distinct())


def aspect_opinions(labelled: DataFrame, top: int = 10, reach: int = 3, **learning) -> DataFrame:
    """``(product_name, aspect, side, n_reviews, opinions)``: how many reviews praise or criticise an aspect.

    ``opinions`` lists the ``top`` words used most, as ``{word, n_reviews}``, ties in word order.
    ``learning`` goes to ``learn_lexicon``. Reviews of any rating count, those without text do not.
    """
    clauses = materialize(_clauses(labelled))
    found = materialize(find_opinions(clauses, learn_lexicon(clauses, reach=reach, **learning), reach))
    group = ["product_name", "aspect", "side"]
    words = found.groupBy(*group, "opinion").agg(F.count("*").alias("n"))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("n"), "opinion"))
    listed = words.withColumn("nth", nth).where(F.col("nth") <= top)
    reviews = found.select("review", *group).distinct().groupBy(*group).agg(F.count("*").alias("n"))
    word = F.when(F.col("nth").isNotNull(), F.struct("nth", F.col("opinion").alias("word"), F.col("n").alias("n_reviews")))
    return (listed.unionByName(reviews, allowMissingColumns=True).groupBy(*group)
            .agg(F.max(F.when(F.col("nth").isNull(), F.col("n"))).alias("n_reviews"), F.array_sort(F.collect_list(word)).alias("most"))
            .select(*group, "n_reviews", F.transform("most", lambda m: m.dropFields("nth")).alias("opinions")))
