"""Reviews whose words speak for the other side than their stars.

Buyers mistake one star for the best, or praise one thing and rate another. Such a review would put
praise among a product's cons. Words are weighed by how often they stand in good and in bad reviews
of the whole catalogue. A review's own stars never count in weighing its own words, or rare words
would always side with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import token_array
from revlens.session import materialize

REVIEW = ["object_key", "review_seq", "stars", "review_text"]


def contradictory_reviews(reviews: DataFrame, min_words: int = 8, margin: float = 2.0, smoothing: float = 1.0) -> DataFrame:
    """The reviews of ``(object_key, review_seq, stars, review_text)`` whose text contradicts their stars.

    Four stars and more are praise, two and fewer complaint; other reviews take no part. Judged are
    reviews with ``min_words`` distinct words that are no stop words, shorter ones only help to weigh
    words. ``margin`` is the log odds that the words must pass for the other side: contradictions are
    rare, so a slight lean proves none. Rows that repeat
    a review exactly are one review.
    """
    good = F.when(F.col("stars") >= 4, True).when(F.col("stars") <= 2, False)
    words = F.array_distinct(F.coalesce(token_array("review_text"), F.array().cast("array<string>")))
    sided = materialize(reviews.select(*REVIEW).distinct().withColumn("good", good).where("good is not null")
                        .withColumn("id", F.xxhash64(*REVIEW)).withColumn("words", words))
    total = sided.agg(F.count_if("good").alias("goods"), F.count_if(~F.col("good")).alias("bads"))
    # Stored, so that Spark can split the join at words that most reviews hold.
    counts = materialize(sided.select("good", F.explode("words").alias("word")).groupBy("word")
                         .agg(F.count_if("good").alias("up"), F.count_if(~F.col("good")).alias("down")))
    own = F.col("good").cast("int")
    up, down = F.col("up") - own + smoothing, F.col("down") - (1 - own) + smoothing
    usual = F.log((F.col("goods") - own + smoothing) / (F.col("bads") - (1 - own) + smoothing))
    judged = sided.where(F.size("words") >= min_words)
    praise = (judged.select("id", "good", F.explode("words").alias("word")).join(counts, "word").join(F.broadcast(total))
              .groupBy("id").agg((F.sum(F.log(up / down) - usual) + F.first(usual)).alias("praise")))
    against = F.when(F.col("good"), -F.col("praise")).otherwise(F.col("praise"))
    return judged.join(praise, "id").where(against > margin).select(*REVIEW)
