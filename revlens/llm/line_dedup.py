"""Repeated runs of lines, found with a suffix array over line ids and removed after the first copy.

The lines of all documents, in id order, form one sequence of line ids. Prefix doubling ranks its
suffixes: after round ``k`` two suffixes have equal rank if and only if their first ``2**k`` lines
agree, and ranks follow the order of those lines. Suffixes that are alone with their first lines
drop out, so the work shrinks to what repeats. Suffixes of equal rank are an interval of the array
whose longest common prefix has at least ``2**k`` lines.

A run counts as repeated when it holds ``min_words`` words. Such a maximal run is the union of its
shortest sub-runs with that many words, one that starts at each line and one that ends at each
line. Each sub-run is looked up in the interval of its length; all but its first copy are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import stored


def _lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row a line: ``id``, ``key`` (text hash), ``nth`` in its document, ``line`` id, ``weight`` in words.

    ``at`` numbers all lines in document order; a document's lines have consecutive numbers.
    """
    words = lambda x: (F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1).cast("int")
    split = stored(documents.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"),
        F.transform(F.split(text_col, "\n"), lambda x: F.struct(F.xxhash64(x).alias("line"), words(x).alias("weight"))).alias("lines"),
    ).dropDuplicates(["id", "key"]), "document-lines")
    ordered = split.repartitionByRange("id", "key").sortWithinPartitions("id", "key")
    lines = ordered.select("id", "key", F.posexplode("lines").alias("nth", "x")).select("id", "key", "nth", "x.*")
    return stored(lines.withColumn("at", F.monotonically_increasing_id()), "lines")


def _shortest_runs(repeating: DataFrame, min_words: int) -> DataFrame:
    """``(at, length)`` of the shortest runs of ``min_words`` words that start or end at each line."""
    lines = Window.partitionBy("isle").orderBy("at")
    total = repeating.withColumn("end", F.sum("weight").over(lines.rowsBetween(Window.unboundedPreceding, 0)))
    total = total.withColumn("begin", F.col("end") - F.col("weight"))
    near = total.select(
        "at", "begin", "end",
        F.collect_list("end").over(lines.rowsBetween(0, min_words - 1)).alias("ends"),
        F.collect_list("begin").over(lines.rowsBetween(1 - min_words, 0)).alias("begins"))
    # As every line weighs a word at least, min_words lines always suffice.
    more = near.select("at", "ends", "begins", *[
        F.size(F.filter("ends", lambda x: x < F.col("begin") + min_words)).alias("after"),
        F.size(F.filter("begins", lambda x: x > F.col("end") - min_words)).alias("before")])
    starting = more.where("after < size(ends)").select("at", (F.col("after") + 1).alias("length"))
    ending = more.where("before < size(begins) and before > 0").select((F.col("at") - F.col("before")).alias("at"), (F.col("before") + 1).alias("length"))
    return starting.union(ending).distinct()


def _double(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by the first ``2 * width`` lines from ranks by the first ``width``; lone suffixes drop out."""
    later = ranks.select((F.col("at") - width).alias("at"), "isle", F.col("rank").alias("next"))
    pairs = stored(ranks.join(later, ["at", "isle"]), "suffix-pairs")
    groups = pairs.groupBy("rank", "next").count().where("count > 1").drop("count")
    ordered = stored(groups.orderBy("rank", "next").withColumn("wider", F.monotonically_increasing_id()), "suffix-groups")
    return stored(pairs.join(ordered, ["rank", "next"]).select("at", "isle", F.col("wider").alias("rank")), "suffix-ranks")


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``(id, key, cuts)``: ranges ``{first, last}`` of line numbers that repeat an earlier run."""
    lines = _lines(documents, id_col, text_col)
    # Stored, so that Spark can split the join at a line that much of the corpus shares.
    shared = stored(lines.groupBy("line").count().where("count > 1").select("line"), "shared-lines")
    document = F.col("at") - F.col("nth")
    nth_shared = F.row_number().over(Window.partitionBy("doc").orderBy("at"))
    repeating = stored(lines.join(shared, "line").withColumn("doc", document)
                       .select("at", "weight", F.col("line").alias("rank"), (F.col("at") - nth_shared).alias("gap"), "doc")
                       .withColumn("isle", F.min("at").over(Window.partitionBy("doc", "gap"))).drop("gap", "doc"), "repeating-lines")
    runs = stored(_shortest_runs(repeating, min_words), "runs")
    ranks, width, copies = repeating.select("at", "isle", "rank"), 1, []
    longest = runs.agg(F.max("length")).first()[0] or 0
    while width <= longest:
        head = ranks.select("at", F.col("rank").alias("head"))
        tail = ranks.select(F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        # Two windows of the known width cover a run, so its interval is named by their two ranks.
        named = (runs.where(F.col("length").between(width, 2 * width - 1)).join(head, "at")
                 .withColumn("tail_at", F.col("at") + F.col("length") - width).join(tail, "tail_at"))
        interval = ["length", "head", "tail"]
        first = stored(named.groupBy(*interval).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-copies")
        copies.append(stored(named.join(first, interval).where("at > first").select("at", "length"), "copies"))
        width *= 2
        if width <= longest:
            ranks = _double(ranks, width // 2)
    removed = runs.where("false")
    for found in copies:
        removed = removed.union(found)
    removed = removed.select(F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    placed = lines.join(removed, "at").withColumn("doc", document)
    island = F.col("nth") - F.row_number().over(Window.partitionBy("doc").orderBy("nth"))
    return (placed.withColumn("island", island).groupBy("id", "key", "doc", "island")
            .agg(F.min("nth").alias("first"), F.max("nth").alias("last"))
            .groupBy("id", "key").agg(F.collect_list(F.struct("first", "last")).alias("cuts")))


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 50) -> DataFrame:
    """The documents with ``text`` cut, plus ``removed_lines``, how many lines went.

    The copy in the smallest id (in one document, the topmost) stays. A run needs ``min_words``
    words, counted by spaces, an empty line counting as one. A text that only repeats becomes
    empty. Null texts stay null. Rows with equal id and text are one document and are cut alike;
    rows with a null id are never cut. Other columns pass through; an earlier ``removed_lines`` is
    replaced.
    """
    cuts = repeated_lines(documents, id_col, text_col, min_words)
    cuts = cuts.select(F.col("id").alias("_cut_id"), F.col("key").alias("_cut_key"), F.col("cuts").alias("_cuts"))
    joined = documents.join(cuts, (F.col(id_col) == F.col("_cut_id")) & (F.xxhash64(text_col) == F.col("_cut_key")), "left")
    left = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.exists("_cuts", lambda c: i.between(c["first"], c["last"])))
    went = F.aggregate("_cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    kept = [F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")).alias(c) if c == text_col else F.col(c)
            for c in documents.columns if c != "removed_lines"]
    return joined.select(*kept, F.coalesce(went, F.lit(0)).alias("removed_lines"))
