"""Benchmark items hidden inside documents, by MinHash containment search.

The word shingles of a short item vanish in the signature of a long document, so the search is made
for containment, not for similarity. Items are partitioned by size. The sketch of an item is its
smallest shingle hashes, as many as its size partition needs: an item of ``n`` shingles that is
contained to the share ``t`` misses at most ``(1 - t) n`` of them, so one hash more than that always
meets the document. Documents are probed with all their shingles against these sketches only.
Candidates are then verified by exact containment of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored

BROADCAST_ROWS = 100_000  # sketch rows of 24 bytes; a larger benchmark is joined by shuffle


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by one row a shingle with its ``hash``, for every length in words."""
    def of(n: int) -> Column:
        at = F.sequence(F.lit(0), F.size("words") - n)
        return F.when(F.size("words") >= n, F.transform(at, lambda i: F.xxhash64(*[F.col("words")[i + k] for k in range(n)])))

    every = F.flatten(F.filter(F.array(*[of(n) for n in lengths]), lambda a: a.isNotNull())) if len(lengths) > 1 else of(lengths[0])
    return rows.withColumn("hash", F.explode(every)).drop("words")


def _with_words(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # explode() of a one-element array keeps the optimiser from computing the words anew for each shingle.
    return df.select(F.col(id_col).alias("id"), F.explode(F.array(_words(F.col(text_col)))).alias("words"))


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """``(id, item, containment)`` for each document that holds an item to at least ``containment``.

    An item shorter than a shingle counts as one shingle of its own length; an item without words
    is in no document. Null texts count as empty, rows with a null id are left out. Rows that share
    an id are one document or one item.
    """
    items = _with_words(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col).where("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(shingle_words)))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    if not lengths:
        return documents.where("false").select(F.col(id_col), F.lit(None).cast(benchmark.schema[item_col].dataType).alias(item_col),
                                               F.lit(0.0).alias("containment"))
    whole = stored(_each_length(items, lengths).distinct(), "item-shingles")
    sized = whole.groupBy("id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("hash")).alias("hashes"))
    # Size partitions double; the sketch length of a partition suits its largest items.
    top = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n").cast("double"))))
    keep = F.least(F.col("n"), F.floor(top * F.lit(1 - containment + 1e-9)) + 1).cast("int")
    sketch = stored(sized.select(F.col("id").alias("item"), "n", F.explode(F.slice("hashes", F.lit(1), keep)).alias("hash")), "item-sketches")

    texts = documents.where(F.col(id_col).isNotNull())
    probes = _shingles(_with_words(texts, id_col, text_col), lengths)
    small = sketch.count() <= BROADCAST_ROWS
    pairs = stored(probes.join(F.broadcast(sketch) if small else sketch, "hash").select("id", "item", "n").distinct(), "candidates")

    suspects = texts.join(pairs.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
    held = _shingles(_with_words(suspects, id_col, text_col), lengths)
    wanted = pairs.join(whole.withColumnRenamed("id", "item"), "item")
    return (held.join(wanted, ["id", "hash"]).select("id", "item", "n", "hash").distinct()
            .groupBy("id", "item", "n").agg((F.count("*") / F.col("n")).alias("containment"))
            .where(F.col("containment") >= containment - 1e-9)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment"))


def _each_length(items: DataFrame, lengths: list[int]) -> DataFrame:
    """The items' shingles, each item cut into shingles of its own ``length``."""
    parts = [_shingles(items.where(F.col("length") == n).drop("length"), [n]) for n in lengths]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
