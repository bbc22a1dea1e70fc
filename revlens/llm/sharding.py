"""Shards of near-equal size from size-weighted key samples.

The key of a record is a hash of its text, so copies of one text share a key and stay together.
A sample in which a record's chance grows with its size gives quantile boundaries; these cut the
key space into many small ranges of about equal bytes. Ranges that turn out overfull are
subdivided: first by key, and a single text heavier than a whole shard by record id. The pieces
are then placed, heaviest first, on the shard with the fewest bytes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import stored

_PIECE = ["range", "part", "lane"]


def splitters(records: DataFrame, total: int, points: int, ranges: int) -> np.ndarray:
    """Quantile boundaries of ``key``, from about ``points`` records drawn by ``size``."""
    chance = F.shiftrightunsigned(F.xxhash64("id", "key", F.lit("draw")), 11) / F.lit(float(1 << 53))
    drawn = records.where(chance * total < F.col("size") * points).select("key").toPandas()["key"]
    keys = np.sort(drawn.to_numpy(dtype=np.int64))
    return np.unique(keys[:: max(1, len(keys) // ranges)])


def _cut(pieces: DataFrame, by: list[str], target: float) -> DataFrame:
    """How many parts each group of ``by`` needs to come near ``target`` bytes a part."""
    return pieces.groupBy(*by).agg(F.ceil(F.sum("size") / target).cast("int").alias("parts"))


def assign_shards(documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  pieces_per_shard: int = 64, points_per_piece: int = 16) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every record.

    ``size`` is the text's UTF-8 length plus one. Shards differ by little more than one piece, a
    ``pieces_per_shard``-th of a shard, or by the largest single record if that is larger. Equal
    texts share a shard unless together they outweigh one. ``slot`` counts from 0 without gaps.
    A null text counts as empty. Rows with the same id each get a slot. An empty table gives an
    empty result. The driver sees samples and piece totals only; both are bounded by parameters.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-records")
    total = records.agg(F.sum("size")).first()[0] or 0
    share = max(1.0, total / shards)
    target = share / pieces_per_shard
    ranges = shards * pieces_per_shard
    bounds = splitters(records, total, ranges * points_per_piece, ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype("int32"))

    ranged = records.withColumn("range", range_of("key"))
    by_key = _cut(ranged, ["range"], target)
    parted = (ranged.join(F.broadcast(by_key), "range")
              .withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts")).cast("int")).drop("parts"))
    by_id = _cut(parted, ["range", "part"], target)
    laned = stored(parted.join(F.broadcast(by_id), ["range", "part"])
                   .withColumn("lane", F.pmod(F.xxhash64("id", F.lit("lane")), F.col("parts")).cast("int"))
                   .drop("parts", "key"), "shard-pieces")

    pieces = laned.groupBy(*_PIECE).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    whole = pieces.groupby(["range", "part"])["size"].transform("sum")
    # A part no heavier than a shard moves as one; of a heavier one each lane moves by itself.
    unit = pieces["lane"].where(whole > share, -1)
    heap = [(0, s) for s in range(shards)]
    places, used = [], [0] * shards
    for _, unit_rows in sorted(pieces.groupby(["range", "part", unit]), key=lambda g: (-int(g[1]["size"].sum()), g[0])):
        size, shard = heapq.heappop(heap)
        heapq.heappush(heap, (size + int(unit_rows["size"].sum()), shard))
        for row in unit_rows.itertuples(index=False):
            places.append((int(row.range), int(row.part), int(row.lane), shard, used[shard]))
            used[shard] += int(row.rows)
    placed = spark.createDataFrame(places, "range int, part int, lane int, shard int, base long")
    order = F.row_number().over(Window.partitionBy(*_PIECE).orderBy("id"))
    return (laned.withColumn("order", order).join(F.broadcast(placed), _PIECE)
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("base") + F.col("order") - 1).alias("slot")))


def write_shards(documents: DataFrame, assignment: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the records as Parquet, one ``shard=N`` folder each. Ids must be unique."""
    placed = assignment.select(F.col(id_col), "shard")
    documents.join(placed, id_col).write.partitionBy("shard").parquet(path)
