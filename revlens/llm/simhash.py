"""Near-duplicates by SimHash, joined by walking a binary trie against itself.

Fingerprints are computed from word shingles. All fingerprints form a binary trie, one level per
bit. Pairs of nodes are walked down together; each pair carries the number of bits in which its
two paths differ and is dropped once that exceeds the error budget.

Two tries keep the walk narrow: one over the bits as they are, one with the two halves swapped.
Two fingerprints at most ``d`` bits apart differ in at most ``d // 2`` bits of one half, so in the
trie that begins with that half the budget for the first 32 levels is only ``d // 2``. Every link
is found in at least one of the tries. Subtries are the unit of distribution: a fingerprint goes
to its own subtrie and to the later ones whose path lies within the first budget.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components, join_sets
from revlens.llm.tables import stored
from revlens.session import ship_package

HALF = 32
DIVIDE = 4  # levels by which a crowded subtrie is divided
DEEPEST = 60  # a subtrie at this depth holds at most 16 fingerprints of its own
LEAF = 64  # node pairs with at most this many fingerprint pairs are compared directly
CHUNK = 1 << 20
HASH_SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles; repeats count. Zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    n = max(1, len(words) - words_per_shingle + 1)
    first = starts[:n].tolist()
    last = (starts[min(words_per_shingle, len(words)):] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, CHUNK // 16):
        part = [digest(joined[a:b], HASH_SEED) for a, b in zip(first[k:k + CHUNK // 16], last[k:k + CHUNK // 16])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def _expand(lo_a, hi_a, lo_b, hi_b):
    """Every index pair of each pair of intervals."""
    width = hi_b - lo_b
    count = (hi_a - lo_a) * width
    pair = np.repeat(np.arange(len(count)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    return lo_a[pair] + k // width[pair], lo_b[pair] + k % width[pair]


def trie_links(a: np.ndarray, b: np.ndarray, same: bool, distance: int):
    """Yield index arrays (i, j) with ``a[i]`` and ``b[j]`` at most ``distance`` bits apart.

    ``a`` and ``b`` are sorted uint64 arrays, each a trie whose nodes are index intervals. ``same``
    says that both are one array; each pair then comes once. Only pairs that keep to the budget of
    the first half come.
    """
    if not len(a) or not len(b):
        return
    stack = [(0, np.array([[0, len(a), 0, len(b), 0]], dtype=np.int64))]
    while stack:
        depth, nodes = stack.pop()
        size = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        leaf = (size <= LEAF) | (depth == 64)
        done = nodes[leaf]
        count = np.cumsum(size[leaf])
        for at in np.split(np.arange(len(done)), np.searchsorted(count, np.arange(CHUNK, count[-1], CHUNK)) if len(count) else []):
            i, j = _expand(*done[at, :4].T)
            differ = a[i] ^ b[j]
            near = np.bitwise_count(differ) <= distance
            near &= np.bitwise_count(differ >> np.uint64(HALF)) <= distance // 2
            if same:
                near &= i < j
            if near.any():
                yield i[near], j[near]
        nodes = nodes[~leaf]
        if not len(nodes):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
        mid_a = np.searchsorted(a, (a[nodes[:, 0]] & above) | bit)
        mid_b = np.searchsorted(b, (b[nodes[:, 2]] & above) | bit)
        lo_a, hi_a, lo_b, hi_b, off = nodes.T
        below = np.concatenate([np.stack(x, axis=1) for x in (
            (lo_a, mid_a, lo_b, mid_b, off), (mid_a, hi_a, mid_b, hi_b, off),
            (lo_a, mid_a, mid_b, hi_b, off + 1), (mid_a, hi_a, lo_b, mid_b, off + 1))])
        budget = distance // 2 if depth < HALF else distance
        keep = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= budget)
        if same:
            keep &= below[:, 0] <= below[:, 2]
        below = below[keep]
        for k in range(0, len(below), CHUNK):
            stack.append((depth + 1, below[k:k + CHUNK]))


def _subtrie_links(distance: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one subtrie with itself and its guests, as a spanning forest over ids."""
        rows = rows.assign(bits=rows["bits"].to_numpy().view(np.uint64)).sort_values("bits")
        ids, bits, own = rows["id"].to_numpy(), rows["bits"].to_numpy(), rows["own"].to_numpy()
        mine, guests = np.flatnonzero(own), np.flatnonzero(~own)
        parent = np.arange(len(rows))
        for other, same in ((mine, True), (guests, False)):
            for i, j in trie_links(bits[mine], bits[other], same, distance):
                parent = join_sets(parent, mine[i], other[j])
        hung = np.flatnonzero(parent != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[hung], "b": ids[parent[hung]]})
    return link


def _visit(rows: DataFrame, depth: int, step: int, distance: int) -> DataFrame:
    """Send each row from its subtrie ``to`` at ``depth`` on to those ``step`` levels below.

    A row goes to its own subtrie and to the later ones whose path differs within the budget.
    """
    below = depth + step
    budget = distance // 2 if below <= HALF else distance
    flips = [sum(1 << b for b in c) for n in range(min(budget, step) + 1) for c in combinations(range(step), n)]
    path = F.shiftrightunsigned("bits", 64 - below)
    child = path.bitwiseAND(F.lit((1 << step) - 1))
    return (rows.withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
            .withColumn("to", F.shiftleft("to", step).bitwiseOR(child.bitwiseXOR(F.col("flip")))).drop("flip")
            .where((F.bit_count(path.bitwiseXOR(F.col("to"))) <= budget) & (F.col("to") >= path)))


def fingerprint_links(prints: DataFrame, distance: int = 3, subtrie_rows: int = 4096) -> DataFrame:
    """Edges ``(a, b)`` that connect the ids of all fingerprints linked within ``distance`` bits.

    ``prints``: ``(id, bits)``, each fingerprint once. The edges are spanning forests, so groups
    of many copies do not give all their pairs, but every link is covered by a path. Subtries aim
    at ``subtrie_rows`` fingerprints; one that owns over 16 times as many, because fingerprints
    crowd under its path, is divided until none does.
    """
    ship_package(prints.sparkSession)
    swapped = F.shiftleft("bits", HALF).bitwiseOR(F.shiftrightunsigned("bits", HALF))
    rows = prints.select("id", F.explode(F.array(
        F.struct(F.lit(0).alias("trie"), F.col("bits").alias("bits")),
        F.struct(F.lit(1).alias("trie"), swapped.alias("bits")))).alias("t")).select("id", "t.*", F.lit(0).cast("long").alias("to"))
    depth = min(16, max(0, ceil(log2(max(1, prints.count()) / subtrie_rows))))
    if depth:
        rows = _visit(rows, 0, depth, distance)
    ready, limit = [], 16 * subtrie_rows
    while True:
        own = F.shiftrightunsigned("bits", 64 - depth) == F.col("to") if depth else F.lit(True)
        here = rows.withColumn("own", own)
        large = stored(here.groupBy("trie", "to").agg(F.count_if("own").alias("owned"), F.count_if(~F.col("own")).alias("guests"))
                       .where((F.col("owned") > limit) | (F.col("guests") > limit)), "large-subtries")
        crowded = large.where(F.col("owned") > limit).select("trie", "to")
        last = depth + DIVIDE > DEEPEST or crowded.isEmpty()
        if not last:
            here = here.join(crowded, ["trie", "to"], "left_anti")
        # Guests only meet the subtrie's own rows, so many guests are spread over copies of those.
        blocks = F.greatest(F.ceil(F.col("guests") / limit), F.lit(1)).cast("int")
        ready.append(here.join(large, ["trie", "to"], "left").withColumn("block", F.explode(
            F.when(F.col("own"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks).cast("int")))))
            .select("trie", F.lit(depth).alias("depth"), "to", "block", "id", "bits", "own"))
        if last:
            break
        rows = stored(_visit(rows.join(crowded, ["trie", "to"], "left_semi"), depth, DIVIDE, distance), "divided-subtries")
        depth += DIVIDE
    return (reduce(DataFrame.union, ready).groupBy("trie", "depth", "to", "block")
            .applyInPandas(_subtrie_links(distance), "a long, b long"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; the component
    is the smallest id reachable over links. A null text counts as empty; texts without words have
    fingerprint zero and are linked like any other. A row with a null id gets a null component
    unless its text links it to others. Equal rows get equal results.
    """
    ship_package(documents.sparkSession)

    @F.pandas_udf("long")
    def bits_of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words_per_shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    rows = stored(documents.select(F.col(id_col).cast("long").alias("id"), bits_of(text_col).alias("bits")), "prints")
    prints = stored(rows.groupBy("bits").agg(F.min("id").alias("id")), "distinct-prints")
    linked = components(fingerprint_links(prints.where("id is not null"), distance))
    named = (prints.join(linked, prints["id"] == linked["node"], "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")))
    return rows.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
