"""Near-duplicate vectors by cosine, found with small-world graphs.

The distinct vectors of a label are spread over shards of bounded size and each shard gets a
navigable graph. Every shard is then searched with the vectors of every shard of its label. A
search whose whole beam consists of links is repeated with a wider one, and so is the whole block
until an audit finds enough of its links. An audit compares queries with all vectors of the shard and
takes more of them until it has seen some true links or every query. Candidates are verified in double precision, and linked vectors are joined into
components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components, join_sets
from revlens.llm.hnsw import Graph
from revlens.llm.tables import stored
from revlens.session import ship_package

BLOCK = 512
AUDITED_LINKS = 16  # an audit that has seen fewer true links takes more queries
ROUNDING = 1e-5  # the graphs hold single precision; links are decided in double


def _unit(vectors) -> np.ndarray:
    """Rows of length one in double precision; scaling first keeps huge and tiny values exact."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _exact(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, cosine: float) -> np.ndarray:
    return np.einsum("ij,ij->i", a[i], b[j]) >= cosine


def _search(graph: Graph, own: np.ndarray, queries: np.ndarray, links: np.ndarray, cosine: float,
            beam: int, recall: float, audit: int) -> None:
    """Set ``links[q, i]`` for each query linked to row i of the graph's vectors ``own``."""
    narrow = queries.astype(np.float32)
    for start in range(0, len(queries), BLOCK):
        block, width = np.arange(start, min(start + BLOCK, len(queries))), beam
        drawn, size = np.random.default_rng(start).permutation(block), min(audit, len(block))
        truth = queries[drawn[:size]] @ own.T >= cosine
        while truth.sum() < AUDITED_LINKS and size < len(block):
            truth = np.concatenate([truth, queries[drawn[size:2 * size]] @ own.T >= cosine])
            size = len(truth)
        checked = drawn[:size]
        todo = block
        while True:
            for part in np.array_split(todo, max(1, len(todo) * width // (BLOCK * 128))):
                ids, sims = graph.search(narrow[part], width)
                q, c = np.nonzero((ids >= 0) & (sims >= cosine - ROUNDING))
                full = (sims[:, -1] >= cosine - ROUNDING) & (ids[:, -1] >= 0)
                q, i = part[q], ids[q, c]
                good = _exact(queries, own, q, i, cosine)
                links[q[good], i[good]] = True
                todo = np.union1d(np.setdiff1d(todo, part), part[full]) if width < len(own) else np.setdiff1d(todo, part)
            if width >= len(own):
                break
            if not len(todo):
                if (links[checked] & truth).sum() >= recall * truth.sum():
                    break
                todo = block
            width = min(2 * width, len(own))


def _load(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    vectors = np.frombuffer(row["vectors"], dtype=np.float64).reshape(len(row["ids"]), -1)
    return np.asarray(row["ids"]), np.asarray(row["copies"]), vectors, Graph.load(row["graph"])


def _pair_links(cosine: float, beam: int, recall: float, audit: int):
    def link(pair: pd.DataFrame) -> pd.DataFrame:
        """Link counts and a spanning forest for one pair of shards."""
        out = []
        for row in pair.to_dict("records"):
            ids, copies, vectors, graph = _load({k[2:]: v for k, v in row.items() if k.startswith("a_")})
            other = (ids, copies, vectors, graph)
            same = row["a_shard"] == row["b_shard"]
            if not same:
                other = _load({k[2:]: v for k, v in row.items() if k.startswith("b_")})
            links = np.zeros((len(ids), len(other[0])), dtype=bool)
            _search(other[3], other[2], vectors, links, cosine, beam, recall, audit)
            if same:
                links |= links.T
                np.fill_diagonal(links, False)
            else:
                back = np.zeros((len(other[0]), len(ids)), dtype=bool)
                _search(graph, vectors, other[2], back, cosine, beam, recall, audit)
                links |= back.T
            every = ids if same else np.concatenate([ids, other[0]])
            shift, parent = (0 if same else len(ids)), np.arange(len(every))
            for start in range(0, len(ids), BLOCK):
                a, b = np.nonzero(links[start:start + BLOCK])
                parent = join_sets(parent, a + start, b + shift)
            count = np.array([other[1][row_links].sum() for row_links in links], dtype=np.int64)
            if not same:
                count = np.concatenate([count, [copies[col].sum() for col in links.T]])
            out.append(pd.DataFrame({"id": every, "links": count.astype(np.int64), "root": every[parent]}))
        return pd.concat(out)
    return link


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98, shard_rows: int = 8192, beam: int = 32,
                           recall: float = 0.99, audit: int = 32) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every vector.

    Vectors are compared only if their labels are equal and not null. A vector that is null, empty
    or zero, or that holds a null or non-finite component, links with nothing; so do vectors of
    different length. ``component_id`` is the smallest id reachable by links, ``kept`` marks that
    one. Copies of a vector are searched once and counted in full. Every link reported is at or
    above ``cosine``; ``recall`` is the share of links each audit must find.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Adding zero turns a negative zero into zero, so that equal vectors hash alike.
    key = F.when(usable, F.sha2(F.to_json(F.struct("label", F.transform("vector", lambda x: x + F.lit(0.0)).alias("v"))), 256))
    keyed = stored(rows.withColumn("key", key), "vectors")
    distinct = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by(F.struct("label", "vector"), "id").alias("v"))
        .select("id", "copies", "v.*", F.size("v.vector").alias("width")), "distinct-vectors")
    shards = (distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")))
    placed = distinct.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        vectors = _unit(part["vector"])
        graph = Graph(vectors.astype(np.float32))
        return pd.DataFrame([{"label": part["label"].iloc[0], "width": part["width"].iloc[0], "shard": part["shard"].iloc[0],
                              "ids": part["id"].to_numpy(), "copies": part["copies"].to_numpy(),
                              "vectors": vectors.tobytes(), "graph": graph.dump()}])

    label_type = distinct.schema["label"].dataType.simpleString()
    # The explicit shuffles spread one label's shards, and then its pairs, over tasks. The joins before
    # them leave a whole label in one task, which Spark would keep for the groups.
    graphs = stored(placed.repartition("label", "width", "shard").groupBy("label", "width", "shard").applyInPandas(
        build, f"label {label_type}, width int, shard int, ids array<long>, copies array<long>, vectors binary, graph binary"), "vector-graphs")
    names = graphs.select("label", "width", F.col("shard").alias("a_shard"))
    pairs = names.join(names.withColumnRenamed("a_shard", "b_shard"), ["label", "width"]).where("a_shard <= b_shard")
    for side in ("a", "b"):
        columns = [F.col(c).alias(f"{side}_{c}") for c in ("shard", "ids", "copies", "vectors", "graph")]
        pairs = pairs.join(graphs.select("label", "width", *columns), ["label", "width", f"{side}_shard"])
    pairs = pairs.repartition("label", "width", "a_shard", "b_shard")
    found = stored(pairs.groupBy("label", "width", "a_shard", "b_shard").applyInPandas(
        _pair_links(cosine, beam, recall, audit), "id long, links long, root long"), "vector-links")

    linked = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (distinct.select("id", "copies").join(counts, "id").join(linked, F.col("id") == F.col("node"), "left")
             .select("id", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    classes = keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("first")).join(
        named.withColumnRenamed("id", "first"), "first").drop("first")
    component = F.coalesce("component", "id")
    return (keyed.select("id", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
