"""K-means in exact integers, with most distances ruled out in a few rotated coordinates.

Vectors are rotated onto their principal axes. Each keeps its leading coordinates and the length of
the rest. For a vector and a centroid, the squared distance of the leading coordinates plus the
squared difference of those lengths is never more than their true squared distance. Only centroids
for which this bound does not exceed the distance to a likely one are compared in integers.

Sums, centroids and distances are integers, so a result depends neither on the order of rows nor on
how Spark divides them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored
from revlens.session import ship_package

LARGEST = 1 << 27  # squared distances of 64 smaller components fit in 64 bits
ROWS = 1 << 16  # vectors worked on at once


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _add_up(rows: DataFrame, schema: str) -> list:
    """The sum of the arrays in the column ``sums``, added in tasks first so that one row is collected."""
    def add(batches):
        total = None
        for batch in batches:
            for row in batch.column("sums").to_pylist():
                total = np.array(row) if total is None else total + np.array(row)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total]})
    for parts in (64, 1):
        rows = rows.repartition(parts).mapInArrow(add, schema)
    found = rows.first()
    return found["sums"] if found else []


def principal_axes(points: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all points and an orthonormal basis, axes of largest variance first."""
    def moments(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = _matrix(batch.column("point"), width, np.float64)
            x = np.column_stack([np.ones(len(x)), x])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"sums": [total.ravel()]})
    total = np.array(_add_up(points.select("point").mapInArrow(moments, "sums array<double>"), "sums array<double>"))
    total = total.reshape(width + 1, width + 1) / max(1.0, total[0])
    mean = total[0, 1:]
    _, axes = np.linalg.eigh(total[1:, 1:] - np.outer(mean, mean))
    return mean, axes[:, ::-1]


def bounds(lead: np.ndarray, rest: np.ndarray, centre_lead: np.ndarray, centre_rest: np.ndarray) -> np.ndarray:
    """For each vector and centroid a number that their squared distance is not below, but for rounding."""
    return ((lead[:, None] - centre_lead) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2


def nearest(points: np.ndarray, lead: np.ndarray, rest: np.ndarray, centres: np.ndarray,
            centre_lead: np.ndarray, centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector, the first of equals, and the squared distance."""
    low = bounds(lead, rest, centre_lead, centre_rest)
    likely = low.argmin(axis=1)
    found = ((points - centres[likely]) ** 2).sum(axis=1)
    slack = 1 + 1e-6 * (found + (rest + np.abs(lead).sum(axis=1)) ** 2 * 1e-6)  # for rounding
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[np.arange(len(points)), likely] = found
    for k in range(len(centres)):
        rows = np.flatnonzero((low[:, k] <= found + slack) & (likely != k))
        exact[rows, k] = ((points[rows] - centres[k]) ** 2).sum(axis=1)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(points)), cluster]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
                    lead: int = 12, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    A component x counts as the integer ``floor(scale * x)``. Vectors that are null, of another
    width, with a null or non-finite component, or with one beyond 2**27 after scaling are left out.
    The ``k`` vectors with the smallest hash of ``<seed>:<id>`` are the first centroids; those
    without an id come last, and fewer vectors give fewer centroids. Repeated rows count each time.
    ``lead`` rotated coordinates are kept a vector; their number affects time only.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    points = stored(vectors.where((F.size(vector_col) == width) & usable).select(
        F.col(id_col).alias("id"), F.transform(scaled, lambda x: x.cast("int")).alias("point")), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.select("point", drawn.alias("drawn")).orderBy(F.asc_nulls_last("drawn"), "point").limit(k).collect()
    centres = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, width)
    kind = points.schema["id"].dataType.simpleString()
    if not len(centres):
        return points.selectExpr("id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256").withColumnRenamed("id", id_col)

    mean, axes = principal_axes(points, width)

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = (x - mean) @ axes
        return turned[:, :lead], np.sqrt((turned[:, lead:] ** 2).sum(axis=1))

    def rotate(batches):
        for batch in batches:
            near, rest = project(_matrix(batch.column("point"), width, np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), pa.array(list(near)), pa.array(rest)],
                                             ["id", "point", "lead", "rest"])

    turned = stored(points.mapInArrow(rotate, f"id {kind}, point array<int>, lead array<double>, rest double"), "rotated")

    def assigned(batch, centres):
        x = _matrix(batch.column("point"), width, np.int64)
        near = _matrix(batch.column("lead"), lead, np.float64)
        return x, *nearest(x, near, batch.column("rest").to_numpy(), centres, *project(centres))

    def totals(centres):
        def run(batches):
            sums = np.zeros((len(centres), width + 1), dtype=np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centres)
                for c in range(len(centres)):
                    mine = x[cluster == c]
                    sums[c] += np.append(mine.sum(axis=0), len(mine))
            yield pa.RecordBatch.from_pydict({"sums": [sums.ravel()]})
        return run

    for _ in range(rounds):
        sums = _add_up(turned.mapInArrow(totals(centres), "sums array<long>"), "sums array<long>")
        sums = np.array(sums, dtype=np.int64).reshape(-1, width + 1)
        full = sums[:, -1] > 0
        centres = centres.copy()
        centres[full] = sums[full, :-1] // sums[full, -1:]

    def label(batches):
        for batch in batches:
            _, cluster, distance = assigned(batch, centres)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    labelled = stored(turned.mapInArrow(label, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["s"] for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    named = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                                   for c in sorted(inertia)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (labelled.join(F.broadcast(named), "cluster")  # one row a centroid
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
