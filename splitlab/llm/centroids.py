"""Clusters of vectors around centroids, in whole numbers, so that every run and every partitioning gives the same ones.

The nearest centroid is found by a tournament. The points that are as near to one centroid as to another form a plane;
its normal and threshold are whole numbers and known beforehand for each pair. The sign of one scalar product tells on
which side a vector lies and so which of the two centroids is out. After one test fewer than there are centroids, one is
left, and only its distance is computed. A vector on the plane itself stays with the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage

# Components beyond this would not leave room for exact squared distances in 64 bits.
LARGEST_COMPONENT = 2**25


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``x``, the whole parts of ``scale`` times each component, of the vectors that can be used.

    Those have exactly ``dims`` components, none of them missing, infinite, no number or beyond ``LARGEST_COMPONENT``.
    """
    def usable(x):
        return F.coalesce(F.abs(x.cast("double") * scale) < LARGEST_COMPONENT, F.lit(False))

    full = vectors.filter((F.size(vector_col) == dims) & F.forall(vector_col, usable))
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return full.select(F.col(id_col).alias("id"), parts.alias("x"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes; fewer if there are no more vectors."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in points.select(lot.alias("lot"), "x").orderBy("lot", "x").limit(k).collect()], dtype=np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds: ``x`` is nearer to centroid j than to i where ``normals[i, j] @ x > thresholds[i, j]``."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centroid."""
    best = np.zeros(len(points), dtype=np.int64)
    for rival in range(1, len(normals)):
        product = np.einsum("nd,nd->n", points, normals[best, rival])
        best[product > thresholds[best, rival]] = rival
    return best


def _points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the whole part of its vectors' mean; one without vectors stays."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        total = np.zeros((k, dims + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            x = _points(batch, dims)
            cluster = nearest(x, *planes)
            np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        number, part = np.divmod(np.arange(total.size), dims + 1)
        yield pa.RecordBatch.from_pydict({"cluster": number, "part": part, "total": total.ravel()})

    added = points.select("x").mapInArrow(sums, "cluster long, part long, total long")
    rows = added.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.cluster, r.part): int(r.total) for r in rows}
    moved = centroids.copy()
    for c in range(k):
        if n := total.get((c, dims), 0):
            moved[c] = [total[c, d] // n for d in range(dims)]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """The cluster of each usable vector: its id, cluster, distance, cluster_inertia, inertia and centroid.

    ``distance`` is the squared distance to ``centroid``, the cluster's final one; the inertias are its sums over the
    cluster and over all vectors. Vectors that ``whole_vectors`` can't use have no row. Repeated rows are vectors of their
    own, rows without an id too. With fewer than ``k`` vectors, each starts a cluster. Only the columns ``id_col`` and
    ``vector_col`` are read. The planes of all pairs go to every worker, so ``k`` should stay below a thousand.
    """
    spark = vectors.sparkSession
    points = cut_lineage(whole_vectors(vectors, id_col, vector_col, dims, scale))
    centroids = first_centroids(points, k, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        for batch in batches:
            x = _points(batch, dims)
            cluster = nearest(x, *planes)
            distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_col, "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    assigned = cut_lineage(points.mapInArrow(assign, f"`{id_col}` {id_type}, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()  # one row for each cluster
    inertia = sum(r.inertia for r in sums)
    facts = spark.createDataFrame(
        [(r.cluster, r.inertia, inertia, centroids[r.cluster].tolist()) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
