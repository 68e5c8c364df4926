"""Clustering around centroids with whole-number distances from lookup tables.

Components are integers, and few different ones occur. In each round a task
tabulates, for every dimension, the squared difference between each value that
occurs and each centroid. The distances of all its vectors are then sums of
looked-up entries, exact and without a multiplication per vector.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller one of a tie, and the squared distance to it."""
    distances = np.zeros((len(points), len(centroids)), dtype=np.int64)
    for dimension in range(points.shape[1]):
        values, places = np.unique(points[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        distances += table[places]
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(points)), clusters]


def _sums(centroids: np.ndarray):
    """Task that yields the number and the componentwise sum of its vectors of each cluster."""

    def run(batches):
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            points = _points(batch["vector"], centroids.shape[1])
            clusters, _ = nearest(points, centroids)
            counts += np.bincount(clusters, minlength=len(centroids))
            for cluster in np.unique(clusters):
                sums[cluster] += points[clusters == cluster].sum(axis=0)
        met = np.flatnonzero(counts)
        columns = [pa.array(met), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums"])

    return run


def _assign(centroids: np.ndarray):
    """Task that adds each vector's cluster and distance."""

    def run(batches):
        for batch in batches:
            clusters, distances = nearest(_points(batch["vector"], centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(clusters, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; a centroid without vectors stays."""
    sums = vectors.select("vector").mapInArrow(_sums(centroids), "cluster long, count long, sums array<long>")
    per_dimension = sums.select("cluster", "count", F.posexplode("sums").alias("dimension", "sum")).groupBy("cluster", "dimension").agg(
        F.sum(F.col("sum").cast("decimal(28, 0)")).alias("sum"), F.sum("count").alias("count")
    )
    centroids = centroids.copy()
    for cluster, dimension, total, count in per_dimension.collect():  # at most one row per number in the centroids
        centroids[cluster, dimension] = int(total) // count
    return centroids


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """Assign vectors of whole numbers to ``clusters`` centroids that ``rounds`` rounds have moved.

    ``vector_col`` is an array of longs of one length, with squared distances
    below 2^63. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, in that order; with fewer vectors than ``clusters``, there
    are fewer. Returns ``id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (sums of distances over the cluster and
    over all) and ``centroid_sha256`` (of its components, joined by commas).

    Rows whose vector is null or holds a null take no part. Rows that repeat an
    id, or have none, are vectors of their own. An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = cut_lineage(rows.where("vector is not null and not exists(vector, x -> x is null)"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.orderBy(lot, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    assigned = cut_lineage(rows.mapInArrow(_assign(centroids), "id long, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    per_cluster = spark.createDataFrame(
        [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(per_cluster), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
