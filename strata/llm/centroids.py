"""Centroid clustering in whole numbers, with a progressive search in Walsh-Hadamard space.

Vectors are scaled and rounded down to integers once. A Walsh-Hadamard transform keeps squared distances
but for a constant factor, and gathers most of a smooth vector in its first, coarse coefficients. For every
vector, distances to all centroids are summed over the coarse coefficients first. The centroid that leads
there is measured in full; any centroid that is already strictly farther than that is given up, and the rest
go on to finer coefficients until all are used. All sums are exact, so the result equals a full search.

Spark deals out the vectors; each task returns one sum per cluster, and only the centroids pass through
the driver. Vectors with another number of components, or with a null, NaN or infinite one, are left
out, as are those beyond +-2**24 after scaling, whose distances could exceed 64 bits. Rows that repeat are
clustered each. With fewer vectors than clusters, each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

LARGEST = 2**24
# Vectors searched at once: bounds the working memory.
SLICE = 2048


def walsh_hadamard(size: int) -> np.ndarray:
    """The transform's matrix for a power of two, rows from coarse (no change of sign) to fine."""
    h = np.ones((1, 1))
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h[(np.diff(h) != 0).sum(1).argsort()]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller number of equally near ones) and the squared distance."""
    dims = vectors.shape[1]
    h = walsh_hadamard(dims)
    v, c = ((x @ h.T).astype(np.int64) for x in (vectors.astype(float), centroids.astype(float)))
    part = lambda rows, ks, a, b: np.square(v[rows, a:b] - c[ks, a:b]).sum(1)
    every, start = np.arange(len(v)), max(dims // 8, 1)
    coarse = np.square(v[:, None, :start] - c[None, :, :start]).sum(2)
    leader = coarse.argmin(1)
    bound = coarse[every, leader] + part(every, leader, start, dims)
    rows, ks = np.nonzero(coarse <= bound[:, None])
    distance = coarse[rows, ks]
    while start < dims:
        distance += part(rows, ks, start, 2 * start)
        left = distance <= bound[rows]
        rows, ks, distance, start = rows[left], ks[left], distance[left], 2 * start
    order = np.lexsort((ks, distance, rows))
    best = order[np.unique(rows[order], return_index=True)[1]]
    return ks[best], distance[best] // dims


def _slices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a table (vec_id, vector), a bounded number at a time."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            piece = batch.slice(at, SLICE)
            yield piece.column(0), piece.column(1).flatten().to_numpy().reshape(-1, dims)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the rounded-down means of their vectors; empty ones stay."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, x in _slices(batches, dims):
            cluster, _ = nearest(x, centroids)
            n += np.bincount(cluster, minlength=k)
            np.add.at(total, cluster, x)
        yield pa.record_batch({"cluster": pa.array(range(k), pa.int32()), "n": n, "total": pa.array(list(total), pa.list_(pa.int64()))})

    summed = vectors.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dims)]).alias("total")
    )
    moved = centroids.copy()
    for row in summed.where("n > 0").collect():
        moved[row["cluster"]] = np.array(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dims: int = 64, seed: int = 1) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``. ``distance`` is squared; the inertias sum it over the row's cluster
    and over all rows. ``dims`` must be a power of two.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    whole = stored(vectors.where(usable).select("vec_id", scaled.cast("array<int>").alias("vector")), "vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r[0] for r in whole.orderBy(key, "vector").limit(clusters).select("vector").collect()], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _slices(batches, dims):
            cluster, distance = nearest(x, centroids)
            yield pa.record_batch({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    assigned = stored(whole.mapInArrow(assign, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    table = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), centroids[k].tolist()) for k in inertia], "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
