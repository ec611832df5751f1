"""Clustering vectors around centroids, exactly, in whole numbers.

The Walsh-Hadamard transform turns a vector into as many integer coefficients,
from coarse ones (few changes of sign) to fine ones, and multiplies squared
distances by the number of coefficients.  The search for the nearest centroid
adds up differences from coarse to fine.  The sum so far is never more than the
whole distance, so a centroid falls out once its sum is strictly above the whole
distance of another.  Those that stay get all coefficients, and ties stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

_ROWS = 4096  # vectors compared at once


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows, by their number of sign changes."""
    n, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(n, -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    rows = np.arange(size)
    signs = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)])
    return vectors[:, rows[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and their squared distance; on ties the first."""
    size = vectors.shape[1]
    points, centres = transformed(vectors), transformed(centroids)
    sums = np.zeros((len(points), len(centres)), dtype=np.int64)
    left = np.ones(sums.shape, dtype=bool)
    low, high = 0, max(1, size // 16)
    while low < size:
        row, centre = np.nonzero(left)
        sums[row, centre] += ((points[row, low:high] - centres[centre, low:high]) ** 2).sum(axis=1)
        if high < size:
            leader = np.where(left, sums, np.iinfo(np.int64).max).argmin(axis=1)
            left &= sums <= ((points - centres[leader]) ** 2).sum(axis=1)[:, None]
        low, high = high, min(size, high * 4)
    whole = np.where(left, sums, np.iinfo(np.int64).max)
    return whole.argmin(axis=1), whole.min(axis=1) // size


def whole_numbers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows with ``size`` finite components, and floor(scale * component) of each."""
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    at = np.flatnonzero(lengths == size)
    values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), size)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    # Squared sums of coefficients must fit 64 bits: they have three factors of ``size`` on top.
    if len(scaled) and np.abs(scaled).max() * 2 * size**1.5 >= 2**31.5:
        raise ValueError("components are too large to be compared in 64-bit whole numbers")
    return at[finite], scaled.astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Lloyd's algorithm over ``vec_id`` and ``embedding``, the same on every run.

    Vectors with null or non-finite components or another length than ``size``
    (a power of two) are left out; the others are taken as whole numbers,
    floor(``scale`` * component).  The first centroids are the ``clusters``
    vectors whose ids have the smallest hashes.  Each round moves a centroid to
    the floor of its vectors' mean; one without vectors stays.  Returns for each
    vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``.  Repeated rows count and are returned each.  With fewer
    vectors than ``clusters`` there are fewer centroids, without any no rows.
    Other columns don't matter."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "embedding")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = whole_numbers(batch.column(1), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(list(values), pa.list_(pa.int64()))], ["vec_id", "point"])

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    points = vectors.mapInArrow(kept, f"vec_id {kind}, point array<long>")
    first = points.orderBy(hashed, "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], dtype=np.int64).reshape(len(first), size)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            at, values = whole_numbers(batch.column(1), size, scale)
            for low in range(0, len(at), _ROWS):
                part = values[low : low + _ROWS]
                yield batch.column(0).take(pa.array(at[low : low + _ROWS])), part, *nearest(part, centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for _, values, cluster, _ in assigned(batches):
            members += np.bincount(cluster, minlength=len(centroids))
            np.add.at(totals, cluster, values)
        columns = [pa.array(np.arange(len(centroids)), pa.int32()), pa.array(members), pa.array(list(totals), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "totals"])

    for _ in range(rounds if first else 0):
        partial = vectors.mapInArrow(sums, "cluster int, members long, totals array<long>")
        totals = [F.sum(F.col("totals")[i]).alias(f"total_{i}") for i in range(size)]
        # One row a cluster reaches the driver, whatever the number of vectors.
        for row in partial.groupBy("cluster").agg(F.sum("members").alias("members"), *totals).collect():
            if row["members"]:
                centroids[row["cluster"]] = [row[f"total_{i}"] // row["members"] for i in range(size)]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches) if first else ():
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(vectors.mapInArrow(distances, f"vec_id {kind}, cluster int, distance long"), "clustered_vectors")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
