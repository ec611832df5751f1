"""Near-duplicate embeddings, found exactly with a metric range join.

Vectors are points on the unit sphere and their distance is the angle between
them.  Each joins the cell of its nearest pivot.  By the triangle inequality, a
vector can only be linked into a cell if its angle to the cell's pivot is at
most the cell's radius and the linking angle together.  It is copied to just
those cells.  Cells are split into blocks of bounded size, and every pair of
blocks is compared on its own, so a crowded cell is spread over many tasks.

Where vectors have no clusters, as with random directions in many dimensions,
the inequality rules out little and the work grows with the square of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import stored

PIVOTS = 16
BLOCK = 4096  # vectors of a block; a comparison holds two blocks
_STRIP = 512  # rows compared at once


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node it reaches over the links."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[left], roots[right])
        after = roots.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, roots):
            return roots
        roots = after


def _compare(least: float):
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links within a block or between two: each linked vector's number of
        partners and one chain of edges per group of linked vectors."""
        home = rows["home"].to_numpy()
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        unit = _matrix(rows["embedding"])
        first, second = (k.as_py() for k in key)
        a, b = np.flatnonzero(home == first), np.flatnonzero(home == second)
        partners, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for at in range(0, len(a), _STRIP):
            strip = a[at : at + _STRIP]
            left, right = np.nonzero(unit[strip] @ unit[b].T >= least)
            left, right = strip[left], b[right]
            apart = left != right
            left, right = left[apart], right[apart]
            partners += np.bincount(left, weights=copies[right], minlength=len(ids)).astype(np.int64)
            if first != second:
                partners += np.bincount(right, weights=copies[left], minlength=len(ids)).astype(np.int64)
            # What was joined before stays joined: each node is linked to its root.
            roots = local_roots(len(ids), np.concatenate([left, np.arange(len(ids))]), np.concatenate([right, roots]))
        linked = np.flatnonzero(partners)
        return pa.table({"id": ids[linked], "partners": partners[linked], "root": ids[roots[linked]]})

    return compare


def _pair_links(vectors: DataFrame, least: float) -> DataFrame:
    """Links among distinct vectors (id, copies, embedding) of one length: id, partners, root."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("embedding").toArrow()
    pivots = _matrix(sample["embedding"])
    reach = math.acos(least) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles = _angles(_matrix(batch.column(2)), pivots)
                cell = angles.argmin(axis=1)
                placed = [pa.array(cell, pa.int32()), pa.array(angles.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *placed], ["id", "copies", "embedding", "cell", "angle"])

    placed = stored(
        vectors.mapInArrow(place, "id long, copies long, embedding array<float>, cell int, angle double"), "placed_vectors"
    )
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("angle").alias("radius")).collect()}
    radius = np.array([cells[c]["radius"] if c in cells else -10.0 for c in range(len(pivots))])
    blocks = np.array([-(-cells[c]["size"] // BLOCK) if c in cells else 0 for c in range(len(pivots))])
    begins = np.concatenate([[0], np.cumsum(blocks)])
    cell_of_block = np.repeat(np.arange(len(pivots)), blocks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _STRIP):
                part = batch.slice(at, _STRIP)
                cell = part.column(3).to_numpy()
                home = begins[cell] + part.column(5).to_numpy() % blocks[cell]
                near = _angles(_matrix(part.column(2)), pivots) <= radius + reach
                near[np.arange(len(part)), cell] = True
                row, block = np.nonzero(near[:, cell_of_block])
                sent = part.select(["id", "copies", "embedding"]).take(pa.array(row))
                pair = np.sort(np.stack([home[row], block]), axis=0).astype(np.int32)
                columns = [pa.array(pair[0]), pa.array(pair[1]), pa.array(home[row].astype(np.int32)), *sent.columns]
                yield pa.RecordBatch.from_arrays(columns, ["first", "second", "home", "id", "copies", "embedding"])

    sent = placed.withColumn("draw", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(1 << 31))).mapInArrow(
        send, "first int, second int, home int, id long, copies long, embedding array<float>"
    )
    return sent.groupBy("first", "second").applyInArrow(_compare(least), "id long, partners long, root long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups vectors linked by a cosine of ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id reachable over links) and ``kept``
    for each row.  Vectors that are null, zero or empty, or hold a null or a
    number that isn't finite, are linked with nothing, and so are rows without
    a vec_id, which are kept.  Vectors of different lengths are never linked.
    Rows with equal vectors are compared once and counted each."""
    value = F.col("embedding").cast("array<float>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("vec_id").isNotNull() & sound & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, value).alias("embedding"))
    distinct = stored(
        rows.where(F.col("embedding").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("id", "copies", "embedding"),
        "distinct_vectors",
    )
    links = None
    for (length,) in distinct.select(F.size("embedding")).distinct().collect():
        found = _pair_links(distinct.where(F.size("embedding") == length), least)
        links = found if links is None else links.unionByName(found)
    if links is None:
        nothing = F.lit(0).cast("long").alias("n_links")
        return rows.select("vec_id", nothing, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, "vector_links")
    groups = connected_components(links.select("id", "root")).withColumnRenamed("node", "id")
    found = stored(
        distinct.join(links.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left")
        .join(groups, "id", "left")
        .select(
            "embedding",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .where("n_links > 0"),
        "linked_vectors",
    )
    return rows.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
