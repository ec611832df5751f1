"""Clustering in whole numbers against a plain version."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm.centroids import cluster_vectors, nearest, transformed

ROWS = "vec_id long, embedding array<float>, cluster string, centroid int"


def plain(vectors: dict[int, list[int]], clusters: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:clusters]]
    for step in range(rounds + 1):
        found = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        for c in range(len(centroids) if step < rounds else 0):
            own = [vectors[i] for i in vectors if found[i][0] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return found, centroids


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-99, 99, (6, 16))
    changed = transformed(rows)
    assert np.array_equal((changed[:3] - changed[3:]) @ (changed[:3] - changed[3:]).T, 16 * (rows[:3] - rows[3:]) @ (rows[:3] - rows[3:]).T)
    assert np.array_equal(transformed(np.ones((1, 8), dtype=np.int64)), [[8, 0, 0, 0, 0, 0, 0, 0]])


def test_nearest_is_exact_and_takes_the_first_of_equals():
    draw = np.random.default_rng(2)
    for spread in (1, 2, 50):
        vectors, centroids = draw.integers(-spread, spread + 1, (500, 64)), draw.integers(-spread, spread + 1, (16, 64))
        centroids[9] = centroids[3]
        vectors[:50] = (centroids[3] + centroids[5]) // 2
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert np.array_equal(cluster, distances.argmin(axis=1))
        assert np.array_equal(distance, distances.min(axis=1))


@pytest.mark.parametrize("count", [200, 5])
def test_clusters_match_a_plain_version(spark, count):
    draw = np.random.default_rng(count)
    good = {i: draw.normal(size=8).astype(np.float32).tolist() for i in range(count)}
    good |= {count + i: good[i] for i in range(3)}  # equal vectors
    odd = {1000: None, 1001: [], 1002: [1.0] * 7, 1003: [None] + [0.5] * 7, 1004: [math.nan] + [0.5] * 7, 1005: [math.inf] * 8}
    frame = spark.createDataFrame([(i, v, "clash", 1) for i, v in (good | odd).items()], ROWS)
    found = cluster_vectors(frame, clusters=6, rounds=3, size=8).collect()
    expected, centroids = plain({i: [math.floor(64 * x) for x in v] for i, v in good.items()}, 6, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    for r in found:
        own = [d for c, d in expected.values() if c == r["cluster"]]
        assert (r["cluster_inertia"], r["inertia"]) == (sum(own), sum(d for _, d in expected.values()))
        assert r["centroid"] == centroids[r["cluster"]]


def test_no_vectors_give_no_rows(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, "", 0)], ROWS)).collect() == []


def test_components_too_large_for_exact_distances_are_refused():
    from tillroll.llm.centroids import whole_numbers

    import pyarrow as pa

    with pytest.raises(ValueError, match="too large"):
        whole_numbers(pa.array([[1e30] * 8]), 8, 64)
