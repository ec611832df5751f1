"""Ties, missing names and mixed codes, on receipt lines made up for the tests."""

from __future__ import annotations

from tillroll.operators.baskets import item_similarity_neighbors
from tillroll.operators.sketches import approx_top_items


def test_equal_similarities_go_to_the_smaller_name(spark):
    # b: 1 / sqrt(1 * 2); a: 3 / sqrt(9 * 2).  Both are the root of one half.
    baskets = {"r1": "xb"} | {f"s{i}": "ya" for i in range(3)} | {f"t{i}": "a" for i in range(6)} | {"r2": "x"}
    rows = [(r, item) for r, items in baskets.items() for item in items]
    found = item_similarity_neighbors(spark.createDataFrame(rows, "receipt_id string, item_name string")).collect()
    assert {(r["item"], r["neighbor"], r["rank"]) for r in found} == {("x", "b", 1), ("b", "x", 1), ("y", "a", 1), ("a", "y", 1)}


def test_missing_names_are_no_top_item(spark):
    rows = [(None,)] * 50 + [("tea",)] * 30 + [("milk",)] * 20
    found = approx_top_items(spark.createDataFrame(rows, "item_name string"), min_share=0.25)
    assert {tuple(r) for r in found.collect()} == {("tea", 30), ("milk", 20)}
