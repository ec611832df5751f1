"""Basket analytics against brute-force counting in Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from tillroll.operators import baskets
from tillroll.sources.pos import read_table


def brute_baskets(records) -> list[frozenset]:
    by_receipt: dict[str, set] = {}
    for r in records.select("receipt_id", "item_name").collect():
        if r["item_name"] is not None:
            by_receipt.setdefault(r["receipt_id"], set()).add(r["item_name"])
    return [frozenset(s) for s in by_receipt.values()]


def brute_itemsets(bs: list[frozenset], min_support: float) -> dict[tuple, int]:
    counts: Counter = Counter()
    for b in bs:
        items = sorted(b, key=lambda s: s.encode())
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    n = len(bs)
    return {k: v for k, v in counts.items() if v >= min_support * n}


def records_from(spark, baskets_by_receipt):
    rows = [(rid, name) for rid, names in baskets_by_receipt.items() for name in names]
    return spark.createDataFrame(rows, "receipt_id string, item_name string")


# Receipts invented for this test, with a repeated name and unnamed lines.
MADE_UP = {
    "r1": ["a", "b", "c"],
    "r2": ["a", "b"],
    "r3": ["a", "b", "b"],
    "r4": ["b", "c", None],
    "r5": ["a", "c"],
    "r6": [None],
    "r7": ["ア", "a"],
    "r8": ["A", "a", "b"],
}


def test_frequent_itemsets_small(spark):
    records = records_from(spark, MADE_UP)
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(records, 0.3).collect()}
    assert got == brute_itemsets(brute_baskets(records), 0.3)


@pytest.fixture(scope="module")
def small_records(spark, small_dir):
    return read_table(spark, small_dir, "pos_records")


def test_frequent_itemsets_on_sales(spark, small_records):
    got = {tuple(r["items"]): (r["freq"], r["size"]) for r in baskets.frequent_itemsets(small_records).collect()}
    want = brute_itemsets(brute_baskets(small_records), 0.005)
    assert {k: v for k, (v, _) in got.items()} == want
    assert all(size == len(k) for k, (_, size) in got.items())


def test_association_rules_on_sales(spark, small_records):
    bs = brute_baskets(small_records)
    n = len(bs)
    freq = brute_itemsets(bs, 0.005)
    want = {}
    for s, fs in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = fs / freq[x]
            if conf >= 0.2:
                want[(x, y)] = (fs / n, conf, conf / (freq[(y,)] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in baskets.association_rules(small_records).collect()}
    assert got.keys() == want.keys()
    for key, values in got.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(values, want[key]))


def test_co_purchase_pairs_threshold(spark):
    data = {f"r{i}": ["a", "b"] + (["c"] if i < 4 else []) for i in range(6)}
    got = {(r["item_a"], r["item_b"]): r["receipts"] for r in baskets.co_purchase_pairs(records_from(spark, data)).collect()}
    assert got == {("a", "b"): 6}


def test_similarity_neighbors_rank_ties_by_name(spark):
    data = {"r1": ["x", "p"], "r2": ["x", "q"], "r3": ["x", "p", "q"], "r4": ["y"]}
    got = [(r["item"], r["neighbor"], r["rank"], round(r["similarity"], 6))
           for r in baskets.item_similarity_neighbors(records_from(spark, data)).orderBy("item", "rank").collect()]
    s = round(2 / math.sqrt(3 * 2), 6)
    assert got == [("p", "x", 1, s), ("p", "q", 2, round(1 / 2, 6)), ("q", "x", 1, s), ("q", "p", 2, 0.5),
                   ("x", "p", 1, s), ("x", "q", 2, s)]
