"""Approximate results stay within their stated error against exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillroll.operators import sales, sketches
from tillroll.sources.pos import read_table


@pytest.fixture(scope="module")
def records(spark, mid_dir):
    return read_table(spark, mid_dir, "pos_records").cache()


def test_distinct_receipts_per_item_within_ten_percent(records):
    exact = {r[0]: r[1] for r in records.groupBy("item_name").agg(F.countDistinct("receipt_id")).collect()}
    for r in sketches.approx_distinct_receipts_per_item(records).collect():
        assert abs(r["receipts"] - exact[r["item_name"]]) <= 0.1 * exact[r["item_name"]]
    assert len(exact) == sketches.approx_distinct_receipts_per_item(records).count()


def test_distinct_items_per_hour_within_ten_percent(records):
    exact = {(r[0], r[1]): r[2] for r in records.groupBy("category_name", "hour").agg(F.countDistinct("jan_code")).collect()}
    got = sketches.approx_distinct_items_per_hour(records).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["barcodes"] - exact[(r["category_name"], r["hour"])]) <= 0.1 * exact[(r["category_name"], r["hour"])]


def test_quantiles_within_one_percent_of_rank(records):
    amounts: dict = {}
    for r in sales.receipts(records).collect():
        amounts.setdefault(r["location"], []).append(r["amount"])
    for r in sketches.approx_basket_value_quantiles(records).collect():
        values = sorted(a for a in amounts[r["location"]] if a is not None)
        assert r["receipts"] == len(amounts[r["location"]])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(values) + 1


def test_top_items_bounds(records):
    named = records.where(F.col("item_name").isNotNull())
    n = named.count()
    exact = {r[0]: r[1] for r in named.groupBy("item_name").count().collect()}
    got = {r["item_name"]: r["lines"] for r in sketches.approx_top_items(records).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_sampled_revenue_estimates(records):
    exact = {r[0]: (r[1], r[2]) for r in records.groupBy("category_name").agg(F.count("*"), F.sum("total_price")).collect()}
    got = sketches.sampled_category_revenue(records).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, revenue = exact[r["category_name"]]
        assert r["rows"] == rows and 1 <= r["sampled"] <= rows
        if rows >= 10_000:
            assert abs(r["est_revenue"] - revenue) <= 0.1 * abs(revenue)
