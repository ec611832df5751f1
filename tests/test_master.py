"""Product master and its change feed on invented edge cases: a change sent
twice, two changes at the same instant, a delete followed by an update and
a rerun of the same feed."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import master
from tillroll.plans.master_jobs import upsert_master

T0 = dt.datetime(2014, 1, 1, 0, 0, 0)
PRODUCTS = [("J1", "one", "m1", "C", 100), ("J2", "two", None, "C", 200), ("J3", "three", "m3", "D", 300)]
CHANGES = [
    (1, "J1", "U", T0, "one v2", "m1", "C", 110),
    (1, "J1", "U", T0, "one v2", "m1", "C", 110),
    (2, "J1", "U", T0, "one v3", "m1", "C", 120),
    (3, "J2", "D", T0 + dt.timedelta(days=1), None, None, None, None),
    (4, "J2", "U", T0 + dt.timedelta(days=2), "two again", None, "E", 210),
    (5, "J3", "D", T0 + dt.timedelta(days=3), None, None, None, None),
    (6, "J4", "I", T0 + dt.timedelta(days=1), "four", "m4", "C", 400),
    (7, "J4", "U", T0, "four early", "m4", "C", 390),
]


def frames(spark):
    products = spark.createDataFrame(
        PRODUCTS, "jan_code string, item_name string, maker string, category_name string, list_price int"
    )
    changes = spark.createDataFrame(
        CHANGES,
        "change_id long, jan_code string, op string, changed_at timestamp_ntz, item_name string, maker string, "
        "category_name string, list_price int",
    )
    return products, changes


def test_final_master(spark):
    products, changes = frames(spark)
    got = {r["jan_code"]: tuple(r)[1:] for r in master.apply_product_changes(products, changes).collect()}
    assert got == {
        "J1": ("one v3", "m1", "C", 120),
        "J2": ("two again", None, "E", 210),
        "J4": ("four", "m4", "C", 400),
    }


def test_history_drops_zero_length_versions(spark):
    products, changes = frames(spark)
    rows = master.product_history(products, changes).orderBy("jan_code", "version").collect()
    got = [(r["jan_code"], r["version"], r["valid_from"], r["valid_to"], r["item_name"]) for r in rows]
    assert got == [
        ("J1", 1, None, T0, "one"),
        ("J1", 2, T0, None, "one v3"),
        ("J2", 1, None, T0 + dt.timedelta(days=1), "two"),
        ("J2", 2, T0 + dt.timedelta(days=2), None, "two again"),
        ("J3", 1, None, T0 + dt.timedelta(days=3), "three"),
        ("J4", 1, T0, T0 + dt.timedelta(days=1), "four early"),
        ("J4", 2, T0 + dt.timedelta(days=1), None, "four"),
    ]


def test_upserting_the_same_feed_twice_changes_nothing(spark, tmp_path):
    products, changes = frames(spark)
    path = str(tmp_path / "master")
    products.write.parquet(path)
    first = sorted(tuple(r) for r in upsert_master(spark, path, changes).collect())
    second = sorted(tuple(r) for r in upsert_master(spark, path, changes).collect())
    assert first == second and len(first) == 3
