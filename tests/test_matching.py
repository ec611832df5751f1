"""Similar names, product families and running stock on small made-up rows."""

from __future__ import annotations

import random

from tillroll.operators.components import connected_components
from tillroll.operators.matching import product_families, similar_names
from tillroll.operators.stores import returns_without_sale, store_monthly_benchmark
from tillroll.sources.lines import with_line_blocks


def test_similar_names_match_all_pairs_compared(spark):
    draw = random.Random(4)
    names = ["", "a", "aa", "𝔘𝔙𝔚", "茶 茶 茶", *("".join(draw.choices("abc茶𝔘 ", k=draw.randint(1, 12))) for _ in range(120))]
    sides = names[:60], names[40:]
    pairs = lambda n: {n[i : i + 2] for i in range(len(n) - 1)}
    for least in (0.3, 0.5, 1.0):
        expected = {}
        for a in sides[0]:
            for b in sides[1]:
                both, either = pairs(a) & pairs(b), pairs(a) | pairs(b)
                if either and len(both) / len(either) >= least:
                    expected[a, b] = len(both) / len(either)
        frames = [spark.createDataFrame([(n,) for n in side], "name string") for side in sides]
        assert {(r["a"], r["b"]): r["similarity"] for r in similar_names(*frames, least).collect()} == expected


def test_long_chains_and_common_names_make_one_family(spark):
    # Barcode i is sold as names i and i + 1, so 300 barcodes form one chain; 300 others share a name.
    chain = [(f"c{i:03}", f"name {n}", 1) for i in range(300) for n in (i, i + 1)]
    crowd = [(f"d{i:03}", " same\t name ", 2) for i in range(300)] + [("e1", None, 5), ("e2", "", 5), ("e3", " 　", None)]
    records = spark.createDataFrame(chain + crowd, "jan_code string, item_name string, total_price int")
    empty = records.select("jan_code", "item_name").where("false")
    found = {r["jan_code"]: tuple(r[1:]) for r in product_families(records, empty, empty).collect()}
    assert {v for k, v in found.items() if k[0] == "c"} == {("c000", 300, 600)}
    assert {v for k, v in found.items() if k[0] == "d"} == {("d000", 300, 600)}
    assert [found[k] for k in ("e1", "e2", "e3")] == [("e1", 1, 5), ("e2", 1, 5), ("e3", 1, 0)]


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a int, b int")).collect() == []


def line(units, jan="J", location="x", receipt="r", amount="10") -> str:
    return ",".join([location, receipt, *["1"] * 11, jan, "1", str(units), amount, "m", "1", "c"])


def test_balances_run_over_blocks_and_files(spark):
    draw = random.Random(8)
    lines, expected = [], []
    for store in ("s1", "s2"):
        balance = {"J": 0, "K": 0}
        for month in ("201401", "201402"):
            source = f"pos/{store}/{month}.csv"
            for n in range(60):
                jan, units = draw.choice("JK"), draw.choice([1, 2, -1, -2, "+1", "x", ""])
                lines.append((source, n * 10, "short" if units == "" else line(units, jan)))
                if units in ("", "x"):
                    continue
                balance[jan] += int(units)
                if int(units) < 0 and balance[jan] < 0:
                    expected.append((source, n + 1, store, jan, int(units), balance[jan]))
    frame = with_line_blocks(spark.createDataFrame(lines, "source string, byte_offset long, value string"), block_bytes=70)
    assert expected and sorted(tuple(r) for r in returns_without_sale(frame).collect()) == sorted(expected)


def test_benchmark_has_exact_medians_and_ties(spark):
    revenue = {"a": 10, "b": 10, "c": 30, "d": 40, "e": 0}
    lines = [(f"pos/{s}/201401.csv", 0, line(1, location="y" if s == "e" else "x", amount=str(v))) for s, v in revenue.items()]
    lines.append(("pos/a/201401.csv", 9, line(1, location="z", amount="1.5")))
    frame = spark.createDataFrame(lines, "source string, byte_offset long, value string")
    found = {r["store"]: (r["location"], r["peers"], r["median_revenue"], r["rank"], r["ratio"]) for r in store_monthly_benchmark(frame).collect()}
    assert found == {
        "a": ("x", 4, 20.0, 3, 0.5), "b": ("x", 4, 20.0, 3, 0.5), "c": ("x", 4, 20.0, 2, 1.5), "d": ("x", 4, 20.0, 1, 2.0),
        "e": ("y", 1, 0.0, 1, None),
    }
