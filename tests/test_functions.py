"""Column functions on single values, including odd ones made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import age_label, hour_of_day, n_fields, normalize_spaces, sale_date, sex_label, strict_int


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text", ["5", "+5", "05", "５", "+５"])
def test_strict_int_accepts(spark, text):
    assert one(spark, strict_int("v"), text) == 5


@pytest.mark.parametrize("text", [" 5", "5 ", "1.5", "", "2147483648", "-2147483649", "x", "＋5", None])
def test_strict_int_rejects(spark, text):
    assert one(spark, strict_int("v"), text) is None


def test_strict_int_range_edges(spark):
    assert one(spark, strict_int("v"), "2147483647") == 2147483647
    assert one(spark, strict_int("v"), "-2147483648") == -2147483648


@pytest.mark.parametrize(
    "line,count",
    [("", 0), (",,,", 0), ("a", 1), ("a,b,,,", 2), (",a", 2), ("a,,b", 3), ('"x,y",z', 3)],
)
def test_n_fields(spark, line, count):
    assert one(spark, n_fields("v"), line) == count


@pytest.mark.parametrize(
    "text,expected",
    [
        (" ", " "),
        ("a", "a"),
        ("　", " "),
        ("焼き　　プリン", "焼き プリン"),
        ("a \t\x0b\x0c\r\n b", "a b"),
        ("a b", "a b"),
        (" trailing ", " trailing "),
        ("", ""),
        (None, None),
    ],
)
def test_normalize_spaces(spark, text, expected):
    assert one(spark, normalize_spaces("v"), text) == expected


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("a　 \tb  c",)], "v string")
    once = df.select(normalize_spaces("v").alias("v"))
    twice = once.select(normalize_spaces("v").alias("v"))
    assert once.first()["v"] == twice.first()["v"] == "a b c"


@pytest.mark.parametrize(
    "parts,expected",
    [
        (("2014", "02", "28"), datetime.date(2014, 2, 28)),
        (("2014", "2", "8"), datetime.date(2014, 2, 8)),
        (("2016", "02", "29"), datetime.date(2016, 2, 29)),
        (("2014", "02", "29"), None),
        (("2014", "13", "01"), None),
        (("2014", "", "01"), None),
        (("2014", " 1", "01"), None),
        (("2014", "１", "01"), None),
        (("x", "01", "01"), None),
    ],
)
def test_sale_date(spark, parts, expected):
    df = spark.createDataFrame([parts], "y string, m string, d string")
    assert df.select(sale_date("y", "m", "d").alias("out")).first()["out"] == expected


@pytest.mark.parametrize("text,expected", [("9", 9), ("09", 9), ("23", 23), ("24", None), ("", None), ("x", None),
                                           ("009", None), (None, None)])
def test_hour_of_day(spark, text, expected):
    assert one(spark, hour_of_day("v"), text) == expected


@pytest.mark.parametrize("code,label", [("1", "1子供"), ("2", "2若者"), ("3", "3大人"), ("4", "4実年"), ("9", "9"),
                                        ("", ""), (None, None)])
def test_age_label(spark, code, label):
    assert one(spark, age_label("v"), code) == label


@pytest.mark.parametrize("code,label", [("1", "男性"), ("2", "女性"), ("9", None), ("", None)])
def test_sex_label(spark, code, label):
    assert one(spark, sex_label("v"), code) == label


def test_functions_stay_in_codegen(spark):
    df = spark.createDataFrame([("a,+5,２",)], "v string")
    plan = df.select(strict_int(F.split("v", ",")[1]), n_fields("v"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
