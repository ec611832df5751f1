"""Column functions against plain Python on many random strings, in one job.

The strings are made up for this test from an alphabet of digits, signs,
full-width digits, white space, commas and a few other characters."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tillroll.functions import n_fields, normalize_spaces, strict_int

ALPHABET = list("0123456789+-. ,x") + ["０", "５", "９", "　", "\t", "\x0b", " ", "＋"]
DIGITS = re.compile(r"[+-]?[0-9]+")
WHITE = re.compile(r"[ \t\n\x0b\x0c\r　]+")


def py_strict_int(text):
    t = text.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not DIGITS.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_n_fields(text):
    trimmed = text.rstrip(",")
    return len(trimmed.split(",")) if trimmed else 0


def test_functions_match_python_on_random_strings(spark):
    rng = random.Random(20130101)
    samples = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    samples += [str(rng.randint(-(2**33), 2**33)) for _ in range(500)]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = df.select("v", strict_int("v").alias("i"), n_fields("v").alias("n"), normalize_spaces("v").alias("w")).collect()
    for r in got:
        assert r["i"] == py_strict_int(r["v"]), r["v"]
        assert r["n"] == py_n_fields(r["v"]), r["v"]
        assert r["w"] == WHITE.sub(" ", r["v"]), r["v"]
    assert df.select(F.count(strict_int("v"))).first()[0] > 100


def py_sale_date(y, m, d):
    import datetime

    if not all(re.fullmatch(r"[0-9]+", p) for p in (y, m, d)):
        return None
    try:
        return datetime.date(int(y), int(m), int(d))
    except ValueError:
        return None


def test_sale_date_and_hour_match_python(spark):
    from tillroll.functions import hour_of_day, sale_date

    rng = random.Random(7)
    parts = ["2013", "2014", "2016", "0", "00", "1", "01", "02", "12", "13", "28", "29", "30", "31", "32", "",
             " 1", "x", "9", "09", "23", "24", "１"]
    rows = [(rng.choice(parts), rng.choice(parts), rng.choice(parts)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "y string, m string, d string")
    got = df.select("y", "m", "d", sale_date("y", "m", "d").alias("s"), hour_of_day("d").alias("h")).collect()
    for r in got:
        assert r["s"] == py_sale_date(r["y"], r["m"], r["d"]), (r["y"], r["m"], r["d"])
        want_h = int(r["d"]) if re.fullmatch(r"[0-9]{1,2}", r["d"]) and int(r["d"]) <= 23 else None
        assert r["h"] == want_h, r["d"]
