"""All five reports over the odd tables, against a plain Python reading of
the same lines (split, strict integers, selection, sums)."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from tillroll.plans.report_jobs import run_all_sales_reports
from tillroll.schema import AGE_BANDS, DEFAULT_CATEGORIES, SEX_CODES

STRICT = re.compile(r"[+-]?[0-9]+")
WIDE = str.maketrans("０１２３４５６７８９", "0123456789")


def strict_int(text):
    t = text.translate(WIDE)
    if not STRICT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def brute_reports(values):
    sums = defaultdict(lambda: [0, 0])
    for value in values:
        trimmed = value.rstrip(",")
        fields = trimmed.split(",") if trimmed else []
        if len(fields) < 20 or fields[19] not in DEFAULT_CATEGORIES:
            continue
        count, amount = strict_int(fields[15]), strict_int(fields[16])
        if count is None or amount is None:
            continue
        cat, name = fields[19], fields[12]
        buckets = [("item", ""), ("hour", fields[7]), ("month", fields[3])]
        if fields[11] in AGE_BANDS:
            buckets.append(("age", fields[11]))
        if fields[10] in SEX_CODES:
            buckets.append(("sex", fields[10]))
        for report, bucket in buckets:
            s = sums[(report, cat, name, bucket)]
            s[0] += count
            s[1] += amount
    return {k + tuple(v) for k, v in sums.items()}


def test_all_reports_match_brute_force_on_odd_lines(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(odd_dir, "pos_lines.parquet")).orderBy("source", "byte_offset").collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["source"]].append(r["value"])
    for source, values in by_file.items():
        path = tmp_path / "in" / source
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(v + "\n" for v in values), encoding="utf-8")
    got = {tuple(r) for r in run_all_sales_reports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert got == brute_reports([r["value"] for r in rows])


WHITE = re.compile(r"[ \t\n\x0b\x0c\r　]+")


def test_clean_matches_brute_force_on_odd_lines(spark, odd_dir, tmp_path):
    from tillroll.plans.line_jobs import run_clean

    lines = spark.read.parquet(os.path.join(odd_dir, "pos_lines.parquet"))
    got = {tuple(r) for r in run_clean(spark, lines, str(tmp_path / "f"), str(tmp_path / "r")).collect()}
    rejects = {tuple(r) for r in spark.read.parquet(str(tmp_path / "r")).collect()}
    want, want_rejects = set(), set()
    by_file = defaultdict(list)
    for r in lines.collect():
        by_file[r["source"]].append((r["byte_offset"], r["value"]))
    for source, entries in by_file.items():
        for line_no, (_, value) in enumerate(sorted(entries), start=1):
            trimmed = value.rstrip(",")
            fields = trimmed.split(",") if trimmed else []
            if len(fields) < 20:
                want_rejects.add((source, line_no, len(fields)))
                continue
            fields[12] = WHITE.sub(" ", fields[12])
            want.add((source, line_no, ",".join(fields)))
    assert got == want
    assert rejects == want_rejects
