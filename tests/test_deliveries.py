"""Deliveries of register files into the item report, and the manifest of report slices.

The register lines are made up for these tests."""

from __future__ import annotations

import os

import pytest

from tillroll.operators.reports import ALL_REPORT_BUCKETS
from tillroll.plans.delivery_jobs import deliver_files
from tillroll.plans.report_jobs import read_sales_report, read_slice_manifest, run_all_sales_reports, run_sales_report

from .conftest import rows

CATEGORIES = ["A", "B", "C"]


def line(item: str, count, price, category: str, age: str = "2", hour: str = "09") -> str:
    return ",".join(["x", "r1", "2014", "03", "01", "6", "0", hour, "00", "00", "1", age, item, "490", "100", str(count), str(price), "m", "001", category])


def write(root, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.writelines(x + "\n" for x in lines)
    return str(root)


def written(report: str) -> dict[str, set[str]]:
    """Part files of each category folder; a folder that is written anew has new ones."""
    return {d: {f for f in os.listdir(os.path.join(report, d)) if f.startswith("part-")} for d in os.listdir(report) if "=" in d}


FIRST = {
    "s1/201401.csv": [line("tea", 1, 10, "A"), line("tea", 1, 10, "A"), line("jam", 2, 30, "B"), "short,line", line("bad", "x", 1, "A")],
    "s1/201402.csv": [line("tea", 5, 50, "A"), line("rye", 1, 7, "C")],
    "s2/201401.csv": [line("other", 1, 1, "Z")],
}
CORRECTED = {"s1/201401.csv": [line("tea", 1, 10, "A"), line("jam", 2, 30, "B")], "s1/201402.csv": [line("tea", 5, 50, "A")]}


def test_corrected_files_replace_what_they_added(spark, tmp_path):
    store, report = str(tmp_path / "store"), str(tmp_path / "report")

    def deliver(number: int, files: dict[str, list[str]]):
        source = write(tmp_path / f"delivery_{number}", files)
        return rows(deliver_files(spark, source, number, store, report, CATEGORIES))

    def afresh(files: dict[str, list[str]], name: str):
        return rows(run_sales_report(spark, write(tmp_path / name, files), str(tmp_path / f"{name}_report"), categories=CATEGORIES))

    assert deliver(1, FIRST) == afresh(FIRST, "all_first")
    before = written(report)
    assert deliver(2, CORRECTED) == afresh(FIRST | CORRECTED, "all_corrected")
    after = written(report)
    assert before["category_name=B"] == after["category_name=B"]
    assert before["category_name=A"] != after["category_name=A"]
    assert not after.get("category_name=C")

    # Unchanged files delivered again, under a new number or as replays, rewrite no folder.
    expected = afresh(FIRST | CORRECTED, "all_again")
    assert deliver(3, CORRECTED) == expected
    assert deliver(1, FIRST) == expected
    assert written(report) == after

    assert deliver(4, {"s1/201401.csv": [""]}) == afresh(FIRST | CORRECTED | {"s1/201401.csv": [""]}, "all_blank")


def test_a_delivery_that_stopped_before_the_report_is_completed(spark, tmp_path, monkeypatch):
    store, report = str(tmp_path / "store"), str(tmp_path / "report")
    deliver_files(spark, write(tmp_path / "one", FIRST), 1, store, report, CATEGORIES)
    second = write(tmp_path / "two", CORRECTED)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("tillroll.plans.delivery_jobs.write_report", stop)
        with pytest.raises(RuntimeError):
            deliver_files(spark, second, 2, store, report, CATEGORIES)
    got = rows(deliver_files(spark, second, 2, store, report, CATEGORIES))
    assert got == rows(run_sales_report(spark, write(tmp_path / "all", FIRST | CORRECTED), str(tmp_path / "fresh"), categories=CATEGORIES))


def test_manifest_equals_its_folders(spark, tmp_path):
    files = write(tmp_path / "in", FIRST | {"s2/201403.csv": [line("gum", 1, 5, "B", "4", "9"), line("gum", 1, 5, "B", "7", "")]})
    out = str(tmp_path / "out")

    def read_folders():
        found = {}
        for report, column in ALL_REPORT_BUCKETS:
            for r in read_sales_report(spark, f"{out}/{report}", report).collect():
                key = (report, r["category_name"], r[column] if report in ("age", "sex") else "")
                lines, count, price = found.get(key, (0, 0, 0))
                found[key] = (lines + 1, count + r["total_count"], price + r["total_price"])
        return found

    def manifest():
        return {tuple(r[:3]): (r["run"], (r["lines"], r["total_count"], r["total_price"])) for r in read_slice_manifest(spark, out).collect()}

    run_all_sales_reports(spark, files, out, CATEGORIES, run=1)
    first = manifest()
    assert {k: v for k, (_, v) in first.items()} == read_folders()
    assert {run for run, _ in first.values()} == {1}
    for _ in range(2):  # the second time is a replay
        run_all_sales_reports(spark, files, out, ["B", "C"], file_glob="201403.csv", run=2)
        second = manifest()
        assert {k: v for k, (_, v) in second.items()} == read_folders()
        assert {k: run for k, (run, _) in second.items()} == {k: 1 if k[1] == "A" else 2 for k in second}
        assert not any(k[1] == "C" for k in second)
