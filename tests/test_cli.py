"""The command line runs jobs end to end."""

from __future__ import annotations

import os

from tillroll.__main__ import main, results


def test_result_names_cover_the_record_results():
    names = results()
    assert {"sales_by_weekday", "number_lines", "apply_product_changes", "frequent_itemsets"} <= set(names)


def test_report_and_result_commands(spark, tmp_path, small_dir):
    src = tmp_path / "in" / "s1"
    src.mkdir(parents=True)
    line = "x,1,2014,01,01,3,0,09,00,00,1,1,item,1,1,2,20,m,1,チルドプリン"
    (src / "201401.csv").write_text(line + "\n", encoding="utf-8")
    out = tmp_path / "report"
    assert main(["report", "--input", str(tmp_path / "in"), "--output", str(out), "--kind", "hour"]) == 0
    assert os.path.isdir(out / "category_name=チルドプリン")
    assert main(["result", "sales_by_weekday", "--tables", small_dir, "--output", str(tmp_path / "w")]) == 0
    assert spark.read.parquet(str(tmp_path / "w")).count() > 0
