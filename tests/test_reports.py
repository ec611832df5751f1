"""Sales report jobs over small register files built here.

The golden lines are made up for these tests: twelve register lines that
exercise a second year, a blank tail, spacing variants of one name, a
return, unlisted buyer codes, a bad count outside the report categories,
a blank name and a comma inside a name.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_value
from tillroll.plans.report_jobs import read_sales_report, run_all_sales_reports, run_sales_report

GOLDEN = [
    "駅前,1,2014,01,05,7,1,09,15,00,1,2,なめらかプリン,4900000000011,120,2,240,A社,101,チルドプリン",
    "駅前,1,2014,01,05,7,1,09,15,00,1,2,板チョコ,4900000000028,100,1,100,B社,201,チョコレート菓子",
    "住宅,2,2015,01,06,2,0,18,40,10,2,3,なめらかプリン,4900000000035,130,1,130,A社,101,チルドプリン",
    "住宅,3,2014,02,07,5,0,09,05,30,2,2,なめらかプリン,4900000000011,120,3,300,A社,101,チルドプリン",
    "住宅,4,2014,02,07,5,0,12,00,00,1,1,,,,,,,,",
    "駅前,5,2014,02,08,6,1,12,30,00,2,4,焼き　　プリン,4900000000042,150,1,150,C社,101,チルドプリン",
    "駅前,6,2014,02,08,6,1,12,45,00,1,4,焼き プリン,4900000000042,150,2,300,C社,101,チルドプリン",
    "駅前,7,2014,02,09,7,1,20,00,00,1,2,板チョコ,4900000000028,100,-1,-100,B社,201,チョコレート菓子",
    "駅前,8,2014,03,01,6,1,07,10,00,9,9,板チョコ,4900000000028,100,4,400,B社,201,チョコレート菓子",
    "駅前,9,2014,03,01,6,1,07,20,00,1,3,緑茶,4900000000059,140,x,140,D社,301,日本茶",
    "駅前,10,2014,03,02,7,1,08,00,00,2,1,,4900000000066,90,1,90,E社,102,常温ゼリー",
    '駅前,11,2014,03,02,7,1,08,05,00,2,1,"桃,梨",4900000000073,90,1,90,E社,102,常温ゼリー',
]

PUDDING, CHOCO, JELLY = "チルドプリン", "チョコレート菓子", "常温ゼリー"


def write_files(folder, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    return str(folder)


@pytest.fixture(scope="module")
def cleaned_golden(spark, tmp_path_factory):
    """The golden lines after cleaning (white space folded in names)."""
    df = spark.createDataFrame([(v,) for v in GOLDEN], "value string")
    cleaned = [r[0] for r in df.select(F.when(F.size(F.split(F.rtrim("value", F.lit(",")), ",")) >= 20,
                                              clean_value("value")).alias("v")).collect() if r[0] is not None]
    folder = tmp_path_factory.mktemp("golden")
    return write_files(folder, {"store/201402.csv": cleaned})


def as_dict(df, *keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys)] = (d["total_count"], d["total_price"])
    return out


def test_item_report(spark, cleaned_golden, tmp_path):
    got = as_dict(run_sales_report(spark, cleaned_golden, str(tmp_path / "r")), "category_name", "item_name")
    assert got == {
        (PUDDING, "なめらかプリン"): (6, 670),
        (PUDDING, "焼き プリン"): (3, 450),
        (CHOCO, "板チョコ"): (4, 400),
        (JELLY, ""): (1, 90),
    }


def test_hour_report(spark, cleaned_golden, tmp_path):
    got = as_dict(run_sales_report(spark, cleaned_golden, str(tmp_path / "r"), "hour"), "item_name", "hour")
    assert got == {
        ("なめらかプリン", "09"): (5, 540),
        ("なめらかプリン", "18"): (1, 130),
        ("焼き プリン", "12"): (3, 450),
        ("板チョコ", "07"): (4, 400),
        ("板チョコ", "09"): (1, 100),
        ("板チョコ", "20"): (-1, -100),
        ("", "08"): (1, 90),
    }


def test_month_report_pools_years(spark, cleaned_golden, tmp_path):
    got = as_dict(run_sales_report(spark, cleaned_golden, str(tmp_path / "r"), "month"), "item_name", "month")
    assert got == {
        ("なめらかプリン", "01"): (3, 370),
        ("なめらかプリン", "02"): (3, 300),
        ("焼き プリン", "02"): (3, 450),
        ("板チョコ", "01"): (1, 100),
        ("板チョコ", "02"): (-1, -100),
        ("板チョコ", "03"): (4, 400),
        ("", "03"): (1, 90),
    }


def test_age_report_keeps_zero_totals_and_drops_unlisted(spark, cleaned_golden, tmp_path):
    got = as_dict(run_sales_report(spark, cleaned_golden, str(tmp_path / "r"), "age"), "item_name", "buyer_age")
    assert got == {
        ("なめらかプリン", "2"): (5, 540),
        ("なめらかプリン", "3"): (1, 130),
        ("焼き プリン", "4"): (3, 450),
        ("板チョコ", "2"): (0, 0),
        ("", "1"): (1, 90),
    }


def test_sex_report(spark, cleaned_golden, tmp_path):
    got = as_dict(run_sales_report(spark, cleaned_golden, str(tmp_path / "r"), "sex"), "item_name", "buyer_sex")
    assert got == {
        ("なめらかプリン", "1"): (2, 240),
        ("なめらかプリン", "2"): (4, 430),
        ("焼き プリン", "1"): (2, 300),
        ("焼き プリン", "2"): (1, 150),
        ("板チョコ", "1"): (0, 0),
        ("", "2"): (1, 90),
    }


def test_report_folders_and_line_layout(spark, cleaned_golden, tmp_path):
    out = tmp_path / "r"
    run_sales_report(spark, cleaned_golden, str(out), "month")
    folder = out / f"category_name={PUDDING}"
    lines = []
    for part in sorted(glob.glob(str(folder / "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert lines == ["なめらかプリン\t3\t370\t01", "なめらかプリン\t3\t300\t02", "焼き プリン\t3\t450\t02"]
    age = tmp_path / "a"
    run_sales_report(spark, cleaned_golden, str(age), "age")
    assert (age / "buyer_age=2" / f"category_name={CHOCO}").is_dir()


def test_slice_lines_sorted_in_byte_order(spark, tmp_path):
    names = ["b", "a", "B", "ア", "a b", "a\tb", ""]
    lines = [f"x,{i},2014,01,01,3,0,0{i % 3},00,00,1,1,{n},1,1,1,1,m,1,チルドプリン" for i, n in enumerate(names)]
    src = write_files(tmp_path / "in", {"f.csv": lines * 3})
    out = tmp_path / "out"
    back = run_sales_report(spark, src, str(out), "hour")
    text = []
    for part in sorted(glob.glob(str(out / f"category_name={PUDDING}" / "part-*"))):
        with open(part, encoding="utf-8") as f:
            text += f.read().splitlines()
    keys = [(t.rsplit("\t", 3)[0].encode(), t.rsplit("\t", 3)[1]) for t in text]
    assert keys == sorted(keys)
    assert sorted(r["item_name"] for r in back.collect()) == sorted(names)
    assert {r["total_count"] for r in back.collect()} == {3}


def test_invalid_measures_are_quarantined_not_summed(spark, tmp_path):
    good = "x,1,2014,01,01,3,0,09,00,00,1,1,プリンA,1,100,2,200,m,1,チルドプリン"
    bad_count = "x,2,2014,01,01,3,0,09,00,00,1,1,プリンA,1,100,1.5,200,m,1,チルドプリン"
    bad_amount = "x,3,2014,01,01,3,0,09,00,00,1,1,プリンA,1,100,1,2147483648,m,1,チルドプリン"
    unselected = "x,4,2014,01,01,3,0,09,00,00,1,1,お茶,1,100,x,y,m,1,緑茶"
    padded = "x,5,2014,01,01,3,0,09,00,00,1,1,プリンA,1,100,０３,+30,m,1,チルドプリン"
    src = write_files(tmp_path / "in", {"f.csv": [good, bad_count, bad_amount, unselected, padded, bad_count]})
    quarantine = str(tmp_path / "q")
    back = run_sales_report(spark, src, str(tmp_path / "out"), quarantine_path=quarantine)
    assert as_dict(back, "item_name") == {("プリンA",): (5, 230)}
    q = {(r["value"], r["copies"]) for r in spark.read.parquet(quarantine).collect()}
    assert q == {(bad_count, 2), (bad_amount, 1)}


def test_rerun_replaces_only_requested_slices(spark, tmp_path):
    def line(cat, count):
        return f"x,1,2014,01,01,3,0,09,00,00,1,1,item,1,1,{count},{count * 10},m,1,{cat}"

    first = write_files(tmp_path / "in1", {"a.csv": [line("X", 1), line("Y", 2), line("Z", 3)]})
    second = write_files(tmp_path / "in2", {"a.csv": [line("X", 7)]})
    out = str(tmp_path / "out")
    run_sales_report(spark, first, out, categories=None)
    run_sales_report(spark, second, out, categories=["X", "Y", "NO_SUCH"])
    got = as_dict(read_sales_report(spark, out, "item"), "category_name")
    assert got == {("X",): (7, 70), ("Z",): (3, 30)}
    assert not (tmp_path / "out" / "category_name=NO_SUCH").exists()


def test_rerun_with_file_name_filter(spark, tmp_path):
    def line(cat, count):
        return f"x,1,2013,01,01,3,0,09,00,00,1,1,item,1,1,{count},{count},m,1,{cat}"

    src = write_files(tmp_path / "in", {"s1/201301.csv": [line("チルドプリン", 1)], "s1/201401.csv": [line("チルドプリン", 5)],
                                       "s2/201302.csv": [line("チルドプリン", 2), line("OTHER", 4)]})
    out = str(tmp_path / "out")
    run_sales_report(spark, src, out, categories=None)
    run_sales_report(spark, src, out, file_glob="2013??.csv")
    got = as_dict(read_sales_report(spark, out, "item"), "category_name")
    assert got == {("チルドプリン",): (3, 3), ("OTHER",): (4, 4)}


def test_all_reports_equal_single_reports(spark, cleaned_golden, tmp_path):
    combined = run_all_sales_reports(spark, cleaned_golden, str(tmp_path / "all"))
    expected = set()
    for report, dim in [("item", None), ("hour", "hour"), ("month", "month"), ("age", "buyer_age"), ("sex", "buyer_sex")]:
        single = run_sales_report(spark, cleaned_golden, str(tmp_path / report), report)
        for r in single.collect():
            expected.add((report, r["category_name"], r["item_name"], "" if dim is None else r[dim],
                           r["total_count"], r["total_price"]))
    assert {tuple(r) for r in combined.collect()} == expected
    assert (tmp_path / "all" / "age" / "buyer_age=2").is_dir()


def test_report_plan_reads_input_once(spark, cleaned_golden):
    from tillroll.operators.reports import aggregate_all_reports, sales_lines
    from tillroll.sources.lines import read_text_lines

    plan = aggregate_all_reports(sales_lines(read_text_lines(spark, cleaned_golden)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == 1
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_typed_table_reports_match_line_reports(spark, mid_dir, tmp_path):
    from tillroll.operators.reports import report_rows, sales_report, table_sales_report
    from tillroll.plans.line_jobs import numbered_lines
    from tillroll.sources.pos import parse_pos, read_table

    lines = read_table(spark, mid_dir, "pos_lines")
    numbered = numbered_lines(lines)
    typed = parse_pos(numbered)
    for report, dims in [("item", ()), ("hour", ("hour",)), ("age_sex", ("buyer_age", "buyer_sex"))]:
        from_lines = report_rows(sales_report(numbered, report), dims)
        from_table = report_rows(table_sales_report(typed, report), dims)
        assert sorted(map(tuple, from_lines.collect())) == sorted(map(tuple, from_table.collect()))


def test_typed_report_filters_reach_the_scan(spark, mid_dir):
    from tillroll.operators.reports import table_sales_report
    from tillroll.sources.pos import read_table

    plan = table_sales_report(read_table(spark, mid_dir, "pos_records"), "age")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "In(category_name" in text and "In(buyer_age" in text


def test_strict_parse_fails_on_short_lines(spark):
    from pyspark.errors import PySparkException

    from tillroll.sources.pos import parse_pos

    df = spark.createDataFrame([("f", 1, "a,b")], "source string, line_no long, value string")
    with pytest.raises(PySparkException):
        parse_pos(df, strict=True).collect()
    assert parse_pos(df).count() == 0


def test_rerun_clears_empty_two_level_slices(spark, tmp_path):
    def line(age, cat, count):
        return f"x,1,2014,01,01,3,0,09,00,00,1,{age},item,1,1,{count},{count},m,1,{cat}"

    first = write_files(tmp_path / "in1", {"a.csv": [line("1", PUDDING, 1), line("2", PUDDING, 2), line("1", CHOCO, 3)]})
    second = write_files(tmp_path / "in2", {"a.csv": [line("2", PUDDING, 5)]})
    out = str(tmp_path / "out")
    run_sales_report(spark, first, out, "age")
    run_sales_report(spark, second, out, "age", categories=[PUDDING])
    got = as_dict(read_sales_report(spark, out, "age"), "buyer_age", "category_name")
    assert got == {("2", PUDDING): (5, 5), ("1", CHOCO): (3, 3)}


def test_reports_selecting_nothing_are_empty(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": ["x,1,2014,01,01,3,0,09,00,00,1,1,item,1,1,2,20,m,1,OTHER"]})
    assert run_sales_report(spark, src, str(tmp_path / "item")).count() == 0
    assert run_sales_report(spark, src, str(tmp_path / "age"), "age").count() == 0
    assert run_all_sales_reports(spark, src, str(tmp_path / "all")).count() == 0
