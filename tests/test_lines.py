"""Line numbering, cleaning and ingest over small made-up files.

Every register line here, broken ones included, is invented for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans.line_jobs import run_clean, run_ingest, run_quarantine
from tillroll.sources.lines import number_lines, read_text_lines, relative_source, with_line_blocks


def lines_df(spark, files: dict[str, list[str]]):
    rows = []
    for source, values in files.items():
        offset = 0
        for v in values:
            rows.append((source, offset, v))
            offset += len(v.encode()) + 1
    return spark.createDataFrame(rows, "source string, byte_offset long, value string")


def brute_numbers(df):
    w = Window.partitionBy("source").orderBy("byte_offset")
    return {(r["source"], r["byte_offset"]): r["n"] for r in df.select("*", F.row_number().over(w).alias("n")).collect()}


@pytest.mark.parametrize("block_bytes", [7, 64, 1 << 26])
def test_block_numbering_matches_row_number(spark, block_bytes):
    files = {
        "a.csv": ["x" * (i % 5) for i in range(40)],
        "b.csv": ["", "", "same", "same", "", "z"],
        "c.csv": ["only"],
    }
    df = lines_df(spark, files)
    numbered = number_lines(with_line_blocks(df, block_bytes))
    got = {(r["source"], r["byte_offset"]): r["line_no"] for r in numbered.collect()}
    assert got == brute_numbers(df)


def test_numbering_of_text_files(spark, tmp_path):
    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "201401.csv").write_text("a\n\nb\na\n", encoding="utf-8")
    (tmp_path / "202001.csv").write_text("q\n", encoding="utf-8")
    numbered = number_lines(read_text_lines(spark, str(tmp_path)))
    got = sorted((r["source"], r["line_no"], r["value"]) for r in numbered.collect())
    assert got == [("202001.csv", 1, "q"), ("s/201401.csv", 1, "a"), ("s/201401.csv", 2, ""),
                   ("s/201401.csv", 3, "b"), ("s/201401.csv", 4, "a")]


@pytest.mark.parametrize("block_bytes", [5, 1 << 26])
def test_adjacent_duplicates_across_blocks(spark, block_bytes):
    files = {"a.csv": ["p", "p", "q", "", "", "q", "q", "q"], "b.csv": ["q", "p"]}
    df = lines_df(spark, files)
    dups = cleaning.adjacent_duplicates(number_lines(with_line_blocks(df, block_bytes)))
    got = sorted((r["source"], r["line_no"], r["value"]) for r in dups.collect())
    assert got == [("a.csv", 2, "p"), ("a.csv", 5, ""), ("a.csv", 7, "q"), ("a.csv", 8, "q")]


FULL = "駅前,1,2014,01,05,7,1,09,15,00,1,2,焼き　\tプリン,49,120,2,240,A社,101,チルドプリン"


def test_clean_and_reject_laws(spark, tmp_path):
    values = [FULL, "", ",,,,", FULL + ",", FULL + ",extra", "駅前,1,2014,01,05,7,1,09,15,00,1,2,,,,,,,,", FULL]
    df = lines_df(spark, {"f1.csv": values, "f2.csv": values[:3]})
    cleaned = run_clean(spark, df, str(tmp_path / "formatted"), str(tmp_path / "rejects"))
    kept = sorted((r["source"], r["line_no"], r["value"]) for r in cleaned.collect())
    clean_name = FULL.replace("焼き　\tプリン", "焼き プリン")
    assert kept == [("f1.csv", 1, clean_name), ("f1.csv", 4, clean_name), ("f1.csv", 5, clean_name + ",extra"),
                    ("f1.csv", 7, clean_name), ("f2.csv", 1, clean_name)]
    rejects = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert rejects == [("f1.csv", 2, 0), ("f1.csv", 3, 0), ("f1.csv", 6, 12), ("f2.csv", 2, 0), ("f2.csv", 3, 0)]
    assert len(kept) + len(rejects) == len(values) + 3
    again = cleaning.clean_lines(cleaned)
    assert sorted(tuple(r) for r in again.collect()) == kept


def test_first_line_per_number_over_two_files(spark):
    line = FULL
    df = lines_df(spark, {"a.csv": [line] * 3, "b.csv": [line.replace("駅前", "住宅")] * 3})
    cleaned = cleaning.clean_lines(number_lines(with_line_blocks(df)))
    assert cleaned.count() == 6
    first = cleaning.first_line_per_number(cleaned)
    assert sorted(r["line_no"] for r in first.collect()) == [1, 2, 3]


def test_ingest_types_and_rejects(spark, tmp_path):
    odd = "x,1,2014,01,05,7,1,09,15,00,1,2,n,49,+5,０５,2147483648,A,101,c,extra"
    df = lines_df(spark, {"f.csv": [odd, "short,line", FULL]})
    typed = run_ingest(spark, df, str(tmp_path / "pos"), str(tmp_path / "rej"))
    got = {r["line_no"]: r for r in typed.collect()}
    assert set(got) == {1, 3}
    assert (got[1]["unit_price"], got[1]["item_count"], got[1]["total_price"]) == (5, 5, None)
    assert got[1]["category_name"] == "c" and got[3]["item_name"] == "焼き　\tプリン"
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rej")).collect()] == [("f.csv", 2, 2)]


def test_quarantine_reasons(spark, tmp_path):
    rows = [
        "a,b",
        FULL + ",extra",
        FULL.replace(",120,", ",1.5,"),
        FULL.replace("09,15,00,1,2,", "09,15,00,9,2,"),
        FULL,
    ]
    df = lines_df(spark, {"f.csv": rows})
    got = sorted(tuple(r) for r in run_quarantine(spark, df, str(tmp_path / "q")).collect())
    assert got == [("f.csv", 1, 2, "short"), ("f.csv", 2, 21, "extra_fields"), ("f.csv", 3, 20, "bad_number"),
                   ("f.csv", 4, 20, "bad_code")]


def test_misfiled_lines(spark):
    df = lines_df(spark, {"pos/s1/201402.csv": [FULL, FULL.replace("2014,01", "2014,02"), FULL.replace(",01,05", ",x,05")]})
    got = [tuple(r) for r in cleaning.misfiled_lines(number_lines(with_line_blocks(df))).collect()]
    assert got == [("pos/s1/201402.csv", 1, 2014, 1)]


def test_sources_keep_unusual_file_names(spark, tmp_path):
    folder = tmp_path / "店 A+B%" / "x"
    folder.mkdir(parents=True)
    (folder / "2014 01.csv").write_text("l1\nl2\n", encoding="utf-8")
    got = {r["source"] for r in read_text_lines(spark, str(tmp_path)).collect()}
    assert got == {"店 A+B%/x/2014 01.csv"}


def test_numbering_of_a_text_file_read_in_many_splits(spark, tmp_path):
    lines = [f"line-{i:05d}" + "x" * (i % 17) for i in range(3000)]
    (tmp_path / "big.csv").write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    (tmp_path / "small.csv").write_text("a\nb\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 5
        got = {(r["source"], r["line_no"]): r["value"] for r in number_lines(df).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1): v for i, v in enumerate(lines)}
    want.update({("small.csv", 1): "a", ("small.csv", 2): "b"})
    assert got == want


def test_text_files_and_lines_table_clean_alike(spark, tmp_path):
    files = {"a/201401.csv": [FULL, "", "x,y", FULL.replace("2014,01", "2014,02")], "b/201402.csv": ["short", FULL]}
    for name, values in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True)
        path.write_text("".join(v + "\n" for v in values), encoding="utf-8")
    found = []
    for i, lines in enumerate((lines_df(spark, files), read_text_lines(spark, str(tmp_path / "in")))):
        out = str(tmp_path / f"out{i}")
        cleaned = run_clean(spark, lines, f"{out}/lines", f"{out}/rejects")
        typed = run_ingest(spark, lines, f"{out}/pos", f"{out}/pos_rejects")
        frames = (cleaned, typed, *(spark.read.parquet(f"{out}/{r}") for r in ("rejects", "pos_rejects")))
        found.append([sorted(map(str, df.collect())) for df in frames])
    assert found[0] == found[1] and [len(rows) for rows in found[0]] == [3, 3, 3, 3]


@pytest.mark.parametrize(
    "root, path, source",
    [
        ("s3a://bucket/", "s3a://bucket/s1/201401.csv", "s1/201401.csv"),
        ("s3a://bucket/raw", "s3a://bucket/raw/s1/201401.csv", "s1/201401.csv"),
        ("/data/raw/", "file:/data/raw/201401.csv", "201401.csv"),
        ("/other", "file:///data/201401.csv", "file:///data/201401.csv"),
    ],
)
def test_sources_are_relative_to_their_root(spark, root, path, source):
    assert spark.range(1).select(relative_source(F.lit(path), root)).first()[0] == source
