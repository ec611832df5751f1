"""Sales report jobs: register files in, report folders out.

Each job reads every file under an input folder as text lines, selects the
report's lines, sums them in one aggregation that also sets aside lines with
an invalid count or amount, checkpoints that small result, writes the report
folders and the quarantine from it, and returns the report as read back from
its folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import (
    ALL_REPORT_BUCKETS,
    LISTED_CODES,
    REPORT_DIMS,
    aggregate_all_reports,
    all_report_rows,
    quarantine_rows,
    report_rows,
    sales_lines,
    sales_report,
    table_sales_report,
)
from tillroll.schema import DEFAULT_CATEGORIES
from tillroll.sinks.reports import REPORT_LAYOUTS, read_report, slices_for, write_report
from tillroll.sources.lines import read_text_lines
from tillroll.streaming.common import read_or_empty, write_batch_partition


def _requested(report: str, categories: Sequence[str] | None) -> list[tuple[str, ...]] | None:
    if categories is None:
        return None
    params = {"category_name": list(categories), **{k: list(v) for k, v in LISTED_CODES.items()}}
    return slices_for(REPORT_LAYOUTS[report], params)


def _write_quarantine(aggregated: DataFrame, path: str | None) -> None:
    if path is not None:
        quarantine_rows(aggregated).write.mode("overwrite").parquet(path)


def read_sales_report(spark: SparkSession, path: str, report: str) -> DataFrame:
    """A report folder read back with the report's columns in result order."""
    dims = REPORT_DIMS[report]
    rows = read_report(spark, path, REPORT_LAYOUTS[report])
    return rows.select("category_name", "item_name", "total_count", "total_price", *dims)


def run_sales_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report: str = "item",
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    quarantine_path: str | None = None,
    root: str | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Runs one report (item, hour, month, age, sex or age_sex).

    ``input_path`` is a folder or glob of register files; ``root`` is the
    folder that file sources are relative to.  ``categories`` of None reports
    every category found.  Requested slices that come out empty are cleared.
    ``file_glob`` restricts the run to files whose name matches it.
    """
    lines = read_text_lines(spark, input_path, root, file_glob)
    aggregated = sales_report(lines, report, categories).checkpoint()
    write_report(report_rows(aggregated, REPORT_DIMS[report]), output_path, REPORT_LAYOUTS[report],
                 _requested(report, categories))
    _write_quarantine(aggregated, quarantine_path)
    return read_sales_report(spark, output_path, report)


def run_table_sales_report(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    report: str = "item",
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Runs one report from the typed Parquet table written by the ingest
    job; filters reach the scan, so only the selected categories are read."""
    aggregated = table_sales_report(spark.read.parquet(table_path), report, categories).checkpoint()
    write_report(report_rows(aggregated, REPORT_DIMS[report]), output_path, REPORT_LAYOUTS[report],
                 _requested(report, categories))
    _write_quarantine(aggregated, quarantine_path)
    return read_sales_report(spark, output_path, report)


MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "report string, category_name string, bucket string, lines long, total_count long, total_price long, run int"
)


def _slice_totals(rows: DataFrame, categories: Sequence[str] | None, run: int) -> DataFrame:
    """Lines and totals of every slice a run wrote or was asked for, 0 for empty ones.

    They come from the rows just written, so no slice is read."""
    spark = rows.sparkSession
    asked = []
    for report, _ in ALL_REPORT_BUCKETS:
        # The category is the last level of a slice, after its code if it has one.
        asked += [(report, s[-1], "".join(s[:-1])) for s in _requested(report, categories) or ()]
    sliced = [report for report, column in ALL_REPORT_BUCKETS if column in LISTED_CODES]
    written = rows.withColumn("bucket", F.when(F.col("report").isin(sliced), F.col("bucket")).otherwise(""))
    empty = spark.createDataFrame(asked, "report string, category_name string, bucket string")
    both = written.withColumn("lines", F.lit(1)).unionByName(empty.withColumn("lines", F.lit(0)), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "total_count", "total_price")]
    return both.groupBy("report", "category_name", "bucket").agg(*sums).withColumn("run", F.lit(run).cast("int"))


def read_slice_manifest(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per slice folder that holds report lines, with the run that wrote it.

    Each run adds its own slices to the manifest, and the newest row of a slice counts."""
    entries = read_or_empty(spark, f"{output_root.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA)
    newest = entries.groupBy("report", "category_name", "bucket").agg(
        F.max_by(F.struct("run", "lines", "total_count", "total_price"), "run").alias("entry")
    )
    return newest.select("report", "category_name", "bucket", "entry.*").where("lines > 0")


def run_all_sales_reports(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    quarantine_path: str | None = None,
    root: str | None = None,
    file_glob: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Item, hour, month, age and sex reports from a single read of the input.

    Each report goes to ``<output_root>/<report>`` in its own layout.  Returns
    report, category_name, item_name, bucket, total_count, total_price read
    back from all five folders; bucket is '' for the item report.

    With ``run``, a number that grows from run to run, the manifest beside the
    reports is brought up to date (see :func:`read_slice_manifest`).  A run that
    failed is repeated under its own number.
    """
    lines = read_text_lines(spark, input_path, root, file_glob)
    aggregated = aggregate_all_reports(sales_lines(lines, categories)).checkpoint()
    rows = all_report_rows(aggregated)
    results = []
    for report, column in ALL_REPORT_BUCKETS:
        dims = REPORT_DIMS[report]
        part = rows.where(F.col("report") == report)
        if column is not None:
            part = part.withColumn(column, F.col("bucket"))
        path = f"{output_root.rstrip('/')}/{report}"
        write_report(part.drop("report", "bucket"), path, REPORT_LAYOUTS[report], _requested(report, categories))
        back = read_sales_report(spark, path, report)
        bucket = F.lit("") if column is None else F.col(dims[0])
        results.append(back.select(F.lit(report).alias("report"), "category_name", "item_name",
                                   bucket.alias("bucket"), "total_count", "total_price"))
    _write_quarantine(aggregated, quarantine_path)
    if run is not None:
        write_batch_partition(_slice_totals(rows, categories, run), f"{output_root.rstrip('/')}/{MANIFEST}", ["run"])
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
