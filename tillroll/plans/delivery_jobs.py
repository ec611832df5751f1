"""The item report kept current while register files are delivered and corrected.

The store holds what each file adds to the report, one partition per delivery,
and never changes earlier ones.  A file delivered again counts with its newest
version only.  Deliveries are numbered upwards by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import aggregate_report, quarantine_rows, report_rows, sales_lines
from tillroll.plans.report_jobs import read_sales_report
from tillroll.schema import DEFAULT_CATEGORIES
from tillroll.sinks.reports import REPORT_LAYOUTS, write_report
from tillroll.sources.lines import file_sources, read_text_lines
from tillroll.streaming.common import read_or_empty, write_batch_partition

FILES_SCHEMA = "source string, delivery int"
SUMS_SCHEMA = "category_name string, item_name string, total_count long, total_price long, source string, delivery int"


def _newest(files: DataFrame) -> DataFrame:
    return files.groupBy("source").agg(F.max("delivery").alias("delivery"))


def _changed_categories(sums: DataFrame, files: DataFrame, delivery: int) -> list[str]:
    """Categories whose report lines differ with and without a delivery.

    Only the files it brought can make a difference.  Their category names reach
    the driver, to name the report folders that are written."""
    brought = files.where(F.col("delivery") == delivery).select("source")
    files, sums = files.join(brought, "source", "left_semi"), sums.join(brought, "source", "left_semi")
    after = sums.join(_newest(files), ["source", "delivery"]).withColumn("sign", F.lit(1))
    before = sums.join(_newest(files.where(F.col("delivery") != delivery)), ["source", "delivery"]).withColumn("sign", F.lit(-1))
    change = after.unionByName(before).groupBy("category_name", "item_name").agg(
        F.sum("sign").alias("files"), *(F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("total_count", "total_price"))
    )
    changed = change.where("files != 0 OR total_count != 0 OR total_price != 0")
    return sorted(r[0] for r in changed.select("category_name").distinct().collect())


def deliver_files(
    spark: SparkSession,
    input_path: str,
    delivery: int,
    store_path: str,
    report_path: str,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    root: str | None = None,
) -> DataFrame:
    """Takes the register files under ``input_path`` into the item report.

    Reads only these files, stores their sums and selected bad lines as
    ``delivery``, and writes the report folders of categories whose lines change.
    The report then equals one made from the newest version of every file.

    A delivery may be run again, with the same files, at any time: after a crash
    it completes the report, otherwise it changes nothing.  One that failed must
    be run again before the next.  Spark doesn't see files without a single byte:
    a file that takes everything back needs one line, which may be blank."""
    aggregated = aggregate_report(sales_lines(read_text_lines(spark, input_path, root), categories), ("source",)).checkpoint()
    brought = file_sources(spark, input_path, root)
    number = F.lit(delivery).cast("int").alias("delivery")
    own = report_rows(aggregated, ("source",)).sortWithinPartitions("category_name")
    write_batch_partition(own.select("*", number), f"{store_path}/sums", ["delivery"])
    write_batch_partition(quarantine_rows(aggregated).select("*", number), f"{store_path}/quarantine", ["delivery"])
    write_batch_partition(brought.select("*", number), f"{store_path}/files", ["delivery"])

    files = read_or_empty(spark, f"{store_path}/files", FILES_SCHEMA)
    sums = read_or_empty(spark, f"{store_path}/sums", SUMS_SCHEMA)
    changed = _changed_categories(sums, files, delivery)
    if changed:
        current = sums.where(F.col("category_name").isin(changed)).join(_newest(files), ["source", "delivery"])
        report = current.groupBy("category_name", "item_name").agg(
            F.sum("total_count").alias("total_count"), F.sum("total_price").alias("total_price")
        )
        write_report(report.checkpoint(), report_path, REPORT_LAYOUTS["item"], [(c,) for c in changed])
    return read_sales_report(spark, report_path, "item")
