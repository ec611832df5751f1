"""Report folders: unquoted, headerless tab-separated lines, one folder per slice.

A slice is one value of the report's parameters (a category, or an age code
and a category).  Slices are Hive-style partition folders
(``category_name=<value>``), so Spark's dynamic partition overwrite replaces
exactly the slices a run computes and leaves the others alone.  A requested
slice that comes out empty is cleared with a static ``INSERT OVERWRITE ...
PARTITION`` so no stale lines survive a rerun.

Lines inside a slice are in byte order of their key fields: the frame is
range-partitioned on (slice, key) and sorted within partitions, so a large
slice is spread over several ordered part files instead of one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ReportLayout:
    """Folder levels, line fields and sort keys of one report kind."""

    slices: tuple[str, ...]
    fields: tuple[str, ...]
    keys: tuple[str, ...]
    int_fields: tuple[str, ...] = ("total_count", "total_price")


# Hour comes before the measures and month after them, as in the report files.
REPORT_LAYOUTS: dict[str, ReportLayout] = {
    "item": ReportLayout(("category_name",), ("item_name", "total_count", "total_price"), ("item_name",)),
    "hour": ReportLayout(
        ("category_name",), ("item_name", "hour", "total_count", "total_price"), ("item_name", "hour")
    ),
    "month": ReportLayout(
        ("category_name",), ("item_name", "total_count", "total_price", "month"), ("item_name", "month")
    ),
    "age": ReportLayout(("buyer_age", "category_name"), ("item_name", "total_count", "total_price"), ("item_name",)),
    "sex": ReportLayout(("buyer_sex", "category_name"), ("item_name", "total_count", "total_price"), ("item_name",)),
    "age_sex": ReportLayout(
        ("buyer_age", "buyer_sex", "category_name"), ("item_name", "total_count", "total_price"), ("item_name",)
    ),
}


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _slice_schema(layout: ReportLayout) -> T.StructType:
    return T.StructType(
        [T.StructField("value", T.StringType())] + [T.StructField(c, T.StringType()) for c in layout.slices]
    )


def _read_slices(spark: SparkSession, path: str, layout: ReportLayout) -> DataFrame:
    """Raw lines of a report folder with their slice values.

    A folder without slice sub-folders (a report that selected nothing) has no
    partition columns to discover, so it reads as empty."""
    schema = _slice_schema(layout)
    try:
        found = spark.read.text(path).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if not set(layout.slices) <= set(found):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(path)


def clear_partitions(
    spark: SparkSession,
    path: str,
    data_schema: T.StructType,
    partition_cols: Sequence[str],
    partitions: Iterable[tuple[str, ...]],
    file_format: str = "parquet",
) -> None:
    """Empties the given partitions of a partitioned folder with static
    ``INSERT OVERWRITE ... PARTITION`` statements, through a temporary
    catalog table over the folder (dropping it leaves the files alone)."""
    partitions = list(partitions)
    if not partitions:
        return
    table = f"tillroll_partitions_{uuid.uuid4().hex}"
    data = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_schema.fields)
    parts = ", ".join(f"`{c}` STRING" for c in partition_cols)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({data}, {parts}) USING {file_format} "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) LOCATION {_sql_string(path)}"
    )
    try:
        for values in partitions:
            spec = ", ".join(f"`{c}` = {_sql_string(v)}" for c, v in zip(partition_cols, values))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _clear_slices(spark: SparkSession, path: str, layout: ReportLayout, slices: Iterable[tuple[str, ...]]) -> None:
    """Empties the given report slices."""
    text = T.StructType([T.StructField("value", T.StringType())])
    clear_partitions(spark, path, text, layout.slices, slices, "text")


def write_report(
    report: DataFrame,
    path: str,
    layout: ReportLayout,
    requested: Iterable[tuple[str, ...]] | None = None,
) -> None:
    """Writes report rows as slice folders under ``path``.

    Slices present in ``report`` replace their folders.  ``requested`` lists
    the slice values this run was asked for (in ``layout.slices`` order);
    those that came out empty are cleared if a previous run left them.
    """
    spark = report.sparkSession
    order = [*layout.slices, *layout.keys]
    text = F.concat_ws("\t", *[F.col(c).cast("string") for c in layout.fields])
    ordered = report.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.select(text.alias("value"), *layout.slices)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*layout.slices)
        .text(path)
    )
    if requested is None:
        return
    wanted = {tuple(s) for s in requested}
    computed = {tuple(r) for r in report.select(*layout.slices).distinct().collect()}
    if not wanted - computed:
        return
    empty = [reduce(and_, (F.col(c).eqNullSafe(v or None) for c, v in zip(layout.slices, s))) for s in sorted(wanted - computed)]
    on_disk = {
        tuple("" if v is None else v for v in r)
        for r in _read_slices(spark, path, layout).where(reduce(or_, empty)).select(*layout.slices).distinct().collect()
    }
    _clear_slices(spark, path, layout, sorted((wanted - computed) & on_disk))


def read_report(spark: SparkSession, path: str, layout: ReportLayout) -> DataFrame:
    """Reads a report folder back into typed rows.

    Only the item name can hold a tab, so the other fields are taken from the
    end of each line and the rest is the name.  Slice values come from the
    folder names and stay text ('01' is not 1).
    """
    raw = _read_slices(spark, path, layout)
    parts = F.split("value", "\t", -1)
    size = F.size(parts)
    tail = len(layout.fields) - 1
    name_at = layout.fields.index("item_name")
    if name_at != 0:
        raise ValueError("the item name must be the first field of a report line")
    cols = [F.array_join(F.slice(parts, 1, size - tail), "\t").alias("item_name")]
    for j, name in enumerate(layout.fields[1:]):
        value = F.element_at(parts, size - tail + 1 + j)
        cols.append(value.cast("long").alias(name) if name in layout.int_fields else value.alias(name))
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in layout.slices]
    return raw.select(*cols)


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Writes ``line_no<TAB>value`` lines, one folder per source file, in line
    order, replacing earlier output under ``path``."""
    ordered = lines.repartitionByRange("source", "line_no").sortWithinPartitions("source", "line_no")
    (
        ordered.select(F.concat_ws("\t", F.col("line_no").cast("string"), "value").alias("value"), "source")
        .write.mode("overwrite")
        .partitionBy("source")
        .text(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads :func:`write_numbered_lines` output: source, line_no, value."""
    raw = spark.read.schema("value STRING, source STRING").text(path)
    tab = F.instr("value", "\t")
    return raw.select(
        "source",
        F.substring("value", F.lit(1), tab - 1).cast("long").alias("line_no"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("value"),
    )


def slices_for(layout: ReportLayout, params: dict[str, Sequence[str]]) -> list[tuple[str, ...]]:
    """All slice value tuples of a layout for given parameter lists."""
    out: list[tuple[str, ...]] = [()]
    for column in layout.slices:
        out = [prefix + (v,) for prefix in out for v in params[column]]
    return out
