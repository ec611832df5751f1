"""Typed sales records from register lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import field, line_fields, n_fields, strict_int
from tillroll.schema import INT_COLUMNS, N_FIELDS, POS_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder, e.g. ``pos_records``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_fields`` (the split line) and ``n_fields`` to a lines frame."""
    return lines.withColumn("_fields", line_fields("value")).withColumn("n_fields", n_fields("value"))


def pos_columns(fields: str = "_fields") -> list:
    """The 20 typed columns taken from a split line, measures parsed strictly."""
    cols = []
    for i, name in enumerate(POS_COLUMNS):
        raw = field(fields, i)
        cols.append((strict_int(raw) if name in INT_COLUMNS else raw).alias(name))
    return cols


def parse_pos(numbered: DataFrame, strict: bool = False) -> DataFrame:
    """Typed 20-column table from numbered lines with at least 20 fields.

    Fields past the 20th are ignored and text fields are kept as they are
    ('' stays '').  Keeps ``source`` and ``line_no``.  Short lines are
    dropped, or with ``strict`` the job fails on the first one it meets.
    """
    parsed = with_fields(numbered)
    if strict:
        short = F.format_string("line %s of %s has %s fields", F.col("line_no"), F.col("source"), F.col("n_fields"))
        parsed = parsed.withColumn("_check", F.when(F.col("n_fields") < N_FIELDS, F.raise_error(short)))
        parsed = parsed.where(F.col("_check").isNull())
    return parsed.where(F.col("n_fields") >= N_FIELDS).select("source", "line_no", *pos_columns())


def pos_rejects(numbered: DataFrame) -> DataFrame:
    """Numbered lines too short to use: source, line_no, n_fields."""
    counted = numbered.withColumn("n_fields", n_fields("value"))
    return counted.where(F.col("n_fields") < N_FIELDS).select("source", "line_no", F.col("n_fields").cast("int"))
