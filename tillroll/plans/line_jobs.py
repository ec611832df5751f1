"""Jobs over raw register lines.

Lines come from a lines table (source, byte_offset, value) or straight from
text files, as :func:`tillroll.sources.lines.read_text_lines` returns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import n_fields
from tillroll.operators import cleaning, stores
from tillroll.schema import N_FIELDS
from tillroll.session import work_dir
from tillroll.sinks.reports import read_numbered_lines, write_numbered_lines
from tillroll.sources.lines import number_lines, read_lines_table, with_line_blocks
from tillroll.sources.pos import parse_pos, pos_rejects


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines_table(spark, f"{tables_dir.rstrip('/')}/pos_lines.parquet")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``line_no`` (and the numbering's ``_block``/``_pos``)."""
    return number_lines(lines if "_block" in lines.columns else with_line_blocks(lines))


def numbered_where(lines: DataFrame, wanted: Column) -> DataFrame:
    """The lines that meet ``wanted``, with their numbers.  Every line is
    counted, but only the wanted ones carry their text through the shuffle."""
    carried = lines.withColumn("value", F.when(wanted, F.col("value")))
    return numbered_lines(carried).where(F.col("value").isNotNull())


def run_clean(spark: SparkSession, lines: DataFrame, output_path: str, reject_path: str) -> DataFrame:
    """Numbers every file's lines, drops lines under 20 fields (logging them
    with file, number and field count to ``reject_path``), folds white space in
    item names and writes ``line_no<TAB>value`` per file to ``output_path``,
    replacing earlier output.  Returns source, line_no, value read back.

    Each output numbers the lines anew and carries only its own lines' text."""
    short = n_fields("value") < N_FIELDS
    write_numbered_lines(cleaning.clean_lines(numbered_where(lines, ~short)), output_path)
    cleaning.reject_log(numbered_where(lines, short)).write.mode("overwrite").parquet(reject_path)
    return read_numbered_lines(spark, output_path)


def run_ingest(spark: SparkSession, lines: DataFrame, table_path: str, reject_path: str) -> DataFrame:
    """Typed 20-column table with source and line_no written as Parquet; lines
    under 20 fields go to a reject table.  Returns the typed table."""
    short = n_fields("value") < N_FIELDS
    parse_pos(numbered_where(lines, ~short)).write.mode("overwrite").parquet(table_path)
    pos_rejects(numbered_where(lines, short)).write.mode("overwrite").parquet(reject_path)
    return spark.read.parquet(table_path)


def run_quarantine(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Lines breaking a validation rule, with their text, written to
    ``quarantine_path``; returns source, line_no, n_fields, reason."""
    bad = numbered_where(lines, cleaning.quarantine_reason().isNotNull())
    cleaning.quarantine_lines(bad).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select("source", "line_no", "n_fields", "reason")


# Results over a table folder -------------------------------------------------


def number_lines_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its 1-based number within its file."""
    return numbered_lines(lines_table(spark, tables_dir)).select("source", "line_no", "value")


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with at least 20 fields, copied unchanged."""
    return cleaning.drop_incomplete(lines_table(spark, tables_dir)).select("source", "byte_offset", "value")


def reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines too short to use: source, line_no, n_fields."""
    return cleaning.reject_log(numbered_where(lines_table(spark, tables_dir), n_fields("value") < N_FIELDS))


def clean_pos_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning job over the lines table, writing to a fresh work folder."""
    out = work_dir(spark, "clean_pos_files")
    return run_clean(spark, lines_table(spark, tables_dir), f"{out}/formatted", f"{out}/rejects")


def ingest_pos_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ingest of the lines table into a fresh work folder."""
    out = work_dir(spark, "ingest_pos_table")
    return run_ingest(spark, lines_table(spark, tables_dir), f"{out}/pos", f"{out}/rejects")


def first_line_per_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned line per line number across all files."""
    numbered = numbered_lines(lines_table(spark, tables_dir))
    return cleaning.first_line_per_number(cleaning.clean_lines(numbered))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of the lines table into a fresh quarantine folder."""
    out = work_dir(spark, "quarantine_bad_lines")
    return run_quarantine(spark, lines_table(spark, tables_dir), out)


def adjacent_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeating the line just before them in the same file."""
    return cleaning.adjacent_duplicates(numbered_lines(lines_table(spark, tables_dir)))


def misfiled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines whose sale month is not their file's month."""
    return cleaning.misfiled_lines(numbered_where(lines_table(spark, tables_dir), cleaning.is_misfiled()))


def returns_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns of goods that the store had not sold in that quantity before."""
    return stores.returns_without_sale(with_line_blocks(lines_table(spark, tables_dir)))


def store_monthly_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of each store beside the other stores of its location type."""
    return stores.store_monthly_benchmark(lines_table(spark, tables_dir))
