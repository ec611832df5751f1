"""Validation and cleaning of register lines and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import field, line_fields, n_fields, normalize_spaces, strict_int
from tillroll.schema import AGE_BANDS, N_FIELDS, POS_COLUMNS, SEX_CODES, field_index

ITEM_NAME = field_index("item_name")


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Lines with at least 20 fields (trailing empty fields not counted)."""
    return lines.where(n_fields("value") >= N_FIELDS)


def reject_log(numbered: DataFrame) -> DataFrame:
    """Numbered lines with fewer than 20 fields: source, line_no, n_fields."""
    counted = numbered.select("source", "line_no", n_fields("value").cast("int").alias("n_fields"))
    return counted.where(F.col("n_fields") < N_FIELDS)


def clean_value(value: str = "value") -> F.Column:
    """A kept line rejoined by commas with white-space runs in the item name
    folded to one space; trailing empty fields are gone, extra fields stay."""
    fields = line_fields(value)
    fixed = F.transform(fields, lambda x, i: F.when(i == ITEM_NAME, normalize_spaces(x)).otherwise(x))
    return F.array_join(fixed, ",")


def clean_lines(numbered: DataFrame) -> DataFrame:
    """Kept, cleaned lines: source, line_no, value."""
    kept = numbered.where(n_fields("value") >= N_FIELDS)
    return kept.select("source", "line_no", clean_value("value").alias("value"))


def first_per_key(df: DataFrame, keys: list[str], order_by: str, value_cols: list[str]) -> DataFrame:
    """One row per key, keeping the values of the row with the smallest
    ``order_by``.  Partial aggregation keeps a hot key cheap."""
    picked = [F.min_by(c, order_by).alias(c) for c in value_cols]
    return df.groupBy(*keys).agg(*picked)


def first_line_per_number(cleaned: DataFrame) -> DataFrame:
    """One cleaned line per line number across all files: line_no, value."""
    return first_per_key(cleaned, ["line_no"], "source", ["value"]).select("line_no", "value")


def _valid_number(text: F.Column) -> F.Column:
    return strict_int(text).isNotNull()


def quarantine_reason(value: str = "value") -> F.Column:
    """The first rule a line breaks, NULL for a clean line.

    short: under 20 fields; extra_fields: over 20; bad_number: unit price,
    count or amount not a strict integer; bad_code: buyer sex not '1'/'2' or
    buyer age not '1'-'4'.
    """
    fields = line_fields(value)
    n = n_fields(value)
    numbers_ok = (
        _valid_number(field(fields, field_index("unit_price")))
        & _valid_number(field(fields, field_index("item_count")))
        & _valid_number(field(fields, field_index("total_price")))
    )
    codes_ok = field(fields, field_index("buyer_sex")).isin(*SEX_CODES) & field(
        fields, field_index("buyer_age")
    ).isin(*AGE_BANDS)
    return (
        F.when(n < N_FIELDS, F.lit("short"))
        .when(n > N_FIELDS, F.lit("extra_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~codes_ok, F.lit("bad_code"))
    )


def quarantine_lines(numbered: DataFrame) -> DataFrame:
    """Lines breaking a rule: source, line_no, n_fields, reason, value."""
    tagged = numbered.select(
        "source",
        "line_no",
        n_fields("value").cast("int").alias("n_fields"),
        quarantine_reason("value").alias("reason"),
        "value",
    )
    return tagged.where(F.col("reason").isNotNull())


def adjacent_duplicates(numbered: DataFrame) -> DataFrame:
    """Lines whose text equals the line just before them in the same file.

    Works per numbering block; the first line of a block is compared with the
    last line of the file's previous block, found from a per-block summary.
    Input needs source, _block, _pos, line_no and value.
    """
    in_block = Window.partitionBy("source", "_block").orderBy("_pos")
    with_prev = numbered.withColumn("_prev", F.lag("value").over(in_block)).withColumn(
        "_first", F.row_number().over(in_block) == 1
    )
    block_last = numbered.groupBy("source", "_block").agg(F.max_by("value", "_pos").alias("_last"))
    by_block = Window.partitionBy("source").orderBy("_block")
    block_prev = block_last.select("source", "_block", F.lag("_last").over(by_block).alias("_block_prev"))
    firsts = with_prev.where("_first").join(block_prev, ["source", "_block"]).withColumn("_prev", F.col("_block_prev"))
    rest = with_prev.where(~F.col("_first"))
    cols = ["source", "line_no", "value", "_prev"]
    both = rest.select(*cols).unionByName(firsts.select(*cols))
    return both.where(F.col("_prev").isNotNull() & (F.col("value") == F.col("_prev"))).select("source", "line_no", "value")


def _sale_year_month(value: str) -> tuple[F.Column, F.Column]:
    """Year and month text of a line."""
    fields = line_fields(value)
    return field(fields, field_index("year")), field(fields, field_index("month"))


def is_misfiled(source: str = "source", value: str = "value") -> F.Column:
    """Whether a line is well-formed and its sale year and month differ from its
    file's month (files are named ``<...>/<yyyymm>.csv``)."""
    year, month = _sale_year_month(value)
    digits = r"^[0-9]+\z"
    file_month = F.regexp_extract(source, r"([0-9]{6})\.csv$", 1)
    differs = (year.try_cast("int") != F.substring(file_month, 1, 4).try_cast("int")) | (
        month.try_cast("int") != F.substring(file_month, 5, 2).try_cast("int")
    )
    return (n_fields(value) >= N_FIELDS) & year.rlike(digits) & month.rlike(digits) & differs


def misfiled_lines(numbered: DataFrame) -> DataFrame:
    """Misfiled lines (see :func:`is_misfiled`): source, line_no, sale_year, sale_month."""
    year, month = _sale_year_month("value")
    return numbered.where(is_misfiled()).select(
        "source", "line_no", year.try_cast("int").alias("sale_year"), month.try_cast("int").alias("sale_month")
    )


def normalize_item_names(records: DataFrame) -> DataFrame:
    """receipt_id, jan_code and the item name with white-space runs folded."""
    return records.select("receipt_id", "jan_code", normalize_spaces("item_name").alias("item_name"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct record over all 20 columns (NULL equals NULL)."""
    return records.select(*POS_COLUMNS).dropDuplicates()


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records occurring more than once, with their number of copies."""
    counted = records.groupBy(*POS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)
