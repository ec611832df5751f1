"""Sales reports over register lines: units and revenue per item name.

Every report has the same shape::

    SELECT category_name, item_name [, dims], SUM(item_count), SUM(total_price)
    FROM lines WHERE category_name IN (:categories) [AND code IN (:codes)]
    GROUP BY category_name, item_name [, dims]

Selection happens on the split text line; counts and amounts are parsed only
for selected lines.  A selected line whose count or amount is not a strict
integer is quarantined: it is summed nowhere and listed separately.

Quarantine and sums come out of one aggregation over one scan.  Quarantined
lines group by their own (source, value), all valid lines by report keys, so
a report needs a single shuffle whose size is the number of groups, and the
hot item is folded by partial aggregation before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import field, line_fields, n_fields, strict_int
from tillroll.schema import AGE_BANDS, DEFAULT_CATEGORIES, N_FIELDS, POS_COLUMNS, SEX_CODES, field_index

# Extra grouping columns of each report, besides category_name and item_name.
REPORT_DIMS: dict[str, tuple[str, ...]] = {
    "item": (),
    "hour": ("hour",),
    "month": ("month",),
    "age": ("buyer_age",),
    "sex": ("buyer_sex",),
    "age_sex": ("buyer_age", "buyer_sex"),
}

# Codes a segment report keeps; other codes drop out of that report only.
LISTED_CODES: dict[str, tuple[str, ...]] = {
    "buyer_age": tuple(AGE_BANDS),
    "buyer_sex": tuple(SEX_CODES),
}

_TEXT_FIELDS = ("category_name", "item_name", "hour", "month", "buyer_age", "buyer_sex")


def sales_lines(
    lines: DataFrame,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    codes: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Selected lines with the fields reports need and a validity flag.

    ``categories`` of None keeps every category.  ``codes`` maps a code column
    (buyer_age, buyer_sex) to the values to keep.  Output: source, value, the
    text fields, item_count, total_price (NULL when invalid) and ``_valid``.
    """
    fields = line_fields("value")
    cols = [F.col("source"), F.col("value"), n_fields("value").alias("_n")]
    cols += [field(fields, field_index(c)).alias(c) for c in _TEXT_FIELDS]
    cols += [
        strict_int(field(fields, field_index("item_count"))).alias("item_count"),
        strict_int(field(fields, field_index("total_price"))).alias("total_price"),
    ]
    parsed = lines.select(*cols)
    keep = F.col("_n") >= N_FIELDS
    if categories is not None:
        keep = keep & F.col("category_name").isin(*categories)
    for column, values in (codes or {}).items():
        keep = keep & F.col(column).isin(*values)
    selected = parsed.where(keep).drop("_n")
    return selected.withColumn("_valid", F.col("item_count").isNotNull() & F.col("total_price").isNotNull())


def _sums() -> list[Column]:
    return [
        F.sum("item_count").cast("long").alias("total_count"),
        F.sum("total_price").cast("long").alias("total_price"),
    ]


def _split_valid(selected: DataFrame, key_cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Nulls report keys on invalid lines and quarantine keys on valid ones."""
    valid = F.col("_valid")
    cols = [F.when(valid, F.col(c)).alias(c) for c in key_cols] + [F.col(c) for c in extra]
    cols += [
        F.when(~valid, F.col("source")).alias("_q_source"),
        F.when(~valid, F.col("value")).alias("_q_value"),
        F.when(valid, F.col("item_count")).alias("item_count"),
        F.when(valid, F.col("total_price")).alias("total_price"),
    ]
    return selected.select(*cols)


def aggregate_report(selected: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Sums per category, item and ``dims`` plus quarantined lines, in one pass.

    Output columns: category_name, item_name, *dims, total_count, total_price,
    _q_source, _q_value, _copies.  Report rows have NULL ``_q_value``;
    quarantine rows carry the line's source and text and how often it occurs.
    """
    keys = ["category_name", "item_name", *dims]
    tagged = _split_valid(selected, keys)
    return tagged.groupBy(*keys, "_q_source", "_q_value").agg(*_sums(), F.count(F.lit(1)).alias("_copies"))


def report_rows(aggregated: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The report part of :func:`aggregate_report`."""
    return aggregated.where(F.col("_q_value").isNull()).select(
        "category_name", "item_name", "total_count", "total_price", *dims
    )


def quarantine_rows(aggregated: DataFrame) -> DataFrame:
    """Quarantined lines: source, value, copies."""
    return aggregated.where(F.col("_q_value").isNotNull()).select(
        F.col("_q_source").alias("source"), F.col("_q_value").alias("value"), F.col("_copies").alias("copies")
    )


def sales_report(
    lines: DataFrame,
    report: str = "item",
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Aggregated report plus quarantine rows for one report kind
    (item, hour, month, age, sex or age_sex)."""
    dims = REPORT_DIMS[report]
    codes = {d: LISTED_CODES[d] for d in dims if d in LISTED_CODES}
    return aggregate_report(sales_lines(lines, categories, codes), dims)


# Bucket of each report in the combined output; '' for the plain item report.
ALL_REPORT_BUCKETS: tuple[tuple[str, str | None], ...] = (
    ("item", None),
    ("hour", "hour"),
    ("month", "month"),
    ("age", "buyer_age"),
    ("sex", "buyer_sex"),
)


def aggregate_all_reports(selected: DataFrame) -> DataFrame:
    """Item, hour, month, age and sex reports from one pass over selected lines.

    Each valid line is expanded into one (report, bucket) row per report it
    belongs to (age and sex rows only for listed codes), then everything is
    summed in one aggregation; quarantined lines form their own groups.
    Output: report, category_name, item_name, bucket, total_count,
    total_price, _q_source, _q_value, _copies.
    """
    valid = F.col("_valid")
    entries = []
    for report, column in ALL_REPORT_BUCKETS:
        bucket = F.lit("") if column is None else F.col(column)
        entry = F.struct(F.lit(report).alias("report"), bucket.alias("bucket"))
        if column in LISTED_CODES:
            entry = F.when(F.col(column).isin(*LISTED_CODES[column]), entry)
        entries.append(entry)
    quarantined = F.array(F.struct(F.lit(None).cast("string").alias("report"), F.lit(None).cast("string").alias("bucket")))
    buckets = F.when(valid, F.filter(F.array(*entries), lambda e: e.isNotNull())).otherwise(quarantined)
    exploded = selected.withColumn("_b", F.explode(buckets))
    tagged = _split_valid(exploded, ["category_name", "item_name"], ["_b"])
    grouped = tagged.select(
        F.col("_b.report").alias("report"),
        "category_name",
        "item_name",
        F.col("_b.bucket").alias("bucket"),
        "_q_source",
        "_q_value",
        "item_count",
        "total_price",
    )
    return grouped.groupBy("report", "category_name", "item_name", "bucket", "_q_source", "_q_value").agg(
        *_sums(), F.count(F.lit(1)).alias("_copies")
    )


def all_report_rows(aggregated: DataFrame) -> DataFrame:
    """The report part of :func:`aggregate_all_reports`."""
    return aggregated.where(F.col("_q_value").isNull()).select(
        "report", "category_name", "item_name", "bucket", "total_count", "total_price"
    )


# Reports over the typed table ------------------------------------------------
#
# Once lines are ingested into the typed table, reports can run from Parquet:
# the category and code filters reach the scan and only the report's columns
# are read.  Invalid measures are already NULL there; rows with a NULL count
# or amount among the selected ones are quarantined exactly as bad lines are.


def filter_category(pos: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Rows whose category byte-equals one of ``categories``."""
    return pos.where(F.col("category_name").isin(*categories))


def filter_category_age(pos: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES,
                        ages: Sequence[str] = LISTED_CODES["buyer_age"]) -> DataFrame:
    """Rows in ``categories`` whose buyer age code is one of ``ages``."""
    return filter_category(pos, categories).where(F.col("buyer_age").isin(*ages))


def filter_category_sex(pos: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES,
                        sexes: Sequence[str] = LISTED_CODES["buyer_sex"]) -> DataFrame:
    """Rows in ``categories`` whose buyer sex code is one of ``sexes``."""
    return filter_category(pos, categories).where(F.col("buyer_sex").isin(*sexes))


def project_sales(pos: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Item name, optional time or code columns and the two measures."""
    return pos.select("category_name", "item_name", *dims, "item_count", "total_price")


def table_sales_lines(
    pos: DataFrame,
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
    codes: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Selected rows of the typed table in the shape :func:`sales_lines` gives.

    The quarantine key is the row's file and line number when the table has
    them, and its fields rejoined by commas as its text.
    """
    selected = pos if categories is None else filter_category(pos, categories)
    for column, values in (codes or {}).items():
        selected = selected.where(F.col(column).isin(*values))
    source = F.col("source") if "source" in pos.columns else F.lit(None).cast("string")
    if "line_no" in pos.columns:
        source = F.concat_ws(":", source, F.col("line_no").cast("string"))
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in POS_COLUMNS])
    out = selected.select(
        F.coalesce(source, F.lit("")).alias("source"), text.alias("value"), *_TEXT_FIELDS, "item_count", "total_price"
    )
    return out.withColumn("_valid", F.col("item_count").isNotNull() & F.col("total_price").isNotNull())


def table_sales_report(
    pos: DataFrame,
    report: str = "item",
    categories: Sequence[str] | None = DEFAULT_CATEGORIES,
) -> DataFrame:
    """:func:`sales_report` over the typed table instead of raw lines."""
    dims = REPORT_DIMS[report]
    codes = {d: LISTED_CODES[d] for d in dims if d in LISTED_CODES}
    return aggregate_report(table_sales_lines(pos, categories, codes), dims)
