"""Figures per store, from raw register lines.

A store's lines are its files ``<any folders>/<store>/<yyyymm>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import field, line_fields, n_fields, strict_int
from tillroll.schema import N_FIELDS, field_index
from tillroll.sources.lines import number_lines

_FILE = r"([^/]+)/([0-9]{6})\.csv$"


def _store() -> Column:
    return F.regexp_extract("source", _FILE, 1).alias("store")


def _file_month() -> Column:
    return F.regexp_extract("source", _FILE, 2).alias("month")


def returns_without_sale(lines: DataFrame) -> DataFrame:
    """Returned goods of which the store had sold fewer before than came back.

    Input has ``source``, ``_block``, ``_pos`` and ``value``.  ``balance`` is the
    store's units of the barcode up to and including the line, in order of file
    month and line.  It is summed within blocks of a file, and each block starts
    from the sums of all earlier ones, so no task holds a store's history."""
    fields = line_fields("value")
    units = F.when(n_fields("value") >= N_FIELDS, strict_int(field(fields, field_index("item_count"))))
    narrow = lines.select(
        "source", "_block", "_pos", _store(), _file_month(), field(fields, field_index("jan_code")).alias("jan_code"),
        units.alias("units"),
    )
    block = ["source", "store", "month", "_block", "jan_code"]
    sums = narrow.where("units IS NOT NULL").groupBy(*block).agg(F.sum("units").alias("_units"))
    earlier = Window.partitionBy("store", "jan_code").orderBy("month", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_before", F.coalesce(F.sum("_units").over(earlier), F.lit(0))).drop("_units")
    # A block needs a closer look only if it has returns of the barcode.
    returned = narrow.where("units < 0").select(*block).distinct()
    in_block = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = number_lines(narrow).where("units IS NOT NULL").join(starts.join(returned, block), block)
    balanced = kept.withColumn("balance", F.sum("units").over(in_block) + F.col("_before"))
    return balanced.where("units < 0 AND balance < 0").select("source", "line_no", "store", "jan_code", "units", "balance")


def store_monthly_benchmark(lines: DataFrame) -> DataFrame:
    """Revenue of each store and month beside that of its location type.

    A store's location is the smallest that its lines name.  Amounts that aren't
    whole numbers count as 0."""
    fields = line_fields("value")
    amount = strict_int(field(fields, field_index("total_price")))
    sales = lines.where(n_fields("value") >= N_FIELDS).select(
        _store(), _file_month(), field(fields, field_index("location")).alias("location"),
        field(fields, field_index("receipt_id")).alias("receipt_id"), F.coalesce(amount, F.lit(0)).alias("amount"),
    )
    monthly = sales.groupBy("store", "month").agg(
        F.min("location").alias("location"), F.count_distinct("receipt_id").alias("receipts"), F.sum("amount").alias("revenue")
    )
    monthly = monthly.withColumn("location", F.min("location").over(Window.partitionBy("store")))
    peers = Window.partitionBy("location", "month")
    compared = monthly.select(
        "store", "month", "location", "receipts", "revenue",
        F.count(F.lit(1)).over(peers).alias("peers"),
        F.median("revenue").over(peers).alias("median_revenue"),
        F.rank().over(peers.orderBy(F.desc("revenue"))).alias("rank"),
    )
    return compared.withColumn("ratio", F.when(F.col("median_revenue") != 0, F.col("revenue") / F.col("median_revenue")))
