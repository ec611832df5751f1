"""Product master data: applying its change feed and auditing sales against it.

The master holds one row per barcode and does not grow with sales.  Joins
against it carry no hint: Spark broadcasts it while its size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import sale_date

# Attributes set by an insert or update of the change feed.
MASTER_ATTRS = ("item_name", "maker", "category_name", "list_price")
MASTER_COLUMNS = ("jan_code", *MASTER_ATTRS)


def _events(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The master as initial inserts followed by each distinct change.

    ``_order`` sorts a barcode's events: the master row first, then changes by
    changed_at and change_id.
    """
    base = products.select(
        "jan_code",
        F.lit("I").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        *MASTER_ATTRS,
        F.struct(F.lit(0).alias("phase"), F.lit(None).cast("timestamp_ntz").alias("at"),
                 F.lit(None).cast("long").alias("id")).alias("_order"),
    )
    feed = changes.dropDuplicates().select(
        "jan_code",
        "op",
        "changed_at",
        *MASTER_ATTRS,
        F.struct(F.lit(1).alias("phase"), F.col("changed_at").alias("at"), F.col("change_id").alias("id")).alias("_order"),
    )
    return base.unionByName(feed)


def apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The master after every change: each barcode takes its last event; a
    barcode whose last event is a delete is gone."""
    last = _events(products, changes).groupBy("jan_code").agg(
        F.max_by(F.struct("op", *MASTER_ATTRS), "_order").alias("_last")
    )
    return last.where(F.col("_last.op") != "D").select("jan_code", *[F.col(f"_last.{a}").alias(a) for a in MASTER_ATTRS])


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of every version of every barcode.

    A master row is valid from the beginning (NULL).  Each insert or update
    opens a version at changed_at and the barcode's next event, of any kind,
    ends it; zero-length versions are dropped before numbering.
    """
    order = Window.partitionBy("jan_code").orderBy("_order")
    events = _events(products, changes).withColumn("valid_to", F.lead("changed_at").over(order))
    versions = events.where(F.col("op") != "D").where(
        F.col("valid_to").isNull() | F.col("changed_at").isNull() | (F.col("changed_at") != F.col("valid_to"))
    )
    numbered = versions.withColumn("version", F.row_number().over(order).cast("int"))
    return numbered.select(
        "jan_code", "version", F.col("changed_at").alias("valid_from"), "valid_to", *MASTER_ATTRS
    )


def price_vs_list_audit(records: DataFrame, products: DataFrame) -> DataFrame:
    """Barcodes sold at a unit price other than the master's list price."""
    master = products.select("jan_code", "list_price")
    priced = records.where(F.col("unit_price").isNotNull()).select("jan_code", "unit_price").join(master, "jan_code")
    grouped = priced.groupBy("jan_code", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("unit_price") != F.col("list_price")).alias("off_lines"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return grouped.where(F.col("off_lines") > 0)


def unknown_barcode_sales(records: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of barcodes missing from the master."""
    master = products.select("jan_code")
    unknown = records.join(master, "jan_code", "left_anti")
    return unknown.groupBy("jan_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("total_price").cast("long")).alias("revenue")
    )


def category_mismatch_lines(records: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose category differs from the master's category for the barcode."""
    master = products.select("jan_code", F.col("category_name").alias("master_category"))
    joined = records.select("jan_code", F.col("category_name").alias("line_category")).join(master, "jan_code")
    differs = joined.where(~F.col("line_category").eqNullSafe(F.col("master_category")))
    return differs.groupBy("jan_code", "line_category", "master_category").agg(F.count(F.lit(1)).alias("lines"))


def price_change_effect(records: DataFrame, products: DataFrame, changes: DataFrame, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each change of its list price.

    Sales are summed per day and then from the first day on.  A window is the
    difference of two such running totals, so overlapping windows copy no sales.
    The day of the change is in neither window."""
    versions = Window.partitionBy("jan_code").orderBy("version")
    priced = product_history(products, changes).select(
        "jan_code", F.col("valid_from").alias("changed_at"), F.lag("list_price").over(versions).alias("old_price"),
        F.col("list_price").alias("new_price"), F.lag("valid_to").over(versions).alias("_ended"),
    )
    changed = priced.where((F.col("_ended") == F.col("changed_at")) & (F.col("old_price") != F.col("new_price"))).drop("_ended")
    daily = records.groupBy("jan_code", sale_date("year", "month", "day").alias("date")).agg(
        F.sum(F.col("item_count").cast("long")).alias("units"), F.sum(F.col("total_price").cast("long")).alias("revenue")
    )
    edges = F.explode(F.array(*(F.lit(d) for d in (-days - 1, -1, 0, days)))).alias("edge")
    asked = changed.select("*", edges).withColumn("date", F.date_add(F.to_date("changed_at"), F.col("edge")))
    until = Window.partitionBy("jan_code").orderBy("date", F.col("edge").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = daily.where("date IS NOT NULL").unionByName(asked, allowMissingColumns=True)
    totals = both.select(
        "jan_code", "changed_at", "old_price", "new_price", "edge",
        *(F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in ("units", "revenue")),
    ).where("edge IS NOT NULL")

    def between(amount: str, low: int, high: int) -> Column:
        return F.sum(F.when(F.col("edge") == high, F.col(amount)).when(F.col("edge") == low, -F.col(amount)).otherwise(0))

    return totals.groupBy("jan_code", "changed_at", "old_price", "new_price").agg(
        between("units", -days - 1, -1).alias("units_before"), between("units", 0, days).alias("units_after"),
        between("revenue", -days - 1, -1).alias("revenue_before"), between("revenue", 0, days).alias("revenue_after"),
    )
