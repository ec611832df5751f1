"""Aggregates over typed sales records (``pos_records``).

Group keys compare as exact text and NULL is a group of its own, as in Spark's
``groupBy``.  Sums of the 32-bit measures are 64-bit; a NULL measure adds
nothing.  Every aggregate is partial-then-final, so a hot item or category is
folded before the shuffle; distinct counts shuffle on (key, value) pairs,
which spreads even a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import hour_of_day, sale_date
from tillroll.functions.labels import age_label, sex_label
from tillroll.schema import AGE_BANDS, INT_COLUMNS, POS_COLUMNS, SEX_CODES


def _sum(column: str, alias: str | None = None) -> Column:
    return F.sum(F.col(column).cast("long")).alias(alias or column)


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole)).cast("double")


def with_sale_date(records: DataFrame) -> DataFrame:
    """Adds ``sale_date``, NULL when the date parts are not a real date."""
    return records.withColumn("sale_date", sale_date("year", "month", "day"))


def dated(records: DataFrame) -> DataFrame:
    """Records with a valid sale date only."""
    return with_sale_date(records).where(F.col("sale_date").isNotNull())


def label_age_band(records: DataFrame) -> DataFrame:
    return records.select("receipt_id", "jan_code", "buyer_age", age_label("buyer_age").alias("age_label"))


def label_sex(records: DataFrame) -> DataFrame:
    listed = records.where(F.col("buyer_sex").isin(*SEX_CODES))
    return listed.select("receipt_id", "jan_code", "buyer_sex", sex_label("buyer_sex").alias("sex_label"))


def sales_by_year_month(records: DataFrame) -> DataFrame:
    return records.groupBy("category_name", "item_name", "year", "month").agg(
        _sum("item_count", "total_count"), _sum("total_price"), _lines()
    )


def sales_by_weekday(records: DataFrame) -> DataFrame:
    return records.groupBy("category_name", "weekday_flag").agg(
        _sum("item_count", "total_count"), _sum("total_price"), F.countDistinct("receipt_id").alias("receipts")
    )


def sales_by_holiday_flag(records: DataFrame) -> DataFrame:
    grouped = records.groupBy("category_name", "is_holiday").agg(
        _sum("total_price"), F.countDistinct("year", "month", "day").alias("days")
    )
    return grouped.withColumn("revenue_per_day", (F.col("total_price") / F.col("days")).cast("double"))


def sales_by_location(records: DataFrame) -> DataFrame:
    return records.groupBy("location", "category_name").agg(
        _sum("item_count", "total_count"), _sum("total_price"), F.countDistinct("receipt_id").alias("receipts")
    )


def sales_by_maker(records: DataFrame) -> DataFrame:
    return records.groupBy("maker", "category_name").agg(
        _sum("item_count", "total_count"), _sum("total_price"), F.countDistinct("jan_code").alias("barcodes")
    )


def sales_by_barcode(records: DataFrame) -> DataFrame:
    return records.groupBy("jan_code").agg(
        _sum("item_count", "total_count"),
        _sum("total_price"),
        _lines(),
        F.countDistinct("item_name").alias("names"),
    )


def sales_cube_hour_age(records: DataFrame) -> DataFrame:
    """All eight grouping sets of (category_name, hour, buyer_age); ``level`` is
    the bitmask of rolled-up columns (4 category, 2 hour, 1 age)."""
    cubed = records.cube("category_name", "hour", "buyer_age").agg(
        F.grouping_id().cast("int").alias("level"), _sum("item_count", "total_count"), _sum("total_price")
    )
    return cubed.select("level", "category_name", "hour", "buyer_age", "total_count", "total_price")


def category_item_rollup(records: DataFrame) -> DataFrame:
    """Per item (level 0), per category (level 1) and the grand total (level 3)."""
    rolled = records.rollup("category_name", "item_name").agg(
        F.grouping_id().cast("int").alias("level"), _sum("item_count", "total_count"), _sum("total_price")
    )
    return rolled.select("level", "category_name", "item_name", "total_count", "total_price")


def item_revenue(records: DataFrame) -> DataFrame:
    return records.groupBy("category_name", "item_name").agg(_sum("total_price"))


def top_items_per_category(records: DataFrame, n: int = 10) -> DataFrame:
    """Best-selling names by revenue per category; ties share a rank."""
    revenue = item_revenue(records.where(F.col("item_name").isNotNull()))
    ranking = Window.partitionBy("category_name").orderBy(F.col("total_price").desc_nulls_last())
    ranked = revenue.withColumn("rank", F.rank().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= n)


def item_revenue_share(records: DataFrame) -> DataFrame:
    revenue = item_revenue(records)
    category = Window.partitionBy("category_name")
    with_total = revenue.withColumn("category_total", F.sum("total_price").over(category))
    return with_total.withColumn("share", _share("total_price", "category_total"))


def category_overview(records: DataFrame) -> DataFrame:
    return records.groupBy("category_name").agg(
        _lines(),
        F.countDistinct("receipt_id").alias("receipts"),
        F.countDistinct("item_name").alias("items"),
        _sum("item_count", "total_count"),
        _sum("total_price"),
        F.count_if(F.col("item_count") < 0).alias("return_lines"),
    )


def receipt_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("receipt_id").agg(
        _lines(), _sum("item_count", "units"), _sum("total_price", "amount"),
        F.countDistinct("category_name").alias("categories"),
    )


def basket_size_distribution(records: DataFrame) -> DataFrame:
    sizes = records.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("receipts"))


def receipts(records: DataFrame) -> DataFrame:
    """One row per receipt: its location and hour (smallest if they differ)
    and amount, the 64-bit sum of its total_price."""
    return records.groupBy("receipt_id").agg(
        F.min("location").alias("location"), F.min("hour").alias("hour"), _sum("total_price", "amount")
    )


def average_basket_by_location_hour(records: DataFrame) -> DataFrame:
    return receipts(records).groupBy("location", "hour").agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("amount").cast("double").alias("avg_amount")
    )


def returns_report(records: DataFrame) -> DataFrame:
    returned = records.where(F.col("item_count") < 0)
    return returned.groupBy("category_name", "item_name").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum(F.col("item_count").cast("long"))).alias("returned_units"),
        (-F.sum(F.col("total_price").cast("long"))).alias("refunded"),
    )


def price_mismatch_audit(records: DataFrame) -> DataFrame:
    """Lines whose amount is not unit price times count: return, discount or
    overcharge."""
    expected = F.col("unit_price").cast("long") * F.col("item_count").cast("long")
    known = records.where(
        F.col("unit_price").isNotNull() & F.col("item_count").isNotNull() & F.col("total_price").isNotNull()
    ).withColumn("expected", expected)
    off = known.where(F.col("total_price").cast("long") != F.col("expected"))
    kind = (
        F.when(F.col("item_count") < 0, F.lit("return"))
        .when((F.col("total_price") >= 0) & (F.col("total_price") < F.col("expected")), F.lit("discount"))
        .otherwise(F.lit("overcharge"))
    )
    return off.select("receipt_id", "jan_code", "unit_price", "item_count", "total_price", "expected",
                      kind.alias("kind"))


def barcode_name_conflicts(records: DataFrame) -> DataFrame:
    named = records.where(F.col("item_name").isNotNull()).select("jan_code", "item_name").distinct()
    grouped = named.groupBy("jan_code").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("item_name")).alias("name_list")
    )
    return grouped.where(F.col("names") >= 2)


def names_shared_by_barcodes(records: DataFrame) -> DataFrame:
    named = records.where(F.col("item_name").isNotNull())
    grouped = named.groupBy("item_name").agg(
        F.countDistinct("jan_code").alias("barcodes"), _sum("total_price", "revenue")
    )
    return grouped.where(F.col("barcodes") >= 2)


def unlisted_code_report(records: DataFrame) -> DataFrame:
    """Rows per buyer code column and stored value outside the listed codes."""
    listed = {"buyer_age": tuple(AGE_BANDS), "buyer_sex": tuple(SEX_CODES)}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in listed])
    codes = records.select(F.inline(entries))
    unlisted = None
    for column, values in listed.items():
        cond = (F.col("column_name") == column) & ~F.coalesce(F.col("value").isin(*values), F.lit(False))
        unlisted = cond if unlisted is None else unlisted | cond
    return codes.where(unlisted).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_quality_profile(records: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column.

    The table is unpivoted to (column, value) pairs and counted per pair first,
    so one shuffle serves all twenty distinct counts.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                F.lit(c in INT_COLUMNS).alias("is_int"),
            )
            for c in POS_COLUMNS
        ]
    )
    pairs = records.select(F.inline(entries)).groupBy("column_name", "is_int", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    profile = pairs.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(~F.col("is_int") & (F.col("value") == ""), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    return profile.select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("blanks").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def unit_price_range_per_barcode(records: DataFrame) -> DataFrame:
    priced = records.where(F.col("unit_price").isNotNull())
    return priced.groupBy("jan_code").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.countDistinct("unit_price").alias("prices"),
    )


def weekday_hour_heatmap(records: DataFrame) -> DataFrame:
    return records.groupBy("weekday_flag", "hour").agg(
        _sum("total_price", "revenue"), F.countDistinct("receipt_id").alias("receipts")
    )


def item_lifecycle(records: DataFrame) -> DataFrame:
    named = dated(records).where(F.col("item_name").isNotNull())
    return named.groupBy("item_name").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.countDistinct("sale_date").alias("selling_days"),
        _sum("item_count", "units"),
    )


def maker_monthly_share(records: DataFrame) -> DataFrame:
    monthly = dated(records).groupBy(
        "category_name",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        "maker",
    ).agg(_sum("total_price", "revenue"))
    month = Window.partitionBy("category_name", "year", "month")
    with_total = monthly.withColumn("category_revenue", F.sum("revenue").over(month))
    return with_total.withColumn("share", _share("revenue", "category_revenue"))


def location_category_mix(records: DataFrame) -> DataFrame:
    mix = records.groupBy("location", "category_name").agg(_sum("total_price", "revenue"))
    location = Window.partitionBy("location")
    with_total = mix.withColumn("location_revenue", F.sum("revenue").over(location))
    return with_total.withColumn("share", _share("revenue", "location_revenue"))


def peak_hour_per_item(records: DataFrame) -> DataFrame:
    """Hour of day with the most units per item; the smallest hour on ties."""
    hourly = (
        records.where(F.col("item_name").isNotNull())
        .withColumn("hour_value", hour_of_day("hour"))
        .where(F.col("hour_value").isNotNull())
        .groupBy("item_name", "hour_value")
        .agg(_sum("item_count", "units"))
    )
    best = Window.partitionBy("item_name").orderBy(F.col("units").desc_nulls_last(), F.col("hour_value"))
    first = hourly.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1)
    return first.select("item_name", F.col("hour_value").alias("peak_hour"), "units")


def buyer_profile_by_category(records: DataFrame) -> DataFrame:
    """Who buys each category: lines, units and revenue per category, buyer
    age band and sex (listed codes only), with the pair's share of the
    category's revenue from listed buyers."""
    listed = records.where(F.col("buyer_age").isin(*AGE_BANDS) & F.col("buyer_sex").isin(*SEX_CODES))
    grouped = listed.groupBy("category_name", "buyer_age", "buyer_sex").agg(
        _lines(), _sum("item_count", "units"), _sum("total_price", "revenue")
    )
    category = Window.partitionBy("category_name")
    with_total = grouped.withColumn("category_revenue", F.sum("revenue").over(category))
    return with_total.withColumn("share", _share("revenue", "category_revenue")).drop("category_revenue")


def hourly_sales_by_date(records: DataFrame) -> DataFrame:
    """Units, revenue and lines per category, item, sale date and hour (text),
    for rows with a real sale date: the hourly report without pooling dates,
    so weekday peaks and seasonal shifts can be told apart."""
    return dated(records).groupBy("category_name", "item_name", "sale_date", "hour").agg(
        _sum("item_count", "total_count"), _sum("total_price"), _lines()
    )
