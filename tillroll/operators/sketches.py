"""Approximate answers in small, fixed memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx`` and heavy hitters the
frequent-items sketch behind ``approx_top_k``.  Each sketch is built per task
and merged, so a hot group never needs its raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import receipts

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error under 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_receipts_per_item(records: DataFrame) -> DataFrame:
    return records.groupBy("item_name").agg(
        F.approx_count_distinct("receipt_id", DISTINCT_RSD).alias("receipts")
    )


def approx_distinct_items_per_hour(records: DataFrame) -> DataFrame:
    return records.groupBy("category_name", "hour").agg(
        F.approx_count_distinct("jan_code", DISTINCT_RSD).alias("barcodes")
    )


def approx_basket_value_quantiles(records: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Receipt amount quantiles per store location type."""
    per_receipt = receipts(records)
    summary = per_receipt.groupBy("location").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("amount", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = ["p" + str(round(q * 100)) for q in quantiles]
    return summary.select(
        "location", "receipts", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def approx_top_items(records: DataFrame, min_share: float = 0.01, tracked: int | None = None) -> DataFrame:
    """Names on at least ``min_share`` of all named lines, with estimated counts.

    The sketch tracks ``tracked`` names, by default 100 for each that can
    reach the share, so its count error is about a hundredth of the threshold
    whatever ``min_share`` is.  Lines without a name don't count.  Names are kept when the estimate
    reaches 95% of the threshold, which lists every name at the threshold and
    none far below it.  At most ``1 / min_share`` names can reach the share,
    so asking the sketch for twice that many never leaves one out.
    """
    max_names = int(1 / min_share) * 2
    tracked = tracked or 50 * max_names
    sketch = records.where(F.col("item_name").isNotNull()).agg(
        F.count("item_name").alias("_n"),
        F.expr(f"approx_top_k(item_name, {max_names}, {tracked})").alias("_top"),
    )
    top = sketch.select("_n", F.explode("_top").alias("_e"))
    return top.where(F.col("_e.count") >= F.col("_n") * (min_share * 0.95)).select(
        F.col("_e.item").alias("item_name"), F.col("_e.count").cast("long").alias("lines")
    )


def sampled_category_revenue(records: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of rows drawn
    independently within each category; a category whose sample came out
    empty keeps its single lowest-draw row.  One pass, no driver round trip."""
    drawn = records.withColumn("_u", F.rand(seed))
    hit = F.col("_u") < fraction
    grouped = drawn.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(hit).alias("_hits"),
        F.sum(F.when(hit, F.col("total_price").cast("long"))).alias("_hit_sum"),
        F.min_by(F.col("total_price").cast("long"), "_u").alias("_fallback"),
    )
    sampled = F.when(F.col("_hits") > 0, F.col("_hits")).otherwise(F.lit(1))
    total = F.when(F.col("_hits") > 0, F.coalesce("_hit_sum", F.lit(0))).otherwise(F.coalesce("_fallback", F.lit(0)))
    return grouped.select(
        "category_name",
        "rows",
        sampled.cast("long").alias("sampled"),
        (total * F.col("rows") / sampled).cast("double").alias("est_revenue"),
    )
