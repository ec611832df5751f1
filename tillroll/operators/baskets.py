"""Market-basket analytics: which item names are bought together.

A basket is the set of distinct non-NULL item names on one receipt.  Pair
counting first reduces lines to distinct (receipt, name) rows, so a basket
holds at most as many entries as there are distinct names, and repeated or
hot lines add nothing.  Pairs are formed by a self-join on receipt_id; with
a support threshold, rare names are removed before the join.  Frequent
itemsets and rules use Spark's distributed FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_items(records: DataFrame) -> DataFrame:
    """Distinct (receipt_id, item_name) with a non-NULL name."""
    return records.where(F.col("item_name").isNotNull()).select("receipt_id", "item_name").distinct()


def item_baskets(items: DataFrame) -> DataFrame:
    """item_name and r, the number of baskets holding it."""
    return items.groupBy("item_name").agg(F.count(F.lit(1)).alias("r"))


def _pairs(items: DataFrame) -> DataFrame:
    """item_a < item_b (byte order) and the number of baskets holding both."""
    a = items.select("receipt_id", F.col("item_name").alias("item_a"))
    b = items.select("receipt_id", F.col("item_name").alias("item_b"))
    together = a.join(b, "receipt_id").where(F.col("item_a") < F.col("item_b"))
    return together.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts"))


def co_purchase_pairs(records: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Unordered name pairs found together in at least ``min_baskets`` baskets."""
    items = basket_items(records)
    frequent = item_baskets(items).where(F.col("r") >= min_baskets).select("item_name")
    kept = items.join(frequent, "item_name", "left_semi")
    return _pairs(kept).where(F.col("receipts") >= min_baskets)


def item_similarity_neighbors(records: DataFrame, k: int = 5) -> DataFrame:
    """For each name, the ``k`` names with the highest cosine similarity
    r(a and b) / sqrt(r(a) r(b)); ties go to the smaller name in byte order."""
    items = basket_items(records)
    support = item_baskets(items)
    pairs = _pairs(items)
    ra = support.select(F.col("item_name").alias("item_a"), F.col("r").alias("ra"))
    rb = support.select(F.col("item_name").alias("item_b"), F.col("r").alias("rb"))
    # Ranked by the square, a quotient of whole numbers: equal similarities are equal there.
    square = F.col("receipts").cast("double") * F.col("receipts") / (F.col("ra").cast("double") * F.col("rb"))
    scored = pairs.join(ra, "item_a").join(rb, "item_b").withColumn("square", square).withColumn(
        "similarity", (F.col("receipts") / F.sqrt(F.col("ra").cast("double") * F.col("rb"))).cast("double")
    )
    both = scored.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), "similarity", "square").unionByName(
        scored.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), "similarity", "square")
    )
    best = Window.partitionBy("item").orderBy(F.col("square").desc(), F.col("neighbor"))
    ranked = both.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("item", "neighbor", "rank", "similarity")


def baskets(records: DataFrame) -> DataFrame:
    """One row per basket: receipt_id, items (distinct names)."""
    return basket_items(records).groupBy("receipt_id").agg(F.collect_list("item_name").alias("items"))


def _fp_model(records: DataFrame, min_support: float, min_confidence: float):
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return growth.fit(baskets(records))


def frequent_itemsets(records: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Name sets in at least ``min_support`` of baskets: items (byte order), size, freq."""
    model = _fp_model(records, min_support, 0.0)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("long")
    )


def association_rules(records: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules X -> y from frequent itemsets with support, confidence and lift."""
    model = _fp_model(records, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )
