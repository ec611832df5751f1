"""Finding products that belong together, by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.fields import normalize_spaces
from tillroll.operators.components import connected_components
from tillroll.session import stored


def tidy_name(name: Column | str) -> Column:
    """A name with single spaces, and none at either end."""
    return F.trim(normalize_spaces(name))


def name_pairs(name: Column | str) -> Column:
    """The distinct pairs of adjacent characters of a name."""
    chars = F.regexp_extract_all(name, F.lit("(?s)."), F.lit(0))
    rest = F.greatest(F.size(chars) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(chars, F.lit(1), rest), F.slice(chars, F.lit(2), rest), lambda a, b: F.concat(a, b)))


def similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of ``name`` from both sides whose sets of character pairs have at
    least the similarity ``least``: shared pairs divided by all pairs.

    Each name's pairs are put in order, rare ones first.  Two similar names must
    share one of their first pairs, so only these are joined, and names far apart
    in length never are.  Every joined pair is then compared in full."""
    names = left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side"))).distinct()
    names = stored(names.withColumn("pairs", name_pairs("name")).where(F.size("pairs") > 0), "name_pairs")
    each = names.select("name", "side", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    ranked = each.join(each.groupBy("pair").agg(F.count(F.lit(1)).alias("names")), "pair")
    ordered = ranked.groupBy("name", "side", "size").agg(F.array_sort(F.collect_list(F.struct("names", "pair"))).alias("pairs"))
    # A hair is taken off the threshold, so that rounding never shortens a prefix.
    enough = F.ceil(F.col("size") * F.lit(least - 1e-9))
    first = ordered.select("name", "side", "size", F.explode(F.slice("pairs", F.lit(1), (F.col("size") - enough + 1).cast("int"))).alias("p"))
    first = first.select("name", "side", "size", F.col("p.pair").alias("pair"))
    a, b = (first.where(F.col("side") == s).select("pair", F.col("name").alias(n), F.col("size").alias(f"{n}_size")) for s, n in enumerate("ab"))
    close = F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * F.lit(least - 1e-9)
    joined = a.join(b, "pair").where(close).select("a", "b").distinct()
    for n, side in (("a", 0), ("b", 1)):
        joined = joined.join(names.where(F.col("side") == side).select(F.col("name").alias(n), F.col("pairs").alias(f"{n}_pairs")), n)
    shared = F.size(F.array_intersect("a_pairs", "b_pairs"))
    similarity = shared / (F.size("a_pairs") + F.size("b_pairs") - shared)
    return joined.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= least)


def suggest_master_match(records: DataFrame, products: DataFrame, least: float = 0.3, top: int = 3) -> DataFrame:
    """For barcodes sold but not listed, the ``top`` listed products with the most similar names."""
    listed = products.select(F.col("jan_code").alias("master_code"), F.col("item_name").alias("master_name"), tidy_name("item_name").alias("b")).distinct()
    sold = records.where(F.col("item_name").isNotNull()).select("jan_code", tidy_name("item_name").alias("a")).distinct()
    unlisted = stored(sold.join(products.select("jan_code"), "jan_code", "left_anti"), "unlisted_names")
    similar = similar_names(unlisted.select(F.col("a").alias("name")), listed.select(F.col("b").alias("name")), least)
    matches = unlisted.join(similar, "a").join(listed, "b")
    best = matches.groupBy("jan_code", "master_code", "master_name").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("jan_code").orderBy(F.desc("similarity"), "master_code")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("jan_code", "rank", "master_code", "master_name", "similarity")


def product_families(records: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """One id for all barcodes that share a name, directly or through others.

    A name links each of its barcodes to its smallest one only, so a name that
    very many barcodes share gives no more links than it has barcodes."""
    sold = records.groupBy("jan_code", "item_name").agg(F.coalesce(F.sum(F.col("total_price").cast("long")), F.lit(0)).alias("revenue"))
    sold = stored(sold, "barcode_names")
    others = products.select("jan_code", "item_name").unionByName(changes.select("jan_code", "item_name")).distinct()
    named = sold.unionByName(others.withColumn("revenue", F.lit(0).cast("long")))
    spelled = named.select("jan_code", tidy_name("item_name").alias("name")).where("name != ''").distinct()
    smallest = spelled.groupBy("name").agg(F.min("jan_code").alias("first"))
    families = connected_components(spelled.join(smallest, "name").select("jan_code", "first"))
    barcodes = named.groupBy("jan_code").agg(F.sum("revenue").alias("revenue"))
    member = barcodes.join(families.withColumnRenamed("node", "jan_code"), "jan_code", "left")
    member = stored(member.withColumn("family_id", F.coalesce("component", "jan_code")), "family_members")
    totals = member.groupBy("family_id").agg(F.count(F.lit(1)).alias("barcodes"), F.sum("revenue").alias("family_revenue"))
    return member.select("jan_code", "family_id").join(totals, "family_id").select("jan_code", "family_id", "barcodes", "family_revenue")
