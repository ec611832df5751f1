"""Product master maintenance: the stored master table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.master import MASTER_COLUMNS, apply_product_changes
from tillroll.session import work_dir
from tillroll.sources.pos import read_table


def upsert_master(spark: SparkSession, master_path: str, changes: DataFrame) -> DataFrame:
    """Applies a change feed to the stored master at ``master_path`` in place.

    The new master is checkpointed before the table is rewritten, so the
    write never reads the files it replaces.  Every barcode ends on the feed's
    last change for it, so applying the same feed again changes nothing.
    """
    current = spark.read.parquet(master_path)
    updated = apply_product_changes(current, changes).checkpoint()
    updated.write.mode("overwrite").parquet(master_path)
    return spark.read.parquet(master_path).select(*MASTER_COLUMNS)


def apply_product_changes_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the master into a fresh stored table, applies the change feed and
    applies it once more to show the rerun changes nothing."""
    master_path = f"{work_dir(spark, 'product_master')}/products"
    read_table(spark, tables_dir, "products").select(*MASTER_COLUMNS).write.parquet(master_path)
    changes = read_table(spark, tables_dir, "product_changes")
    upsert_master(spark, master_path, changes)
    return upsert_master(spark, master_path, changes)
