"""Results over the typed sales records and the product master.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, cleaning, learning, master, matching, sales, sketches, timeseries
from tillroll.sources.pos import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_records")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_changes")


def normalize_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names with white-space runs folded to one space, per record."""
    return cleaning.normalize_item_names(_records(spark, tables_dir))


def dedupe_pos_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with exact repeats removed."""
    return cleaning.dedupe_records(_records(spark, tables_dir))


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sent more than once, with their number of copies."""
    return cleaning.duplicate_records(_records(spark, tables_dir))


def label_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's buyer age code with its band label appended."""
    return sales.label_age_band(_records(spark, tables_dir))


def label_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a listed sex code and its label."""
    return sales.label_sex(_records(spark, tables_dir))


def sales_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and lines per category, item, year and month."""
    return sales.sales_by_year_month(_records(spark, tables_dir))


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and receipts per category and day of week."""
    return sales.sales_by_weekday(_records(spark, tables_dir))


def sales_by_holiday_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per trading day on holidays and working days, per category."""
    return sales.sales_by_holiday_flag(_records(spark, tables_dir))


def sales_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and receipts per store location type and category."""
    return sales.sales_by_location(_records(spark, tables_dir))


def sales_by_maker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and barcodes per manufacturer and category."""
    return sales.sales_by_maker(_records(spark, tables_dir))


def sales_by_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, lines and names per barcode."""
    return sales.sales_by_barcode(_records(spark, tables_dir))


def sales_cube_hour_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue over every combination of category, hour and age code, with subtotals."""
    return sales.sales_cube_hour_age(_records(spark, tables_dir))


def category_item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per item with category subtotals and a grand total."""
    return sales.category_item_rollup(_records(spark, tables_dir))


def top_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling names by revenue in each category, ties kept."""
    return sales.top_items_per_category(_records(spark, tables_dir))


def item_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of its category's revenue."""
    return sales.item_revenue_share(_records(spark, tables_dir))


def category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, receipts, items, units, revenue and returns per category."""
    return sales.category_overview(_records(spark, tables_dir))


def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, amount and categories per receipt."""
    return sales.receipt_totals(_records(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of receipts for each receipt size."""
    return sales.basket_size_distribution(_records(spark, tables_dir))


def average_basket_by_location_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean receipt amount per location type and hour."""
    return sales.average_basket_by_location_hour(_records(spark, tables_dir))


def returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and refunds per category and item."""
    return sales.returns_report(_records(spark, tables_dir))


def price_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose amount is not unit price times count, classified."""
    return sales.price_mismatch_audit(_records(spark, tables_dir))


def barcode_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes sold under more than one name."""
    return sales.barcode_name_conflicts(_records(spark, tables_dir))


def names_shared_by_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that cover several barcodes."""
    return sales.names_shared_by_barcodes(_records(spark, tables_dir))


def unlisted_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per buyer code value outside the listed codes."""
    return sales.unlisted_code_report(_records(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column."""
    return sales.column_quality_profile(_records(spark, tables_dir))


def unit_price_range_per_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and distinct unit prices per barcode."""
    return sales.unit_price_range_per_barcode(_records(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and receipts per day of week and hour."""
    return sales.weekday_hour_heatmap(_records(spark, tables_dir))


def item_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale date, selling days and units per item."""
    return sales.item_lifecycle(_records(spark, tables_dir))


def maker_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each maker's share of its category's revenue per calendar month."""
    return sales.maker_monthly_share(_records(spark, tables_dir))


def location_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each location type's revenue splits across categories."""
    return sales.location_category_mix(_records(spark, tables_dir))


def peak_hour_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of day in which each item sells the most units."""
    return sales.peak_hour_per_item(_records(spark, tables_dir))


def daily_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per category with its running total."""
    return timeseries.daily_running_totals(_records(spark, tables_dir))


def moving_average_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily revenue per category."""
    return timeseries.moving_average_daily_sales(_records(spark, tables_dir))


def monthly_category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue change per category."""
    return timeseries.monthly_category_growth(_records(spark, tables_dir))


def daily_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose revenue departs sharply from the previous four weeks."""
    return timeseries.daily_sales_anomalies(_records(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category and day for the four weeks after the data ends."""
    return timeseries.daily_demand_forecast(_records(spark, tables_dir))


def co_purchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name pairs found together in at least five baskets."""
    return baskets.co_purchase_pairs(_records(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name sets in at least half a percent of baskets."""
    return baskets.frequent_itemsets(_records(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between frequent name sets with support, confidence and lift."""
    return baskets.association_rules(_records(spark, tables_dir))


def item_similarity_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five names most often bought with each name, by cosine similarity."""
    return baskets.item_similarity_neighbors(_records(spark, tables_dir))


def approx_distinct_receipts_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct receipts per name."""
    return sketches.approx_distinct_receipts_per_item(_records(spark, tables_dir))


def approx_distinct_items_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct barcodes per category and hour."""
    return sketches.approx_distinct_items_per_hour(_records(spark, tables_dir))


def approx_basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate receipt-amount quantiles per location type."""
    return sketches.approx_basket_value_quantiles(_records(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on at least one percent of lines, with estimated counts."""
    return sketches.approx_top_items(_records(spark, tables_dir))


def sampled_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category estimated from a ten percent sample."""
    return sketches.sampled_category_revenue(_records(spark, tables_dir))


def predict_buyer_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted age band of receipts with a missing or unlisted code."""
    return learning.predict_buyer_age(_records(spark, tables_dir))


def basket_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping-mission segment of every receipt."""
    return learning.basket_segments(_records(spark, tables_dir))


def price_vs_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes sold at a unit price other than the list price."""
    return master.price_vs_list_audit(_records(spark, tables_dir), _products(spark, tables_dir))


def unknown_barcode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of barcodes missing from the product master."""
    return master.unknown_barcode_sales(_records(spark, tables_dir), _products(spark, tables_dir))


def category_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose category differs from the master's."""
    return master.category_mismatch_lines(_records(spark, tables_dir), _products(spark, tables_dir))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every version of every product."""
    return master.product_history(_products(spark, tables_dir), _changes(spark, tables_dir))


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and averages of each shopping-mission segment."""
    return learning.segment_profiles(learning.basket_segments(_records(spark, tables_dir)))


def buyer_profile_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per category, age band and sex, with shares."""
    return sales.buyer_profile_by_category(_records(spark, tables_dir))


def hourly_sales_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per category, item, sale date and hour."""
    return sales.hourly_sales_by_date(_records(spark, tables_dir))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in the four weeks before and after each list price change."""
    return master.price_change_effect(_records(spark, tables_dir), _products(spark, tables_dir), _changes(spark, tables_dir))


def suggest_master_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed products with names like those of unlisted barcodes."""
    return matching.suggest_master_match(_records(spark, tables_dir), _products(spark, tables_dir))


def product_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes that are one product, with the revenue of all of them."""
    return matching.product_families(_records(spark, tables_dir), _products(spark, tables_dir), _changes(spark, tables_dir))
