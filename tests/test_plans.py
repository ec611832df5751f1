"""Physical plans: scans read only what they need, reports shuffle once and
nothing in the hot path leaves the JVM."""

from __future__ import annotations

import re

import pytest

from tillroll.operators import master, reports, sales
from tillroll.plans import line_jobs
from tillroll.sources.pos import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return read_table(spark, small_dir, "pos_records")


def test_report_over_table_is_one_scan_one_exchange(records):
    plan = plan_of(reports.report_rows(reports.table_sales_report(records, "hour"), ("hour",)))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_aggregates_read_only_their_columns(records):
    plan = plan_of(sales.sales_by_weekday(records))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["receipt_id", "weekday_flag", "item_count", "total_price", "category_name"]
    )


def test_filters_reach_the_scan(records):
    plan = plan_of(sales.returns_report(records))
    assert "LessThan(item_count,0)" in plan


def test_master_audits_broadcast_the_master(spark, small_dir, records):
    products = read_table(spark, small_dir, "products")
    for df in (master.price_vs_list_audit(records, products), master.unknown_barcode_sales(records, products)):
        assert "BroadcastHashJoin" in plan_of(df)


@pytest.mark.parametrize("fn", [sales.column_quality_profile, sales.category_overview, sales.item_revenue_share,
                                sales.top_items_per_category, sales.peak_hour_per_item])
def test_no_python_in_record_aggregates(records, fn):
    assert "Python" not in plan_of(fn(records))


def test_a_large_master_is_not_broadcast(spark, small_dir, records):
    products = read_table(spark, small_dir, "products")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan_of(master.price_vs_list_audit(records, products))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("job", [line_jobs.reject_log, line_jobs.misfiled_lines])
def test_only_wanted_lines_carry_their_text(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan.split("Window", 1)[1]
