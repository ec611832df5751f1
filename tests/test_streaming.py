"""Streaming jobs over a small made-up feed delivered in several files.

The feed rows are invented for these tests: a few registers, a redelivery
that lands in a later file than its original, a message more than an hour
late and sales exactly thirty minutes apart.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tillroll.schema import REGISTER_FEED_SCHEMA
from tillroll.streaming import feed

T0 = dt.datetime(2014, 3, 1, 9, 0, 0)


def msg(msg_id, register, receipt, sold_min, arrive_min, jan="J1", count=1, price=100, cat="C"):
    return (msg_id, register, receipt, T0 + dt.timedelta(minutes=sold_min), T0 + dt.timedelta(minutes=arrive_min),
            jan, "name", cat, count, price, "2", "1")


BATCHES = [
    [msg(1, "R1", "a", 0, 0), msg(2, "R1", "a", 1, 1, jan="J2", count=2, price=300), msg(3, "R2", "b", 5, 5)],
    [msg(2, "R1", "a", 1, 8, jan="J2", count=2, price=300), msg(4, "R1", "c", 31, 31), msg(5, "R2", "d", 35, 36)],
    [msg(6, "R1", "e", 61, 200, cat="D"), msg(4, "R1", "c", 31, 40), msg(7, "R2", "f", 100, 101, count=-1, price=-100)],
]


_DELIVERED = [0]


def deliver(spark, folder, batches):
    """Writes one file per batch with strictly increasing modification times,
    so the stream takes them in delivery order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        _DELIVERED[0] += 1
        base = time.time() - 100_000 + _DELIVERED[0] * 10
        df = spark.createDataFrame(rows, REGISTER_FEED_SCHEMA)
        tmp = os.path.join(folder + "_stage", str(i))
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
        target = os.path.join(folder, f"feed-{_DELIVERED[0]:04d}.parquet")
        os.replace(os.path.join(tmp, part), target)
        os.utime(target, (base, base))


@pytest.fixture()
def feed_dir(spark, tmp_path):
    src = str(tmp_path / "feed")
    deliver(spark, src, BATCHES[:2])
    return src


def finish(spark, src):
    deliver(spark, src, BATCHES[2:])


def test_landing_survives_restart_and_drops_redeliveries(spark, tmp_path, feed_dir):
    table, ckpt = str(tmp_path / "messages"), str(tmp_path / "ckpt")
    feed.land_feed(spark, feed_dir, table, ckpt, max_files_per_trigger=1)
    assert feed.landed_messages(spark, table).count() == 5
    finish(spark, feed_dir)
    feed.land_feed(spark, feed_dir, table, ckpt, max_files_per_trigger=1)
    landed = {r["msg_id"]: r for r in feed.landed_messages(spark, table).collect()}
    assert sorted(landed) == [1, 2, 3, 4, 5, 6, 7]
    assert landed[2]["arrived_at"] == T0 + dt.timedelta(minutes=1)
    assert landed[4]["arrived_at"] == T0 + dt.timedelta(minutes=31)


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "messages")
    b0 = spark.createDataFrame(BATCHES[0], REGISTER_FEED_SCHEMA)
    b1 = spark.createDataFrame(BATCHES[1], REGISTER_FEED_SCHEMA)
    feed.land_batch(b0, 0, table).unpersist()
    feed.land_batch(b1, 1, table).unpersist()
    before = sorted(tuple(r) for r in feed.landed_messages(spark, table).collect())
    feed.land_batch(b1, 1, table).unpersist()
    after = sorted(tuple(r) for r in feed.landed_messages(spark, table).collect())
    assert before == after and len(after) == 5


def test_running_totals_and_receipts(spark, tmp_path, feed_dir):
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    feed.run_item_running_totals(spark, feed_dir, out, ckpt, 1)
    finish(spark, feed_dir)
    totals = {r["jan_code"]: tuple(r)[1:] for r in feed.run_item_running_totals(spark, feed_dir, out, ckpt, 1).collect()}
    assert totals == {"J1": (6, 4, 400), "J2": (1, 2, 300)}
    receipts = feed.run_receipt_totals(spark, feed_dir, str(tmp_path / "r"), str(tmp_path / "rc"), 1)
    a = [r for r in receipts.collect() if r["receipt_id"] == "a"][0]
    assert (a["lines"], a["units"], a["amount"]) == (2, 3, 400)


def test_hourly_windows_count_late_messages(spark, tmp_path, feed_dir):
    finish(spark, feed_dir)
    got = {(r["category_name"], r["window_start"].hour): (r["messages"], r["revenue"])
           for r in feed.run_hourly_category_sales(spark, feed_dir, str(tmp_path / "h"), str(tmp_path / "c"), 1).collect()}
    assert got == {("C", 9): (5, 700), ("C", 10): (1, -100), ("D", 10): (1, 100)}


def test_late_arrivals_use_first_arrival(spark, tmp_path, feed_dir):
    finish(spark, feed_dir)
    got = [tuple(r) for r in feed.run_late_arrivals(spark, feed_dir, str(tmp_path / "o"), str(tmp_path / "c"), 1).collect()]
    assert got == [("R1", dt.date(2014, 3, 1), 1, 139 * 60)]


def test_sessions_split_only_on_gaps_over_thirty_minutes(spark, tmp_path, feed_dir):
    finish(spark, feed_dir)
    got = sorted((r["register_id"], r["session_start"].minute, r["messages"])
                 for r in feed.run_register_sessions(spark, feed_dir, str(tmp_path / "s"), str(tmp_path / "c"), 1).collect())
    # R1: 9:00, 9:01, 9:31 (30 min gap keeps the session), 10:01 (30 min after 9:31).
    assert got == [("R1", 0, 4), ("R2", 5, 2), ("R2", 40, 1)]


def test_daily_upsert_and_enrichment(spark, tmp_path, feed_dir):
    out, ckpt = str(tmp_path / "d"), str(tmp_path / "c")
    feed.run_daily_item_upsert(spark, feed_dir, out, ckpt, 1)
    finish(spark, feed_dir)
    daily = {r["jan_code"]: (r["units"], r["revenue"], r["messages"])
             for r in feed.run_daily_item_upsert(spark, feed_dir, out, ckpt, 1).collect()}
    assert daily == {"J1": (4, 400, 6), "J2": (2, 300, 1)}
    products = spark.createDataFrame([("J1", "C", 90)], "jan_code string, category_name string, list_price int")
    enriched = {r["msg_id"]: (r["master_category"], r["price_gap"]) for r in
                feed.run_enrich_with_master(spark, feed_dir, products, str(tmp_path / "e"), str(tmp_path / "ec"), 1).collect()}
    assert enriched[1] == ("C", 10) and enriched[2] == (None, None) and len(enriched) == 7


def test_watermarked_windows_close_behind_latest_sale(spark, tmp_path, feed_dir):
    finish(spark, feed_dir)
    out = feed.run_watermarked_hourly_sales(spark, feed_dir, str(tmp_path / "w"), str(tmp_path / "c"), 1)
    assert out.where(F.col("window_start") > T0 + dt.timedelta(hours=1)).count() == 0


def test_sessions_with_lateness_bound_emit_closed_sessions(spark, tmp_path, feed_dir):
    finish(spark, feed_dir)
    out = feed.run_closed_sessions(spark, feed_dir, str(tmp_path / "s"), str(tmp_path / "c"), 1, lateness="5 minutes")
    got = sorted((r["register_id"], r["session_start"].minute, r["messages"]) for r in out.collect())
    # The watermark ends at 10:35, so only sessions ending by then are closed.
    assert got == [("R1", 0, 4), ("R2", 5, 2)]


def test_messages_count_once_and_always_whatever_their_delay(spark, tmp_path):
    # Made-up messages: 1 comes again four days later, and 4 arrives days behind the rest.
    day = 24 * 60
    src = str(tmp_path / "feed")
    deliver(spark, src, [[msg(1, "R1", "a", 0, 0), msg(2, "R1", "b", 3 * day, 3 * day)],
                         [msg(1, "R1", "a", 0, 4 * day), msg(3, "R1", "c", 4 * day, 4 * day)],
                         [msg(4, "R1", "d", 1, 2)]])

    def run(job, name):
        return job(spark, src, str(tmp_path / name), str(tmp_path / f"{name}_checkpoint"), 1)

    assert [tuple(r) for r in run(feed.run_item_running_totals, "items").collect()] == [("J1", 4, 4, 400)]
    assert run(feed.run_hourly_category_sales, "hours").agg(F.sum("messages")).first()[0] == 4
    assert run(feed.run_daily_item_upsert, "days").agg(F.sum("messages")).first()[0] == 4
    assert sorted((r["receipt_id"], r["lines"]) for r in run(feed.run_receipt_totals, "receipts").collect()) == [
        ("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_a_receipt_whose_lines_are_months_apart_is_one_row(spark, tmp_path):
    src = str(tmp_path / "feed")
    deliver(spark, src, [[msg(1, "R2", "a", 0, 0)], [msg(2, "R1", "a", -60 * 24 * 60, 1)]])
    rows = feed.run_receipt_totals(spark, src, str(tmp_path / "r"), str(tmp_path / "c"), 1).collect()
    assert [tuple(r) for r in rows] == [("a", "R1", 2, 2, 200, T0 - dt.timedelta(days=60), T0)]


def test_sessions_of_batches_match_sessions_of_sorted_sales(spark, tmp_path):
    # Random sale times, delivered out of order in five batches, against a plain loop.
    rng = random.Random(7)
    rows = [msg(i, rng.choice(["R1", "R2"]), "a", rng.randrange(0, 6000), i, price=i) for i in range(300)]
    out = str(tmp_path / "out")
    for i in range(5):
        feed.apply_batch(spark.createDataFrame(rows[i::5], REGISTER_FEED_SCHEMA), i, out, feed.store_sale_runs)
    want = []
    for _, register, _, sold, _, *_, price, _, _ in sorted(rows, key=lambda r: (r[1], r[3])):
        if want and want[-1][0] == register and sold - want[-1][2] <= dt.timedelta(minutes=30):
            want[-1][2:] = [sold, want[-1][3] + 1, want[-1][4] + price]
        else:
            want.append([register, sold, sold, 1, price])
    got = feed.join_runs(spark.read.parquet(f"{out}/result")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(want) > 20


@pytest.mark.parametrize("store", [feed.store_sale_runs, feed.store_item_totals, feed.store_hourly_sales,
                                   feed.store_daily_items, feed.store_receipt_parts, feed.store_late_arrivals])
def test_replaying_a_batch_leaves_the_stored_result(spark, tmp_path, store):
    out = str(tmp_path / "out")
    batches = [spark.createDataFrame(rows, REGISTER_FEED_SCHEMA) for rows in BATCHES]
    for i, batch in enumerate(batches):
        feed.apply_batch(batch, i, out, store)
    before = sorted(map(str, spark.read.parquet(f"{out}/result").collect()))
    feed.apply_batch(batches[2], 2, out, store)
    assert before and before == sorted(map(str, spark.read.parquet(f"{out}/result").collect()))


def test_store_days_follow_registers_and_count_receipts_once(spark, feed_dir, tmp_path):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    moves = spark.createDataFrame(
        [(1, "R1", at(-60), "S0", "x"), (2, "R1", at(-60), "S1", "x"), (3, "R1", at(31), "S2", "y"), (4, "R2", at(50), "S1", "x")],
        "move_id long, register_id string, moved_at timestamp_ntz, store_id string, location string",
    )
    run = lambda: feed.run_store_daily_sales(spark, feed_dir, str(tmp_path / "out"), str(tmp_path / "ckpt"), moves, 1)
    run()
    # A later line of a receipt that was counted before, and two late sales from before the register's moves.
    more = [msg(8, "R1", "a", 2, 300, price=5), msg(9, "R1", "z", 30, 301, price=7), msg(10, "R1", "y", -61, 302, price=9)]
    deliver(spark, feed_dir, [BATCHES[2], more])
    day = T0.date()
    assert {tuple(r) for r in run().collect()} == {
        ("S1", "x", day, 3, 5, 4, 312),  # R1 until minute 31 (receipts a and z), R2 from minute 50 on (f)
        ("S2", "y", day, 2, 2, 2, 200),  # R1 from minute 31 on: c and e
        (None, None, day, 3, 3, 3, 209),  # R2 before it was placed: b and d; R1 before its first move: y
    }
