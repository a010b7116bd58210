"""Small hand-built tables with known answers: statuses, window edges, policy
thresholds, upserts and watermark slices.

All order and line rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from replenish.operators.constraints import ConstraintViolation, check_batches, require_batch_keys, require_valid
from replenish.operators.merge import advance_watermarks, insert_if_absent, upsert
from replenish.operators.policy import apply_policy, attach_parameters, cover_status
from replenish.plans import incremental as inc
from replenish.plans import inventory as inv
from replenish.plans import recommend as rec
from replenish.plans import sales
from replenish.policy import DEFAULT_POLICY, parse_run_ts
from replenish.schemas import FACT_SALES_DAILY, MARTS
from replenish.sources import marts as store
from replenish.sources.scratch import scratch_dir

T0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)

ORDERS = [
    ("o1", "delivered", "2018-03-01 10:00:00"),
    ("o2", "shipped", "2018-03-01 23:59:59"),
    ("o3", "invoiced", "2018-03-02 00:00:00"),
    ("o4", "processing", "2018-03-31 08:00:00"),
    ("o5", "approved", "2018-03-31 09:00:00"),
    ("o6", "canceled", "2018-04-05 12:00:00"),
    ("o7", "Delivered", "2018-04-06 12:00:00"),
    ("o8", None, "2018-04-07 12:00:00"),
    ("o9", "delivered", "2018-04-10 12:00:00"),
]

ITEMS = [
    ("o1", 1, "A", "10.10", "1.00"),
    ("o1", 2, "A", "10.10", "1.00"),
    ("o2", 1, "A", "9.80", "2.50"),
    ("o2", 2, "B", "5.00", None),
    ("o3", 1, "A", "10.00", "1.00"),
    ("o4", 1, "C", None, "0.50"),
    ("o5", 1, "C", "20.00", "0.50"),
    ("o6", 1, "D", "7.00", "1.00"),
    ("o7", 1, "D", "7.00", "1.00"),
    ("o8", 1, "D", "7.00", "1.00"),
    ("o99", 1, "D", "7.00", "1.00"),
]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(o, s, t, T0) for o, s, t in ORDERS]
    return spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp string, ingested_at timestamp")


@pytest.fixture(scope="module")
def items(spark):
    rows = [(o, i, p, _dec(pr), _dec(fr), T0) for o, i, p, pr, fr in ITEMS]
    return spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, price decimal(18,2), freight_value decimal(18,2), ingested_at timestamp",
    )


def test_fact_from_orders_and_items(orders, items):
    fact = sales.sales_daily_fact(orders, items)
    got = sorted(tuple(r) for r in fact.collect())
    assert got == [
        (dt.date(2018, 3, 1), "A", 3, Decimal("30.00"), Decimal("4.50")),
        (dt.date(2018, 3, 1), "B", 1, Decimal("5.00"), None),
        (dt.date(2018, 3, 2), "A", 1, Decimal("10.00"), Decimal("1.00")),
        (dt.date(2018, 3, 31), "C", 2, Decimal("20.00"), Decimal("1.00")),
    ]


def test_snapshot_and_recommendations(orders, items):
    fact = sales.sales_daily_fact(orders, items)
    snap = inv.inventory_snapshot(fact)
    assert {r["product_id"]: (r["run_date"], r["cumulative_qty_sold"], r["current_stock"]) for r in snap.collect()} == {
        "A": (dt.date(2018, 3, 31), 4, 96),
        "B": (dt.date(2018, 3, 31), 1, 99),
        "C": (dt.date(2018, 3, 31), 2, 98),
    }
    cols = ["product_id", "avg_daily_sales_30d", "safety_stock", "reorder_point", "current_stock", "stock_days_left", "recommended_order_qty", "status"]
    now = {tuple(r) for r in rec.restock_recommendation(fact, snap, DEFAULT_POLICY, "2026-01-17 03:10:00").select(*cols).collect()}
    assert now == {
        ("C", 0.0667, 1, 2, 98, 1470.0, 0, "OVERSTOCK"),
        ("A", 0.0333, 1, 2, 96, 2880.0, 0, "OVERSTOCK"),
        ("B", 0.0, 0, 0, 99, None, 0, "NO_SALES"),
    }
    back = {tuple(r) for r in rec.restock_recommendation(fact, snap, DEFAULT_POLICY, "2018-03-01 12:00:00").select(*cols).collect()}
    assert back == {
        ("A", 0.1, 1, 2, 96, 960.0, 0, "OVERSTOCK"),
        ("B", 0.0333, 1, 2, 99, 2970.0, 0, "OVERSTOCK"),
        ("C", 0.0, 0, 0, 98, None, 0, "NO_SALES"),
    }


# units in window, stock -> demand, safety, point, days left, quantity, status, daily safety, cover status
BOUNDARIES = [
    (0, 100, 0.0, 0, 0, None, 0, "NO_SALES", 0, "OK"),
    (0, 0, 0.0, 0, 0, None, 0, "NO_SALES", 0, "OK"),
    (1, 2, 0.0333, 1, 2, 60.0, 0, "LOW_STOCK", 1, "OK"),
    (1, 3, 0.0333, 1, 2, 90.0, 0, "OVERSTOCK", 1, "OVERSTOCK"),
    (30, 0, 1.0, 3, 10, 0.0, 10, "LOW_STOCK", 1, "LOW_STOCK"),
    (30, 8, 1.0, 3, 10, 8.0, 2, "LOW_STOCK", 1, "OK"),
    (30, 10, 1.0, 3, 10, 10.0, 0, "LOW_STOCK", 1, "OK"),
    (30, 11, 1.0, 3, 10, 11.0, 0, "OK", 1, "OK"),
    (30, 60, 1.0, 3, 10, 60.0, 0, "OK", 1, "OK"),
    (30, 61, 1.0, 3, 10, 61.0, 0, "OVERSTOCK", 1, "OVERSTOCK"),
    (11, 22, 0.3667, 1, 4, 60.0, 0, "OVERSTOCK", 1, "OVERSTOCK"),
    (100, 32, 3.3333, 8, 32, 9.6, 0, "LOW_STOCK", 1, "OK"),
    (90, 10, 3.0, 7, 28, 3.33, 18, "LOW_STOCK", 1, "LOW_STOCK"),
]


def test_policy_boundaries(spark):
    df = spark.createDataFrame([(i, b[0], b[1]) for i, b in enumerate(BOUNDARIES)], "i int, units_in_window bigint, current_stock bigint")
    df = attach_parameters(df, DEFAULT_POLICY)
    coded = cover_status(apply_policy(df, 30))
    daily = apply_policy(df, 30, daily_safety=True).select("i", F.col("safety_stock").alias("daily"))
    rows = coded.join(daily, "i").orderBy("i").collect()
    for r, b in zip(rows, BOUNDARIES):
        got = (r["units_in_window"], r["current_stock"], r["avg_daily_sales_30d"], r["safety_stock"], r["reorder_point"],
               r["stock_days_left"], r["recommended_order_qty"], r["status"], r["daily"], r["cover_status"])
        assert got == b


def test_kpis_over_boundaries(spark):
    from replenish.plans.reports import kpis_with_status_counts

    df = spark.createDataFrame([(b[0], b[1]) for b in BOUNDARIES], "units_in_window bigint, current_stock bigint")
    recs = apply_policy(attach_parameters(df, DEFAULT_POLICY), 30).withColumn("g", F.lit(1))
    k = kpis_with_status_counts(recs, ["g"]).first()
    assert (k["low_stock"], k["total_order_qty"], k["restock_share_pct"]) == (6, 30, 23.08)
    assert (k["no_sales"], k["ok"], k["overstock"]) == (2, 2, 3)


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        [(d, p, q, _dec(r), None) for d, p, q, r in rows], "date date, product_id string, qty_sold bigint, revenue decimal(18,2), freight_total decimal(18,2)"
    )


def test_upsert_replay_and_null_overwrite(spark):
    d1, d2 = dt.date(2018, 3, 1), dt.date(2018, 3, 2)
    target = _fact_rows(spark, [(d1, "A", 3, "1.00"), (d1, "B", 1, "1.00")])
    batch = _fact_rows(spark, [(d1, "A", 5, None), (d2, "A", 1, "2.00")])
    once = upsert(target, batch, ["date", "product_id"])
    twice = upsert(once, batch, ["date", "product_id"])
    expect = {(d1, "A", 5, None), (d1, "B", 1, Decimal("1.00")), (d2, "A", 1, Decimal("2.00"))}
    assert {(r[0], r[1], r[2], r[3]) for r in once.collect()} == expect
    assert {(r[0], r[1], r[2], r[3]) for r in twice.collect()} == expect


def test_mart_merge_rewrites_touched_partitions_only(spark):
    table = store.mart_layout(scratch_dir(spark, "test-marts"))["fact_sales_daily"]
    store.merge(spark, table, _fact_rows(spark, [(dt.date(2018, 3, 1), "A", 3, "1.00"), (dt.date(2018, 4, 1), "A", 2, "1.00")]))
    store.merge(spark, table, _fact_rows(spark, [(dt.date(2018, 3, 1), "A", 5, "1.00")]))
    store.merge(spark, table, _fact_rows(spark, [(dt.date(2018, 3, 1), "A", 5, "1.00")]))
    got = {(r["date"], r["qty_sold"]) for r in store.read(spark, table).collect()}
    assert got == {(dt.date(2018, 3, 1), 5), (dt.date(2018, 4, 1), 2)}


def test_bad_batches_are_rejected(spark):
    dup = _fact_rows(spark, [(dt.date(2018, 3, 1), "A", 3, "1.00"), (dt.date(2018, 3, 1), "A", 4, "1.00")])
    with pytest.raises(ConstraintViolation):
        require_batch_keys(dup, ["date", "product_id"])
    nulls = _fact_rows(spark, [(None, "A", 3, "1.00")])
    with pytest.raises(ConstraintViolation):
        require_valid(check_batches({"fact_sales_daily": nulls}, MARTS))
    report = check_batches({"fact_sales_daily": nulls}, {"fact_sales_daily": FACT_SALES_DAILY}).collect()
    assert {r["rule"]: r["violations"] for r in report}["not_null:date"] == 1
    assert all(r["blocks_load"] for r in report)


def test_insert_if_absent_keeps_advanced_watermark(spark):
    state = spark.createDataFrame([("p", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2))], "pipeline_name string, last_watermark_ts timestamp_ntz, updated_at timestamp_ntz")
    seeds = spark.createDataFrame([("p", dt.datetime(2016, 1, 1), dt.datetime(2026, 1, 1)), ("q", dt.datetime(2016, 1, 1), dt.datetime(2026, 1, 1))], state.schema)
    got = {r[0]: r[1] for r in insert_if_absent(state, seeds, ["pipeline_name"]).collect()}
    assert got == {"p": dt.datetime(2023, 1, 1), "q": dt.datetime(2016, 1, 1)}


def test_watermark_never_moves_back(spark):
    state = spark.createDataFrame([("p", dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2))], "pipeline_name string, last_watermark_ts timestamp_ntz, updated_at timestamp_ntz")
    outcomes = spark.createDataFrame(
        [("p", True, dt.datetime(2023, 4, 1)), ("p", False, dt.datetime(2023, 9, 1)), ("n", True, dt.datetime(2023, 6, 1))],
        "pipeline_name string, succeeded boolean, slice_end timestamp_ntz",
    )
    now = F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")
    got = {r[0]: (r[1], r[2]) for r in advance_watermarks(state, outcomes, now).collect()}
    assert got == {"p": (dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2)), "n": (dt.datetime(2023, 6, 1), dt.datetime(2026, 1, 1))}


def test_watermark_slices_replace_whole_days(spark, orders, items):
    start = parse_run_ts("2016-01-01 00:00:00")
    first_end = parse_run_ts("2018-03-01 10:00:00")
    second_end = parse_run_ts("2018-03-02 00:00:00")
    empty = sales.sales_daily_fact(orders, items).limit(0)
    from replenish.operators.merge import replace_groups

    dates, rows = inc.slice_update(orders, items, start, first_end)
    after_first = replace_groups(empty, rows, ["date"], dates)
    assert {(r["date"], r["product_id"]): r["qty_sold"] for r in after_first.collect()} == {(dt.date(2018, 3, 1), "A"): 2}
    dates, rows = inc.slice_update(orders, items, first_end, second_end)
    after_second = replace_groups(after_first, rows, ["date"], dates)
    retried = replace_groups(after_second, rows, ["date"], dates)
    want = {(dt.date(2018, 3, 1), "A"): 3, (dt.date(2018, 3, 1), "B"): 1, (dt.date(2018, 3, 2), "A"): 1}
    assert {(r["date"], r["product_id"]): r["qty_sold"] for r in after_second.collect()} == want
    assert {(r["date"], r["product_id"]): r["qty_sold"] for r in retried.collect()} == want


def test_malformed_run_ts_is_rejected():
    with pytest.raises(ValueError):
        parse_run_ts("2026-13-45 99:99:99")


def test_no_dated_sales_fails_clearly(spark, orders, items):
    fact = sales.sales_daily_fact(orders.where(F.lit(False)), items)
    with pytest.raises(ValueError, match="no dated sales"):
        inv.inventory_snapshot(fact)


def test_csv_stage_round_trip_keeps_types_and_nulls(spark):
    from replenish.sources.csv import export_single_csv, scan_stage, write_csv

    # Ids with leading zeros and letters, NULL money and a NULL date.
    rows = _fact_rows(spark, [(dt.date(2018, 3, 1), "007", 3, "1.50"), (None, "A7", 1, None), (dt.date(2018, 3, 2), "7", 2, "0.00")])
    folder = scratch_dir(spark, "test-csv")
    back = export_single_csv(rows, folder + "/one", FACT_SALES_DAILY.schema, ["date", "product_id"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert [r["product_id"] for r in back.collect()] == ["A7", "007", "7"]
    write_csv(rows.repartition(3), folder + "/parts")
    staged = scan_stage(spark, folder + "/parts", FACT_SALES_DAILY.schema, "date")
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_late_order_needs_a_lookback(spark, orders, items):
    from replenish.operators.merge import replace_groups

    # A made-up order purchased on 2018-02-28 that only arrives on 2018-03-05.
    late_at = dt.datetime(2018, 3, 5, tzinfo=dt.timezone.utc)
    late_order = spark.createDataFrame([("o10", "delivered", "2018-02-28 12:00:00", late_at)], orders.schema)
    late_item = spark.createDataFrame([("o10", 1, "E", Decimal("3.00"), Decimal("0.10"), late_at)], items.schema)
    all_orders, all_items = orders.unionByName(late_order), items.unionByName(late_item)
    start, end = parse_run_ts("2018-03-02 00:00:00"), parse_run_ts("2018-03-09 00:00:00")
    target = sales.sales_daily_fact(orders, items).where(F.col("date") <= dt.date(2018, 3, 2))
    dates, rows = inc.slice_update(all_orders, all_items, start, end)
    missed = replace_groups(target, rows, ["date"], dates)
    assert (dt.date(2018, 2, 28), "E") not in {(r["date"], r["product_id"]) for r in missed.collect()}
    dates, rows = inc.slice_update(all_orders, all_items, start, end, lookback_days=5)
    caught = replace_groups(target, rows, ["date"], dates)
    assert (dt.date(2018, 2, 28), "E") in {(r["date"], r["product_id"]) for r in caught.collect()}


def test_cancellation_stays_under_upsert_but_leaves_on_recompute(spark, orders, items):
    from replenish.operators.merge import replace_groups

    # A made-up later version of o3 that cancels it.
    cancel = spark.createDataFrame([("o3", "canceled", "2018-03-02 00:00:00", dt.datetime(2018, 3, 10, tzinfo=dt.timezone.utc))], orders.schema)
    before = sales.sales_daily_fact(orders, items)
    after = sales.sales_daily_fact(orders.unionByName(cancel), items)
    upserted = upsert(before, after, ["date", "product_id"])
    assert (dt.date(2018, 3, 2), "A") in {(r["date"], r["product_id"]) for r in upserted.collect()}
    recomputed = replace_groups(before, after.where(F.col("date") == dt.date(2018, 3, 2)), ["date"],
                                spark.createDataFrame([(dt.date(2018, 3, 2),)], "date date"))
    assert (dt.date(2018, 3, 2), "A") not in {(r["date"], r["product_id"]) for r in recomputed.collect()}


def test_publish_statements_merge_by_key_and_drop_staging():
    from replenish.sources.jdbc import merge_statement, publish_statements

    sql = merge_statement(FACT_SALES_DAILY, "fact_sales_daily", "fact_sales_daily__stage_r1")
    assert "ON CONFLICT (date, product_id) DO UPDATE SET qty_sold = EXCLUDED.qty_sold" in sql
    assert "revenue = EXCLUDED.revenue, freight_total = EXCLUDED.freight_total" in sql
    merge = merge_statement(FACT_SALES_DAILY, "f", "s", dialect="ansi")
    assert merge.startswith("MERGE INTO f t USING s s ON (t.date = s.date AND t.product_id = s.product_id)")
    statements = publish_statements(MARTS, "r1")
    assert len(statements) == 6 and statements[-1] == "DROP TABLE restock_recommendation__stage_r1"


def test_csv_header_must_match_the_declared_schema(spark):
    from replenish.sources.csv import scan_csv, write_csv

    folder = scratch_dir(spark, "test-csv") + "/swapped"
    rows = _fact_rows(spark, [(dt.date(2018, 3, 1), "007", 3, "1.50")])
    write_csv(rows.select("product_id", "date", "qty_sold", "revenue", "freight_total"), folder)
    with pytest.raises(Exception):
        scan_csv(spark, folder, FACT_SALES_DAILY.schema).collect()
