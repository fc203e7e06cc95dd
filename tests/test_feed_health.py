import datetime as dt
from decimal import Decimal

from mercato import jobs
from mercato.plans import dimensions, governance, logs, quality
from mercato.sources import landing

UTC = dt.timezone.utc


def pos_rows(spark, rows):
    """Landed till lines from (transaction, line, store, sku, qty, promo, tender) and load time."""
    landed = [
        (t, n, store, sku, qty, "1.00", "0.00", None, "2025-01-02 10:00:00", promo, tender, dt.date(2025, 1, 2), "f1", i, at)
        for i, (t, n, store, sku, qty, promo, tender, at) in enumerate(rows, 1)
    ]
    columns = ", ".join(f"{c} string" for c, _ in landing.POS_COLUMNS)
    return spark.createDataFrame(landed, f"{columns}, dt date, _file_name string, _file_row_number bigint, _loaded_at timestamp")


def test_pos_feed_contract_counts_each_clause(spark):
    at, t = dt.datetime(2025, 1, 3, tzinfo=UTC), "T-S0001-20250102-00001"
    raw = pos_rows(spark, [
        (t, "1", "S0001", "A", "1", "PROMO10", "CASH", at),
        (t, " 1", "S0001", "A", "1", None, "cash", at),
        ("T-1", "0", "X9", "B", "two", "OTHER", "CARD", at),
        (t, "2", "NULL", "A", "", None, None, at),
    ])
    stores, products = spark.createDataFrame([("S0001",)], "store_id string"), spark.createDataFrame([("A",)], "sku string")
    found = quality.pos_feed_contract(landing.type_pos_rows(raw), stores, products).collect()
    assert len(found) == 22
    assert {(r.rule, r.column_name): r.failing_rows for r in found if r.failing_rows} == {
        ("required", "store_id"): 1, ("required", "qty"): 1, ("required", "tender_type"): 1, ("type", "qty"): 1,
        ("pattern", "transaction_id"): 1, ("min", "line_no"): 1, ("allowed", "promo_code"): 1, ("allowed", "tender_type"): 1,
        ("references", "store_id"): 1, ("references", "sku"): 1, ("unique", "transaction_id,line_no"): 1,
    }


def test_daily_metrics_see_only_earlier_loads(spark):
    loads = [dt.datetime(2025, 1, 2, 18, tzinfo=UTC), dt.datetime(2025, 1, 4, tzinfo=UTC)]
    raw = pos_rows(spark, [("T", "1", s, "A", "1", None, "CASH", at) for s, at in zip(("S1", " "), loads)])
    got = {(r.measured_at.day, r.metric): r.metric_value for r in quality.daily_metrics(raw, "2025-01-02", "2025-01-05").collect()}
    assert len(got) == 12
    assert [got[d, "row_count"] for d in (2, 3, 4, 5)] == [0, 1, 1, 2]
    assert [got[d, "null_count"] for d in (2, 3, 4, 5)] == [0, 0, 0, 1]
    assert [got[d, "freshness_hours"] for d in (2, 3, 4, 5)] == [None, 6, 30, 24]


def test_calendar_holds_every_sale_day(spark):
    sales = spark.createDataFrame([(dt.date(2028, 2, 29),), (dt.date(2025, 1, 1),), (None,)], "date_day date")
    days = {r.date_day: r for r in dimensions.dim_date(spark, sales).collect()}
    assert len(days) == 1462 and dt.date(2028, 2, 29) in days
    monday, friday = days[dt.date(2024, 12, 30)], days[dt.date(2027, 1, 1)]
    assert (monday.iso_week, monday.week_start, monday.day_name) == (1, dt.date(2024, 12, 30), "Mon")
    assert (friday.iso_week, friday.is_weekend_qa, friday.is_weekend_ke) == (53, True, False)


def test_largest_tables_skip_dropped_ones(spark):
    gb = 10**9
    rows = [(2, "d", "s", "a", "NO", gb, None, 5 * 10**6, False), (1, "d", "s", "b", "YES", gb, 5 * 10**6, 0, False), (3, "d", "s", "a", "NO", 9 * gb, 0, 0, True)]
    storage = spark.createDataFrame(
        rows,
        "table_id bigint, table_catalog string, table_schema string, table_name string, is_transient string,"
        " active_bytes bigint, time_travel_bytes bigint, failsafe_bytes bigint, deleted boolean",
    )
    got = [tuple(r) for r in logs.largest_tables(storage).collect()]
    one, none, half = Decimal("1.00"), Decimal("0.00"), Decimal("0.01")
    assert got == [(1, "d.s.b", one, half, none, True), (2, "d.s.a", one, none, half, False)]


def test_rebuilt_marts_get_their_tags_back(spark):
    people = spark.createDataFrame([("a@x.io", None), (None, None)], "email string, birth_date date")  # made up
    found = governance.pii_inventory({"mart": governance.tag_pii(people), "staged": people, "plain": spark.range(3)})
    assert {tuple(r) for r in found.collect()} == {
        ("mart", "email", "email", "mask_pii_string", 2, 1), ("mart", "birth_date", "birth_date", "mask_pii_date", 2, 0),
        ("staged", "email", "email", None, 2, 1), ("staged", "birth_date", "birth_date", None, 2, 0),
    }


def test_abort_and_percentage_loads(spark, tmp_path):
    at = dt.datetime(2025, 1, 3, tzinfo=UTC)
    rows = pos_rows(spark, [("T", str(i), "S1", "A", "bad" if i == 1 else "1", None, "CASH", at) for i in range(1, 11)])
    worse = pos_rows(spark, [("T", str(i), "S1", "A", "bad" if i < 3 else "1", None, "CASH", at) for i in range(1, 11)])
    raw = rows.unionByName(worse.replace("f1", "f2", "_file_name"))
    raw.write.parquet(f"{tmp_path}/pos_lines.parquet")
    got = {(r.load_mode, r._file_name): tuple(r)[2:] for r in jobs.load_pos_files_abort(spark, str(tmp_path)).collect()}
    assert got == {
        ("abort", "f1"): ("ABORTED", 10, 1, 0), ("abort", "f2"): ("ABORTED", 10, 2, 0),
        ("skip_percent", "f1"): ("PARTIALLY_LOADED", 10, 1, 9), ("skip_percent", "f2"): ("LOAD_FAILED", 10, 2, 0),
    }
