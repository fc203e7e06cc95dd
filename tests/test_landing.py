import datetime as dt

from mercato.sources import landing

UTC = dt.timezone.utc
LOAD = dt.datetime(2025, 3, 2, 2, 0, tzinfo=UTC)
COLS = "transaction_id string, line_no string, store_id string, sku string, qty string, unit_price string, discount string, loyalty_id string, sold_at string, promo_code string, tender_type string, dt date, _file_name string, _file_row_number bigint, _loaded_at timestamp"


def _raw(spark):
    d = dt.date(2025, 3, 1)
    good = "pos/dt=2025-03-01/store_S1.csv"
    bad = "pos/dt=2025-03-01/store_S2.csv"
    rows = [
        ("T-S1-1", " 1 ", "S1", "SKU-1", " 2 ", "1.50", "", " ", "2025-03-01 10:00:00", "NULL", " card ", d, good, 1, LOAD),
        ("T-S1-1", "2", "S1", "SKU-2", "-1", "3", "0.10", "L1", "2025-03-01 10:00:01", "", "CASH", d, good, 2, LOAD),
        ("T-S2-1", "1", "S2", "SKU-1", "1", "1,299.00", "0", "", "2025-03-01 11:00:00", "", "CARD", d, bad, 1, LOAD),
        ("T-S2-1", "2", "S2", "SKU-1", "x", "2.00", "0", "", "2025-02-30 11:00:00", "", "CARD", d, bad, 2, LOAD),
    ]
    return spark.createDataFrame(rows, COLS)


def test_typing_and_skip_file(spark):
    typed = landing.type_pos_rows(_raw(spark))
    loaded = landing.accepted_rows(typed, "skip_file").orderBy("_file_row_number").collect()
    assert [r.line_no for r in loaded] == [1, 2]
    assert str(loaded[0].qty) == "2.00" and loaded[0].discount is None and loaded[0].loyalty_id is None
    assert loaded[0].promo_code is None and loaded[0].tender_type == "card"
    assert str(loaded[1].qty) == "-1.00"


def test_bad_values_and_ledger(spark):
    typed = landing.type_pos_rows(_raw(spark))
    bad = sorted((r._file_row_number, r.error_column, r.raw_value) for r in landing.bad_values(typed).collect())
    assert bad == [(1, "unit_price", "1,299.00"), (2, "qty", "x"), (2, "sold_at", "2025-02-30 11:00:00")]
    led = {r._file_name: r for r in landing.file_outcomes(typed, "skip_file").collect()}
    assert led["pos/dt=2025-03-01/store_S1.csv"].status == "LOADED"
    s2 = led["pos/dt=2025-03-01/store_S2.csv"]
    assert (s2.status, s2.rows_parsed, s2.rows_loaded, s2.first_error) == ("LOAD_FAILED", 2, 0, "unit_price")


def test_continue_mode_counts(spark):
    raw = _raw(spark)
    typed = landing.type_pos_rows(raw)
    loaded = landing.accepted_rows(typed, "continue").count()
    quarantined = landing.quarantine(typed).count()
    assert loaded + quarantined == raw.count()


def test_abort_and_percentage_modes(spark):
    typed = landing.type_pos_rows(_raw(spark))
    assert landing.accepted_rows(typed, "abort").count() == 0
    assert {r.status for r in landing.file_outcomes(typed, "abort").collect()} == {"ABORTED"}
    # store_S2 has 2 of 2 rows failing: over 50% so it is skipped; at 100% its good rows (none) load
    assert landing.accepted_rows(typed, "skip_file_pct:50").count() == 2
    led = {r._file_name: r.status for r in landing.file_outcomes(typed, "skip_file_pct:100").collect()}
    assert led["pos/dt=2025-03-01/store_S2.csv"] == "PARTIALLY_LOADED"


def test_list_landed_files_by_pattern(spark):
    from mercato.sources.tables import list_landed_files, new_work_dir

    work = new_work_dir(spark, "test-listing")
    spark.range(3).write.mode("overwrite").parquet(f"{work}/pos_sales/dt=2025-03-01")
    spark.range(2).write.mode("overwrite").json(f"{work}/ads/dt=2025-03-01")
    got = list_landed_files(spark, work, r"/pos_sales/dt=[0-9-]+/part-.*\.parquet$").collect()
    assert got and all("/pos_sales/" in r.path and r.length > 0 for r in got)
