"""Loads of landed CSV, JSON-lines and Parquet files that the tests write themselves."""

import datetime as dt
import json
import os
import tempfile

import pytest

from mercato.plans import file_loads
from mercato.sources.files import read_csv_feed, read_ndjson_feed

NOW = dt.datetime(2025, 4, 1)
HEAD = "a,b,c,d,e,f,g,h,i,j,k,extra\n"


@pytest.fixture
def landing():
    folder = tempfile.mkdtemp(prefix="landing +%-")

    def put(name, text):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        return path

    return folder, put


def test_row_numbers_go_on_over_several_splits(spark, landing):
    folder, put = landing
    lines = [f"{{\"n\": {i}, \"pad\": \"{'x' * (i % 90)}\"}}" if i % 7 else "" for i in range(1, 5001)]
    put("reviews/dt=2025-01-02/long one.json", "\n".join(lines) + "\n")
    put("reviews/dt=2025-01-03/short.json", "one\ntwo")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_ndjson_feed(spark, [folder], folder, NOW).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = {(r["_file_name"], r["_file_row_number"]): r["v"] for r in read}
    expected = {("reviews/dt=2025-01-02/long one.json", i): v for i, v in enumerate(lines, 1)}
    assert rows == expected | {("reviews/dt=2025-01-03/short.json", 1): "one", ("reviews/dt=2025-01-03/short.json", 2): "two"}


def test_csv_counts_columns_by_position(spark, landing):
    folder, put = landing
    path = put("pos_lines/dt=2025-01-02/s.csv", 'x,y,more\n"a, ""b""\r\nc",Ünï,1\n,two,\n')
    rows = sorted(read_csv_feed(spark, [path], ["first", "second"], folder, NOW).collect(), key=lambda r: r["_file_row_number"])
    assert [(r["first"], r["second"], r["_file_row_number"]) for r in rows] == [('a, "b"\r\nc', "Ünï", 1), (None, "two", 2)]


def test_csv_files_load_once_and_bad_ones_not_at_all(spark, landing):
    folder, put = landing
    good = "T-1,{},S1,SKU-1,1,2.50,0,,2025-01-02 10:00:00,,CASH,x\n"
    put("pos_lines/dt=2025-01-02/good.csv", HEAD + good.format(1) + good.format(2))
    put("pos_lines/dt=2025-01-02/bad.csv", HEAD + good.format(1) + good.format("one"))
    to = [tempfile.mkdtemp(prefix="load-") + "/" + x for x in ("table", "ledger")]
    assert [file_loads.load_csv(spark, folder, *to) for _ in range(2)] == [2, 0]
    put("pos_lines/dt=2025-01-03/later.csv", HEAD + good.format(3))
    assert file_loads.load_csv(spark, folder, *to) == 1
    rows = sorted((r["line_no"], str(r["dt"]), r["_file_name"], r["_file_row_number"]) for r in file_loads.csv_rows(spark, *to).collect())
    first = "pos_lines/dt=2025-01-02/good.csv"
    assert rows == [(1, "2025-01-02", first, 1), (2, "2025-01-02", first, 2), (3, "2025-01-03", "pos_lines/dt=2025-01-03/later.csv", 1)]


def test_json_lines_are_good_or_quarantined(spark, landing):
    folder, put = landing
    lines = ['{"a": 1}', "", '{"a": 1} {"b": 2}', '{"a": 1, "a": 2}', "[1]", '{"new": {"key": null}}', '{"a": ']
    put("reviews/dt=2025-01-02/r.json", "\n".join(lines) + "\n")
    put("ads/dt=2025-01-02/a.json", '{"é": "ü"}\n')
    to = [tempfile.mkdtemp(prefix="load-") + "/" + x for x in ("table", "quarantine", "ledger")]
    assert [file_loads.load_ndjson(spark, folder, *to) for _ in range(2)] == [2, 0]
    good = file_loads.loaded_rows(spark, to[0]).selectExpr("feed", "_file_row_number n", "to_json(v) v").collect()
    assert sorted((r["feed"], r["n"], json.dumps(json.loads(r["v"]))) for r in good) == [
        ("ad_stats", 1, json.dumps({"é": "ü"})), ("reviews", 1, '{"a": 1}'), ("reviews", 6, '{"new": {"key": null}}'),
    ]
    bad = file_loads.loaded_rows(spark, to[1]).collect()
    assert sorted((r["_file_row_number"], r["raw_text"]) for r in bad) == [(i + 1, lines[i]) for i in (1, 2, 3, 4, 6)]


def test_parquet_columns_count_by_name(spark, landing):
    folder, _ = landing
    spark.createDataFrame([("o1", 1), ("o2", 2)], "order_id string, qty int").coalesce(1).write.parquet(f"{folder}/orders/dt=2025-01-01")
    to = [tempfile.mkdtemp(prefix="load-") + "/" + x for x in ("table", "ledger")]
    assert file_loads.load_parquet(spark, folder, *to) == 1
    spark.createDataFrame([("PICKUP", 3, "o3")], "NOTE string, QTY int, ORDER_ID string").coalesce(1).write.parquet(f"{folder}/orders/dt=2025-01-02")
    assert [file_loads.load_parquet(spark, folder, *to) for _ in range(2)] == [1, 0]
    rows = file_loads.loaded_rows(spark, to[0]).select("order_id", "qty", "note", "_file_row_number").collect()
    assert sorted(map(tuple, rows)) == [("o1", 1, None, 1), ("o2", 2, None, 2), ("o3", 3, "PICKUP", 1)]
