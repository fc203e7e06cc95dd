"""Deletion requests over small made-up feeds."""

import json

import pytest
from pyspark.sql import functions as F

from mercato.plans import erasure
from mercato.plans.staging import stage_customer_changes
from mercato.sources.json_feeds import parse_json_feed
from mercato.sources.tables import new_work_dir

LINEAGE = "_file_name string, _file_row_number long, _loaded_at string"


def feed(spark, schema, *rows):
    rows = [(*(r if isinstance(r, tuple) else (r,)), "f", i, "2025-01-02 00:00:00") for i, r in enumerate(rows, 1)]
    return spark.createDataFrame(rows, f"{schema}, {LINEAGE}").withColumn("_loaded_at", F.col("_loaded_at").cast("timestamp"))


def change(customer, email, day, **more):
    record = {"customer_id": customer, "loyalty_id": f"L-{customer}", "email": email, "first_name": 'An "é"', "city": "Doha"}
    return json.dumps(record | {"updated_at": f"2025-01-0{day} 00:00:00"} | more, ensure_ascii=False)


def test_all_records_of_a_customer_are_blanked(spark):
    feeds = {
        "customer_changes": feed(spark, "v string", change("C1", "Old@x ", 1), change("C1", "new@x", 2), change("C2", "b@x", 1), "{broken"),
        "pos_lines": feed(spark, "loyalty_id string, qty string", (" L-C1", "2"), ("L-C2", "3"), (None, "4"), ("L-C1", "2")),
        "order_lines": feed(spark, "web_customer_id string, customer_email string, qty int", ("W1", " OLD@x", 1), ("W2", "b@x", 2), (None, None, 3)),
        "web_events": feed(spark, "v string", '{"customer_email": "NEW@x", "anonymous_id": "A", "page": "\\"customer_email\\": \\"new@x\\""}', '{"page": "p"}'),
        "reviews": feed(spark, "v string", '{"customer_id":"C1","rating":5}', '{"customer_id":"C10","rating":4}'),
    }
    changes = stage_customer_changes(parse_json_feed(feeds["customer_changes"]))
    path = new_work_dir(spark, "test-erasure")
    found = erasure.erase_customers(feeds, changes, spark.createDataFrame([("C1",)], "customer_id string"), path)
    assert sorted((r["feed"], r["_file_row_number"], r["customer_id"]) for r in found.collect()) == [
        ("customer_changes", 1, "C1"), ("customer_changes", 2, "C1"), ("order_lines", 1, "C1"), ("pos_lines", 1, "C1"),
        ("pos_lines", 4, "C1"), ("reviews", 1, "C1"), ("web_events", 1, "C1"),
    ]
    new = {name: {r["_file_row_number"]: r for r in spark.read.parquet(f"{path}/{name}.parquet").collect()} for name in feeds}
    assert {i: (r["loyalty_id"], r["qty"]) for i, r in new["pos_lines"].items()} == {1: (None, "2"), 2: ("L-C2", "3"), 3: (None, "4"), 4: (None, "2")}
    assert tuple(new["order_lines"][1])[:3] == (None, None, 1) and tuple(new["order_lines"][2])[:3] == ("W2", "b@x", 2)
    gone = json.loads(new["customer_changes"][1]["v"])
    assert gone == {k: None for k in ("customer_id", "loyalty_id", "email", "first_name")} | {"city": "Doha", "updated_at": "2025-01-01 00:00:00"}
    assert new["customer_changes"][3]["v"] == change("C2", "b@x", 1) and 4 not in new["customer_changes"]
    assert json.loads(new["web_events"][1]["v"]) == {"customer_email": None, "anonymous_id": None, "page": '"customer_email": "new@x"'}
    assert (new["reviews"][1]["v"], new["reviews"][2]["v"]) == ('{"customer_id":null,"rating":5}', '{"customer_id":"C10","rating":4}')


def test_records_left_are_an_error(spark, monkeypatch):
    feeds = {"reviews": feed(spark, "v string", '{"customer_id":"C1"}')}
    monkeypatch.setattr(erasure, "without_keys", lambda text, keys: text)
    changes = stage_customer_changes(parse_json_feed(feed(spark, "v string", change("C1", "a@x", 1))))
    with pytest.raises(erasure.RecordsLeft, match="1 in reviews"):
        erasure.erase_customers(feeds, changes, changes, new_work_dir(spark, "test-erasure"))
