"""The newest row of each key, over made-up rows."""

import pytest

from mercato.operators.dedupe import dedupe_latest
from mercato.plans import staging

ROWS = [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 1, "only"), (None, 1, "old"), (None, 2, "new"), ("c", None, "null"), ("c", 1, "dated")]


@pytest.mark.parametrize("few_copies", [False, True])
def test_newest_row_of_each_key(spark, few_copies):
    rows = spark.createDataFrame(ROWS, "k string, at int, v string")
    found = dedupe_latest(rows, ["k"], ["at"], few_copies)
    assert found.columns == ["k", "at", "v"]
    assert sorted((r["k"] or "", r["v"]) for r in found.collect()) == [("", "new"), ("a", "new"), ("b", "only"), ("c", "dated")]


def test_stock_counts_are_sorted_only_after_the_shuffle(spark):
    raw = spark.createDataFrame([], "snapshot_date date, store_id string, sku string, opening_qty long, _loaded_at timestamp, _file_name string, _file_row_number long")
    plan = staging.stage_inventory(raw)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan
