"""Joins that keep large tables where they are and spread frequent keys, over made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.joins import as_of_join, lookup_or_default, member_join
from mercato.sources import landing


def plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()



def test_small_dimension_is_sent_to_the_rows(spark):
    dim = spark.createDataFrame([("S1", "north"), (None, "none")], "id string, region string")
    rows = spark.createDataFrame([("S1",), ("S2",), (None,)], "store string")
    found = lookup_or_default(rows, dim, "store", "id", {"region": "region"}, {"region": "?"}, small=True)
    assert "BroadcastHashJoin" in plan(found)
    assert sorted((r["store"] or "", r["region"]) for r in found.collect()) == [("", "?"), ("S1", "north"), ("S2", "?")]


def shuffled(spark, join):
    """The result of a join with neither broadcasts nor merged partitions, stored with its tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return join().withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_frequent_keys_fill_several_tasks(spark):
    day = dt.datetime(2025, 1, 1)
    rows = spark.range(200).select(F.lit("bag").alias("sku"), F.lit("-1").alias("sk"), "id", (F.lit(day).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("at"))
    versions = spark.createDataFrame([("bag", day, day + dt.timedelta(seconds=50), 1), ("bag", day + dt.timedelta(seconds=50), day + dt.timedelta(days=1), 2)], "sku string, valid_from timestamp_ntz, valid_to timestamp_ntz, v int")
    found = shuffled(spark, lambda: as_of_join(rows, versions, "sku", "sku", "at", {"v": "v"}, copies=8))
    assert sorted((r["id"], r["v"]) for r in found) == [(i, 1 if i < 50 else 2) for i in range(200)] and len({r["task"] for r in found}) > 2
    members = spark.createDataFrame([("-1", "unknown"), ("a", "gold")], "sk string, tier string")
    found = shuffled(spark, lambda: member_join(rows, members, "sk", "id"))
    assert sorted((r["id"], r["tier"]) for r in found) == [(i, "unknown") for i in range(200)] and len({r["task"] for r in found}) > 4


def test_rejected_files_are_sent_to_the_rows(spark):
    raw = spark.createDataFrame(
        [("T1", "1", "good"), ("T2", "x", "bad"), ("T3", "2", "bad")], "transaction_id string, line_no string, _file_name string"
    ).select("*", *(F.lit(None).cast("string").alias(c) for c, _ in landing.POS_COLUMNS[2:]), F.lit(None).cast("date").alias("dt"), F.lit(1).cast("long").alias("_file_row_number"), F.lit(None).cast("timestamp").alias("_loaded_at"))
    accepted = landing.accepted_rows(landing.type_pos_rows(raw))
    assert [r["transaction_id"] for r in accepted.collect()] == ["T1"]
    assert "BroadcastHashJoin" in plan(accepted)
