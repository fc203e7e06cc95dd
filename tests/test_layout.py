"""The written layouts of the sales fact, over made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.keys import packed_key, surrogate_key, unpacked_key
from mercato.plans import facts
from mercato.sources.tables import gathered


def test_line_keys_are_derived_after_the_shuffle(spark):
    rows = [("STORE", f"T-{i}", i % 3, dt.date(2025, 1, 1 + i % 5) if i % 7 else None, f"S{i % 2}" if i % 5 else None) for i in range(40)]
    fact = spark.createDataFrame(rows, "sales_channel string, transaction_id string, line_no long, sale_date date, store_id string")
    fact = fact.withColumn("sales_line_key", surrogate_key("sales_channel", "transaction_id", "line_no"))
    ranged = jobs._by_date_and_store(fact)
    above, below = ranged._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "md5" in above and "md5" not in below
    assert ranged.columns == fact.columns
    assert sorted(map(str, ranged.collect())) == sorted(map(str, fact.collect()))


def test_keys_are_packed_while_shuffled(spark):
    md5 = "0123456789abcdef0123456789abcdef"
    texts = [md5, md5.upper(), "-1", "", "a text of 15 ch", "an odd\u00e9 one", None]
    rows = spark.createDataFrame([(t, 1) for t in texts], "product_sk string, day int")
    sizes = rows.select("product_sk", F.octet_length(packed_key("product_sk")).alias("n"), unpacked_key(packed_key("product_sk")).alias("again")).collect()
    assert [r["again"] for r in sizes] == texts and [r["n"] for r in sizes[:2]] == [16, 49]
    assert sorted(map(str, gathered(rows, "day").collect())) == sorted(map(str, rows.collect()))
    assert "unhex" in gathered(rows, "day")._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]


def test_customer_versions_come_with_the_identity(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    line = lambda i, who, at: (f"T{i}", 1, "S1", "bag", 1, 1, 0, None, at, day(9), who)
    pos = spark.createDataFrame(
        [line(1, "L1", day(1)), line(2, "L1", day(5)), line(3, "L2", day(5)), line(4, None, day(5)), line(5, "L1", None)],
        "transaction_id string, line_no long, store_id string, sku string, quantity int, unit_price int, discount_amount int, promo_code string, sold_at timestamp_ntz, _loaded_at timestamp, loyalty_id string",
    )
    orders = spark.createDataFrame([], "order_id string, order_line long, sku string, quantity int, unit_price int, discount_amount int, ordered_at timestamp_ntz, order_status string, ship_country string, customer_email string, _loaded_at timestamp")
    identity = spark.createDataFrame([("c1", "LOYALTY_ID", "L1"), ("c2", "LOYALTY_ID", "L2")], "customer_id string, identifier_type string, identifier_value string")
    versions = spark.createDataFrame([("c1", "old", day(1), day(5)), ("c1", "new", day(5), day(30)), ("-1", "-1", day(1), day(30))], "customer_id string, customer_sk string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    sales = facts.unify_sales(pos, orders, identity, versions)
    found = sales.select("transaction_id", "customer_id", unpacked_key("customer_sk")).collect()
    assert sorted(map(tuple, found)) == [("T1", "c1", "old"), ("T2", "c1", "new"), ("T3", "c2", "-1"), ("T4", None, "-1"), ("T5", "c1", "-1")]
