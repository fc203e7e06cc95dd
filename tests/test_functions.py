from pyspark.sql import functions as F

from mercato.functions.masking import mask_date, mask_email, mask_phone, mask_text
from mercato.functions.text import landed_text, normalise_email, normalise_phone


def test_normalise_phone(spark):
    df = spark.createDataFrame(
        [("+254 712-345 678",), ("(0712) 345678",), ("no digits",), (None,), ("",), ("٣45",)], "p string"
    )
    got = [r[0] for r in df.select(normalise_phone("p")).collect()]
    assert got == ["+254712345678", "+0712345678", None, None, None, "+45"]


def test_email_and_landed_text(spark):
    df = spark.createDataFrame([("  A.B@X.COM ",), ("   ",), ("NULL",), (None,)], "e string")
    got = df.select(normalise_email("e"), landed_text("e")).collect()
    assert got[0][0] == "a.b@x.com"
    assert got[1][0] is None and got[1][1] is None
    assert got[2][1] is None
    assert got[3][0] is None


def test_masks(spark):
    df = spark.createDataFrame(
        [("jane.doe@example.com", "+254712345678", "Jane"), (None, "123", None)], "email string, phone string, name string"
    ).withColumn("d", F.lit("1980-06-15").cast("date"))
    r = df.select(mask_email("email"), mask_phone("phone"), mask_text("name"), mask_date("d")).collect()
    assert r[0][0] == "*****@example.com"
    assert r[0][1] == "*********5678"
    assert r[0][2] == "***"
    assert str(r[0][3]) == "1980-01-01"
    assert r[1][0] is None and r[1][1] == "123" and r[1][2] is None


def test_layout_overlap_matches_brute_force(spark):
    import os
    import random

    from mercato.plans.logs import layout_overlap
    from mercato.sources.tables import new_work_dir

    random.seed(5)
    rows = []
    for f in range(12):
        lo = random.randint(0, 40)
        hi = lo + random.randint(0, 10)
        rows += [(f, lo), (f, hi)]
    df = spark.createDataFrame(rows, "f int, d int").withColumn("sale_date", F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")))
    path = new_work_dir(spark, "test-layout") + "/t"
    df.repartition(12, "f").write.partitionBy("f").parquet(path)
    t = spark.read.parquet(path)
    bounds = {}
    for f, d in rows:
        lo, hi = bounds.get(f, (d, d))
        bounds[f] = (min(lo, d), max(hi, d))
    depths = [sum(1 for b in bounds.values() if b[0] <= a[1] and a[0] <= b[1]) for a in bounds.values()]
    r = layout_overlap(t).collect()[0]
    assert r.files == len(bounds) and r.max_depth == max(depths)
    assert abs(r.mean_depth - sum(depths) / len(depths)) < 1e-9
    assert os.path.basename(path) == "t"


def test_update_where_and_hash_sample(spark):
    from mercato.operators.merge import delete_where, update_where
    from mercato.operators.sampling import hash_sample
    from mercato.sources.tables import evolve_schema

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    upd = update_where(df, F.col("v") == "a", {"v": "z"}).orderBy("id").collect()
    assert [r.v for r in upd] == ["z", None, "c"]
    assert delete_where(df, F.col("v") == "c").count() == 2  # the NULL comparison row stays
    big = spark.range(20000).withColumn("k", F.col("id").cast("string"))
    s1 = hash_sample(big, "k", 0.4)
    assert 7000 < s1.count() < 9000
    assert s1.exceptAll(hash_sample(big.repartition(7), "k", 0.4)).count() == 0
    old = spark.createDataFrame([(1,)], "a int")
    new = spark.createDataFrame([(2, "x")], "a int, b string")
    assert sorted(tuple(r) for r in evolve_schema(old, new).collect()) == [(1, None), (2, "x")]


def test_table_lineage(spark):
    from mercato.plans.logs import dependents

    # made-up access-log rows for the test
    log = spark.createDataFrame(
        [
            ("q1", '[{"objectName":"RAW.POS","objectDomain":"Table","columns":[]}]', '[{"objectName":"staging.lines","objectDomain":"Table"}]'),
            ("q2", '[{"objectName":"raw.pos","objectDomain":"Table","columns":[]}]', '[{"objectName":"staging.lines","objectDomain":"Table"},{"objectName":"raw.pos","objectDomain":"Table"}]'),
            ("q3", "not json", None),
        ],
        "query_id string, base_objects_accessed string, objects_modified string",
    ).withColumn("query_start_time", F.current_timestamp())
    rows = dependents(log, "raw.pos").collect()
    assert [(r.downstream, r.queries) for r in rows] == [("staging.lines", 2)]
