import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.ranking import global_position, in_order, ntile_from_position, percent_rank_from_rank


def test_global_position_matches_single_window(spark):
    random.seed(7)
    rows = [(f"k{i:04d}", random.choice([0, 1, 1, 2, 3, 5, 8, 8, 8, 13]) * 1.5) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, v double")
    w = Window.orderBy("v", "k")
    brute = df.select("k", F.row_number().over(w).alias("rn"), F.rank().over(Window.orderBy("v")).alias("rk"),
                      F.ntile(5).over(w).alias("nt"), F.percent_rank().over(Window.orderBy("v")).alias("pr"))
    rn = global_position(df, F.col("v"), [F.col("k")], n_buckets=16).select("k", F.col("_pos").alias("rn2"), "_n")
    rk = global_position(df, F.col("v"), method="rank", n_buckets=16).select("k", F.col("_pos").alias("rk2"), F.col("_n").alias("n2"))
    j = brute.join(rn, "k").join(rk, "k").select(
        "*", ntile_from_position(F.col("rn2"), F.col("_n"), 5).alias("nt2"), percent_rank_from_rank(F.col("rk2"), F.col("n2")).alias("pr2")
    )
    bad = j.where((F.col("rn") != F.col("rn2")) | (F.col("rk") != F.col("rk2")) | (F.col("nt") != F.col("nt2")) | (F.abs(F.col("pr") - F.col("pr2")) > 1e-12))
    assert bad.count() == 0


def test_ntile_small_counts(spark):
    for n in range(1, 13):
        df = spark.range(n).select(F.col("id").cast("double").alias("v"))
        brute = [r[0] for r in df.select(F.ntile(5).over(Window.orderBy("v"))).collect()]
        ours = [r[0] for r in global_position(df, F.col("v"), n_buckets=4).select(ntile_from_position(F.col("_pos"), F.col("_n"), 5).alias("t")).orderBy("t").collect()]
        assert sorted(brute) == ours


def test_one_value_shared_by_most_rows_spreads_over_partitions(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 < 8, 5).otherwise(F.col("id") % 7).alias("v"))
    spread = in_order(rows, [F.col("v"), F.col("id")], 8).where("v = 5").groupBy("_part").count().collect()
    assert len(spread) >= 5 and max(r["count"] for r in spread) < 1000
    ranked = global_position(rows, F.col("v"), [F.col("id")], method="rank", n_buckets=8)
    alone = rows.select("id", F.rank().over(Window.orderBy("v")).alias("rank"))
    assert ranked.join(alone, "id").where("_pos = rank").count() == 4000
