"""Data-quality and reconciliation jobs of the retail platform."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import landed_text
from mercato.operators import checks
from mercato.operators.joins import attach_scalars

TENDERS = ("CASH", "CARD", "MOBILE", "WALLET")

# Declared columns and types of the sales fact, in order.
FCT_SALES_CONTRACT = [
    ("sales_line_key", "string"), ("sales_channel", "string"), ("transaction_id", "string"), ("line_no", "bigint"),
    ("date_key", "bigint"), ("sale_date", "date"), ("sold_at", "timestamp_ntz"), ("store_sk", "string"),
    ("store_id", "string"), ("store_region", "string"), ("product_sk", "string"), ("sku", "string"),
    ("customer_sk", "string"), ("customer_id", "string"), ("promotion_sk", "string"), ("quantity", "decimal(10,2)"),
    ("unit_price", "decimal(12,2)"), ("gross_amount", "decimal(14,2)"), ("discount_amount", "decimal(14,2)"),
    ("net_amount", "decimal(14,2)"), ("cost_amount", "decimal(14,2)"), ("margin_amount", "decimal(14,2)"),
    ("is_return", "boolean"), ("_loaded_at", "timestamp"),
]
FCT_SALES_NOT_NULL = [
    "sales_line_key", "sales_channel", "transaction_id", "line_no", "sale_date", "store_id", "sku", "customer_id",
    "net_amount",
]
# Columns of the sales fact that must hold a value for it to be published.
FCT_SALES_KEYS = ["sales_line_key", "sales_channel", "transaction_id", "line_no", "customer_id"]
DIM_CUSTOMER_CONTRACT = [
    ("customer_sk", "string"), ("customer_id", "string"), ("customer_source", "string"), ("loyalty_id", "string"), ("email", "string"),
    ("phone", "string"), ("first_name", "string"), ("last_name", "string"), ("birth_date", "date"), ("city", "string"),
    ("country_code", "string"), ("segment", "string"), ("loyalty_tier", "string"), ("marketing_consent", "boolean"),
    ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz"), ("is_current", "boolean"),
]
DIM_CUSTOMER_KEYS = ["customer_sk", "customer_id"]


def reconcile_pos(control: DataFrame, fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per control store-day: MISSING without fact lines, OK within tolerance of the control net, else MISMATCH."""
    wh = (
        fact.where(F.col("sales_channel") == "STORE")
        .groupBy(F.col("sale_date").alias("business_date"), "store_id")
        .agg(
            F.count_distinct("transaction_id").alias("wh_txn_count"),
            F.count(F.lit(1)).alias("wh_line_count"),
            F.sum("net_amount").cast("decimal(18,2)").alias("wh_net_amount"),
            F.lit(True).alias("_has"),
        )
    )
    j = control.join(wh, ["business_date", "store_id"], "left")
    wh_net = F.coalesce(F.col("wh_net_amount"), F.lit(0).cast("decimal(18,2)"))
    diff = (wh_net - F.col("net_amount")).cast("decimal(18,2)")
    status = (
        F.when(F.col("_has").isNull(), "MISSING")
        .when(F.abs(diff) <= F.lit(tolerance) * F.abs(F.col("net_amount")), "OK")
        .otherwise("MISMATCH")
    )
    return j.select(
        "business_date", "store_id",
        F.col("txn_count").alias("pos_txn_count"),
        F.coalesce("wh_txn_count", F.lit(0)).cast("bigint").alias("wh_txn_count"),
        F.col("line_count").alias("pos_line_count"),
        F.coalesce("wh_line_count", F.lit(0)).cast("bigint").alias("wh_line_count"),
        F.col("net_amount").alias("pos_net_amount"),
        wh_net.alias("wh_net_amount"),
        diff.alias("diff_amount"),
        F.when(F.col("net_amount") == 0, None).otherwise(diff.cast("double") / F.abs(F.col("net_amount")).cast("double")).alias("diff_pct"),
        status.alias("status"),
    )


def reconciliation_summary(report: DataFrame, business_date) -> DataFrame:
    return report.where(F.col("business_date") == business_date).groupBy("status").agg(
        F.count(F.lit(1)).alias("store_days"),
        F.round(F.sum("pos_net_amount"), 2).cast("decimal(18,2)").alias("pos_net"),
        F.round(F.sum("wh_net_amount"), 2).cast("decimal(18,2)").alias("wh_net"),
    )


def arrival_check(control_raw: DataFrame, loaded: DataFrame) -> DataFrame:
    expected = control_raw.select("business_date", "store_id").distinct()
    arrived = (
        loaded.where(F.col("store_id").isNotNull() & F.col("sold_at").isNotNull())
        .select(F.to_date("sold_at").alias("business_date"), "store_id").distinct()
    )
    arrived_n = arrived.groupBy("business_date").agg(F.count(F.lit(1)).alias("arrived"))
    missing = expected.join(arrived, ["business_date", "store_id"], "left_anti").groupBy("business_date").agg(
        F.sort_array(F.collect_list("store_id")).alias("missing_stores")
    )
    exp_n = expected.groupBy("business_date").agg(F.count(F.lit(1)).alias("expected"))
    j = exp_n.join(arrived_n, "business_date", "left").join(missing, "business_date", "left")
    arrived_c = F.coalesce(F.col("arrived"), F.lit(0)).cast("bigint")
    return j.select(
        "business_date",
        F.col("expected").cast("bigint").alias("expected"),
        arrived_c.alias("arrived"),
        ((F.col("expected") > 0) & (arrived_c >= F.col("expected"))).alias("ready"),
        F.coalesce(F.col("missing_stores"), F.array().cast("array<string>")).alias("missing_stores"),
    )


FRESHNESS_THRESHOLDS = {"ad_stats": (30, 54)}
DEFAULT_THRESHOLD = (26, 50)


def freshness(feeds: dict[str, DataFrame], now) -> DataFrame:
    parts = []
    for name, df in feeds.items():
        warn, err = FRESHNESS_THRESHOLDS.get(name, DEFAULT_THRESHOLD)
        parts.append(
            df.agg(F.max("_loaded_at").alias("latest_load")).select(
                F.lit(name).alias("feed"), "latest_load", F.lit(warn).alias("_warn"), F.lit(err).alias("_err")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.lit(now).cast("timestamp").cast("double") - F.col("latest_load").cast("double")) / 3600.0
    return out.withColumn("age_hours", age).select(
        "feed", "latest_load", "age_hours",
        F.when(F.col("age_hours") >= F.col("_err"), "error").when(F.col("age_hours") >= F.col("_warn"), "warn")
        .otherwise("pass").alias("status"),
    )


def table_metrics(staged: DataFrame, raw: DataFrame, keys, now) -> DataFrame:
    """Row, null, duplicate and freshness metrics as (metric, column_name, metric_value, measured_at) rows."""
    cols = staged.columns
    agg = staged.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        F.max("_loaded_at").alias("_latest"),
    )
    dup = raw.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("_dup"))
    j = attach_scalars(agg, dup)
    items = [F.struct(F.lit("row_count").alias("metric"), F.lit(None).cast("string").alias("column_name"), F.col("_rows").cast("double").alias("metric_value"))]
    for i, c in enumerate(cols):
        items.append(F.struct(F.lit("null_count").alias("metric"), F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("double").alias("metric_value")))
        items.append(
            F.struct(
                F.lit("null_pct").alias("metric"), F.lit(c).alias("column_name"),
                F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col(f"_n{i}") / F.col("_rows")).alias("metric_value"),
            )
        )
    items.append(F.struct(F.lit("duplicate_count").alias("metric"), F.lit(None).cast("string").alias("column_name"), F.col("_dup").cast("double").alias("metric_value")))
    fresh = (F.lit(now).cast("timestamp").cast("double") - F.col("_latest").cast("double")) / 3600.0
    items.append(F.struct(F.lit("freshness_hours").alias("metric"), F.lit(None).cast("string").alias("column_name"), fresh.alias("metric_value")))
    return j.select(F.inline(F.array(*items))).withColumn("measured_at", F.lit(now).cast("timestamp"))


def feed_load_totals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, files and newest load of every feed, counted as landed."""
    totals = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file_name").alias("file_count"), F.max("_loaded_at").alias("last_load")
        ).select(F.lit(feed).alias("feed"), "*")
        for feed, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def daily_metrics(raw: DataFrame, first: str, last: str) -> DataFrame:
    """Row count, missing store ids and hours since the newest load, measured at midnight
    of each day from ``first`` to ``last`` over the rows loaded before that moment.

    Rows are summed by load day first; only those sums are carried into later days."""
    loads = raw.groupBy(F.date_add(F.to_date("_loaded_at"), 1).alias("seen_from")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(landed_text("store_id").isNull()).alias("missing"),
        F.max("_loaded_at").alias("newest"),
    )
    calendar = raw.sparkSession.range(1).select(
        F.lit(first).cast("date").alias("seen_from"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("missing"),
        F.lit(None).cast("timestamp").alias("newest"),
    )
    start, end = F.greatest("seen_from", F.lit(first).cast("date")), F.lit(last).cast("date")
    days = loads.unionByName(calendar).where(F.col("seen_from") <= end).withColumn("day", F.explode(F.sequence(start, end)))
    sums = days.groupBy(F.col("day").cast("timestamp").alias("measured_at")).agg(
        F.sum("n").cast("double").alias("n"), F.sum("missing").cast("double").alias("missing"), F.max("newest").alias("newest")
    )
    hours = (F.unix_micros("measured_at") - F.unix_micros("newest")) / 3.6e9
    metrics = [("row_count", None, F.col("n")), ("null_count", "store_id", F.col("missing")), ("freshness_hours", "_loaded_at", hours)]
    rows = [
        F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"), v.alias("metric_value")) for m, c, v in metrics
    ]
    return sums.select("measured_at", F.explode(F.array(*rows)).alias("m")).select("measured_at", "m.*")


# What the producer of the till feed promises about each column.
POS_REQUIRED = ["transaction_id", "line_no", "store_id", "sku", "qty", "unit_price", "discount", "sold_at", "tender_type"]
POS_TYPED = ["line_no", "qty", "unit_price", "discount", "sold_at"]
POS_TRANSACTION = "^[TR]-S[0-9]{4}-[0-9]{8}-[0-9]{5}$"
POS_MINIMUM = {"line_no": 1, "unit_price": 0}
POS_ALLOWED = {
    "promo_code": ["PROMO10", "WEEKEND15", "LOYAL20", "FLASH25"],
    "tender_type": ["CASH", "CARD", "MOBILE", "WALLET"],
}


def pos_feed_contract(typed: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the typed till feed that break each clause of its contract, 0 where it holds.

    A missing value breaks only 'required', one that does not convert only 'type'."""
    failing = {("required", c): F.col(c).isNull() & ~F.col(f"_fail_{c}") for c in POS_REQUIRED}
    failing |= {("type", c): F.col(f"_fail_{c}") for c in POS_TYPED}
    failing |= {("pattern", "transaction_id"): ~F.col("transaction_id").rlike(POS_TRANSACTION)}
    failing |= {("min", c): F.col(c) < least for c, least in POS_MINIMUM.items()}
    failing |= {("allowed", c): ~F.col(c).isin(values) for c, values in POS_ALLOWED.items()}
    counts = typed.agg(*[F.count_if(broken).alias(f"{rule} {c}") for (rule, c), broken in failing.items()])
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"{r} {c}").alias("failing_rows")) for r, c in failing]
    by_row = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    def clause(rule: str, column: str, n: DataFrame) -> DataFrame:
        total = n.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows"))
        return total.select(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "failing_rows")

    for column, known in (("store_id", stores), ("sku", products)):
        used = typed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        by_row = by_row.unionByName(clause("references", column, used.join(known, column, "left_anti")))
    keys = typed.where("transaction_id is not null and line_no is not null").groupBy("transaction_id", "line_no")
    return by_row.unionByName(clause("unique", "transaction_id,line_no", keys.agg((F.count(F.lit(1)) - 1).alias("n"))))


def negative_net_metric(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(~F.col("is_return") & (F.col("net_amount") < 0)).alias("metric_value"))


def staging_tests(lines: DataFrame) -> DataFrame:
    keys = ["transaction_id", "line_no"]
    parts = [
        checks.check_not_null(lines, c, keys).withColumn("severity", F.lit("error"))
        for c in ("transaction_id", "line_no", "store_id", "sku", "quantity", "unit_price", "sold_at")
    ]
    parts.append(checks.check_accepted(lines, "tender_type", TENDERS, keys).withColumn("severity", F.lit("warn")))
    parts.append(checks.check_expression(lines, "range:unit_price", F.col("unit_price") < 0, keys).withColumn("severity", F.lit("warn")))
    parts.append(
        checks.check_expression(lines, "range:discount_amount", (F.col("discount_amount") < 0) & ~F.col("is_return"), keys)
        .withColumn("severity", F.lit("warn"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test", "severity", *keys)


def relationships(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, control: DataFrame) -> DataFrame:
    sku = checks.check_relationship(fact, dim_product, "sku", "sku").withColumn("check_name", F.lit("sku_in_dim_product"))
    store = checks.check_relationship(fact, dim_store, "store_id", "store_id").withColumn("check_name", F.lit("store_in_dim_store"))
    cust = checks.check_relationship(fact.where(F.col("customer_id") != "-1"), dim_customer, "customer_id", "customer_id").withColumn(
        "check_name", F.lit("customer_in_dim_customer")
    )
    store_days = fact.where(F.col("sales_channel") == "STORE").select(
        F.col("sale_date").alias("business_date"), "store_id"
    )
    no_ctl = (
        store_days.join(control.select("business_date", "store_id"), ["business_date", "store_id"], "left_anti")
        .groupBy(F.concat_ws("|", F.date_format("business_date", "yyyy-MM-dd"), F.col("store_id")).alias("value"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .withColumn("check_name", F.lit("store_day_without_control"))
    )
    out = sku.unionByName(store).unionByName(cust).unionByName(no_ctl)
    return out.select("check_name", F.col("value").cast("string").alias("value"), "orphan_rows")


def ad_ranges(ads: DataFrame) -> DataFrame:
    rules = [
        ("spend_non_negative", F.col("spend") < 0),
        ("counts_non_negative", (F.col("impressions") < 0) | (F.col("clicks") < 0) | (F.col("conversions") < 0)),
        ("clicks_le_impressions", F.col("clicks") > F.col("impressions")),
    ]
    out = None
    for name, cond in rules:
        part = ads.where(F.coalesce(cond, F.lit(False))).select("ad_date", "ad_id", F.lit(name).alias("rule_name"))
        out = part if out is None else out.unionByName(part)
    return out


def credits_off(attribution: DataFrame, tolerance: float = 0.001) -> DataFrame:
    return (
        attribution.groupBy("attribution_model", "order_id")
        .agg(F.sum("credit").cast("decimal(20,6)").alias("total_credit"))
        .where(F.abs(F.col("total_credit") - 1) > tolerance)
    )


def future_sales(fact: DataFrame, now) -> DataFrame:
    limit = F.lit(now).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return fact.where(F.col("sold_at") > limit).select("sales_channel", "transaction_id", "line_no", "sold_at")


def unknown_member_rate(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.lit(100.0) * F.count_if(F.col("customer_sk") == "-1") / F.count(F.lit(1))).alias("unknown_customer_pct"),
        F.count_if(F.col("product_sk") == "-1").alias("unknown_product_lines"),
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    def side(df, s):
        return df.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias(f"rows_{s}"), F.sum("net_amount").cast("decimal(18,2)").alias(f"net_{s}")
        )

    j = side(before, "before").join(side(after, "after"), "sale_date", "full_outer")
    z = F.lit(0).cast("decimal(18,2)")
    j = j.select(
        "sale_date",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce("net_before", z).alias("net_before"),
        F.coalesce("net_after", z).alias("net_after"),
    )
    return j.withColumn("rows_diff", F.col("rows_after") - F.col("rows_before")).withColumn(
        "net_diff", (F.col("net_after") - F.col("net_before")).cast("decimal(18,2)")
    )


def join_fanout(lines: DataFrame, dim_rows: DataFrame, key: str = "sku") -> DataFrame:
    """Inflation of a total by an inner join to a non-unique side, computed from per-key row counts."""
    net = (F.col("quantity") * F.col("unit_price") - F.col("discount_amount"))
    per_key = dim_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    true_net = lines.agg(F.sum(net).cast("decimal(22,2)").alias("true_net"))
    joined = lines.join(per_key, key, "inner").agg(
        F.sum(net * F.col("_k")).cast("decimal(22,2)").alias("joined_net"),
        F.count(F.lit(1)).alias("lines_matched"),
        F.sum("_k").cast("bigint").alias("fanout_rows"),
    )
    return attach_scalars(true_net, joined).select(
        "true_net", F.coalesce("joined_net", F.lit(0).cast("decimal(22,2)")).alias("joined_net"), "lines_matched",
        F.coalesce("fanout_rows", F.lit(0).cast("bigint")).alias("fanout_rows"),
    )


def _on_fact(select: str) -> str:
    from mercato.plans.facts import FCT_SALES_LINE_CTES

    return "WITH " + FCT_SALES_LINE_CTES + select


RECONCILE_POS_SQL = _on_fact("""
, ctl AS (
  SELECT * FROM pos_control
  QUALIFY row_number() OVER (PARTITION BY business_date, store_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1),
wh AS (
  SELECT sale_date, store_id, count(DISTINCT transaction_id) AS n_txn, count(*) AS n_lines, sum(net_amount)::DECIMAL(18,2) AS net
  FROM fact WHERE sales_channel = 'STORE' GROUP BY ALL)
SELECT c.business_date, c.store_id, c.txn_count AS pos_txn_count, coalesce(w.n_txn, 0) AS wh_txn_count,
       c.line_count AS pos_line_count, coalesce(w.n_lines, 0) AS wh_line_count, c.net_amount AS pos_net_amount,
       coalesce(w.net, 0)::DECIMAL(18,2) AS wh_net_amount,
       (coalesce(w.net, 0) - c.net_amount)::DECIMAL(18,2) AS diff_amount,
       CASE WHEN c.net_amount = 0 THEN NULL ELSE (coalesce(w.net, 0) - c.net_amount)::DOUBLE / abs(c.net_amount) END AS diff_pct,
       CASE WHEN w.store_id IS NULL THEN 'MISSING'
            WHEN abs(coalesce(w.net, 0) - c.net_amount) <= 0.005 * abs(c.net_amount) THEN 'OK' ELSE 'MISMATCH' END AS status
FROM ctl c LEFT JOIN wh w ON w.sale_date = c.business_date AND w.store_id = c.store_id
""")

UNKNOWN_MEMBER_RATE_SQL = _on_fact("""
SELECT sales_channel, count(*) AS lines,
       100.0 * count(*) FILTER (WHERE customer_valid_from IS NULL) / count(*) AS unknown_customer_pct,
       count(*) FILTER (WHERE product_valid_from IS NULL) AS unknown_product_lines
FROM fact GROUP BY ALL
""")

FRESHNESS_SQL = """
SELECT feed, latest_load,
       epoch(TIMESTAMPTZ '2025-04-05 00:00:00+00' - latest_load) / 3600.0 AS age_hours,
       CASE WHEN epoch(TIMESTAMPTZ '2025-04-05 00:00:00+00' - latest_load) / 3600.0 >= err THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-04-05 00:00:00+00' - latest_load) / 3600.0 >= warn THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT 'pos_lines' AS feed, max(_loaded_at) AS latest_load, 26 AS warn, 50 AS err FROM pos_lines
  UNION ALL SELECT 'pos_control', max(_loaded_at), 26, 50 FROM pos_control
  UNION ALL SELECT 'order_lines', max(_loaded_at), 26, 50 FROM order_lines
  UNION ALL SELECT 'customer_changes', max(_loaded_at), 26, 50 FROM customer_changes
  UNION ALL SELECT 'ad_stats', max(_loaded_at), 30, 54 FROM ad_stats
  UNION ALL SELECT 'web_events', max(_loaded_at), 26, 50 FROM web_events
  UNION ALL SELECT 'reviews', max(_loaded_at), 26, 50 FROM reviews
  UNION ALL SELECT 'inventory_snapshots', max(_loaded_at), 26, 50 FROM inventory_snapshots)
"""
