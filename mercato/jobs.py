"""Runnable jobs: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the landed tables (``<name>.parquet``).
Parameters that a scheduler would pass (dates, roles, stores, thresholds)
are keyword arguments with the platform's defaults. Jobs that write tables
write under a fresh folder of the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.keys import shuffled_with_packed_keys, surrogate_key
from mercato.operators import checks
from mercato.operators.history import apply_snapshot, snapshot_by_check, snapshot_by_timestamp
from mercato import nightly
from mercato.plans import (
    benchmark, customers, forecast, governance, incremental, logs, marketing, orders, quality, reports, reviews, stock, vault, web,
)
from mercato.plans.dimensions import crm_customer_versions
from mercato.sources import landing
from mercato.sources.json_feeds import discover_paths, infer_columns, jget, jstr, json_quarantine, parse_json_feed
from mercato.sources.store import TableStore
from mercato.sources.tables import gathered, materialize, new_work_dir, overwrite_partitions, read_if_any, write_parquet, written
from mercato.warehouse import LOADED_FEEDS, Warehouse
from mercato.operators.joins import attach_scalars

log = logging.getLogger(__name__)

POS_OUT = [n for n, _ in landing.POS_COLUMNS] + ["dt", "_file_name", "_file_row_number", "_loaded_at"]


STORE_SETTING = "spark.mercato.warehouse"


def _wh(spark, base_dir, **kw) -> Warehouse:
    """The warehouse over ``base_dir``. Jobs read the tables stored in the folder that the
    session's ``spark.mercato.warehouse`` names, if they were built from ``base_dir``."""
    root = spark.conf.get(STORE_SETTING, None)
    return Warehouse(spark, base_dir, store=TableStore(spark, root) if root and not kw else None, **kw)


def _sales(wh: Warehouse, *columns: str) -> DataFrame:
    """Columns of the sales fact for a job that reads them more than once: from the stored
    warehouse, or else computed and written once."""
    sales = wh.fct_sales_line.select(*columns)
    return sales if wh.holds("fct_sales_line") else written(sales, "sales")


# ---------------------------------------------------------------- ingestion
def load_pos_files(spark: SparkSession, base_dir: str, mode: str = "skip_file") -> DataFrame:
    wh = _wh(spark, base_dir)
    work = new_work_dir(spark, "pos-load")
    incremental.load_pos_files(
        wh.raw("pos_lines"), f"{work}/raw_pos_lines", f"{work}/load_ledger", mode=mode,
        quarantine_path=f"{work}/quarantine" if mode == "continue" else None,
    )
    return incremental.loaded_pos_rows(spark, f"{work}/raw_pos_lines", f"{work}/load_ledger").select(*POS_OUT)


def load_pos_files_continue(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_pos_files(spark, base_dir, mode="continue")


def load_pos_files_abort(spark: SparkSession, base_dir: str, max_percent: float = 10) -> DataFrame:
    """Load the feed twice, into separate tables: all or nothing, and without the files
    that have more than ``max_percent`` percent failing rows. Returns both ledgers."""
    raw = _wh(spark, base_dir).raw("pos_lines")
    ledgers = []
    for name, mode in (("abort", "abort"), ("skip_percent", f"skip_file_pct:{max_percent}")):
        work = new_work_dir(spark, f"pos-load-{name}")
        load = incremental.load_pos_files(raw, f"{work}/raw_pos_lines", f"{work}/load_ledger", mode, quarantine_path=f"{work}/quarantine")
        ledgers.append(spark.read.parquet(load["ledger"]).withColumn("load_mode", F.lit(name)))
    return ledgers[0].unionByName(ledgers[1]).select(
        "load_mode", "_file_name", "status", F.col("rows_parsed").alias("rows_seen"), "rows_failed", "rows_loaded"
    )


def validate_pos_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.bad_values(_wh(spark, base_dir).pos_typed)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.file_outcomes(_wh(spark, base_dir).pos_typed, "skip_file").drop("rows_failed")


def new_files_only(spark: SparkSession, base_dir: str, cutoff: str = "2025-02-15", force: bool = False) -> DataFrame:
    raw = _wh(spark, base_dir).raw("pos_lines")
    files = landing.list_files(raw)
    ledger = files.where(F.to_date("last_loaded_at") <= F.lit(dt.date.fromisoformat(cutoff)))
    return landing.files_to_load(files, ledger, force).select("_file_name", "dt", "row_count")


def select_files(spark: SparkSession, base_dir: str, pattern: str = r"store_S[0-9]+_resend\.csv$",
                 loaded_since: str = "2025-01-01 00:00:00") -> DataFrame:
    files = landing.list_files(_wh(spark, base_dir).raw("pos_lines"))
    return landing.select_files(files, pattern, F.lit(loaded_since).cast("timestamp")).select("_file_name", "loaded_at")


def scan_landing(spark: SparkSession, base_dir: str, lo: str = "2025-02-01", hi: str = "2025-02-07") -> DataFrame:
    raw = _wh(spark, base_dir).raw("pos_lines").where(
        F.col("dt").between(F.lit(dt.date.fromisoformat(lo)), F.lit(dt.date.fromisoformat(hi)))
    )
    rows = landing.lenient_rows(landing.type_pos_rows(raw))
    net = F.when(
        F.col("qty").isNotNull() & F.col("unit_price").isNotNull(),
        F.col("qty") * F.col("unit_price") - F.coalesce(F.col("discount"), F.lit(0)),
    )
    return rows.groupBy("dt", "store_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum(net), F.lit(0)).cast("decimal(18,2)").alias("net_amount")
    )


def parse_json_feed_job(spark: SparkSession, base_dir: str, feed: str = "web_events") -> DataFrame:
    return parse_json_feed(_wh(spark, base_dir).raw(feed))


def json_feed_quarantine(spark: SparkSession, base_dir: str, feed: str = "web_events") -> DataFrame:
    return json_quarantine(_wh(spark, base_dir).raw(feed))


def infer_order_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return infer_columns(_wh(spark, base_dir).raw("order_lines"))


def discover_json_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return discover_paths(_wh(spark, base_dir).parsed("customer_changes"))


# ---------------------------------------------------------------- staging
def stage_pos_lines(spark, base_dir):
    return _wh(spark, base_dir).stg_pos_lines


def stage_control_totals(spark, base_dir):
    return _wh(spark, base_dir).stg_control_totals


def stage_order_lines(spark, base_dir):
    return _wh(spark, base_dir).stg_order_lines


def stage_customer_changes(spark, base_dir):
    return _wh(spark, base_dir).stg_customer_changes


def stage_customers(spark, base_dir):
    return _wh(spark, base_dir).stg_customers


def stage_product_changes(spark, base_dir):
    return _wh(spark, base_dir).stg_product_changes


def stage_stores(spark, base_dir):
    return _wh(spark, base_dir).stg_stores


def stage_inventory(spark, base_dir):
    return _wh(spark, base_dir).stg_inventory


def stage_ads(spark, base_dir):
    return _wh(spark, base_dir).stg_ads


def stage_web_events(spark, base_dir):
    return _wh(spark, base_dir).stg_web_events


def stage_reviews(spark, base_dir):
    return _wh(spark, base_dir).stg_reviews


# ---------------------------------------------------------------- history, identity, star
def resolve_identity(spark, base_dir):
    return _wh(spark, base_dir).identity


def dim_customer(spark, base_dir):
    return _wh(spark, base_dir).dim_customer


def dim_product(spark, base_dir):
    return _wh(spark, base_dir).dim_product


def dim_store(spark, base_dir):
    return _wh(spark, base_dir).dim_store


def dim_campaign(spark, base_dir):
    return _wh(spark, base_dir).dim_campaign


def scd2_apply_snapshot(spark, base_dir, history_before: str = "2025-02-15 00:00:00", run_ts: str = "2025-04-01 00:00:00"):
    wh = _wh(spark, base_dir)
    changes = wh.stg_customer_changes
    history = crm_customer_versions(changes.where(F.col("updated_at") < F.lit(history_before).cast("timestamp_ntz")))
    return apply_snapshot(history, wh.stg_customers, "customer_id", ["segment", "loyalty_tier", "city", "country_code"], run_ts)


def snapshot_stores_by_check(spark, base_dir):
    from mercato.operators.dedupe import dedupe_latest

    raw = _wh(spark, base_dir).raw("store_changes")
    runs = dedupe_latest(raw, ["store_id", "_loaded_at"], ["updated_at", "_file_name", "_file_row_number"]).withColumn(
        "run_ts", F.col("_loaded_at").cast("timestamp_ntz")
    )
    return snapshot_by_check(runs, "store_id", "run_ts", ["store_name", "city", "region", "size_sqm"])


def snapshot_customers_by_timestamp(spark, base_dir):
    recs = _wh(spark, base_dir).stg_customer_changes
    return snapshot_by_timestamp(recs, "customer_id", "updated_at").select(
        "customer_id", "loyalty_id", "email", "segment", "loyalty_tier", "city", "country_code", "marketing_consent",
        "valid_from", "valid_to", "is_current",
    )


def unify_sales(spark, base_dir):
    return _wh(spark, base_dir).unified_sales


def fct_sales_line(spark, base_dir):
    return _wh(spark, base_dir).fct_sales_line


def fct_sales_line_incremental(spark, base_dir, target_loaded_before: str = "2025-02-15 00:00:00", lookback_days: int = 3, backfill=None):
    """Build the target from rows loaded before a cutoff, then run one incremental
    merge over all rows that rewrites only the sale dates it touches."""
    from mercato.plans.facts import fct_sales_line as build

    work = new_work_dir(spark, "fct-incremental")
    before = _wh(spark, base_dir, loaded_before=target_loaded_before)
    incremental.write_dated(spark, incremental.incremental_columns(before.fct_sales_line), f"{work}/fct", "0")
    target = incremental.read_dated(spark, f"{work}/fct")
    wh = _wh(spark, base_dir)
    fresh_lines = incremental.incremental_slice(wh.customer_sales, target, lookback_days, backfill)
    fresh = incremental.incremental_columns(build(fresh_lines, wh.dim_product, wh.dim_store, wh.dim_promotion))
    incremental.merge_dated(spark, f"{work}/fct", fresh, incremental.cancelled_online_keys(wh.stg_order_lines), "1", backfill)
    return incremental.read_dated(spark, f"{work}/fct").select(*incremental.INCREMENTAL_COLUMNS)


def fct_inventory_daily(spark, base_dir):
    return _wh(spark, base_dir).fct_inventory_daily


def fct_inventory_incremental(
    spark, base_dir, built_before: str = "2025-02-15 00:00:00", lookback_days: int = 3, backfill=None
):
    """Store the stock fact as of an earlier load time, then bring it up to date by
    rewriting only recent snapshot dates, or those of ``backfill`` (first and last date)."""
    path = f"{new_work_dir(spark, 'fct-inventory')}/fct_inventory_daily"
    write_parquet(gathered(_wh(spark, base_dir, loaded_before=built_before).fct_inventory_daily, "snapshot_date"), path, ["snapshot_date"])
    wh = _wh(spark, base_dir)
    stock_dims = (wh.stg_inventory, wh.fct_sales_line, wh.dim_product, wh.dim_store)
    incremental.refresh_inventory(spark, path, *stock_dims, lookback_days=lookback_days, backfill=backfill)
    return spark.read.parquet(path).select(
        "snapshot_date", "store_id", "store_region", "sku", "opening_qty", "units_sold", "closing_qty"
    )


def fct_order_fulfilment(spark, base_dir):
    wh = _wh(spark, base_dir)
    return orders.fct_order_fulfilment(wh.raw("order_lines"), wh.identity)


def order_documents(spark, base_dir):
    """One JSON document per online order, also written as text files, a document a line."""
    documents = materialize(orders.order_documents(_wh(spark, base_dir).stg_order_lines))
    documents.select("doc").write.text(f"{new_work_dir(spark, 'order-documents')}/documents")
    return documents


def dim_date(spark, base_dir):
    return _wh(spark, base_dir).dim_date


def fct_ad_performance(spark, base_dir):
    return _wh(spark, base_dir).fct_ad_performance


def vault_hub_customer(spark, base_dir, path: str | None = None):
    """Append customers that the hub at ``path``, by default a new one, lacks."""
    path = path or f"{new_work_dir(spark, 'vault')}/hub_customer"
    rows, hub = vault.hub_customer_rows(_wh(spark, base_dir).stg_customer_changes), read_if_any(spark, path)
    if hub is not None:
        rows = rows.join(hub.select("customer_id"), "customer_id", "left_anti").select(*hub.columns)
    write_parquet(rows, path, mode="append")
    return spark.read.parquet(path)


def vault_satellite_customer(spark, base_dir):
    return vault.vault_satellite_customer(_wh(spark, base_dir).stg_customer_changes)


def vault_link_sale(spark, base_dir):
    wh = _wh(spark, base_dir)
    return vault.vault_link_sale(wh.stg_pos_lines, wh.stg_customers)


def change_feed_customers(spark, base_dir, before_loaded: str = "2025-02-01 00:00:00"):
    before = _wh(spark, base_dir, loaded_before=before_loaded).stg_customers
    after = _wh(spark, base_dir).stg_customers
    compare = [c for c in after.columns if c not in ("customer_id", "_loaded_at")]
    return vault.change_feed(before, after, "customer_id", compare)


def dim_channel(spark, base_dir):
    return _wh(spark, base_dir).dim_channel


def dim_promotion(spark, base_dir):
    return _wh(spark, base_dir).dim_promotion


def build_warehouse(spark, base_dir, root: str | None = None):
    """Build and publish every table of the stored warehouse under ``root``, by default a
    new folder; one summary row for each."""
    return nightly.build_warehouse(Warehouse(spark, base_dir), TableStore(spark, root or new_work_dir(spark, "warehouse")))


# ---------------------------------------------------------------- marketing
def touchpoints(spark, base_dir):
    return _wh(spark, base_dir).touchpoints


def fct_marketing_touchpoint(spark, base_dir):
    return _wh(spark, base_dir).fct_marketing_touchpoint


def order_touchpoints(spark, base_dir):
    return _wh(spark, base_dir).order_touchpoints


def attribution_last_click(spark, base_dir):
    return marketing.attribution_last_click(_wh(spark, base_dir).order_touchpoints)


def attribution_linear(spark, base_dir):
    return marketing.attribution_linear(_wh(spark, base_dir).order_touchpoints)


def attribution_time_decay(spark, base_dir):
    return marketing.attribution_time_decay(_wh(spark, base_dir).order_touchpoints)


def fct_attribution(spark, base_dir):
    return _wh(spark, base_dir).fct_attribution


def roas_by_channel(spark, base_dir):
    wh = _wh(spark, base_dir)
    return marketing.roas_by_channel(wh.fct_attribution, wh.fct_ad_performance)


def lapsed_high_value(spark, base_dir):
    wh = _wh(spark, base_dir)
    return marketing.lapsed_high_value(wh.fct_sales_line, wh.dim_customer)


def rfm_segments(spark, base_dir, path: str | None = None):
    """Overwrite the segment table at ``path``, by default a new one, log its size, and return it."""
    path = path or f"{new_work_dir(spark, 'segments')}/rfm_segments"
    write_parquet(marketing.rfm_segments(_wh(spark, base_dir).stg_pos_lines), path)
    segments = spark.read.parquet(path)
    log.info("%d members in %d segments", *segments.agg(F.count("*"), F.count_distinct("segment")).first())
    return segments


def rfm_summary(spark, base_dir):
    return marketing.rfm_summary(marketing.rfm_segments(_wh(spark, base_dir).stg_pos_lines))


def basket_pairs(spark, base_dir):
    return marketing.basket_pairs(_wh(spark, base_dir).stg_pos_lines)


# ---------------------------------------------------------------- quality
def reconcile_pos(spark, base_dir):
    return _wh(spark, base_dir).reconcile_pos


def reconciliation_summary(spark, base_dir, business_date: str | None = None):
    wh = _wh(spark, base_dir)
    report = wh.reconcile_pos
    if business_date is None:
        d = report.where(F.col("wh_line_count") > 0).agg(F.max("business_date").alias("_d"))
        return quality.reconciliation_summary(report.transform(lambda rows: attach_scalars(rows, d)), F.col("_d"))
    return quality.reconciliation_summary(report, F.lit(dt.date.fromisoformat(business_date)))


def arrival_check(spark, base_dir):
    wh = _wh(spark, base_dir)
    return quality.arrival_check(wh.raw("pos_control"), wh.pos_loaded)


FRESHNESS_FEEDS = ["pos_lines", "pos_control", "order_lines", "customer_changes", "ad_stats", "web_events", "reviews", "inventory_snapshots"]


def freshness(spark, base_dir, now: str = "2025-04-05 00:00:00"):
    wh = _wh(spark, base_dir)
    return quality.freshness({f: wh.raw(f) for f in FRESHNESS_FEEDS}, now)


def feed_load_totals(spark, base_dir):
    wh = _wh(spark, base_dir)
    return quality.feed_load_totals({feed: wh.raw(feed) for feed in sorted(LOADED_FEEDS)})


def metric_history(spark, base_dir, first: str = "2025-01-02", last: str = "2025-04-05"):
    """Measure the raw till table at midnight of every day and keep the figures in a
    table with one partition a day, which a repeated measurement replaces."""
    path = f"{new_work_dir(spark, 'metric-history')}/pos_lines"
    measured = quality.daily_metrics(_wh(spark, base_dir).raw("pos_lines"), first, last)
    overwrite_partitions(measured.withColumn("measured_on", F.to_date("measured_at")).coalesce(1), path, "measured_on")
    return spark.read.parquet(path).drop("measured_on")


def check_pos_feed_contract(spark, base_dir):
    wh = _wh(spark, base_dir)
    return quality.pos_feed_contract(wh.pos_typed, wh.raw("store_changes"), wh.raw("product_changes"))


def table_metrics(spark, base_dir, now: str = "2025-04-05 00:00:00", path: str | None = None):
    """Measure the staged order lines and append the figures to the history at ``path``, by default a new one."""
    wh, path = _wh(spark, base_dir), path or f"{new_work_dir(spark, 'table-metrics')}/history"
    measured = quality.table_metrics(wh.stg_order_lines, wh.raw("order_lines"), ["order_id", "order_line"], now)
    write_parquet(measured.coalesce(1), path, mode="append")
    return spark.read.parquet(path)


def custom_metric_negative_net(spark, base_dir):
    return quality.negative_net_metric(_wh(spark, base_dir).fct_sales_line)


def check_unique_keys(spark, base_dir):
    return checks.check_unique(_wh(spark, base_dir).pos_loaded, ["transaction_id", "line_no"], "_file_name")


def check_staging_tests(spark, base_dir):
    return quality.staging_tests(_wh(spark, base_dir).stg_pos_lines)


def check_relationships(spark, base_dir):
    wh = _wh(spark, base_dir)
    return quality.relationships(wh.fct_sales_line, wh.dim_product, wh.dim_store, wh.dim_customer, wh.stg_control_totals)


def check_ad_ranges(spark, base_dir):
    return quality.ad_ranges(_wh(spark, base_dir).stg_ads)


def check_one_current(spark, base_dir):
    wh = _wh(spark, base_dir)
    c = checks.check_one_current(wh.dim_customer, "customer_id").withColumn("dimension", F.lit("dim_customer"))
    p = checks.check_one_current(wh.dim_product, "sku").withColumn("dimension", F.lit("dim_product"))
    return c.unionByName(p).select("dimension", "natural_key", "current_rows")


def overlapping_versions(spark, base_dir):
    return checks.overlapping_versions(_wh(spark, base_dir).dim_customer, "customer_id")


def check_credits(spark, base_dir):
    return quality.credits_off(_wh(spark, base_dir).fct_attribution)


def check_no_future(spark, base_dir, now: str = "2025-03-15 00:00:00"):
    return quality.future_sales(_wh(spark, base_dir).fct_sales_line, now)


def check_contract_sales(spark, base_dir):
    return checks.check_contract(_wh(spark, base_dir).fct_sales_line, quality.FCT_SALES_CONTRACT, quality.FCT_SALES_NOT_NULL)


def unknown_member_rate(spark, base_dir):
    return quality.unknown_member_rate(_wh(spark, base_dir).fct_sales_line)


def compare_versions(spark, base_dir, before_loaded: str = "2025-03-01 00:00:00"):
    before = _wh(spark, base_dir, loaded_before=before_loaded).fct_sales_line
    return quality.compare_versions(before, _wh(spark, base_dir).fct_sales_line)


def join_fanout(spark, base_dir):
    wh = _wh(spark, base_dir)
    return quality.join_fanout(wh.stg_pos_lines, wh.raw("product_changes"))


# ---------------------------------------------------------------- governance and logs
def mask_pii(spark, base_dir, role: str = "ANALYST"):
    return governance.mask_pii(_wh(spark, base_dir).dim_customer, role)


def filter_by_region(spark, base_dir, roles=("ANALYST",)):
    return governance.filter_by_region(_wh(spark, base_dir).fct_sales_line, roles)


def partner_weekly_sales(spark, base_dir, account: str = "PARTNER_01"):
    wh = _wh(spark, base_dir)
    return governance.partner_weekly_sales(wh.fct_sales_line, wh.dim_product, account)


def cleanroom_customers(spark, base_dir, brand: str = "Torvalo"):
    wh = _wh(spark, base_dir)
    sales = _sales(wh, "sale_date", "customer_sk", "product_sk", "net_amount")
    return written(governance.cleanroom_customers(sales, wh.dim_customer, wh.dim_product, brand), "cleanroom-customers")


def pii_access_audit(spark, base_dir):
    return logs.pii_access_audit(_wh(spark, base_dir).raw("access_log"))


def write_audit(spark, base_dir):
    return logs.write_audit(_wh(spark, base_dir).raw("access_log"))


def query_hotspots(spark, base_dir):
    return logs.query_hotspots(_wh(spark, base_dir).raw("access_log"))


def hourly_load(spark, base_dir):
    return logs.hourly_load(_wh(spark, base_dir).raw("access_log"))


def usage_rollup(spark, base_dir, since: str = "2025-01-01 00:00:00"):
    return logs.usage_rollup(_wh(spark, base_dir).raw("access_log"), since)


def pii_inventory(spark, base_dir):
    wh = _wh(spark, base_dir)
    marts = {
        "dim_customer": wh.dim_customer,
        "lapsed_high_value": marketing.lapsed_high_value(wh.fct_sales_line, wh.dim_customer),
        "fct_sales_line": wh.fct_sales_line,
    }
    staged = {"stage_customers": wh.stg_customers, "stage_order_lines": wh.stg_order_lines, "stage_web_events": wh.stg_web_events}
    return governance.pii_inventory({name: governance.tag_pii(mart) for name, mart in marts.items()} | staged)


def table_dependents(spark, base_dir, table: str = "marts.fct_sales_line"):
    return logs.dependents(_wh(spark, base_dir).raw("access_log"), table)


def largest_tables(spark, base_dir):
    return logs.largest_tables(_wh(spark, base_dir).raw("table_storage"))


def recent_logins(spark, base_dir, now: str = "2025-04-01 00:00:00", days: int = 7):
    return logs.recent_logins(_wh(spark, base_dir).raw("login_history"), now, days)


def _by_date_and_store(fact: DataFrame) -> DataFrame:
    """The sales fact ranged over tasks by date and store, and sorted so. The long line
    keys are not shuffled but derived again from the columns that they stand for."""
    ranged = shuffled_with_packed_keys(fact.drop("sales_line_key"), lambda rows: rows.repartitionByRange("sale_date", "store_id"))
    keyed = ranged.withColumn("sales_line_key", surrogate_key("sales_channel", "transaction_id", "line_no"))
    return keyed.select(*fact.columns).sortWithinPartitions("sale_date", "store_id")


def write_clustered_fact(spark, base_dir):
    """Write the sales fact without regard to dates, then by sale date and store, and
    compare how far the files' date ranges overlap."""
    work = new_work_dir(spark, "clustered-fact")
    fact = _wh(spark, base_dir).fct_sales_line
    # Rows stay in the tasks that computed them. Two folders make two files or more, and a product's lines together are smaller.
    halves = fact.withColumn("half", F.pmod(F.crc32("sales_line_key"), F.lit(2)))
    write_parquet(halves.sortWithinPartitions("half", "product_sk", "sales_line_key"), f"{work}/before", ["half"])
    write_parquet(_by_date_and_store(spark.read.parquet(f"{work}/before").drop("half")), f"{work}/after", ["sale_date"])
    layouts = [logs.layout_summary(spark.read.parquet(f"{work}/{name}"), name) for name in ("before", "after")]
    return layouts[0].unionByName(layouts[1])


def layout_overlap(spark, base_dir, clustered: bool = True):
    """Write the sales fact (clustered by sale_date and store_id, or as computed) and measure its depth."""
    work = new_work_dir(spark, "layout")
    fact = _wh(spark, base_dir).fct_sales_line
    if clustered:
        fact = _by_date_and_store(fact)
    write_parquet(fact, f"{work}/fct_sales_line")
    return logs.layout_overlap(spark.read.parquet(f"{work}/fct_sales_line"))


# ---------------------------------------------------------------- reports and benchmark
def daily_margin(spark, base_dir):
    return reports.daily_margin(_wh(spark, base_dir).fct_sales_line)


def sales_by_tier(spark, base_dir):
    wh = _wh(spark, base_dir)
    return reports.sales_by_tier(wh.fct_sales_line, wh.dim_customer)


def weekend_effect(spark, base_dir, region: str = "QA"):
    wh = _wh(spark, base_dir)
    return reports.weekend_effect(wh.fct_sales_line, region)


def store_daily_rank(spark, base_dir):
    return reports.store_daily_rank(_wh(spark, base_dir).stg_pos_lines)


def store_kpis(spark, base_dir, store: str | None = None, days: int = 30):
    sales = _sales(_wh(spark, base_dir), "store_id", "sale_date", "transaction_id", "net_amount", "margin_amount")
    return reports.store_kpis(sales, store, days)


def low_stock(spark, base_dir, store: str | None = None, threshold: int = 10):
    wh = _wh(spark, base_dir)
    live = stock.live_stock(stock.latest_inventory(wh.raw("inventory_snapshots")), stock.upserted_lines(wh.pos_loaded))
    return reports.low_stock(live, wh.dim_product, store, threshold)


def _scores(wh: Warehouse, scored_at: str = "2025-04-05 00:00:00"):
    return reviews.score_reviews(wh.stg_reviews, scored_at)


def best_seller_reviews(spark, base_dir, store: str | None = None, days: int = 30):
    wh = _wh(spark, base_dir)
    return reports.best_seller_reviews(wh.fct_sales_line, wh.dim_product, wh.stg_reviews, _scores(wh), store, days)


def feed_breakdown(spark, base_dir):
    wh = _wh(spark, base_dir)
    ads = wh.parsed("ad_stats").groupBy(jstr("platform").alias("item")).agg(
        F.sum(jget("spend", "double")).alias("metric_value")
    ).withColumn("feed", F.lit("ads"))
    ev = wh.parsed("web_events").groupBy(jstr("event_type").alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("metric_value")
    ).withColumn("feed", F.lit("web_events"))
    cust = wh.parsed("customer_changes").groupBy(F.coalesce(jstr("loyalty_tier"), F.lit("NULL")).alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("metric_value")
    ).withColumn("feed", F.lit("customer_changes"))
    orders = wh.raw("order_lines")
    fill = F.avg(F.col("delivery_method").isNotNull().cast("double")) if "delivery_method" in orders.columns else F.lit(0.0)
    ol = orders.groupBy(F.date_format("ordered_at", "yyyy-MM-dd").alias("item")).agg(fill.alias("metric_value")).withColumn(
        "feed", F.lit("order_lines")
    )
    return ads.unionByName(ev).unionByName(cust).unionByName(ol).select("feed", "item", "metric_value")


def weekly_store_sales(spark, base_dir, lo: str = "2025-03-03", hi: str = "2025-03-31"):
    return reports.weekly_store_sales(_wh(spark, base_dir).fct_sales_line, lo, hi)


def month_by_region(spark, base_dir, month: str = "2025-02"):
    return reports.month_by_region(_wh(spark, base_dir).fct_sales_line, month)


def category_margin(spark, base_dir, lo: str = "2025-03-24", hi: str = "2025-03-30"):
    wh = _wh(spark, base_dir)
    return reports.category_margin(wh.fct_sales_line, wh.dim_product, lo, hi)


def customer_history(spark, base_dir, loyalty_id: str | None = None):
    wh = _wh(spark, base_dir)
    if loyalty_id is None:
        chosen = (
            wh.stg_pos_lines.where(F.col("loyalty_id").isNotNull())
            .groupBy("loyalty_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), "loyalty_id").limit(1).select("loyalty_id")
        )
    else:
        chosen = spark.createDataFrame([(loyalty_id,)], "loyalty_id string")
    ids = wh.identity.where(F.col("identifier_type") == "LOYALTY_ID").join(
        chosen.withColumnRenamed("loyalty_id", "identifier_value"), "identifier_value", "left_semi"
    )
    return reports.customer_history(wh.fct_sales_line, ids.select("customer_id"))


def monthly_customers(spark, base_dir):
    return reports.monthly_customers(_wh(spark, base_dir).fct_sales_line)


def monthly_customers_approx(spark, base_dir):
    return reports.monthly_customers(_wh(spark, base_dir).fct_sales_line, approx=True)


def daily_region_sales(spark, base_dir):
    return reports.daily_region_sales(_wh(spark, base_dir).fct_sales_line)


def pricing_summary(spark, base_dir):
    return reports.pricing_summary(_wh(spark, base_dir).raw("lineitem"))


def refresh_daily_summary(spark, base_dir, changed_since: str = "2025-02-15 00:00:00"):
    work = new_work_dir(spark, "daily-summary")
    fact = _sales(_wh(spark, base_dir), "sale_date", "store_region", "net_amount", "_loaded_at")
    initial = reports.daily_region_sales(fact.where(F.col("_loaded_at") < F.lit(changed_since).cast("timestamp")))
    write_parquet(initial.repartition("sale_date"), f"{work}/summary", ["sale_date"])
    incremental.refresh_summary_table(spark, f"{work}/summary", fact, changed_since)
    return spark.read.parquet(f"{work}/summary").select("sale_date", "store_region", "net_sales", "lines")


def closing_balance(spark, base_dir):
    return reports.closing_balance(_wh(spark, base_dir).fct_inventory_daily)


def publish_daily_sales(spark, base_dir):
    work = new_work_dir(spark, "publish")
    daily = written(reports.publishable_daily_sales(_wh(spark, base_dir).fct_sales_line), "daily-sales")
    first = incremental.publish(spark, daily, f"{work}/daily_sales")
    second = incremental.publish(spark, daily, first)
    return spark.read.parquet(second).select(
        "sale_date", "store_id", "store_region", "sales_channel", "net_sales", "margin", "lines"
    )


# ---------------------------------------------------------------- stock
def latest_inventory(spark, base_dir):
    return stock.latest_inventory(_wh(spark, base_dir).raw("inventory_snapshots"))


def live_stock(spark, base_dir):
    wh = _wh(spark, base_dir)
    return stock.live_stock(stock.latest_inventory(wh.raw("inventory_snapshots")), stock.upserted_lines(wh.pos_loaded))


# ---------------------------------------------------------------- web analytics
def export_web_hits(spark, base_dir):
    work = new_work_dir(spark, "web-export")
    web.export_events(_wh(spark, base_dir).raw("web_hits"), f"{work}/events")
    cols = web.flatten_events(_wh(spark, base_dir).raw("web_hits")).columns
    return spark.read.parquet(f"{work}/events").select(*cols)


def web_sessions(spark, base_dir):
    return web.web_sessions(_wh(spark, base_dir).raw("web_hits"))


def traffic_revenue(spark, base_dir, lo: str = "20250101", hi: str = "20250131"):
    return web.traffic_revenue(_wh(spark, base_dir).raw("web_hits"), lo, hi)


def param_frequency(spark, base_dir):
    return web.param_frequency(_wh(spark, base_dir).raw("web_hits"))


def flatten_event_params(spark, base_dir):
    return web.flatten_event_params(_wh(spark, base_dir).raw("web_hits"))


# ---------------------------------------------------------------- review text and functions
def score_reviews(spark, base_dir, scored_at: str = "2025-04-05 00:00:00", root: str | None = None):
    """Score reviews that the tables under ``root``, by default a new folder, hold no score of; all stored scores."""
    return reviews.score_new_reviews(_wh(spark, base_dir).stg_reviews, TableStore(spark, root or new_work_dir(spark, "scores")), scored_at)


def product_quality(spark, base_dir):
    wh = _wh(spark, base_dir)
    return reviews.product_quality(_scores(wh), wh.dim_product)


def classify_complaints(spark, base_dir):
    return reviews.classify_complaints(_wh(spark, base_dir).stg_reviews)


def review_digest(spark, base_dir):
    return reviews.review_digest(_wh(spark, base_dir).stg_reviews)


def normalise_phone(spark, base_dir):
    from mercato.functions.text import normalise_phone as clean

    return _wh(spark, base_dir).stg_customers.select(
        "customer_id", F.col("phone").alias("phone_raw"), clean("phone").alias("phone_clean")
    )


def margin_pct(spark, base_dir):
    from mercato.functions.money import margin_pct as pct

    return _wh(spark, base_dir).fct_sales_line.select(
        "sales_channel", "transaction_id", "line_no", "net_amount", "cost_amount", pct("net_amount", "cost_amount").alias("margin_pct")
    )


def benchmark_fact(spark, base_dir, rows: int | None = None):
    """Write benchmark sales and their store and product dimensions; ``rows`` is 100 for each product by default."""
    wh, work = _wh(spark, base_dir), new_work_dir(spark, "benchmark")
    for name, table in zip(("stores", "products"), benchmark.benchmark_dimensions(wh.dim_store, wh.dim_product)):
        table.write.parquet(f"{work}/{name}")
    stores, products = spark.read.parquet(f"{work}/stores"), spark.read.parquet(f"{work}/products")
    benchmark.generate_sales(stores, products, 100 * products.count() if rows is None else rows).write.parquet(f"{work}/sales")
    return spark.read.parquet(f"{work}/sales")


def customer_360(spark, base_dir):
    wh = _wh(spark, base_dir)
    return customers.customer_360(wh.identity, wh.dim_customer, wh.fct_sales_line, wh.touchpoints, wh.stg_reviews)


def demand_forecast(spark, base_dir, cutoff: dt.date = dt.date(2025, 3, 17), root: str | None = None):
    """Forecast the two weeks after ``cutoff`` and store the result under ``root``, by default a new folder."""
    wh = _wh(spark, base_dir)
    units = forecast.forecast_demand(wh.fct_sales_line, wh.dim_product, cutoff)
    return forecast.publish_forecast(units, TableStore(spark, root or new_work_dir(spark, "forecast")), cutoff)


def checkout_funnel(spark, base_dir):
    return web.checkout_funnel(_wh(spark, base_dir).raw("web_hits"))
