"""Builds the stored warehouse and brings it up to date.

Every dimension and fact is written as a new version that no reader sees. The versions
are published together, and only if the tables with a contract keep it. Until then,
and after a build that failed, readers have the versions before.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators import checks
from mercato.plans import incremental, quality
from mercato.sources.store import TableStore, Version
from mercato.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables in the order in which they need each other, with the column that splits a large one into folders.
TABLES = {
    "dim_date": None, "dim_channel": None, "dim_promotion": None, "dim_store": None, "dim_product": None, "dim_customer": None,
    "dim_campaign": None, "fct_sales_line": "sale_date", "fct_inventory_daily": "snapshot_date", "fct_ad_performance": None,
    "fct_marketing_touchpoint": None, "fct_attribution": None, "reconcile_pos": None,
}
SORTED_BY = {"fct_sales_line": ["store_id"], "fct_inventory_daily": ["store_id"]}
MEASURES = {
    "fct_sales_line": "net_amount", "fct_inventory_daily": "closing_qty", "fct_ad_performance": "spend",
    "fct_attribution": "attributed_revenue", "reconcile_pos": "wh_net_amount",
}
CONTRACTS = {
    "dim_customer": (quality.DIM_CUSTOMER_CONTRACT, quality.DIM_CUSTOMER_KEYS),
    "fct_sales_line": (quality.FCT_SALES_CONTRACT, quality.FCT_SALES_KEYS),
}
SHARED = ["stg_order_lines", "stg_customer_changes", "stg_web_events", "identity", "stg_pos_lines"]  # read by several tables


class BrokenContract(Exception):
    """Written tables whose columns or keys are not as agreed."""


class UnreconciledStoreDays(Exception):
    """Store-days whose sales do not match the totals that the tills sent."""


def write_tables(wh: Warehouse, store: TableStore, names: Iterable[str] = TABLES) -> dict[str, Version]:
    """Write new versions of tables, each built from those written before it."""
    for name in SHARED:
        wh.use(name, store.read_version(store.write(f"work/{name}", getattr(wh, name))))
    versions = {}
    for name in names:
        versions[name] = store.write(name, getattr(wh, name), TABLES[name], SORTED_BY.get(name, ()))
        wh.use(name, store.read_version(versions[name]))
    return versions


def enforce_contracts(store: TableStore, versions: dict[str, Version]) -> None:
    """Raise if a version lacks a column, has one of another type or more, or a null key."""
    broken = []
    for name, (columns, keys) in CONTRACTS.items():
        if name in versions:
            found = checks.check_contract(store.read_version(versions[name]), columns, keys).collect()
            broken += [f"{name}: {r['kind']} {r['column_name']} ({r['detail']})" for r in found]
    if broken:
        raise BrokenContract("; ".join(broken))


def failed_tests(wh: Warehouse) -> DataFrame:
    """Tests of keys and references that fail, with their number of failing values."""
    fact = wh.fct_sales_line
    tests = {
        "unique fct_sales_line": checks.check_unique(fact, ["sales_channel", "transaction_id", "line_no", "customer_id"]),
        "unique dim_customer": checks.check_unique(wh.dim_customer, ["customer_sk"]),
        "unique dim_product": checks.check_unique(wh.dim_product, ["product_sk"]),
        "one current version per customer": checks.check_one_current(wh.dim_customer, "customer_id"),
        "one current version per product": checks.check_one_current(wh.dim_product, "sku"),
    }
    for key, dim in {"customer_sk": wh.dim_customer, "product_sk": wh.dim_product, "store_sk": wh.dim_store, "promotion_sk": wh.dim_promotion}.items():
        tests[f"known {key} in fct_sales_line"] = checks.check_relationship(fact, dim, key, key)
    tests["known channel in web events"] = checks.check_relationship(wh.stg_web_events, wh.dim_channel, "channel", "channel_code")
    tests["known promotion in till lines"] = checks.check_relationship(wh.stg_pos_lines, wh.dim_promotion, "promo_code", "promo_code")
    counts = [rows.agg(F.lit(name).alias("test"), F.count("*").alias("failing")) for name, rows in tests.items()]
    return reduce(DataFrame.unionByName, counts).where("failing > 0")


def totals(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Number of rows and sum of the measure of each table."""
    def total(name: str, table: DataFrame) -> DataFrame:
        amount = F.sum(MEASURES[name]) if name in MEASURES else F.lit(None)
        return table.agg(F.lit(name).alias("name"), F.count("*").alias("n"), amount.cast("decimal(22,2)").alias("amount"))

    found = reduce(DataFrame.unionByName, [total(*t) for t in tables.items()]).collect() if tables else []
    return {r["name"]: (r["n"], r["amount"]) for r in found}


def require_reconciled(report: DataFrame) -> None:
    """Raise if any store-day of a reconciliation report is not OK."""
    open_days = report.where("status != 'OK'").groupBy("status").count().orderBy("status").collect()
    if open_days:
        raise UnreconciledStoreDays(", ".join(f"{r['count']} {r['status']}" for r in open_days))


def build_warehouse(wh: Warehouse, store: TableStore) -> DataFrame:
    """Build, check and publish all tables; one row for each with table_name, row_count and amount.

    Failing tests and store-days that do not reconcile are logged as errors after
    the tables are published and summed up.
    """
    versions = write_tables(wh, store)
    enforce_contracts(store, versions)
    store.publish(*versions.values(), source=wh.base_dir.rstrip("/"))
    rows = [(name, *total) for name, total in totals({n: store.read_version(v) for n, v in versions.items()}).items()]
    for test in failed_tests(wh).collect():  # one row for each test at most
        log.error("%s: %d failing", test["test"], test["failing"])
    try:
        require_reconciled(wh.reconcile_pos)
    except UnreconciledStoreDays as found:
        log.error("store-days that do not reconcile: %s", found)
    return wh.spark.createDataFrame(rows, "table_name string, row_count long, amount decimal(22,2)")


def nightly_run(wh: Warehouse, store: TableStore, day: dt.date) -> DataFrame:
    """Store a new version of all tables and publish it only if the tills agree for ``day``.

    They agree if files of all expected stores have arrived and every store-day
    reconciles. Otherwise readers keep the versions before; the next run takes
    the same landed rows in again. One row for each table: table_name, rows and amount before
    and after, and whether the run was published. The day's store-days by status are logged.
    """
    before = totals({name: store.frame(name, parts) for name, parts in store.snapshot()[1].items()})
    versions = write_tables(wh, store)
    enforce_contracts(store, versions)
    own = F.col("business_date") == F.lit(day)
    statuses = quality.reconciliation_summary(wh.reconcile_pos, F.lit(day)).collect()
    for s in statuses:
        log.info("%s %s: %d store-days, %s by the tills, %s in the warehouse", day, s["status"], s["store_days"], s["pos_net"], s["wh_net"])
    ready = quality.arrival_check(wh.raw("pos_control"), wh.pos_loaded).where(own & F.col("ready")).count() > 0
    agreed = ready and {s["status"] for s in statuses} == {"OK"}
    after = totals({name: store.read_version(v) for name, v in versions.items()})
    if agreed:
        store.publish(*versions.values(), source=wh.base_dir.rstrip("/"))
    rows = [(n, before.get(n, (0, None))[0], after[n][0], before.get(n, (0, None))[1], after[n][1], agreed) for n in after]
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, amount_before decimal(22,2), amount_after decimal(22,2), published boolean"
    )


def rebuild_sales_dates(wh: Warehouse, store: TableStore, first: dt.date, last: dt.date) -> DataFrame:
    """Rebuild the stored sales fact for the dates from ``first`` to ``last`` only.

    ``wh`` gives the sales lines as they are now and the store the dimensions. One row for
    each date that has rows before or after: both versions' rows and net amount, and
    open_store_days, the store-days that do not reconcile against the new version. The
    version before stays in the store, for ``TableStore.restore``.
    """
    def within(rows: DataFrame, day: str = "sale_date") -> DataFrame:
        return rows.where(F.col(day).between(F.lit(first), F.lit(last)))

    for name in ("dim_product", "dim_customer", "dim_store", "dim_promotion"):
        wh.use(name, store.read(name))
    old = within(store.read("fct_sales_line"))
    version = store.write("fct_sales_line", within(wh.fct_sales_line), "sale_date", SORTED_BY["fct_sales_line"])
    enforce_contracts(store, {"fct_sales_line": version})
    new = store.read_version(version)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    store.publish(version, only_parts=dates)
    report = quality.reconcile_pos(within(wh.stg_control_totals, "business_date"), new)
    by_date = old.select("sale_date", F.lit(1).alias("o"), F.lit(0).alias("n"), "net_amount").unionByName(
        new.select("sale_date", F.lit(0).alias("o"), F.lit(1).alias("n"), "net_amount")
    ).groupBy("sale_date").agg(
        F.sum("o").alias("rows_before"), F.sum("n").alias("rows_after"),
        *(F.coalesce(F.sum(F.when(F.col(c) == 1, F.col("net_amount"))), F.lit(0)).cast("decimal(18,2)").alias(name) for c, name in (("o", "net_before"), ("n", "net_after"))),
    )
    open_days = report.where("status != 'OK'").groupBy(F.col("business_date").alias("sale_date")).agg(F.count("*").alias("open"))
    return by_date.join(open_days, "sale_date", "left").select(
        "sale_date", "rows_before", "rows_after", "net_before", "net_after", F.coalesce("open", F.lit(0)).alias("open_store_days")
    )


def backfill_sales(
    wh: Warehouse, store: TableStore, files: DataFrame, raw_path: str, ledger_path: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Load corrected till files and rebuild the dates from ``first`` to ``last`` from them.

    The load is all or nothing: one bad value and neither the typed raw table nor the
    sales fact changes. Files that the ledger knows are not loaded again. Returns the
    report of ``rebuild_sales_dates``.
    """
    incremental.load_pos_files(files, raw_path, ledger_path, mode="abort")
    wh.use("pos_loaded", incremental.loaded_pos_rows(wh.spark, raw_path, ledger_path))
    return rebuild_sales_dates(wh, store, first, last)
