"""One place that wires landed tables to staged, conformed and fact DataFrames.

``Warehouse(spark, base_dir)`` reads the landed tables under ``base_dir`` and
exposes every layer as a lazily built DataFrame, memoised per instance so one
job reuses the same plan for a shared input. ``loaded_before`` replays the
platform as it stood at an earlier load time (only rows loaded before it are
visible), which is how incremental runs and before/after comparisons are built.
With a ``store``, tables that it holds from the same folder are read instead of rebuilt.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import dimensions, facts, identity, marketing, quality, staging
from mercato.sources import landing
from mercato.sources.json_feeds import parse_json_feed
from mercato.sources.store import TableStore
from mercato.sources.tables import read_table

LOADED_FEEDS = {
    "pos_lines", "pos_control", "order_lines", "customer_changes", "product_changes", "store_changes",
    "inventory_snapshots", "ad_stats", "web_events", "reviews",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC for load times, adaptive execution
    (runtime broadcast of small join sides, skew splitting, partition coalescing)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def _memo(fn):
    name = fn.__name__

    @functools.wraps(fn)
    def wrapper(self):
        if name not in self._cache:
            stored = self._stored.get(name)
            self._cache[name] = fn(self) if stored is None else self.store.frame(name, stored)
        return self._cache[name]

    return property(wrapper)


class Warehouse:
    def __init__(self, spark: SparkSession, base_dir: str, loaded_before: str | None = None, store: TableStore | None = None):
        self.spark = configure_session(spark)
        self.base_dir = base_dir
        self.loaded_before = loaded_before
        self.store = store
        self._stored = store.built_from(base_dir.rstrip("/")) if store else {}
        self._cache: dict[str, DataFrame] = {}

    def use(self, name: str, table: DataFrame) -> None:
        """Take ``table`` as the layer ``name`` in everything built from now on."""
        self._cache[name] = table

    def holds(self, name: str) -> bool:
        """Whether the layer ``name`` is read from the store instead of computed."""
        return name in self._stored

    # ---- landed -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        if self.loaded_before is not None and name in LOADED_FEEDS:
            df = df.where(F.col("_loaded_at") < F.lit(self.loaded_before).cast("timestamp"))
        return df

    def parsed(self, name: str) -> DataFrame:
        return parse_json_feed(self.raw(name))

    @_memo
    def pos_typed(self) -> DataFrame:
        return landing.type_pos_rows(self.raw("pos_lines"))

    @_memo
    def pos_loaded(self) -> DataFrame:
        """Till rows a skip-file load accepts, typed, with lineage."""
        return landing.accepted_rows(self.pos_typed, "skip_file")

    # ---- staging ------------------------------------------------------
    @_memo
    def stg_pos_lines(self):
        return staging.stage_pos_lines(self.pos_loaded)

    @_memo
    def stg_control_totals(self):
        return staging.stage_control_totals(self.raw("pos_control"))

    @_memo
    def stg_order_lines(self):
        return staging.stage_order_lines(self.raw("order_lines"))

    @_memo
    def stg_customer_changes(self):
        return staging.stage_customer_changes(self.parsed("customer_changes"))

    @_memo
    def stg_customers(self):
        return staging.stage_customers(self.stg_customer_changes)

    @_memo
    def stg_product_changes(self):
        return staging.stage_product_changes(self.raw("product_changes"))

    @_memo
    def stg_stores(self):
        return staging.stage_stores(self.raw("store_changes"))

    @_memo
    def stg_inventory(self):
        return staging.stage_inventory(self.raw("inventory_snapshots"))

    @_memo
    def stg_ads(self):
        return staging.stage_ads(self.parsed("ad_stats"))

    @_memo
    def stg_web_events(self):
        return staging.stage_web_events(self.parsed("web_events"))

    @_memo
    def stg_reviews(self):
        return staging.stage_reviews(self.parsed("reviews"))

    # ---- identity and dimensions --------------------------------------
    @_memo
    def identity(self):
        return identity.resolve_identity(
            self.stg_customers,
            self.stg_order_lines.select(F.col("customer_email").alias("email")),
            self.stg_web_events.select(F.col("customer_email").alias("email")),
        )

    @_memo
    def dim_customer(self):
        return dimensions.dim_customer(self.stg_customer_changes, self.stg_customers, self.identity)

    @_memo
    def dim_product(self):
        return dimensions.dim_product(self.stg_product_changes)

    @_memo
    def dim_store(self):
        return dimensions.dim_store(self.stg_stores)

    @_memo
    def dim_campaign(self):
        return dimensions.dim_campaign(self.stg_ads)

    @_memo
    def dim_promotion(self):
        return dimensions.dim_promotion(self.spark)

    @_memo
    def dim_channel(self):
        return dimensions.dim_channel(self.spark)

    @_memo
    def dim_date(self):
        store_days = self.stg_pos_lines.select(F.col("sale_date").alias("date_day"))
        online_days = self.stg_order_lines.select(F.to_date("ordered_at").alias("date_day"))
        return dimensions.dim_date(self.spark, store_days.unionByName(online_days))

    # ---- facts --------------------------------------------------------
    @_memo
    def unified_sales(self):
        return facts.unify_sales(self.stg_pos_lines, self.stg_order_lines, self.identity)

    @_memo
    def customer_sales(self):
        """Unified sales with the customer's version valid at sale time."""
        return facts.unify_sales(self.stg_pos_lines, self.stg_order_lines, self.identity, self.dim_customer)

    @_memo
    def fct_sales_line(self):
        return facts.fct_sales_line(self.customer_sales, self.dim_product, self.dim_store, self.dim_promotion)

    @_memo
    def fct_inventory_daily(self):
        return facts.fct_inventory_daily(self.stg_inventory, self.fct_sales_line, self.dim_product, self.dim_store)

    @_memo
    def fct_ad_performance(self):
        return facts.fct_ad_performance(self.stg_ads, self.dim_campaign)

    @_memo
    def reconcile_pos(self):
        return quality.reconcile_pos(self.stg_control_totals, self.fct_sales_line)

    # ---- marketing ----------------------------------------------------
    @_memo
    def touchpoints(self):
        return marketing.touchpoints(self.stg_web_events, self.identity)

    @_memo
    def fct_marketing_touchpoint(self):
        return marketing.fct_marketing_touchpoint(self.touchpoints, self.dim_customer, self.dim_campaign, self.dim_channel)

    @_memo
    def order_touchpoints(self):
        return marketing.order_touchpoints(marketing.online_orders(self.unified_sales), self.touchpoints)

    @_memo
    def fct_attribution(self):
        return marketing.fct_attribution(self.order_touchpoints)
