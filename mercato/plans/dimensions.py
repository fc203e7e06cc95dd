"""Conformed dimensions of the star schema.

Type 2 dimensions (customer, product) keep history in half-open
``[valid_from, valid_to)`` versions; store and campaign are Type 1. Every
dimension carries an unknown member ('-1') that facts fall back to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.channels import channel_code
from mercato.functions.keys import date_key, surrogate_key, version_key
from mercato.operators.history import BEGINNING, END_OF_TIME, scd2_from_changes, ts_ntz

CUSTOMER_TRACKED = ["segment", "loyalty_tier", "city", "country_code"]
PRODUCT_TRACKED = ["product_name", "category", "subcategory", "brand", "unit_cost", "list_price"]

# Marketing channels: code, name, group, paid flag.
CHANNELS = [
    ("paid_search", "Paid search", "Paid media", True),
    ("paid_social", "Paid social", "Paid media", True),
    ("email", "Email", "Owned", False),
    ("organic", "Organic search", "Earned", False),
    ("direct", "Direct", "Earned", False),
    ("unattributed", "Unattributed", "Unknown", False),
]

# Promotions: code, name, type, discount fraction.
PROMOTIONS = [
    ("PROMO10", "10% off basket", "basket", "0.10"),
    ("WEEKEND15", "Weekend 15%", "basket", "0.15"),
    ("LOYAL20", "Loyalty members 20%", "loyalty", "0.20"),
    ("FLASH25", "Flash sale 25%", "flash", "0.25"),
    ("NONE", "No promotion", "none", "0.00"),
]

DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "customer_source", "loyalty_id", "email", "phone", "first_name", "last_name",
    "birth_date", "city", "country_code", "segment", "loyalty_tier", "marketing_consent", "valid_from", "valid_to",
    "is_current",
]


def crm_customer_versions(changes: DataFrame) -> DataFrame:
    """Type 2 versions of the tracked CRM attributes (no contact details)."""
    return scd2_from_changes(changes, "customer_id", "updated_at", CUSTOMER_TRACKED).select(
        "customer_id", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"
    )


def dim_customer(changes: DataFrame, customers: DataFrame, identity: DataFrame) -> DataFrame:
    versions = crm_customer_versions(changes)
    contact = customers.select(
        "customer_id", "loyalty_id", "email", "phone", "first_name", "last_name", "birth_date", "marketing_consent"
    )
    crm = versions.join(contact, "customer_id", "left").select(
        version_key("customer_id", "valid_from").alias("customer_sk"),
        "customer_id",
        F.lit("CRM").alias("customer_source"),
        "loyalty_id", "email", "phone", "first_name", "last_name", "birth_date",
        "city", "country_code", "segment", "loyalty_tier", "marketing_consent",
        "valid_from", "valid_to", "is_current",
    )
    guests = identity.where(F.col("customer_source") == "GUEST").select(
        version_key("customer_id", ts_ntz(BEGINNING)).alias("customer_sk"),
        "customer_id",
        F.lit("GUEST").alias("customer_source"),
        F.lit(None).cast("string").alias("loyalty_id"),
        F.col("identifier_value").alias("email"),
        *[F.lit(None).cast("string").alias(c) for c in ("phone", "first_name", "last_name")],
        F.lit(None).cast("date").alias("birth_date"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country_code"),
        F.lit("GUEST").alias("segment"),
        F.lit(None).cast("string").alias("loyalty_tier"),
        F.lit(False).alias("marketing_consent"),
        ts_ntz(BEGINNING).alias("valid_from"),
        ts_ntz(END_OF_TIME).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    spark = changes.sparkSession
    unknown = spark.createDataFrame([("-1", "-1", "UNKNOWN", "UNKNOWN", False)], "customer_sk string, customer_id string, customer_source string, segment string, marketing_consent boolean").select(
        "customer_sk", "customer_id", "customer_source",
        *[F.lit(None).cast("string").alias(c) for c in ("loyalty_id", "email", "phone", "first_name", "last_name")],
        F.lit(None).cast("date").alias("birth_date"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country_code"),
        "segment",
        F.lit(None).cast("string").alias("loyalty_tier"),
        "marketing_consent",
        ts_ntz(BEGINNING).alias("valid_from"),
        ts_ntz(END_OF_TIME).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return crm.unionByName(guests).unionByName(unknown).select(*DIM_CUSTOMER_COLUMNS)


def dim_product(product_changes: DataFrame) -> DataFrame:
    versions = scd2_from_changes(product_changes, "sku", "updated_at", PRODUCT_TRACKED)
    known = versions.select(
        version_key("sku", "valid_from").alias("product_sk"),
        "sku", *PRODUCT_TRACKED, "valid_from", "valid_to", "is_current",
    )
    spark = product_changes.sparkSession
    unknown = spark.createDataFrame(
        [("-1", "UNKNOWN", "Unknown product", "UNKNOWN", "UNKNOWN", "UNKNOWN")],
        "product_sk string, sku string, product_name string, category string, subcategory string, brand string",
    ).select(
        "*",
        F.lit(0).cast("decimal(12,2)").alias("unit_cost"),
        F.lit(0).cast("decimal(12,2)").alias("list_price"),
        ts_ntz(BEGINNING).alias("valid_from"),
        ts_ntz(END_OF_TIME).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return known.unionByName(unknown)


def dim_store(stores: DataFrame) -> DataFrame:
    physical = stores.select(
        surrogate_key("store_id").alias("store_sk"),
        "store_id", "store_name", "city", "country_code", "region", "opened_date", "size_sqm",
        F.lit("PHYSICAL").alias("store_type"),
    )
    spark = stores.sparkSession
    online = spark.createDataFrame([("ONLINE", "Online shop", "ONLINE")], "store_id string, store_name string, store_type string").select(
        surrogate_key("store_id").alias("store_sk"),
        "store_id", "store_name",
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country_code"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("date").alias("opened_date"),
        F.lit(None).cast("bigint").alias("size_sqm"),
        "store_type",
    )
    return physical.unionByName(online)


def dim_campaign(ads: DataFrame) -> DataFrame:
    per = ads.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.max_by(F.struct("campaign_name", "platform"), F.struct("ad_date", "ad_id")).alias("_latest"),
        F.min("ad_date").alias("first_seen_date"),
        F.max("ad_date").alias("last_seen_date"),
    )
    known = per.select(
        surrogate_key("campaign_id").alias("campaign_sk"),
        "campaign_id",
        F.col("_latest.campaign_name").alias("campaign_name"),
        F.col("_latest.platform").alias("platform"),
        channel_code(F.col("_latest.platform")).alias("channel_code"),
        "first_seen_date",
        "last_seen_date",
    )
    spark = ads.sparkSession
    unknown = spark.createDataFrame(
        [("-1", "UNKNOWN", "Unknown / non-paid campaign")], "campaign_sk string, campaign_id string, campaign_name string"
    ).select(
        "*",
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("channel_code"),
        F.lit(None).cast("date").alias("first_seen_date"),
        F.lit(None).cast("date").alias("last_seen_date"),
    )
    return known.unionByName(unknown)


def dim_channel(spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(CHANNELS, "channel_code string, channel_name string, channel_group string, is_paid boolean")
    return df.select(surrogate_key("channel_code").alias("channel_sk"), "*")


def dim_promotion(spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(PROMOTIONS, "promo_code string, promo_name string, promo_type string, discount_pct string")
    return df.select(
        surrogate_key("promo_code").alias("promotion_sk"),
        "promo_code", "promo_name", "promo_type",
        F.col("discount_pct").cast("decimal(4,2)").alias("discount_pct"),
    )


def dim_date(
    spark: SparkSession, sale_days: DataFrame, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2027, 12, 31)
) -> DataFrame:
    """Calendar days with ISO week parts and the weekend of each country
    (Kenya: Saturday and Sunday; Qatar: Friday and Saturday).

    Holds every day from ``start`` to ``end`` and every other day in ``sale_days``
    (column date_day), so that no sale lacks its day."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{start.isoformat()}', DATE'{end.isoformat()}', INTERVAL 1 DAY)) AS date_day"
    )
    days = days.unionByName(sale_days.select("date_day").where("date_day is not null")).distinct()
    dow = (F.dayofweek("date_day") + 5) % 7 + 1  # ISO: Monday=1 .. Sunday=7
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMM").alias("month_name"),
        F.weekofyear("date_day").alias("iso_week"),
        F.trunc("date_day", "week").alias("week_start"),
        F.trunc("date_day", "month").alias("month_start"),
        dow.alias("day_of_week_iso"),
        F.date_format("date_day", "EEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend_ke"),
        dow.isin(5, 6).alias("is_weekend_qa"),
    )


def _on_fact(select: str) -> str:
    from mercato.plans.facts import FCT_SALES_LINE_CTES

    return "WITH " + FCT_SALES_LINE_CTES + select


# Independent SQL (DuckDB dialect) for the customer dimension; tests compare the job with it.
DIM_CUSTOMER_SQL = _on_fact("""
, crm AS (
  SELECT k.customer_id, k.segment, k.loyalty_tier, k.city, k.country_code,
         CASE WHEN row_number() OVER (PARTITION BY k.customer_id ORDER BY k.updated_at) = 1 THEN TIMESTAMP '1900-01-01' ELSE k.updated_at END AS valid_from,
         coalesce(lead(k.updated_at) OVER (PARTITION BY k.customer_id ORDER BY k.updated_at), TIMESTAMP '9999-12-31') AS valid_to
  FROM cust_kept k)
SELECT md5(concat_ws('|', v.customer_id, strftime(v.valid_from, '%Y-%m-%d %H:%M:%S.%g'))) AS customer_sk, v.customer_id, 'CRM' AS customer_source,
       c.loyalty_id, c.email, c.phone, c.first_name, c.last_name, c.birth_date, v.city, v.country_code, v.segment, v.loyalty_tier,
       c.marketing_consent, v.valid_from, v.valid_to, v.valid_to = TIMESTAMP '9999-12-31' AS is_current
FROM crm v LEFT JOIN stg_cust c ON c.customer_id = v.customer_id
UNION ALL
SELECT DISTINCT md5(concat_ws('|', customer_id, '1900-01-01 00:00:00.000')), customer_id, 'GUEST', NULL, v, NULL, NULL, NULL, NULL, NULL, NULL,
       'GUEST', NULL, false, TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31', true
FROM identity WHERE customer_id LIKE 'G-%'
UNION ALL
SELECT '-1', '-1', 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'UNKNOWN', NULL, false,
       TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31', true
""")

DIM_PRODUCT_SQL = _on_fact("""
, versions AS (
  SELECT p.sku, p.product_name, p.category, p.subcategory, p.brand, p.unit_cost, p.list_price,
         CASE WHEN row_number() OVER (PARTITION BY p.sku ORDER BY p.updated_at) = 1 THEN TIMESTAMP '1900-01-01' ELSE p.updated_at END AS valid_from,
         coalesce(lead(p.updated_at) OVER (PARTITION BY p.sku ORDER BY p.updated_at), TIMESTAMP '9999-12-31') AS valid_to
  FROM prod_stg p JOIN prod_kept k ON k.sku = p.sku AND k.updated_at = p.updated_at)
SELECT md5(concat_ws('|', sku, strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g'))) AS product_sk, sku, product_name, category,
       subcategory, brand, unit_cost, list_price, valid_from, valid_to, valid_to = TIMESTAMP '9999-12-31' AS is_current
FROM versions
UNION ALL
SELECT '-1', 'UNKNOWN', 'Unknown product', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 0::DECIMAL(12,2), 0::DECIMAL(12,2),
       TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31', true
""")

SCD2_APPLY_SNAPSHOT_SQL = _on_fact("""
, h_kept AS (
  SELECT customer_id, updated_at, segment, loyalty_tier, city, country_code FROM (
    SELECT *, lag(h) OVER (PARTITION BY customer_id ORDER BY updated_at) AS prev_h
    FROM cust_hashed WHERE updated_at < TIMESTAMP '2025-02-15 00:00:00')
  WHERE prev_h IS DISTINCT FROM h),
h AS (
  SELECT customer_id, segment, loyalty_tier, city, country_code,
         CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) = 1 THEN TIMESTAMP '1900-01-01' ELSE updated_at END AS valid_from,
         coalesce(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at), TIMESTAMP '9999-12-31') AS valid_to
  FROM h_kept),
changed AS (
  SELECT h.customer_id FROM h JOIN stg_cust s ON s.customer_id = h.customer_id
  WHERE h.valid_to = TIMESTAMP '9999-12-31'
    AND (h.segment, h.loyalty_tier, h.city, h.country_code) IS DISTINCT FROM (s.segment, s.loyalty_tier, s.city, s.country_code))
SELECT customer_id, segment, loyalty_tier, city, country_code, valid_from,
       CASE WHEN valid_to = TIMESTAMP '9999-12-31' AND customer_id IN (SELECT customer_id FROM changed) THEN TIMESTAMP '2025-04-01' ELSE valid_to END AS valid_to,
       valid_to = TIMESTAMP '9999-12-31' AND customer_id NOT IN (SELECT customer_id FROM changed) AS is_current
FROM h
UNION ALL
SELECT customer_id, segment, loyalty_tier, city, country_code, TIMESTAMP '2025-04-01', TIMESTAMP '9999-12-31', true
FROM stg_cust WHERE customer_id IN (SELECT customer_id FROM changed)
UNION ALL
SELECT customer_id, segment, loyalty_tier, city, country_code, TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31', true
FROM stg_cust WHERE customer_id NOT IN (SELECT customer_id FROM h)
""")
