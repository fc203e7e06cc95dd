"""Staging: type, clean and deduplicate each raw feed.

The newest load wins: ties go to the greater file name, then the greater row
number in the file. Every function maps raw DataFrames to a staged DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import blank_to_null, normalise_email, upper_trim
from mercato.operators.dedupe import LATEST_LOAD, dedupe_latest
from mercato.sources.json_feeds import jget, jstr, parse_date, parse_ntz


def stage_pos_lines(loaded: DataFrame) -> DataFrame:
    """Till lines accepted by the typed load, one row per (transaction_id, line_no)."""
    rows = loaded.where(F.col("transaction_id").isNotNull() & F.col("line_no").isNotNull())
    latest = dedupe_latest(rows, ["transaction_id", "line_no"], LATEST_LOAD, few_copies=True)
    return latest.select(
        "transaction_id",
        "line_no",
        "store_id",
        "sku",
        F.col("qty").cast("decimal(10,2)").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)"),
        F.coalesce(F.col("discount"), F.lit(0)).cast("decimal(12,2)").alias("discount_amount"),
        blank_to_null("loyalty_id").alias("loyalty_id"),
        "sold_at",
        F.to_date("sold_at").alias("sale_date"),
        blank_to_null("promo_code").alias("promo_code"),
        upper_trim("tender_type").alias("tender_type"),
        F.coalesce(F.col("transaction_id").startswith("R-"), F.lit(False)).alias("is_return"),
        "_file_name",
        "_loaded_at",
    )


def stage_control_totals(raw: DataFrame) -> DataFrame:
    latest = dedupe_latest(raw, ["business_date", "store_id"], LATEST_LOAD)
    return latest.select(
        "business_date", "store_id", "txn_count", "line_count", "gross_amount", "discount_amount", "net_amount", "_loaded_at"
    )


def stage_order_lines(raw: DataFrame) -> DataFrame:
    """Online order lines; files from before the ``delivery_method`` column arrived read it as NULL."""
    if "delivery_method" not in raw.columns:
        raw = raw.withColumn("delivery_method", F.lit(None).cast("string"))
    latest = dedupe_latest(raw, ["order_id", "order_line"], LATEST_LOAD, few_copies=True)
    return latest.select(
        "order_id",
        "order_line",
        "web_customer_id",
        normalise_email("customer_email").alias("customer_email"),
        "sku",
        F.col("qty").cast("decimal(10,2)").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)"),
        F.coalesce(F.col("discount"), F.lit(0)).cast("decimal(12,2)").alias("discount_amount"),
        F.col("ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        upper_trim("order_status").alias("order_status"),
        "ship_city",
        "ship_country",
        upper_trim("delivery_method").alias("delivery_method"),
        "_loaded_at",
    )


def stage_customer_changes(parsed: DataFrame) -> DataFrame:
    typed = parsed.select(
        jstr("customer_id").alias("customer_id"),
        blank_to_null(jstr("loyalty_id")).alias("loyalty_id"),
        normalise_email(jstr("email")).alias("email"),
        jstr("phone").alias("phone"),
        jstr("first_name").alias("first_name"),
        jstr("last_name").alias("last_name"),
        parse_date(jstr("birth_date")).alias("birth_date"),
        jstr("city").alias("city"),
        jstr("country_code").alias("country_code"),
        upper_trim(jstr("segment")).alias("segment"),
        upper_trim(jstr("loyalty_tier")).alias("loyalty_tier"),
        jget("marketing_consent", "boolean").alias("marketing_consent"),
        parse_ntz(jstr("created_at")).alias("created_at"),
        parse_ntz(jstr("updated_at")).alias("updated_at"),
        "_loaded_at",
        "_file_name",
        "_file_row_number",
    ).where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    return dedupe_latest(typed, ["customer_id", "updated_at"], LATEST_LOAD).drop("_file_name", "_file_row_number")


def stage_customers(changes: DataFrame) -> DataFrame:
    return dedupe_latest(changes, ["customer_id"], ["updated_at", "_loaded_at"])


def stage_product_changes(raw: DataFrame) -> DataFrame:
    latest = dedupe_latest(raw, ["sku", "updated_at"], LATEST_LOAD)
    return latest.select(
        "sku",
        "product_name",
        "category",
        "subcategory",
        "brand",
        F.col("unit_cost").cast("decimal(12,2)"),
        F.col("list_price").cast("decimal(12,2)"),
        F.col("updated_at").cast("timestamp_ntz"),
        "_loaded_at",
    )


def stage_stores(raw: DataFrame) -> DataFrame:
    latest = dedupe_latest(raw, ["store_id"], ["updated_at", "_loaded_at", "_file_name"])
    return latest.select(
        "store_id",
        "store_name",
        "city",
        "country_code",
        "region",
        "opened_date",
        "size_sqm",
        F.col("updated_at").cast("timestamp_ntz"),
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    latest = dedupe_latest(raw, ["snapshot_date", "store_id", "sku"], LATEST_LOAD, few_copies=True)
    return latest.select("snapshot_date", "store_id", "sku", "opening_qty", "_loaded_at")


def stage_ads(parsed: DataFrame) -> DataFrame:
    typed = parsed.select(
        parse_date(jstr("date")).alias("ad_date"),
        F.lower(F.trim(jstr("platform"))).alias("platform"),
        jstr("campaign_id").alias("campaign_id"),
        jstr("campaign_name").alias("campaign_name"),
        jstr("ad_id").alias("ad_id"),
        jstr("ad_name").alias("ad_name"),
        jget("spend", "decimal(12,2)").alias("spend"),
        jstr("currency").alias("currency"),
        jget("impressions", "bigint").alias("impressions"),
        jget("clicks", "bigint").alias("clicks"),
        jget("conversions", "bigint").alias("conversions"),
        "_loaded_at",
        "_file_name",
        "_file_row_number",
    ).where(F.col("ad_date").isNotNull() & F.col("ad_id").isNotNull())
    return dedupe_latest(typed, ["ad_date", "ad_id"], LATEST_LOAD).drop("_file_name", "_file_row_number")


def stage_web_events(parsed: DataFrame) -> DataFrame:
    typed = parsed.select(
        jstr("event_id").alias("event_id"),
        parse_ntz(jstr("event_ts")).alias("event_ts"),
        jstr("event_type").alias("event_type"),
        jstr("anonymous_id").alias("anonymous_id"),
        normalise_email(jstr("customer_email")).alias("customer_email"),
        jstr("channel").alias("channel"),
        jstr("utm_source").alias("utm_source"),
        jstr("utm_medium").alias("utm_medium"),
        jstr("utm_campaign").alias("utm_campaign"),
        jstr("page").alias("page"),
        jstr("order_id").alias("order_id"),
        "_loaded_at",
        "_file_name",
        "_file_row_number",
    ).where(F.col("event_id").isNotNull())
    return dedupe_latest(typed, ["event_id"], LATEST_LOAD, few_copies=True).drop("_file_name", "_file_row_number")


def stage_reviews(parsed: DataFrame) -> DataFrame:
    rating_text = F.trim(jstr("rating"))
    rating = F.when(rating_text.rlike(r"^[+-]?[0-9]+$"), rating_text.try_cast("bigint")).when(
        rating_text.rlike(r"^[+-]?[0-9]+\.0*$"), rating_text.try_cast("decimal(20,4)").cast("bigint")
    )
    typed = parsed.select(
        jstr("review_id").alias("review_id"),
        jstr("sku").alias("sku"),
        jstr("customer_id").alias("customer_id"),
        rating.alias("rating"),
        jstr("review_text").alias("review_text"),
        parse_ntz(jstr("created_at")).alias("created_at"),
        "_loaded_at",
        "_file_name",
        "_file_row_number",
    ).where(F.col("review_id").isNotNull())
    return dedupe_latest(typed, ["review_id"], LATEST_LOAD).drop("_file_name", "_file_row_number")


# Independent SQL (DuckDB dialect) for staging jobs; tests compare the jobs with it.
STAGE_CONTROL_TOTALS_SQL = """
SELECT business_date, store_id, txn_count, line_count, gross_amount, discount_amount, net_amount, _loaded_at
FROM pos_control
QUALIFY row_number() OVER (PARTITION BY business_date, store_id
                           ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
"""

STAGE_INVENTORY_SQL = """
SELECT snapshot_date, store_id, sku, opening_qty, _loaded_at
FROM inventory_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, store_id, sku
                           ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
"""

STAGE_ADS_SQL = r"""
WITH j AS (
  SELECT v::JSON AS j, _loaded_at, _file_name, _file_row_number FROM ad_stats
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT')
SELECT CASE WHEN regexp_full_match(trim(j->>'$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(j->>'$.date') AS DATE) END AS ad_date,
       lower(trim(j->>'$.platform')) AS platform, j->>'$.campaign_id' AS campaign_id, j->>'$.campaign_name' AS campaign_name,
       j->>'$.ad_id' AS ad_id, j->>'$.ad_name' AS ad_name, TRY_CAST(j->>'$.spend' AS DECIMAL(12,2)) AS spend,
       j->>'$.currency' AS currency, TRY_CAST(j->>'$.impressions' AS BIGINT) AS impressions,
       TRY_CAST(j->>'$.clicks' AS BIGINT) AS clicks, TRY_CAST(j->>'$.conversions' AS BIGINT) AS conversions, _loaded_at
FROM j
WHERE ad_date IS NOT NULL AND ad_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_date, ad_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
"""


def customers_cte(name: str, source: str, latest_only: bool = True) -> str:
    """SQL (DuckDB) staging CRM change lines of ``source``; one row per customer when ``latest_only``."""
    return f"""{name} AS (
  SELECT j->>'$.customer_id' AS customer_id, nullif(trim(j->>'$.loyalty_id'), '') AS loyalty_id,
         nullif(lower(trim(j->>'$.email')), '') AS email, j->>'$.phone' AS phone, j->>'$.first_name' AS first_name,
         j->>'$.last_name' AS last_name,
         CASE WHEN regexp_full_match(trim(j->>'$.birth_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim(j->>'$.birth_date') AS DATE) END AS birth_date,
         j->>'$.city' AS city, j->>'$.country_code' AS country_code, upper(trim(j->>'$.segment')) AS segment,
         upper(trim(j->>'$.loyalty_tier')) AS loyalty_tier, TRY_CAST(j->'$.marketing_consent' AS BOOLEAN) AS marketing_consent,
         try_strptime(trim(j->>'$.created_at'), '%Y-%m-%d %H:%M:%S') AS created_at,
         try_strptime(trim(j->>'$.updated_at'), '%Y-%m-%d %H:%M:%S') AS updated_at, _loaded_at, _file_name, _file_row_number
  FROM (SELECT v::JSON AS j, * FROM {source} WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT')
  WHERE j->>'$.customer_id' IS NOT NULL AND try_strptime(trim(j->>'$.updated_at'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
     {"AND row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, _loaded_at DESC) = 1" if latest_only else ""})"""


_CUSTOMER_COLUMNS = """customer_id, loyalty_id, email, phone, first_name, last_name, birth_date, city, country_code, segment,
       loyalty_tier, marketing_consent, created_at, updated_at, _loaded_at"""

STAGE_CUSTOMER_CHANGES_SQL = "WITH " + customers_cte("c", "customer_changes", latest_only=False) + f"""
SELECT {_CUSTOMER_COLUMNS} FROM c
"""

STAGE_CUSTOMERS_SQL = "WITH " + customers_cte("c", "customer_changes") + f"""
SELECT {_CUSTOMER_COLUMNS} FROM c
"""

STAGE_REVIEWS_SQL = r"""
WITH j AS (
  SELECT v::JSON AS j, _loaded_at, _file_name, _file_row_number FROM reviews
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT' AND v::JSON->>'$.review_id' IS NOT NULL)
SELECT j->>'$.review_id' AS review_id, j->>'$.sku' AS sku, j->>'$.customer_id' AS customer_id,
       CASE WHEN regexp_full_match(trim(j->>'$.rating'), '[+-]?[0-9]+') THEN TRY_CAST(trim(j->>'$.rating') AS BIGINT)
            WHEN regexp_full_match(trim(j->>'$.rating'), '[+-]?[0-9]+\.0*') THEN TRY_CAST(TRY_CAST(trim(j->>'$.rating') AS DECIMAL(20,4)) AS BIGINT)
       END AS rating,
       j->>'$.review_text' AS review_text,
       try_strptime(trim(j->>'$.created_at'), '%Y-%m-%d %H:%M:%S') AS created_at, _loaded_at
FROM j
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
"""
