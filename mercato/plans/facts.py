"""Facts of the star schema: sales lines, daily inventory and ad performance.

Dimension lookups are as-of joins on the natural key (the version valid at the
event time). Rows without a key (anonymous shoppers) bypass the join and take
the unknown member, so the NULL key never concentrates in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.keys import date_key, packed_key, surrogate_key, unpacked_key
from mercato.operators.joins import as_of_join, attach_scalars, lookup_or_default, salted_key
from mercato.functions.channels import channel_code
from mercato.sources.landing import STAGE_POS_LINES_SQL

UNIFIED_COLUMNS = [
    "sales_channel", "transaction_id", "line_no", "store_id", "sku", "quantity", "unit_price", "discount_amount",
    "promo_code", "sold_at", "region_override", "customer_id", "_loaded_at",
]

FCT_SALES_COLUMNS = [
    "sales_line_key", "sales_channel", "transaction_id", "line_no", "date_key", "sale_date", "sold_at", "store_sk",
    "store_id", "store_region", "product_sk", "sku", "customer_sk", "customer_id", "promotion_sk", "quantity",
    "unit_price", "gross_amount", "discount_amount", "net_amount", "cost_amount", "margin_amount", "is_return",
    "_loaded_at",
]


def _resolve(lines: DataFrame, identity: DataFrame, identifier_type: str, value_col: str) -> DataFrame:
    """Left join to the identity map on one identifier type (NULL values salted, never matching)."""
    ids = identity.where(F.col("identifier_type") == identifier_type).select(
        F.col("identifier_value").alias("_idv"), F.col("customer_id").alias("_cid"), *(c for c in identity.columns if c == "_versions")
    )
    keyed = lines.withColumn("_k", salted_key(F.col(value_col), F.col("transaction_id"), F.col("line_no")))
    return keyed.join(ids, keyed["_k"] == ids["_idv"], "left").drop("_idv", "_k")


def unify_sales(pos: DataFrame, orders: DataFrame, identity: DataFrame, dim_customer: DataFrame | None = None) -> DataFrame:
    """Store and online lines in one shape, customer resolved by loyalty id or e-mail.

    With ``dim_customer``, the same lookup adds customer_sk, the customer's version valid at
    sale time ('-1' if there is none), so that lines are not shuffled again to find it.
    """
    if dim_customer is not None:
        version = F.struct("valid_from", "valid_to", packed_key("customer_sk").alias("sk"))
        versions = dim_customer.where(F.col("customer_id") != "-1").groupBy("customer_id").agg(F.collect_list(version).alias("_versions"))
        identity = identity.join(versions, "customer_id", "left")
    store = pos.select(
        F.lit("STORE").alias("sales_channel"),
        "transaction_id", "line_no", "store_id", "sku", "quantity", "unit_price", "discount_amount", "promo_code",
        "sold_at",
        F.lit(None).cast("string").alias("region_override"),
        "_loaded_at",
        F.col("loyalty_id").alias("_match"),
    )
    returned = F.col("order_status") == "RETURNED"
    online = orders.where(~F.col("order_status").eqNullSafe(F.lit("CANCELLED"))).select(
        F.lit("ONLINE").alias("sales_channel"),
        F.col("order_id").alias("transaction_id"),
        F.col("order_line").alias("line_no"),
        F.lit("ONLINE").alias("store_id"),
        "sku",
        F.when(returned, -F.col("quantity")).otherwise(F.col("quantity")).cast("decimal(10,2)").alias("quantity"),
        "unit_price",
        F.when(returned, -F.col("discount_amount")).otherwise(F.col("discount_amount")).cast("decimal(12,2)").alias(
            "discount_amount"
        ),
        F.lit(None).cast("string").alias("promo_code"),
        F.col("ordered_at").alias("sold_at"),
        F.col("ship_country").alias("region_override"),
        "_loaded_at",
        F.col("customer_email").alias("_match"),
    )
    s = _resolve(store, identity, "LOYALTY_ID", "_match")
    o = _resolve(online, identity, "EMAIL", "_match")
    lines = s.unionByName(o).withColumn("customer_id", F.col("_cid"))
    if dim_customer is None:
        return lines.select(*UNIFIED_COLUMNS)
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col("sold_at")) & (F.col("sold_at") < v["valid_to"]))
    return lines.select(*UNIFIED_COLUMNS, F.coalesce(F.get(valid, F.lit(0))["sk"], packed_key(F.lit("-1"))).alias("customer_sk"))


def fct_sales_line(unified: DataFrame, dim_product: DataFrame, dim_store: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Line-grain sales fact with money measures and the dimension versions valid at sale time.
    ``unified`` comes from ``unify_sales`` with customer versions."""
    f = unified.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit("-1")))
    f = as_of_join(
        f, dim_product.where(F.col("product_sk") != "-1"), "sku", "sku", "sold_at",
        {"product_sk": "product_sk", "unit_cost": "_unit_cost"}, {"product_sk": "-1"}, copies=8,
    )
    f = lookup_or_default(
        f, dim_store, "store_id", "store_id", {"store_sk": "store_sk", "region": "_region"}, small=True
    )
    promos = dim_promotion.select("promo_code", "promotion_sk")
    none_sk = promos.where(F.col("promo_code") == "NONE").select(F.col("promotion_sk").alias("_none_sk"))
    f = lookup_or_default(f, promos, "promo_code", "promo_code", {"promotion_sk": "promotion_sk"}, small=True)
    f = f.transform(lambda d: attach_scalars(d, none_sk)).withColumn("promotion_sk", F.coalesce("promotion_sk", "_none_sk"))
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(14,2)")
    cost = F.coalesce((F.col("quantity") * F.col("_unit_cost")).cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)"))
    f = (
        f.withColumn("gross_amount", gross)
        .withColumn("discount_amount", F.col("discount_amount").cast("decimal(14,2)"))
        .withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).cast("decimal(14,2)"))
        .withColumn("cost_amount", cost)
        .withColumn("margin_amount", (F.col("net_amount") - F.col("cost_amount")).cast("decimal(14,2)"))
    )
    return f.select(
        surrogate_key("sales_channel", "transaction_id", "line_no").alias("sales_line_key"),
        "sales_channel", "transaction_id", "line_no",
        date_key("sold_at").alias("date_key"),
        F.to_date("sold_at").alias("sale_date"),
        "sold_at", "store_sk", "store_id",
        F.coalesce(F.col("_region"), F.col("region_override")).alias("store_region"),
        "product_sk", "sku", unpacked_key("customer_sk").alias("customer_sk"), "customer_id", "promotion_sk",
        F.col("quantity").cast("decimal(10,2)").alias("quantity"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        "gross_amount", "discount_amount", "net_amount", "cost_amount", "margin_amount",
        (F.col("quantity") < 0).alias("is_return"),
        "_loaded_at",
    )


def fct_inventory_daily(inventory: DataFrame, fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Closing stock = opening count minus that day's store units (returns add back)."""
    sold = (
        fact.where(F.col("sales_channel") == "STORE")
        .groupBy("store_id", "sku", F.col("sale_date").alias("snapshot_date"))
        .agg(F.sum("quantity").cast("decimal(18,2)").alias("units_sold"))
    )
    inv = inventory.join(sold, ["snapshot_date", "store_id", "sku"], "left").withColumn(
        "units_sold", F.coalesce(F.col("units_sold"), F.lit(0).cast("decimal(18,2)"))
    )
    inv = inv.withColumn("_midnight", F.col("snapshot_date").cast("timestamp_ntz"))
    inv = as_of_join(
        inv, dim_product.where(F.col("product_sk") != "-1"), "sku", "sku", "_midnight",
        {"product_sk": "product_sk"}, {"product_sk": "-1"},
    )
    inv = lookup_or_default(inv, dim_store, "store_id", "store_id", {"region": "store_region"})
    return inv.select(
        "snapshot_date",
        date_key("snapshot_date").alias("date_key"),
        "store_id", "store_region", "sku", "product_sk", "opening_qty", "units_sold",
        (F.col("opening_qty").cast("decimal(18,2)") - F.col("units_sold")).cast("decimal(18,2)").alias("closing_qty"),
    )


def fct_ad_performance(ads: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    f = lookup_or_default(
        ads, dim_campaign.where(F.col("campaign_sk") != "-1"), "campaign_id", "campaign_id",
        {"campaign_sk": "campaign_sk"}, {"campaign_sk": "-1"},
    )
    return f.select(
        "ad_date",
        date_key("ad_date").alias("date_key"),
        "ad_id", "campaign_id", "campaign_sk",
        channel_code("platform").alias("channel_code"),
        "spend", "impressions", "clicks", "conversions",
    )



# Independent SQL (DuckDB dialect) for the sales fact: staging of every input feed,
# identity, Type 2 dimensions and the as-of lookups, written independently of the
# DataFrame jobs, with the same key recipes (MD5 over pipe-joined text).
FCT_SALES_LINE_CTES = r"""
stg_pos AS (""" + STAGE_POS_LINES_SQL + r"""),
stg_orders AS (
  SELECT order_id, order_line, nullif(lower(trim(customer_email)), '') AS customer_email, sku,
         qty::DECIMAL(10,2) AS quantity, unit_price::DECIMAL(12,2) AS unit_price,
         coalesce(discount, 0)::DECIMAL(12,2) AS discount_amount, ordered_at, upper(trim(order_status)) AS order_status,
         ship_country, _loaded_at
  FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_id, order_line ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1),
cust_json AS (
  SELECT v::JSON AS j, _loaded_at, _file_name, _file_row_number FROM customer_changes
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'),
stg_cc AS (
  SELECT j->>'$.customer_id' AS customer_id,
         nullif(trim(j->>'$.loyalty_id'), '') AS loyalty_id,
         nullif(lower(trim(j->>'$.email')), '') AS email,
         upper(trim(j->>'$.segment')) AS segment, upper(trim(j->>'$.loyalty_tier')) AS loyalty_tier,
         j->>'$.city' AS city, j->>'$.country_code' AS country_code, j->>'$.first_name' AS first_name,
         j->>'$.last_name' AS last_name, j->>'$.phone' AS phone,
         CASE WHEN regexp_full_match(trim(j->>'$.birth_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(j->>'$.birth_date') AS DATE) END AS birth_date,
         TRY_CAST(j->'$.marketing_consent' AS BOOLEAN) AS marketing_consent,
         try_strptime(trim(j->>'$.updated_at'), '%Y-%m-%d %H:%M:%S') AS updated_at, _loaded_at
  FROM cust_json
  WHERE j->>'$.customer_id' IS NOT NULL AND try_strptime(trim(j->>'$.updated_at'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1),
stg_cust AS (
  SELECT * FROM stg_cc QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, _loaded_at DESC) = 1),
ev_json AS (
  SELECT v::JSON AS j, _loaded_at, _file_name, _file_row_number FROM web_events
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT' AND v::JSON->>'$.event_id' IS NOT NULL),
stg_ev AS (
  SELECT j->>'$.event_id' AS event_id, nullif(lower(trim(j->>'$.customer_email')), '') AS email,
         try_strptime(trim(j->>'$.event_ts'), '%Y-%m-%d %H:%M:%S') AS event_ts, j->>'$.event_type' AS event_type,
         j->>'$.channel' AS channel, j->>'$.utm_campaign' AS utm_campaign
  FROM ev_json
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1),
identity AS (
  SELECT customer_id, 'LOYALTY_ID' AS t, loyalty_id AS v FROM stg_cust WHERE loyalty_id IS NOT NULL
  UNION ALL SELECT customer_id, 'EMAIL', email FROM stg_cust WHERE email IS NOT NULL
  UNION ALL SELECT 'G-' || substr(md5(e), 1, 10), 'EMAIL', e FROM (
     SELECT customer_email AS e FROM stg_orders UNION SELECT email FROM stg_ev) g
  WHERE e IS NOT NULL AND e NOT IN (SELECT email FROM stg_cust WHERE email IS NOT NULL)),
cust_hashed AS (
  SELECT customer_id, updated_at, segment, loyalty_tier, city, country_code,
         md5(concat_ws('|', coalesce(segment, ''), coalesce(loyalty_tier, ''), coalesce(city, ''), coalesce(country_code, ''))) AS h
  FROM stg_cc),
cust_kept AS (
  SELECT * FROM cust_hashed
  QUALIFY lag(h) OVER (PARTITION BY customer_id ORDER BY updated_at) IS DISTINCT FROM h),
cust_versions AS (
  SELECT customer_id,
         CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) = 1 THEN TIMESTAMP '1900-01-01' ELSE updated_at END AS valid_from,
         coalesce(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at), TIMESTAMP '9999-12-31') AS valid_to
  FROM cust_kept
  UNION ALL
  SELECT DISTINCT customer_id, TIMESTAMP '1900-01-01', TIMESTAMP '9999-12-31' FROM identity WHERE customer_id LIKE 'G-%'),
prod_stg AS (
  SELECT * FROM product_changes
  QUALIFY row_number() OVER (PARTITION BY sku, updated_at ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1),
prod_hashed AS (
  SELECT sku, updated_at, unit_cost,
         md5(concat_ws('|', coalesce(product_name, ''), coalesce(category, ''), coalesce(subcategory, ''), coalesce(brand, ''),
                       coalesce(unit_cost::VARCHAR, ''), coalesce(list_price::VARCHAR, ''))) AS h
  FROM prod_stg),
prod_kept AS (
  SELECT * FROM prod_hashed QUALIFY lag(h) OVER (PARTITION BY sku ORDER BY updated_at) IS DISTINCT FROM h),
prod_versions AS (
  SELECT sku, unit_cost,
         CASE WHEN row_number() OVER (PARTITION BY sku ORDER BY updated_at) = 1 THEN TIMESTAMP '1900-01-01' ELSE updated_at END AS valid_from,
         coalesce(lead(updated_at) OVER (PARTITION BY sku ORDER BY updated_at), TIMESTAMP '9999-12-31') AS valid_to
  FROM prod_kept),
stores AS (
  SELECT store_id, region FROM store_changes
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC, _loaded_at DESC, _file_name DESC) = 1
  UNION ALL SELECT 'ONLINE', NULL),
unified AS (
  SELECT 'STORE' AS sales_channel, p.transaction_id, p.line_no, p.store_id, p.sku, p.quantity, p.unit_price,
         p.discount_amount, p.promo_code, p.sold_at, NULL::VARCHAR AS region_override, i.customer_id, p._loaded_at
  FROM stg_pos p LEFT JOIN identity i ON i.t = 'LOYALTY_ID' AND i.v = p.loyalty_id
  UNION ALL
  SELECT 'ONLINE', o.order_id, o.order_line, 'ONLINE', o.sku,
         CASE WHEN o.order_status = 'RETURNED' THEN -o.quantity ELSE o.quantity END,
         o.unit_price,
         CASE WHEN o.order_status = 'RETURNED' THEN -o.discount_amount ELSE o.discount_amount END,
         NULL, o.ordered_at, o.ship_country, i.customer_id, o._loaded_at
  FROM stg_orders o LEFT JOIN identity i ON i.t = 'EMAIL' AND i.v = o.customer_email
  WHERE o.order_status IS DISTINCT FROM 'CANCELLED'),
fact AS (
  SELECT u.sales_channel, u.transaction_id, u.line_no, u.sold_at, CAST(u.sold_at AS DATE) AS sale_date, u.store_id,
         s.store_id IS NOT NULL AS store_known, u.promo_code, u.unit_price, u.discount_amount,
         coalesce(s.region, u.region_override) AS store_region, u.sku, coalesce(u.customer_id, '-1') AS customer_id,
         cv.valid_from AS customer_valid_from, pv.valid_from AS product_valid_from,
         u.quantity, (u.quantity * u.unit_price)::DECIMAL(14,2) AS gross_amount,
         ((u.quantity * u.unit_price)::DECIMAL(14,2) - u.discount_amount)::DECIMAL(14,2) AS net_amount,
         coalesce((u.quantity * pv.unit_cost)::DECIMAL(14,2), 0)::DECIMAL(14,2) AS cost_amount,
         u.quantity < 0 AS is_return, u._loaded_at
  FROM unified u
  LEFT JOIN stores s ON s.store_id = u.store_id
  LEFT JOIN prod_versions pv ON pv.sku = u.sku AND pv.valid_from <= u.sold_at AND u.sold_at < pv.valid_to
  LEFT JOIN cust_versions cv ON cv.customer_id = u.customer_id AND cv.valid_from <= u.sold_at AND u.sold_at < cv.valid_to)
"""


FCT_SALES_LINE_SQL = "WITH " + FCT_SALES_LINE_CTES + """
SELECT md5(concat_ws('|', sales_channel, transaction_id, line_no::VARCHAR)) AS sales_line_key,
       sales_channel, transaction_id, line_no, strftime(sold_at, '%Y%m%d')::BIGINT AS date_key, sale_date, sold_at,
       CASE WHEN store_known THEN md5(store_id) END AS store_sk, store_id, store_region,
       CASE WHEN product_valid_from IS NULL THEN '-1'
            ELSE md5(concat_ws('|', sku, strftime(product_valid_from, '%Y-%m-%d %H:%M:%S.%g'))) END AS product_sk,
       sku,
       CASE WHEN customer_valid_from IS NULL THEN '-1'
            ELSE md5(concat_ws('|', customer_id, strftime(customer_valid_from, '%Y-%m-%d %H:%M:%S.%g'))) END AS customer_sk,
       customer_id,
       md5(CASE WHEN promo_code IN ('PROMO10', 'WEEKEND15', 'LOYAL20', 'FLASH25', 'NONE') THEN promo_code ELSE 'NONE' END) AS promotion_sk,
       quantity, unit_price, gross_amount, discount_amount::DECIMAL(14,2) AS discount_amount, net_amount, cost_amount,
       (net_amount - cost_amount)::DECIMAL(14,2) AS margin_amount, is_return, _loaded_at
FROM fact
"""
