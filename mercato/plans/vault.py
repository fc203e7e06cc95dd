"""Insert-only Data Vault structures for customers and store sales, and a change feed.

Hubs, links and satellites only ever gain rows: a rerun over the same or more
data appends unseen keys and never rewrites existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.keys import binary_hash_key
from mercato.operators.merge import insert_missing
from mercato.plans.staging import customers_cte

SAT_ATTRS = ["segment", "loyalty_tier", "city", "country_code", "email"]


def hub_key(customer_id) -> F.Column:
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.unhex(F.md5(F.upper(F.trim(c))))


def hub_customer_rows(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(F.min("_loaded_at").alias("load_ts")).select(
        hub_key("customer_id").alias("hub_key"), "customer_id", "load_ts", F.lit("CRM").alias("record_source")
    )


def vault_hub_customer(changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    new = hub_customer_rows(changes)
    return new if existing is None else insert_missing(existing, new, ["customer_id"])


def satellite_customer_rows(changes: DataFrame) -> DataFrame:
    diff = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SAT_ATTRS]))
    return changes.select(
        hub_key("customer_id").alias("hub_key"), "customer_id", "updated_at", *SAT_ATTRS,
        diff.alias("hash_diff"), F.col("_loaded_at").alias("load_ts"),
    )


def vault_satellite_customer(changes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    new = satellite_customer_rows(changes)
    sat = new if existing is None else insert_missing(existing, new, ["customer_id", "updated_at"])
    latest = sat.groupBy("customer_id").agg(F.max("updated_at").alias("_latest"))
    cols = sat.columns
    return sat.join(latest, "customer_id").select(*cols, (F.col("updated_at") == F.col("_latest")).alias("is_latest"))


def vault_link_sale(lines: DataFrame, customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    loyal = lines.where(F.col("loyalty_id").isNotNull()).select("transaction_id", "line_no", "sku", "loyalty_id")
    j = loyal.join(customers.where(F.col("loyalty_id").isNotNull()).select("loyalty_id", "customer_id"), "loyalty_id", "inner")
    new = j.select(
        binary_hash_key("transaction_id", "line_no", "customer_id", "sku").alias("link_key"),
        "transaction_id", "line_no", "customer_id", "sku",
    ).distinct()
    return new if existing is None else insert_missing(existing, new, ["transaction_id", "line_no", "customer_id"])


CHANGE_COLUMNS = ["email", "segment", "loyalty_tier", "city", "marketing_consent", "updated_at"]


def change_feed(before: DataFrame, after: DataFrame, key: str, compare_cols, out_cols=CHANGE_COLUMNS) -> DataFrame:
    """Net changes between two versions of a keyed table; an update is a DELETE of the
    old row and an INSERT of the new one, both flagged ``is_update``."""
    b = before.select(key, *[F.col(c).alias(f"b_{c}") for c in compare_cols], F.lit(True).alias("_b"))
    a = after.select(key, *[F.col(c).alias(f"a_{c}") for c in compare_cols], F.lit(True).alias("_a"))
    j = b.join(a, key, "full_outer")
    same = F.lit(True)
    for c in compare_cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    changed = j.where(~(both & same))
    dele = changed.where(F.col("_b").isNotNull()).select(
        key, F.lit("DELETE").alias("change_action"), both.alias("is_update"), *[F.col(f"b_{c}").alias(c) for c in out_cols]
    )
    ins = changed.where(F.col("_a").isNotNull()).select(
        key, F.lit("INSERT").alias("change_action"), both.alias("is_update"), *[F.col(f"a_{c}").alias(c) for c in out_cols]
    )
    return dele.unionByName(ins)


def _on_fact(select: str) -> str:
    from mercato.plans.facts import FCT_SALES_LINE_CTES

    return "WITH " + FCT_SALES_LINE_CTES + select


# Independent SQL (DuckDB dialect) for the customer hub; tests compare the job with it.
VAULT_HUB_CUSTOMER_SQL = _on_fact("""
SELECT unhex(md5(upper(trim(customer_id)))) AS hub_key, customer_id, min(_loaded_at) AS load_ts, 'CRM' AS record_source
FROM stg_cc GROUP BY customer_id
""")


CHANGE_FEED_CUSTOMERS_SQL = "WITH " + customers_cte(
    "b", "(SELECT * FROM customer_changes WHERE _loaded_at < TIMESTAMPTZ '2025-02-01 00:00:00+00')"
) + ", " + customers_cte("a", "customer_changes") + """,
changed AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL AS both_sides,
         b.customer_id IS NOT NULL AS has_b, a.customer_id IS NOT NULL AS has_a,
         b.email AS b_email, b.segment AS b_segment, b.loyalty_tier AS b_tier, b.city AS b_city, b.marketing_consent AS b_consent, b.updated_at AS b_upd,
         a.email AS a_email, a.segment AS a_segment, a.loyalty_tier AS a_tier, a.city AS a_city, a.marketing_consent AS a_consent, a.updated_at AS a_upd
  FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
  WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR
        (a.loyalty_id, a.email, a.phone, a.first_name, a.last_name, a.birth_date, a.city, a.country_code, a.segment,
         a.loyalty_tier, a.marketing_consent, a.created_at, a.updated_at) IS DISTINCT FROM
        (b.loyalty_id, b.email, b.phone, b.first_name, b.last_name, b.birth_date, b.city, b.country_code, b.segment,
         b.loyalty_tier, b.marketing_consent, b.created_at, b.updated_at))
SELECT customer_id, 'DELETE' AS change_action, both_sides AS is_update, b_email, b_segment, b_tier, b_city, b_consent, b_upd
FROM changed WHERE has_b
UNION ALL
SELECT customer_id, 'INSERT', both_sides, a_email, a_segment, a_tier, a_city, a_consent, a_upd
FROM changed WHERE has_a
"""
