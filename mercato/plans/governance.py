"""Governed outputs: masked and row-filtered views, partner shares and clean-room tables.

These build restricted datasets for consumers; apply them last, after every
merge, since a pipeline that reads masked or filtered rows corrupts its merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.masking import CLEAR_ROLES, mask_date, mask_email, mask_phone, mask_text
from mercato.operators.joins import attach_scalars, member_join

# Row-access map: role and the region it may see.
ROLE_REGIONS = [
    ("ANALYST", "KE"),
    ("REGION_QA_MANAGER", "QA"),
    ("MARKETING", "KE"),
    ("MARKETING", "QA"),
    ("DATA_SCIENTIST", "KE"),
    ("DATA_SCIENTIST", "QA"),
]
SEE_ALL_ROLES = ("ENGINEER", "PARTNER_SHARE")

# Partner accounts and the brands whose sales they may see.
PARTNER_BRANDS = [
    ("PARTNER_01", "Torvalo"),
    ("PARTNER_01", "Minaru"),
    ("PARTNER_02", "Obeli"),
]

# Columns that hold personal data, by name, and the kind of data.
PII_COLUMNS = {
    "email": "email",
    "customer_email": "email",
    "phone": "phone",
    "first_name": "name",
    "last_name": "name",
    "birth_date": "birth_date",
}


def mask_pii(dim_customer: DataFrame, role: str = "ANALYST") -> DataFrame:
    cols = ["customer_sk", "customer_id", "email", "phone", "first_name", "last_name", "birth_date", "segment", "loyalty_tier", "valid_from"]
    if role.upper() in CLEAR_ROLES:
        return dim_customer.select(*cols)
    return dim_customer.select(
        "customer_sk", "customer_id",
        mask_email("email").alias("email"),
        mask_phone("phone").alias("phone"),
        mask_text("first_name").alias("first_name"),
        mask_text("last_name").alias("last_name"),
        mask_date("birth_date").alias("birth_date"),
        "segment", "loyalty_tier", "valid_from",
    )


def filter_by_region(fact: DataFrame, roles=("ANALYST",), role_regions=None) -> DataFrame:
    spark = fact.sparkSession
    roles = [r.upper() for r in roles]
    out = fact.select("sales_channel", "transaction_id", "line_no", "store_region", "net_amount")
    if any(r in SEE_ALL_ROLES for r in roles):
        return out
    mapping = spark.createDataFrame(role_regions or ROLE_REGIONS, "role string, region string")
    allowed = mapping.where(F.col("role").isin(*roles)).select(F.col("region").alias("store_region")).distinct()
    # the role map is a small seed table: a bounded broadcast
    return out.join(F.broadcast(allowed), "store_region", "left_semi").select(*out.columns)


def partner_weekly_sales(fact: DataFrame, dim_product: DataFrame, account: str = "PARTNER_01", partner_brands=None) -> DataFrame:
    spark = fact.sparkSession
    brands = spark.createDataFrame(partner_brands or PARTNER_BRANDS, "account string, brand string").where(
        F.col("account") == account
    ).select("brand")
    prods = dim_product.select("product_sk", "brand", "category").join(F.broadcast(brands), "brand", "left_semi")
    j = fact.select("product_sk", "sale_date", "store_region", "sales_channel", "transaction_id", "quantity", "net_amount").join(
        prods, "product_sk", "inner"
    )
    return j.groupBy(
        F.trunc("sale_date", "week").alias("week_start"), "brand", "category", "store_region", "sales_channel"
    ).agg(
        F.count_distinct("transaction_id").alias("baskets"),
        F.sum("quantity").cast("decimal(18,2)").alias("units"),
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"),
    )


def email_hash(email) -> F.Column:
    email = F.col(email) if isinstance(email, str) else email
    return F.sha2(F.lower(email), 256)


def cleanroom_customers(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, brand: str = "Torvalo", days: int = 90) -> DataFrame:
    """One row per person (hashed e-mail): coarse attributes and 90-day spend on one brand."""
    latest = fact.agg(F.max("sale_date").alias("_max"))
    window = fact.transform(lambda d: attach_scalars(d, latest)).where(F.col("sale_date") >= F.date_sub(F.col("_max"), days))
    people = dim_customer.where(F.col("email").isNotNull()).select("customer_sk", email_hash("email").alias("email_sha256"))
    lines = (
        member_join(window.select("customer_sk", "product_sk", "net_amount"), people, "customer_sk", "net_amount")
        .join(dim_product.select("product_sk", "brand"), "product_sk", "inner")
    )
    is_b = F.col("brand") == brand
    spend = lines.groupBy("email_sha256").agg(
        F.sum(F.when(is_b, F.col("net_amount"))).cast("decimal(18,2)").alias("brand_spend_90d"),
        F.coalesce(F.max(is_b), F.lit(False)).alias("bought_brand"),
    )
    current = (
        dim_customer.where(F.col("is_current") & F.col("email").isNotNull())
        .groupBy(email_hash("email").alias("email_sha256"))
        .agg(F.max_by(F.struct("segment", "country_code"), F.struct("valid_from", "customer_id")).alias("_c"))
    )
    return spend.join(current, "email_sha256", "left").select(
        "email_sha256", F.col("_c.segment").alias("segment"), F.col("_c.country_code").alias("country_code"),
        F.coalesce("brand_spend_90d", F.lit(0).cast("decimal(18,2)")).alias("brand_spend_90d"), "bought_brand",
    )


def cleanroom_overlap(customers: DataFrame, exposure: DataFrame, min_group: int = 50) -> DataFrame:
    """Exposure x buyers by (creative, segment); groups under ``min_group`` people fold
    into one NULL group, itself dropped when still under ``min_group``."""
    j = customers.join(exposure, "email_sha256", "inner")
    sizes = j.groupBy("creative", "segment").agg(F.count(F.lit(1)).alias("_n"))
    labelled = j.join(
        sizes, (j["creative"].eqNullSafe(sizes["creative"])) & (j["segment"].eqNullSafe(sizes["segment"])), "inner"
    ).select(j["*"], "_n")
    small = F.col("_n") < min_group
    relabelled = labelled.select(
        F.when(small, None).otherwise(F.col("creative")).alias("creative"),
        F.when(small, None).otherwise(F.col("segment")).alias("segment"),
        small.alias("_folded"),
        "bought_brand", "brand_spend_90d",
    )
    out = relabelled.groupBy("creative", "segment", "_folded").agg(
        F.count(F.lit(1)).alias("exposed"),
        F.count_if(F.col("bought_brand")).alias("buyers"),
        F.sum("brand_spend_90d").cast("decimal(18,2)").alias("spend"),
    ).where(F.col("exposed") >= min_group)
    return out.select(
        "creative", "segment", "exposed", "buyers",
        F.round(F.lit(100.0) * F.col("buyers") / F.col("exposed"), 1).cast("decimal(6,1)").alias("conversion_pct"),
        "spend",
    )


def tag_pii(mart: DataFrame) -> DataFrame:
    """Put the tags and masking policies of personal data on a mart's columns. A rebuilt
    table comes without them, so every build ends with this step."""
    for column in set(mart.columns) & set(PII_COLUMNS):
        policy = "mask_pii_date" if mart.schema[column].dataType.typeName() == "date" else "mask_pii_string"
        mart = mart.withMetadata(column, {"pii_type": PII_COLUMNS[column], "masking_policy": policy})
    return mart


def pii_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with personal data in each table, their masking policy if they are
    tagged, and how many rows hold a value. Tables without such columns give no row."""
    found = []
    for name, table in tables.items():
        columns = [c for c in table.columns if c in PII_COLUMNS]
        if not columns:
            continue
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in columns])
        rows = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(PII_COLUMNS[c]).alias("pii_type"),
                F.lit(table.schema[c].metadata.get("masking_policy")).cast("string").alias("masking_policy"),
                F.col(c).alias("filled_rows"),
            )
            for c in columns
        ]
        listed = counts.select("row_count", F.explode(F.array(*rows)).alias("c"))
        found.append(
            listed.select(
                F.lit(name).alias("table_name"), "c.column_name", "c.pii_type", "c.masking_policy", "row_count", "c.filled_rows"
            )
        )
    return reduce(DataFrame.unionByName, found)
