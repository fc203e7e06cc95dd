"""Customer identity: map every known identifier to one customer.

Exact matching only. CRM customers contribute their id, loyalty id and current
e-mail; e-mails seen on orders or web events that match no current CRM e-mail
become guest customers keyed by a hash of the e-mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def guest_id(email) -> F.Column:
    """'G-' and the first 10 hex digits of the MD5 of the normalised e-mail."""
    email = F.col(email) if isinstance(email, str) else email
    return F.concat(F.lit("G-"), F.substring(F.md5(email), 1, 10))


def resolve_identity(customers: DataFrame, order_emails: DataFrame, event_emails: DataFrame) -> DataFrame:
    """(customer_id, identifier_type, identifier_value, customer_source) rows.

    ``customers`` is the current CRM record per customer; the e-mail inputs
    are single ``email`` columns, already normalised.
    """

    def crm(type_name: str, col: str) -> DataFrame:
        return customers.where(F.col(col).isNotNull()).select(
            "customer_id",
            F.lit(type_name).alias("identifier_type"),
            F.col(col).alias("identifier_value"),
            F.lit("CRM").alias("customer_source"),
        )

    crm_rows = crm("CUSTOMER_ID", "customer_id").unionByName(crm("LOYALTY_ID", "loyalty_id")).unionByName(
        crm("EMAIL", "email")
    )
    seen = order_emails.select("email").unionByName(event_emails.select("email")).where(F.col("email").isNotNull()).distinct()
    crm_emails = customers.where(F.col("email").isNotNull()).select("email")
    guests = seen.join(crm_emails, "email", "left_anti").select(
        guest_id("email").alias("customer_id"),
        F.lit("EMAIL").alias("identifier_type"),
        F.col("email").alias("identifier_value"),
        F.lit("GUEST").alias("customer_source"),
    )
    return crm_rows.unionByName(guests).distinct()


def duplicate_identifiers(identity: DataFrame) -> DataFrame:
    """Identifier values claimed by more than one customer (reported, not enforced)."""
    return (
        identity.groupBy("identifier_type", "identifier_value")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where("customers > 1")
    )
