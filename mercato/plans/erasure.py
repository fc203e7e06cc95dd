"""Deletion requests: find every raw record of some customers and blank who they are.

A customer is known by the customer id and by every loyalty id and email that the CRM ever
held. Dates, quantities and amounts stay, so sales totals do not change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.sources.json_feeds import LINEAGE, parsed_lines
from mercato.sources.tables import write_parquet

# How each feed names a person: the kind of identifier, its field, and all fields to blank.
PERSONAL_FIELDS = {
    "customer_changes": ("customer_id", "customer_id", ["customer_id", "loyalty_id", "email", "phone", "first_name", "last_name", "birth_date"]),
    "pos_lines": ("loyalty_id", "loyalty_id", ["loyalty_id"]),
    "order_lines": ("email", "customer_email", ["web_customer_id", "customer_email"]),
    "web_events": ("email", "customer_email", ["customer_email", "anonymous_id"]),
    "reviews": ("customer_id", "customer_id", ["customer_id"]),
}
CLEANED = {"customer_id": lambda v: v, "loyalty_id": F.trim, "email": lambda v: F.lower(F.trim(v))}


class RecordsLeft(Exception):
    """Rewritten feeds that still hold records of erased customers."""


def identifiers(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Every identifier of the customers in ``requests``: kind, value and customer_id.

    ``changes`` are all staged CRM records, old ones included.
    """
    own = changes.join(requests.select("customer_id").distinct(), "customer_id", "left_semi")
    named = [F.struct(F.lit(kind).alias("kind"), clean(F.col(kind)).alias("value")) for kind, clean in CLEANED.items()]
    return own.select("customer_id", F.inline(F.array(*named))).where("value != ''").distinct()


def with_person(feed: str, rows: DataFrame) -> DataFrame:
    """A feed's rows with ``_person``, the cleaned identifier or null. Lines that are not one JSON object are left out."""
    kind, field, _ = PERSONAL_FIELDS[feed]
    if "v" not in rows.columns:
        return rows.withColumn("_person", CLEANED[kind](F.col(field)))
    lines = parsed_lines(rows).where("_good")
    return lines.select(F.col("raw_text").alias("v"), *LINEAGE, CLEANED[kind](F.try_variant_get("_p", f"$.{field}", "string")).alias("_person"))


def find_records(feeds: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """One row for each raw row and customer it belongs to: feed, lineage, customer_id."""
    found = []
    for feed, rows in feeds.items():
        own = known.where(F.col("kind") == PERSONAL_FIELDS[feed][0]).select(F.col("value").alias("_person"), F.col("customer_id").alias("_owner"))
        matched = with_person(feed, rows).select("_person", *LINEAGE).join(own, "_person")
        found.append(matched.select(F.lit(feed).alias("feed"), *LINEAGE, F.col("_owner").alias("customer_id")))
    return reduce(DataFrame.unionByName, found)


def without_keys(text: Column, keys: list[str]) -> Column:
    """JSON text whose values of these keys are null; all else stays letter by letter.

    A quoted key right before a colon cannot lie inside a JSON string, where quotes are escaped.
    """
    value = r'(?:"(?:[^"\\]|\\.)*+"|[^\s,}\]"]++)'
    return F.regexp_replace(text, rf'("(?:{"|".join(keys)})"\s*:\s*){value}', "$1null")


def blanked(feed: str, rows: DataFrame, known: DataFrame) -> DataFrame:
    """The feed with all personal fields null in the rows that an identifier of ``known`` matches."""
    kind, _, fields = PERSONAL_FIELDS[feed]
    values = known.where(F.col("kind") == kind).select(F.col("value").alias("_key")).distinct().withColumn("_listed", F.lit(True))
    # Rows without an identifier get keys of their own, so that they do not meet in one task.
    key = F.coalesce("_person", F.concat(F.lit("\n"), F.xxhash64(*LINEAGE).cast("string")))
    marked = with_person(feed, rows).withColumn("_key", key).join(values, "_key", "left")
    if "v" in rows.columns:
        new = {"v": without_keys(F.col("v"), fields)}
    else:
        new = {f: F.lit(None).cast(rows.schema[f].dataType) for f in fields}
    return marked.select(*(F.when(F.col("_listed"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in rows.columns))


def erase_customers(feeds: dict[str, DataFrame], changes: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write the feeds anew under ``path`` without the customers in ``requests``.

    Returns the records that were theirs (see ``find_records``). The rewritten feeds are
    searched again for the same identifiers; anything found is an error.
    """
    spark = changes.sparkSession
    write_parquet(identifiers(changes, requests), f"{path}/identifiers")
    known = spark.read.parquet(f"{path}/identifiers")
    for feed, rows in feeds.items():
        write_parquet(blanked(feed, rows, known), f"{path}/{feed}.parquet")
    left = find_records({feed: spark.read.parquet(f"{path}/{feed}.parquet") for feed in feeds}, known).groupBy("feed").count().collect()
    if left:
        raise RecordsLeft(", ".join(f"{r['count']} in {r['feed']}" for r in left))
    return find_records(feeds, known)
