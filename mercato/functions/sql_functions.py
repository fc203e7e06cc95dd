"""The column helpers as SQL functions, for users who write Spark SQL.

They are SQL-bodied temporary functions, so they stay inside Catalyst and
whole-stage code generation like built-ins (no Python worker per row).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "normalise_phone": """(p STRING) RETURNS STRING RETURN
        CASE WHEN regexp_replace(p, '[^0-9]', '') = '' THEN NULL ELSE concat('+', regexp_replace(p, '[^0-9]', '')) END""",
    "margin_pct": """(net DECIMAL(14,2), cost DECIMAL(14,2)) RETURNS DOUBLE RETURN
        CASE WHEN net = 0 THEN NULL ELSE bround(try_divide(CAST(net - cost AS DOUBLE), CAST(net AS DOUBLE)), 4) END""",
    "mask_email": """(e STRING) RETURNS STRING RETURN
        CASE WHEN e IS NULL THEN NULL WHEN instr(e, '@') > 0 THEN concat('*****', substr(e, instr(e, '@'))) ELSE '*****' END""",
    "guest_id": """(e STRING) RETURNS STRING RETURN concat('G-', substr(md5(e), 1, 10))""",
}


def register(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in this session; returns their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
