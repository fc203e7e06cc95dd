"""Typed loading of landed till (POS) files.

Each landed file is a group of raw string rows sharing ``_file_name``. Values
are trimmed; '' and the text NULL mean missing. A row fails when a non-NULL
value does not convert to its column type. Load modes:

* ``skip_file``: a file with any failing row loads nothing;
* ``continue``: every converting row loads; failing rows go to a quarantine.

Every file's outcome goes to a load ledger; a rerun skips files already in the
ledger unless forced. File verdicts come from one aggregate per file (partial
aggregation map-side), never from a window over a whole file, so one very
large file cannot pin a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import landed_text
from mercato.operators.joins import attach_scalars

# Till file columns in landed order, with the type each must convert to.
POS_COLUMNS = [
    ("transaction_id", "string"),
    ("line_no", "bigint"),
    ("store_id", "string"),
    ("sku", "string"),
    ("qty", "decimal(10,2)"),
    ("unit_price", "decimal(12,2)"),
    ("discount", "decimal(12,2)"),
    ("loyalty_id", "string"),
    ("sold_at", "timestamp_ntz"),
    ("promo_code", "string"),
    ("tender_type", "string"),
]
LINEAGE = ["dt", "_file_name", "_file_row_number", "_loaded_at"]

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _convert(text: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, failed flag) for a cleaned text value."""
    if type_name == "string":
        return text, F.lit(False)
    if type_name == "bigint":
        ok = text.rlike(_INT)
    elif type_name.startswith("decimal"):
        ok = text.rlike(_DEC)
    elif type_name == "timestamp_ntz":
        ok = text.rlike(_TS)
    else:
        raise ValueError(type_name)
    typed = F.when(ok, text.try_cast(type_name))
    failed = text.isNotNull() & typed.isNull()
    return typed, failed


def type_pos_rows(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``_fail_<col>`` flags and ``_raw_<col>`` text for every column."""
    cols = []
    for name, type_name in POS_COLUMNS:
        text = landed_text(F.col(name))
        typed, failed = _convert(text, type_name)
        cols += [typed.alias(name), failed.alias(f"_fail_{name}"), F.col(name).alias(f"_raw_{name}")]
    return raw.select(*cols, *LINEAGE)


def _first_failing_column() -> Column:
    expr = F.lit(None).cast("string")
    for name, _ in reversed(POS_COLUMNS):
        expr = F.when(F.col(f"_fail_{name}"), F.lit(name)).otherwise(expr)
    return expr


def _row_failed() -> Column:
    cond = F.lit(False)
    for name, _ in POS_COLUMNS:
        cond = cond | F.col(f"_fail_{name}")
    return cond


TYPED_COLUMNS = [n for n, _ in POS_COLUMNS] + LINEAGE


def bad_values(typed: DataFrame) -> DataFrame:
    """Every (file, row, column) whose non-NULL value fails its type (dry run)."""
    checks = F.array(
        *[
            F.when(F.col(f"_fail_{n}"), F.struct(F.lit(n).alias("error_column"), F.col(f"_raw_{n}").alias("raw_value")))
            for n, t in POS_COLUMNS
            if t != "string"
        ]
    )
    return (
        typed.where(_row_failed())
        .select("_file_name", "_file_row_number", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("e"))
        .select("_file_name", "_file_row_number", "e.error_column", "e.raw_value")
    )


def _skip_limit(mode: str) -> float | None:
    """Error-percentage limit of a ``skip_file_pct:<p>`` mode, else None."""
    return float(mode.split(":", 1)[1]) if mode.startswith("skip_file_pct:") else None


def file_outcomes(typed: DataFrame, mode: str = "skip_file") -> DataFrame:
    """One ledger row per file: status, rows seen, rows loaded, first error, last load time.

    Modes: ``skip_file`` (a file with any failing row loads nothing),
    ``skip_file_pct:<p>`` (a file loads nothing when more than p percent of its
    rows fail, else its good rows load), ``continue`` (good rows of every file
    load) and ``abort`` (any failing row anywhere loads nothing at all).
    """
    flagged = typed.select(
        "_file_name",
        "_file_row_number",
        "_loaded_at",
        _row_failed().alias("_failed"),
        _first_failing_column().alias("_col"),
    )
    agg = flagged.groupBy("_file_name").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.sum(F.col("_failed").cast("bigint")).alias("_bad"),
        F.min(F.when(F.col("_failed"), F.struct("_file_row_number", "_col"))).alias("_first"),
        F.max("_loaded_at").alias("last_load_time"),
    )
    limit = _skip_limit(mode)
    clean = F.col("_bad") == 0
    if mode == "skip_file":
        status = F.when(clean, "LOADED").otherwise("LOAD_FAILED")
        loaded = F.when(clean, F.col("rows_parsed")).otherwise(F.lit(0))
    elif limit is not None:
        over = F.col("_bad") * 100.0 > F.lit(limit) * F.col("rows_parsed")
        status = F.when(clean, "LOADED").when(over, "LOAD_FAILED").otherwise("PARTIALLY_LOADED")
        loaded = F.when(over, F.lit(0)).otherwise(F.col("rows_parsed") - F.col("_bad"))
    elif mode == "abort":
        any_bad = F.col("_any_bad")
        agg = agg.transform(lambda d: attach_scalars(d, d.agg((F.max("_bad") > 0).alias("_any_bad"))))
        status = F.when(any_bad, "ABORTED").otherwise("LOADED")
        loaded = F.when(any_bad, F.lit(0)).otherwise(F.col("rows_parsed"))
    else:
        status = F.when(clean, "LOADED").otherwise("PARTIALLY_LOADED")
        loaded = F.col("rows_parsed") - F.col("_bad")
    return agg.select(
        "_file_name",
        status.alias("status"),
        "rows_parsed",
        F.col("_bad").alias("rows_failed"),
        loaded.cast("bigint").alias("rows_loaded"),
        F.col("_first._col").alias("first_error"),
        "last_load_time",
    )


def accepted_rows(typed: DataFrame, mode: str = "skip_file") -> DataFrame:
    """Rows that load under ``mode`` (see ``file_outcomes``), typed, with lineage. Only the
    names of rejected files go to every worker; the rows stay where they are."""
    if mode == "continue":
        return typed.where(~_row_failed()).select(*TYPED_COLUMNS)
    if mode == "abort":
        verdict = typed.agg(F.max(_row_failed().cast("int")).alias("_any"))
        return typed.transform(lambda d: attach_scalars(d, verdict)).where(F.coalesce(F.col("_any"), F.lit(0)) == 0).select(*TYPED_COLUMNS)
    limit = _skip_limit(mode)
    if limit is not None:
        per_file = typed.groupBy("_file_name").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(_row_failed().cast("bigint")).alias("_bad")
        )
        rejected = per_file.where(F.col("_bad") * 100.0 > F.lit(limit) * F.col("_n")).select("_file_name")
        return typed.join(F.broadcast(rejected), "_file_name", "left_anti").where(~_row_failed()).select(*TYPED_COLUMNS)
    rejected = typed.where(_row_failed()).select("_file_name").distinct()
    return typed.join(F.broadcast(rejected), "_file_name", "left_anti").select(*TYPED_COLUMNS)


def quarantine(typed: DataFrame) -> DataFrame:
    """Failing rows of a continue-mode load: file, row, first failing column, raw text."""
    first = _first_failing_column()
    raw_of_first = F.lit(None).cast("string")
    for name, _ in reversed(POS_COLUMNS):
        raw_of_first = F.when(first == name, F.col(f"_raw_{name}")).otherwise(raw_of_first)
    return typed.where(_row_failed()).select(
        "_file_name", "_file_row_number", "_loaded_at", first.alias("error_column"), raw_of_first.alias("raw_value")
    )


def lenient_rows(typed: DataFrame) -> DataFrame:
    """In-place scan: nothing rejected, values that do not convert are NULL."""
    return typed.select(*TYPED_COLUMNS)


def files_to_load(landed_files: DataFrame, ledger: DataFrame | None, force: bool = False) -> DataFrame:
    """Landed files not yet in the ledger (by name); ``force`` returns all.

    A file of an aborted load was not taken in, so it stays eligible."""
    if force or ledger is None:
        return landed_files
    if "status" in ledger.columns:
        ledger = ledger.where(F.col("status") != "ABORTED")
    return landed_files.join(ledger.select("_file_name").distinct(), "_file_name", "left_anti")


def list_files(raw: DataFrame) -> DataFrame:
    """One row per landed file: name, business date, rows and first/last load time."""
    return raw.groupBy("_file_name").agg(
        F.min("dt").alias("dt"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("_loaded_at").alias("loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def select_files(files: DataFrame, pattern: str, loaded_since=None) -> DataFrame:
    """Files whose full name matches ``pattern`` (regex, anywhere) and loaded at or after a time."""
    out = files.where(F.col("_file_name").rlike(pattern))
    if loaded_since is not None:
        out = out.where(F.col("loaded_at") >= loaded_since)
    return out


# Independent SQL (DuckDB dialect) for the till-file load: typing, file verdicts and
# the accepted rows. Tests compare the jobs with it.
POS_TYPED_CTE = r"""
clean AS (
  SELECT _file_name, _file_row_number, _loaded_at, dt, line_no AS raw_line_no, qty AS raw_qty,
         unit_price AS raw_unit_price, discount AS raw_discount, sold_at AS raw_sold_at,
         CASE WHEN trim(transaction_id) IN ('', 'NULL') THEN NULL ELSE trim(transaction_id) END AS transaction_id,
         CASE WHEN trim(line_no) IN ('', 'NULL') THEN NULL ELSE trim(line_no) END AS t_line_no,
         CASE WHEN trim(store_id) IN ('', 'NULL') THEN NULL ELSE trim(store_id) END AS store_id,
         CASE WHEN trim(sku) IN ('', 'NULL') THEN NULL ELSE trim(sku) END AS sku,
         CASE WHEN trim(qty) IN ('', 'NULL') THEN NULL ELSE trim(qty) END AS t_qty,
         CASE WHEN trim(unit_price) IN ('', 'NULL') THEN NULL ELSE trim(unit_price) END AS t_unit_price,
         CASE WHEN trim(discount) IN ('', 'NULL') THEN NULL ELSE trim(discount) END AS t_discount,
         CASE WHEN trim(loyalty_id) IN ('', 'NULL') THEN NULL ELSE trim(loyalty_id) END AS loyalty_id,
         CASE WHEN trim(sold_at) IN ('', 'NULL') THEN NULL ELSE trim(sold_at) END AS t_sold_at,
         CASE WHEN trim(promo_code) IN ('', 'NULL') THEN NULL ELSE trim(promo_code) END AS promo_code,
         CASE WHEN trim(tender_type) IN ('', 'NULL') THEN NULL ELSE trim(tender_type) END AS tender_type
  FROM pos_lines),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_line_no, '[+-]?[0-9]+') THEN TRY_CAST(t_line_no AS BIGINT) END AS line_no,
    CASE WHEN regexp_full_match(t_qty, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(t_qty AS DECIMAL(10,2)) END AS qty,
    CASE WHEN regexp_full_match(t_unit_price, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(t_unit_price AS DECIMAL(12,2)) END AS unit_price,
    CASE WHEN regexp_full_match(t_discount, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(t_discount AS DECIMAL(12,2)) END AS discount,
    try_strptime(t_sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at
  FROM clean),
flagged AS (
  SELECT *,
    (t_line_no IS NOT NULL AND line_no IS NULL) AS f_line_no,
    (t_qty IS NOT NULL AND qty IS NULL) AS f_qty,
    (t_unit_price IS NOT NULL AND unit_price IS NULL) AS f_unit_price,
    (t_discount IS NOT NULL AND discount IS NULL) AS f_discount,
    (t_sold_at IS NOT NULL AND sold_at IS NULL) AS f_sold_at
  FROM typed),
verdict AS (
  SELECT *, f_line_no OR f_qty OR f_unit_price OR f_discount OR f_sold_at AS failed,
    CASE WHEN f_line_no THEN 'line_no' WHEN f_qty THEN 'qty' WHEN f_unit_price THEN 'unit_price'
         WHEN f_discount THEN 'discount' WHEN f_sold_at THEN 'sold_at' END AS first_col
  FROM flagged),
loaded AS (
  SELECT * FROM verdict WHERE _file_name NOT IN (SELECT _file_name FROM verdict WHERE failed))
"""

LOAD_AUDIT_SQL = "WITH " + POS_TYPED_CTE + r"""
SELECT _file_name,
       CASE WHEN count(*) FILTER (WHERE failed) = 0 THEN 'LOADED' ELSE 'LOAD_FAILED' END AS status,
       count(*) AS rows_parsed,
       CASE WHEN count(*) FILTER (WHERE failed) = 0 THEN count(*) ELSE 0 END AS rows_loaded,
       arg_min(first_col, _file_row_number) FILTER (WHERE failed) AS first_error,
       max(_loaded_at) AS last_load_time
FROM verdict GROUP BY _file_name
"""

STAGE_POS_LINES_SQL = "WITH " + POS_TYPED_CTE + r"""
SELECT transaction_id, line_no, store_id, sku, qty AS quantity, unit_price,
       coalesce(discount, 0)::DECIMAL(12,2) AS discount_amount, loyalty_id, sold_at,
       CAST(sold_at AS DATE) AS sale_date, promo_code, upper(trim(tender_type)) AS tender_type,
       coalesce(starts_with(transaction_id, 'R-'), false) AS is_return, _file_name, _loaded_at
FROM loaded
WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, line_no
                           ORDER BY _loaded_at DESC, _file_name DESC, _file_row_number DESC) = 1
"""

SCAN_LANDING_SQL = "WITH " + POS_TYPED_CTE + r"""
SELECT dt, store_id, count(*) AS line_count,
       coalesce(sum(CASE WHEN qty IS NOT NULL AND unit_price IS NOT NULL
                         THEN qty * unit_price - coalesce(discount, 0) END), 0)::DECIMAL(18,2) AS net_amount
FROM verdict WHERE dt BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'
GROUP BY dt, store_id
"""

CHECK_UNIQUE_KEYS_SQL = "WITH " + POS_TYPED_CTE + r"""
SELECT transaction_id, line_no, count(*) AS copies, list_sort(list_distinct(list(_file_name))) AS files
FROM loaded WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
GROUP BY transaction_id, line_no HAVING count(*) > 1
"""
