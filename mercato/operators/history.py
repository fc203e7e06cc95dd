"""Type 2 (slowly changing) history.

* ``scd2_from_changes`` builds versions from an append-only change feed.
* ``apply_snapshot`` merges a snapshot of current records into an existing
  history (close changed versions, open new ones), idempotently.
* ``snapshot_by_check`` / ``snapshot_by_timestamp`` build history the way a
  periodic snapshot job would, by column comparison or by ``updated_at``.

Every window partitions by the natural key only, so the work spreads over
keys; versions are half-open ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.keys import attribute_hash

BEGINNING = "1900-01-01 00:00:00"
END_OF_TIME = "9999-12-31 00:00:00"


def ts_ntz(text: str):
    return F.lit(text).cast("timestamp_ntz")


def scd2_from_changes(
    changes: DataFrame, key: str, changed_at: str, tracked: Sequence[str], first_from_beginning: bool = True
) -> DataFrame:
    """Versions from change records: a record equal to its predecessor on ``tracked``
    (NULL and '' alike) is dropped; the first version starts at 1900-01-01 (or at its
    own change time), ``valid_to`` is the next kept change or 9999-12-31."""
    w = Window.partitionBy(key).orderBy(F.col(changed_at))
    hashed = changes.withColumn("attr_hash", attribute_hash(*tracked))
    kept = (
        hashed.withColumn("_prev_hash", F.lag("attr_hash").over(w))
        .where(~F.col("_prev_hash").eqNullSafe(F.col("attr_hash")))
        .drop("_prev_hash")
    )
    first = F.row_number().over(w) == 1
    start = ts_ntz(BEGINNING) if first_from_beginning else F.col(changed_at)
    versions = kept.withColumn("valid_from", F.when(first, start).otherwise(F.col(changed_at))).withColumn(
        "valid_to", F.coalesce(F.lead(changed_at).over(w), ts_ntz(END_OF_TIME))
    )
    return versions.withColumn("is_current", F.col("valid_to") == ts_ntz(END_OF_TIME))


def _changed(tracked: Sequence[str], a: str, b: str):
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def apply_snapshot(
    history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], run_ts
) -> DataFrame:
    """Merge a snapshot of current records into a Type 2 history at ``run_ts``.

    A current version that differs (null-safe) from the snapshot is closed at
    ``run_ts`` and a new version opens there; a key only in the snapshot opens
    from 1900-01-01; keys absent from the snapshot stay open. Applying the same
    snapshot again changes nothing.
    """
    run_ts = F.lit(run_ts).cast("timestamp_ntz") if not hasattr(run_ts, "alias") else run_ts
    cols = [key, *tracked]
    h = history.select(*cols, "valid_from", "valid_to", "is_current")
    s = snapshot.select(*cols)
    cur = h.where("is_current").alias("h").join(s.alias("s"), key, "inner")
    changed_keys = cur.where(_changed(tracked, "h", "s")).select(key)
    closed = (
        h.where("is_current")
        .join(changed_keys, key, "left_semi")
        .withColumn("valid_to", run_ts)
        .withColumn("is_current", F.lit(False))
    )
    untouched = h.join(changed_keys.withColumn("_chg", F.lit(True)), key, "left").where(
        ~(F.col("is_current") & F.col("_chg").isNotNull())
    ).drop("_chg")
    opened = (
        s.join(changed_keys, key, "left_semi")
        .withColumn("valid_from", run_ts)
        .withColumn("valid_to", ts_ntz(END_OF_TIME))
        .withColumn("is_current", F.lit(True))
    )
    new_keys = (
        s.join(h.select(key).distinct(), key, "left_anti")
        .withColumn("valid_from", ts_ntz(BEGINNING))
        .withColumn("valid_to", ts_ntz(END_OF_TIME))
        .withColumn("is_current", F.lit(True))
    )
    out = [*cols, "valid_from", "valid_to", "is_current"]
    return untouched.select(out).unionByName(closed.select(out)).unionByName(opened.select(out)).unionByName(
        new_keys.select(out)
    )


def snapshot_by_check(
    runs: DataFrame, key: str, run_ts: str, checked: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """History from a sequence of snapshot runs (one row per key and run): a version
    opens at the first run and at every later run whose ``checked`` columns differ
    null-safely from the current version."""
    w = Window.partitionBy(key).orderBy(F.col(run_ts))
    prev_differs = F.lit(False)
    for c in checked:
        prev_differs = prev_differs | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    first = F.row_number().over(w) == 1
    kept = runs.withColumn("_open", first | prev_differs).where("_open").drop("_open")
    w2 = Window.partitionBy(key).orderBy(F.col(run_ts))
    versions = kept.withColumn("valid_from", F.col(run_ts)).withColumn(
        "valid_to", F.coalesce(F.lead(run_ts).over(w2), ts_ntz(END_OF_TIME))
    )
    return versions.withColumn("is_current", F.col("valid_to") == ts_ntz(END_OF_TIME)).select(
        key, *checked, *carried, "valid_from", "valid_to", "is_current"
    )


def snapshot_by_timestamp(records: DataFrame, key: str, updated_at: str) -> DataFrame:
    """A version per distinct ``updated_at`` of a key, starting at that time."""
    w = Window.partitionBy(key).orderBy(F.col(updated_at))
    return (
        records.withColumn("valid_from", F.col(updated_at))
        .withColumn("valid_to", F.coalesce(F.lead(updated_at).over(w), ts_ntz(END_OF_TIME)))
        .withColumn("is_current", F.col("valid_to") == ts_ntz(END_OF_TIME))
    )
