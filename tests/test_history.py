import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.history import apply_snapshot, scd2_from_changes

T = dt.datetime


def test_scd2_drops_unchanged_and_chains(spark):
    ch = spark.createDataFrame(
        [("C1", T(2025, 1, 1), "GOLD", ""), ("C1", T(2025, 1, 5), "GOLD", None), ("C1", T(2025, 2, 1), "SILVER", "X"), ("C2", T(2025, 1, 3), None, None)],
        "id string, ts timestamp_ntz, tier string, city string",
    )
    v = scd2_from_changes(ch, "id", "ts", ["tier", "city"]).orderBy("id", "valid_from").collect()
    assert [(r.id, r.valid_from, r.valid_to, r.is_current) for r in v] == [
        ("C1", T(1900, 1, 1), T(2025, 2, 1), False),
        ("C1", T(2025, 2, 1), T(9999, 12, 31), True),
        ("C2", T(1900, 1, 1), T(9999, 12, 31), True),
    ]


def test_apply_snapshot_is_idempotent(spark):
    hist = spark.createDataFrame(
        [("C1", "GOLD", T(1900, 1, 1), T(9999, 12, 31), True), ("C2", "SILVER", T(1900, 1, 1), T(9999, 12, 31), True)],
        "id string, tier string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    snap = spark.createDataFrame([("C1", "PLATINUM"), ("C3", None)], "id string, tier string")
    run = T(2025, 4, 1)
    once = apply_snapshot(hist, snap, "id", ["tier"], F.lit(run).cast("timestamp_ntz"))
    twice = apply_snapshot(once, snap, "id", ["tier"], F.lit(run).cast("timestamp_ntz"))
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert ("C1", "GOLD", T(1900, 1, 1), run, False) in rows
    assert ("C1", "PLATINUM", run, T(9999, 12, 31), True) in rows
    assert ("C2", "SILVER", T(1900, 1, 1), T(9999, 12, 31), True) in rows
    assert ("C3", None, T(1900, 1, 1), T(9999, 12, 31), True) in rows


def test_overlapping_versions_matches_brute_force(spark):
    import itertools

    from mercato.operators.checks import overlapping_versions

    rows = [
        ("A", T(1900, 1, 1), T(2025, 1, 1)), ("A", T(2025, 1, 1), T(9999, 12, 31)),
        ("B", T(1900, 1, 1), T(2025, 2, 1)), ("B", T(2025, 1, 1), T(2025, 3, 1)), ("B", T(2025, 1, 15), T(2025, 1, 20)),
        ("C", T(2025, 1, 1), T(2025, 6, 1)), ("C", T(2025, 2, 1), T(2025, 3, 1)), ("C", T(2025, 4, 1), T(9999, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    want = sorted(
        (a[0], a[1], a[2], b[1], b[2])
        for a, b in itertools.permutations(rows, 2)
        if a[0] == b[0] and a[1] < b[1] < a[2]
    )
    got = sorted(tuple(r) for r in overlapping_versions(df, "customer_id").collect())
    assert got == want and len(want) == 5
