"""Stored tables whose readers switch to a new version at once.

Every write of a table goes to a folder of its own. A catalogue, itself a small table,
says which folders make up each snapshot; publishing appends one file to it. Readers
take the newest snapshot, so they see either all of a publication or nothing of it, and
an earlier snapshot can be restored. A table split by a date column may take new
folders for some dates only and keep the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.tables import NO_DATE, gathered, subfolders, table_exists

CATALOGUE = "snapshot long, name string, columns string, split_by string, part string, run string, run_parts int, source string"


@dataclass(frozen=True)
class Part:
    """A folder of a table: the whole of a run, or one ``part`` of the ``run_parts`` it wrote."""

    columns: str
    split_by: str | None
    part: str | None
    run: str
    run_parts: int


@dataclass(frozen=True)
class Version:
    """Written data of one table that no reader sees until it is published."""

    name: str
    columns: str
    split_by: str | None
    parts: tuple[Part, ...]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # ---- writing ------------------------------------------------------
    def write(self, name: str, rows: DataFrame, split_by: str | None = None, sort_by: Sequence[str] = ()) -> Version:
        """Write ``rows`` as a new version; with ``split_by`` one folder for each of its values,
        null included, sorted by ``sort_by`` inside each file."""
        run = uuid.uuid4().hex
        path, columns = f"{self.root}/{name}/run={run}", rows.schema.json()
        if split_by is None:
            rows.write.parquet(path)
            return Version(name, columns, None, (Part(columns, None, None, run, 1),))
        rows = gathered(rows, split_by).sortWithinPartitions(split_by, *sort_by)
        rows.write.partitionBy(split_by).parquet(path)
        values = [folder.partition("=")[2] for folder in subfolders(self.spark, path) if folder.startswith(f"{split_by}=")]
        return Version(name, columns, split_by, tuple(Part(columns, split_by, v, run, len(values)) for v in values))

    def publish(self, *versions: Version, source: str | None = None, only_parts: Collection[str | None] | None = None) -> int:
        """Let readers see these versions, all at once; other tables stay as they are.

        With ``only_parts``, a version replaces only these values of its split column
        (null as None): one that it lacks is left without rows. Returns the new
        snapshot's number. One publication may run at a time.
        """
        number, tables = self.snapshot()
        replaced = None if only_parts is None else {NO_DATE if p is None else str(p) for p in only_parts}
        for v in versions:
            kept = [] if replaced is None else [p for p in tables.get(v.name, ()) if p.part not in replaced]
            new = [p for p in v.parts if replaced is None or p.part in replaced]
            tables[v.name] = [*kept, *new] or [Part(v.columns, v.split_by, None, "", 0)]
        return self._append(number + 1, tables, source or self.source())

    def restore(self, snapshot: int) -> int:
        """Publish an earlier snapshot again."""
        return self._append(self.snapshot()[0] + 1, self.snapshot(snapshot)[1], self.source())

    def _append(self, number: int, tables: dict[str, list[Part]], source: str | None) -> int:
        rows = [(number, n, p.columns, p.split_by, p.part, p.run, p.run_parts, source) for n, parts in tables.items() for p in parts]
        self.spark.createDataFrame(rows, CATALOGUE).coalesce(1).write.mode("append").parquet(f"{self.root}/catalogue")
        return number

    # ---- reading ------------------------------------------------------
    def _catalogue(self, snapshot: int | None = None) -> list:
        if not table_exists(self.spark, f"{self.root}/catalogue"):
            return []
        found = self.spark.read.schema(CATALOGUE).parquet(f"{self.root}/catalogue")
        newest = F.max("snapshot").over(Window.partitionBy()) if snapshot is None else F.lit(snapshot)
        return found.withColumn("_wanted", newest).where("snapshot = _wanted").collect()  # one row for each stored table and date

    @staticmethod
    def _tables(rows: list) -> dict[str, list[Part]]:
        tables: dict[str, list[Part]] = {}
        for r in rows:
            tables.setdefault(r["name"], []).append(Part(r["columns"], r["split_by"], r["part"], r["run"], r["run_parts"]))
        return tables

    def snapshot(self, number: int | None = None) -> tuple[int, dict[str, list[Part]]]:
        """Number and tables of the newest or the given snapshot; 0 and none before the first."""
        rows = self._catalogue(number)
        return (rows[0]["snapshot"] if rows else 0), self._tables(rows)

    def built_from(self, source: str) -> dict[str, list[Part]]:
        """The newest snapshot's tables if they were built from ``source``, else none."""
        return self._tables([r for r in self._catalogue() if r["source"] == source])

    def source(self) -> str | None:
        """What the newest snapshot was built from, as its publisher named it."""
        return next((r["source"] for r in self._catalogue()), None)

    def read(self, name: str, snapshot: int | None = None) -> DataFrame:
        return self.frame(name, self.snapshot(snapshot)[1][name])

    def read_version(self, version: Version) -> DataFrame:
        return self.frame(version.name, version.parts or (Part(version.columns, version.split_by, None, "", 0),))

    def frame(self, name: str, parts: Sequence[Part]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(parts[0].columns))
        base = f"{self.root}/{name}"
        runs: dict[str, list[Part]] = {}
        for p in parts:
            if p.run:
                runs.setdefault(p.run, []).append(p)
        paths = []
        for run, own in runs.items():  # a run that is current as a whole is listed as one folder
            whole = len(own) == own[0].run_parts
            paths += [f"{base}/run={run}"] if whole else [f"{base}/run={run}/{p.split_by}={p.part}" for p in own]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)
