"""A table name that always shows the last whole version of a table.

Each version is a managed table of its own, named ``<name>_v<number>``. The name itself
is a view of one version, and replacing the view's definition is a single change in the
catalog. A version is written completely before the view moves on to it, so a publish
that stops at any point leaves a whole version under the name. The view also records
which versions are kept; a version left over from a stopped publish is never among them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostersnap.sources.tables import SchemaDriftError


@dataclass(frozen=True)
class Version:
    """A stored version: its table and what it was published from."""

    table: str
    source: str


class VersionedTable:
    """Publishes whole results under one table name and keeps the last few.

    Old versions that this object published are dropped. Those of earlier sessions leave
    the record but are never dropped by it: ``retired`` names them, for a clean-up job.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 3) -> None:
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self.spark, self.name, self.keep = spark, name, keep
        self.retired: list[str] = []
        self._made: set[str] = set()

    def versions(self) -> list[Version]:
        """The kept versions, oldest first; the last one is what the name shows."""
        if not self.spark.catalog.tableExists(self.name):
            return []
        record = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        if "versions" not in record:
            raise ValueError(f"{self.name} exists and isn't a versioned table")
        return [Version(*v) for v in json.loads(record["versions"])]

    def publish(self, df: DataFrame, source: str = "") -> Version:
        """Show ``df`` under the name. Fails, with nothing changed, if its columns differ from those shown so far."""
        before = self.versions()
        if before:
            old = [(f.name, f.dataType) for f in self.spark.table(self.name).schema]
            new = [(f.name, f.dataType) for f in df.schema]
            if old != new:
                raise SchemaDriftError(f"columns differ from the table {self.name}: {old} != {new}")
        version = Version(self._next_table(before), source)
        df.write.format("parquet").mode("errorifexists").saveAsTable(version.table)
        self._made.add(version.table)
        kept = [*before, version][-self.keep :]
        self._show(kept)
        for old_version in before:
            if old_version not in kept:
                self._retire(old_version.table)
        return version

    def _next_table(self, before: list[Version]) -> str:
        number = int(before[-1].table.rpartition("_v")[2]) + 1 if before else 1
        # A stopped publish may have left a table behind.
        while self.spark.catalog.tableExists(f"{self.name}_v{number}"):
            number += 1
        return f"{self.name}_v{number}"

    def _show(self, kept: list[Version]) -> None:
        record = json.dumps([[v.table, v.source] for v in kept]).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('versions' = '{record}') AS SELECT * FROM {kept[-1].table}")

    def _retire(self, table: str) -> None:
        if table in self._made:
            self.spark.sql(f"DROP TABLE {table}")
            self._made.remove(table)
        else:
            self.retired.append(table)
