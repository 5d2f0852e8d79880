"""Sets of tables that change together.

A job writes new versions of its tables into folders of their own, then publishes a
manifest that names one version of each. The manifest is written under another name and
renamed, so readers find either the whole new set or the whole old one, also when a job
stops half-way. The manifest with the highest number counts.

Earlier versions stay, as a running reader may still need them; ``unused`` lists the
folders that an administrator can remove.
"""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession

from valuecraft.sources.store import _hadoop_path, replace_table


class PublishedTables:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _manifests(self) -> list[str]:
        """Full names of all manifests, the oldest first."""
        fs, folder = _hadoop_path(self.spark, os.path.join(self.base, "manifests"))
        if not fs.exists(folder):
            return []
        names = [f.getPath().toString() for f in fs.listStatus(folder)]
        return sorted(n for n in names if n.endswith(".json"))

    def _read(self, manifest: str) -> dict:
        return json.loads(self.spark.read.text(manifest, wholetext=True).first()[0])

    def current(self) -> dict:
        """The newest manifest: ``tables``, the folder of each, and ``notes``. Both are empty at first."""
        manifests = self._manifests()
        return self._read(manifests[-1]) if manifests else {"tables": {}, "notes": {}}

    def table(self, name: str) -> DataFrame:
        """The published version of a table, with its columns in stored order."""
        version = self.current()["tables"][name]
        return self.spark.read.schema(version["schema"]).parquet(version["path"])

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> dict:
        """Stores ``df`` as a version that is not published yet, and returns its manifest entry."""
        path = os.path.join(self.base, name, f"version-{time.time_ns()}")
        replace_table(df, path, partition_by)
        return {"path": path, "schema": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)}

    def read(self, version: dict) -> DataFrame:
        return self.spark.read.schema(version["schema"]).parquet(version["path"])

    def publish(self, tables: dict[str, dict], notes: dict) -> str:
        """Makes these versions the current ones, all at once, and returns the manifest's full name."""
        before = self._manifests()
        number = int(os.path.basename(before[-1]).removesuffix(".json")) + 1 if before else 1
        fs, target = _hadoop_path(self.spark, os.path.join(self.base, "manifests", f"{number:08}.json"))
        _, draft = _hadoop_path(self.spark, os.path.join(self.base, "manifests", f"{number:08}.{time.time_ns()}.draft"))
        out = fs.create(draft)
        out.write(bytearray(json.dumps({"tables": tables, "notes": notes}).encode()))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job has published {target.toString()} meanwhile")
        return target.toString()

    def unused(self) -> list[str]:
        """Folders of versions that the current manifest does not name."""
        kept = {t["path"] for t in self.current()["tables"].values()}
        named = {t["path"] for m in self._manifests() for t in self._read(m)["tables"].values()}
        return sorted(named - kept)
