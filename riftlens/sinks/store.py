"""A folder of Parquet tables whose versions become visible only when committed.

Each table is a series of versions; a version is a list of parts (Parquet
folders).  ``append`` adds a part to the current version, ``replace`` starts a
new version, ``attach`` registers an existing Parquet dataset as a table
without copying it.  A commit is one small JSON record appended to
``<root>/_commits`` after the part's write job has finished, so readers see
either the previous state or the new one, never a half-written table.  Every
write goes to a folder of its own, so one that stopped before its commit is
never seen and never stands in the way of the next.  The store assumes one writer at a time.  Old versions are left in place; clearing
them is a retention decision for whoever runs the store.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("part", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])

# Names the folders of parts that are split by columns, so that Spark reads several as one dataset.
SPLIT_PART = "store_part"


class TableStore:
    """Versioned Parquet tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[tuple[str, int, int, str]] = self._load()

    def _load(self) -> list[tuple[str, int, int, str]]:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
            # The commit log holds one short record per write.
            rows = log.collect()
        except AnalysisException:
            return []
        return sorted((r["table"], r["version"], r["part"], r["path"]) for r in rows)

    def _commit(self, table: str, version: int, part: int, path: str) -> None:
        self._commit_all([(table, version, part, path)])

    def _commit_all(self, entries: list[tuple[str, int, int, str]]) -> None:
        """Record several parts in one commit file: they become visible together."""
        stamp = datetime.now(timezone.utc).isoformat()
        rows = [(t, v, p, path, stamp) for t, v, p, path in entries]
        rec = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self._commits.extend(entries)

    def _current(self, table: str) -> tuple[int, list[tuple[int, str]]]:
        mine = [c for c in self._commits if c[0] == table]
        if not mine:
            return 0, []
        v = max(c[1] for c in mine)
        return v, sorted((c[2], c[3]) for c in mine if c[1] == v)

    def has(self, table: str) -> bool:
        return self._current(table)[0] > 0

    def paths(self, table: str) -> list[str]:
        return [p for _, p in self._current(table)[1]]

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed current version of ``table``."""
        paths = self.paths(table)
        if not paths:
            raise KeyError(f"table {table!r} has no committed version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if all(f"/{SPLIT_PART}=" in p for p in paths):
            # The parts of a split table count as folders of one dataset.
            return reader.option("basePath", paths[0].rsplit("/", 1)[0]).parquet(*paths).drop(SPLIT_PART)
        return reader.parquet(*paths)

    def attach(self, table: str, path: str) -> None:
        """Register an existing Parquet dataset as the first version of ``table``."""
        self.attach_all({table: path})

    def attach_all(self, paths: dict[str, str]) -> None:
        """Register existing Parquet datasets as tables, in one commit."""
        new = [(t, 1, 1, p) for t, p in paths.items() if not self.has(t)]
        if new:
            self._commit_all(new)

    def _new_folder(self, table: str, version: int, part: int, split: bool = False) -> str:
        mark = f"{SPLIT_PART}=" if split else ""
        return f"{self.root}/{table}/v{version:06d}/{mark}p{part:06d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def append(self, table: str, df: DataFrame, schema: T.StructType | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
        """Add ``df`` as a new part of the current version; returns the part as written."""
        entry = self._append(table, df, partition_by)
        self._commit(*entry)
        return self._read_path(entry[3], schema or df.schema)

    def _append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int, int, str]:
        v, parts = self._current(table)
        v = max(v, 1)
        p = (max(n for n, _ in parts) + 1) if parts else 1
        path = self._new_folder(table, v, p, bool(partition_by))
        self._write(df, path, partition_by)
        return table, v, p, path

    def append_all(self, tables: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None) -> None:
        """Add a part to each of several tables and replace others, all in one commit."""
        entries = [self._append(name, df) for name, df in tables.items()]
        for name, df in (replaced or {}).items():
            v = self._current(name)[0] + 1
            path = self._new_folder(name, v, 1)
            self._write(df, path, None)
            entries.append((name, v, 1, path))
        self._commit_all(entries)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
                schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table``; returns it as written."""
        v = self._current(table)[0] + 1
        path = self._new_folder(table, v, 1, bool(partition_by))
        self._write(df, path, partition_by)
        self._commit(table, v, 1, path)
        return self._read_path(path, None if partition_by else (schema or df.schema))

    def replace_all(self, tables: dict[str, DataFrame],
                    partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write new versions of several tables and commit them together.

        Readers see either all the old versions or all the new ones.  Returns
        each table as written.
        """
        partition_by = partition_by or {}
        entries, out = [], {}
        for name, df in tables.items():
            v = self._current(name)[0] + 1
            parts = partition_by.get(name)
            path = self._new_folder(name, v, 1, bool(parts))
            self._write(df, path, parts)
            entries.append((name, v, 1, path))
            out[name] = (path, None if parts else df.schema)
        self._commit_all(entries)
        return {name: self._read_path(path, schema) for name, (path, schema) in out.items()}

    def _read_path(self, path: str, schema: T.StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
