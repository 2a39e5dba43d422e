"""Versioned Parquet tables in one folder, with atomic multi-table commits.

Data is only ever written to new folders. A numbered JSON manifest in ``_versions`` lists the
folders and files of each table, and publishing the manifest commits the transaction. A failed job
therefore leaves no visible data, and readers get snapshot isolation while a job runs. Nothing is
deleted, and reads are plain scans. Only one writer at a time is supported. A concurrent writer is
rejected at commit, subject to the guarantees of ``Folder.move``.
"""

import copy
import datetime
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import STAR_TABLES
from tallyhouse.sources.filesystem import Folder
from tallyhouse.star import Star
from tallyhouse.warehouse.key_ranges import (
    FileKeyRange,
    collect_file_key_ranges,
    prune_files_by_keys,
    prune_files_by_prefixes,
    write_range_partitioned,
)
from tallyhouse.workspace import map_concurrently


class Snapshot:
    """The tables and job progress markers as of one version.

    A table's manifest entry stores appended folders as ``series`` of (name pattern, count) pairs,
    so the entry does not grow with every append. After an upsert it stores ``files`` instead, each
    with the min/max range of its ``key``.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.listing = manifest

    @property
    def marks(self) -> dict[str, Any]:
        return self.listing["marks"]

    def has(self, name: str) -> bool:
        return name in self.listing["tables"]

    def paths(self, name: str) -> list[str]:
        """Return the table's folder and file paths, relative to the root."""
        return self._appended(name) + [file.path for file in self._ranged(name)]

    def was_written(self, name: str) -> bool:
        """Return whether the table may contain rows, without running a Spark job."""
        return self.has(name) and bool(
            self._table(name)["series"] or self._table(name)["files"]
        )

    def highest_listed(self, name: str, key: str) -> str | int | None:
        """Return the maximum key if every file has a range for it, without running a Spark job."""
        if (
            not self.has(name)
            or self._table(name)["key"] != key
            or self._appended(name)
        ):
            return None
        return max((file.high for file in self._ranged(name)), default=None)

    def size(self, name: str) -> int:
        """Return the table's size in bytes."""
        return sum(
            Folder(self.spark, f"{self.root}/{path}").size()
            for path in self.paths(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        return self._scan(self.paths(name), self._schema(name))

    def read_near(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Read a superset of the table rows whose key appears in ``rows``.

        If the table is upserted by that key, files are pruned by their key ranges.
        """
        if self._table(name)["key"] != key:
            return self.read(name)
        candidate_paths = [
            file.path for file in prune_files_by_keys(self._ranged(name), rows, key)
        ]
        return self._scan(self._appended(name) + candidate_paths, self._schema(name))

    def read_starting_with(self, name: str, prefixes: DataFrame, key: str) -> DataFrame:
        """Like ``read_near``, but match string keys that start with one of the given prefixes."""
        if self._table(name)["key"] != key:
            return self.read(name)
        candidate_paths = [
            file.path
            for file in prune_files_by_prefixes(self._ranged(name), prefixes, key)
        ]
        return self._scan(self._appended(name) + candidate_paths, self._schema(name))

    def star(self) -> Star:
        """Read the four star schema tables at this version."""
        return Star(*map(self.read, STAR_TABLES))

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        return self.listing["tables"][name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _appended(self, name: str) -> list[str]:
        series = self._table(name)["series"]
        return [
            pattern.format(index) for pattern, count in series for index in range(count)
        ]

    def _ranged(self, name: str) -> list[FileKeyRange]:
        return [FileKeyRange(*file) for file in self._table(name)["files"]]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return self.spark.range(0).selectExpr(*nulls).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.root}/{path}" for path in paths))


class Transaction(Snapshot):
    """An uncommitted version that reads its own writes and can write different tables concurrently.

    Appends and overwrites return the written rows, read back from storage. The result keeps any
    columns outside the table schema, such as a flag for job metrics, which table readers never see.
    """

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.spark, base.root, base.version + 1, copy.deepcopy(base.listing)
        )
        self.started_at = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)

    def create(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist, and add any missing columns."""
        new_entry = {
            "schema": StructType().jsonValue(),
            "series": [],
            "files": [],
            "key": None,
        }
        fields = self.listing["tables"].setdefault(name, new_entry)["schema"]["fields"]
        existing = {field["name"] for field in fields}
        fields += [
            field.jsonValue()
            for field in schema.toNullable()
            if field.name not in existing
        ]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to the table."""
        rows = self._conformed(name, rows)
        return self._write(name, rows, self._table(name)["series"])

    def append_routed(
        self, rows: DataFrame, route_col: str, table_names: Sequence[str]
    ) -> None:
        """Append each row to the table named in its ``route_col``, in a single pass."""
        root = Folder(self.spark, self.root)
        staging_dir = self._new_folder(table_names[0])
        rows.write.partitionBy(route_col).parquet(f"{self.root}/{staging_dir}")
        for name in table_names:
            self.create(name, rows.drop(route_col).schema)
            if root.has(partition_dir := f"{staging_dir}/{route_col}={name}"):
                with self._next_folder(name, self._table(name)["series"]) as folder:
                    root.move(partition_dir, folder)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        written_df = self._write(name, self._conformed(name, rows), [])
        self._table(name).update(files=[], key=None)
        return written_df

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return map_concurrently(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def list_by_key(self, name: str, key: str) -> list[FileKeyRange]:
        """Record and return each file's key range, scanning only the files that lack one."""
        table = self._table(name)
        indexed_files = self._ranged(name) if table["key"] == key else []
        unindexed_paths = self._appended(name) if indexed_files else self.paths(name)
        files = sorted(
            indexed_files + self._describe(unindexed_paths, self._schema(name), key)
        )
        table.update(series=[], files=files, key=key)
        return files

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        delete_when: Column | None = None,
        displacing: DataFrame | None = None,
        **parquet_options: str,
    ) -> None:
        """Upsert rows, replacing all rows with the same ``key`` (a non-null string or integer).

        Rows matching ``delete_when`` delete the existing rows and are not inserted. Only files
        whose range covers an incoming key are rewritten. ``rows`` is read several times, so pass a
        materialized table. If the caller knows which keys already exist, passing them as
        ``displacing`` avoids joining all existing rows with all incoming rows.
        """
        rows = self._conformed(name, rows)
        table = self._table(name)
        schema = self._schema(name)
        files = self.list_by_key(name, key)
        affected_files = prune_files_by_keys(files, rows, key)
        unchanged_files = sorted(set(files) - set(affected_files))

        existing_df = self._scan([file.path for file in affected_files], schema)
        existing_df = existing_df.join(
            rows if displacing is None else displacing, key, "left_anti"
        )
        upserts_df = (
            rows if delete_when is None else rows.filter(~delete_when.eqNullSafe(True))
        )
        folder = self._new_folder(name)
        merged_df = existing_df.unionByName(
            upserts_df, allowMissingColumns=True
        ).select(schema.names)
        write_range_partitioned(
            merged_df, key, unchanged_files, f"{self.root}/{folder}", **parquet_options
        )
        table.update(
            series=[],
            files=sorted(unchanged_files + self._describe([folder], schema, key)),
            key=key,
        )

    def _describe(
        self, paths: list[str], schema: StructType, key: str
    ) -> list[FileKeyRange]:
        if not paths:
            return []
        return collect_file_key_ranges(
            self._scan(paths, schema), key, Folder(self.spark, self.root).depth()
        )

    def _new_folder(self, parent: str) -> str:
        return f"{parent}/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame, series: list) -> DataFrame:
        with self._next_folder(name, series) as folder:
            rows.write.parquet(f"{self.root}/{folder}")
        return self._scan([folder], rows.schema)

    @contextmanager
    def _next_folder(self, name: str, series: list) -> Iterator[str]:
        """Yield the next output folder, then record ``series`` plus that folder in the manifest.

        The folder extends the last series, unless a failed transaction already used the next name.
        """
        if not series or Folder(self.spark, self.root).has(str.format(*series[-1])):
            series = [*series, [f"{self._new_folder(name)}-{{}}", 0]]
        *previous_series, (pattern, count) = series
        yield pattern.format(count)
        self._table(name)["series"] = [*previous_series, [pattern, count + 1]]

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        """Cast rows to the table's column types, creating the table from their schema if needed."""
        if not self.has(name):
            self.create(name, rows.schema)
        input_types = dict(rows.dtypes)
        for field in self._schema(name):
            if (
                field.name in input_types
                and input_types[field.name] != field.dataType.simpleString()
            ):
                rows = rows.withColumn(
                    field.name, F.col(field.name).cast(field.dataType)
                )
        return rows


class Warehouse:
    """Versioned tables stored under a root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._seen = Snapshot(spark, self.root, 0, {"tables": {}, "marks": {}})

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version, stride = self._seen.version, 1
        while stride:
            if self._versions.has(_manifest_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._seen.version:
            manifest = json.loads(
                self._versions.read_text(_manifest_file_name(version))
            )
            self._seen = Snapshot(self.spark, self.root, version, manifest)
        return self._seen

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def star(self) -> Star:
        return self.snapshot().star()

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, safe to delete while no job runs."""
        snapshot = self.snapshot()
        tables = snapshot.listing["tables"]
        referenced = {
            "/".join(path.split("/")[:2])
            for name in tables
            for path in snapshot.paths(name)
        }
        folders = (
            f"{t}/{n}"
            for t in tables
            for n in Folder(self.spark, f"{self.root}/{t}").names()
        )
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in referenced
        ]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        if txn.listing != base.listing:
            self._versions.publish_text(
                _manifest_file_name(txn.version), json.dumps(txn.listing)
            )


def _manifest_file_name(version: int) -> str:
    return f"{version:08d}.json"
