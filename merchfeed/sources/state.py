"""Versioned Parquet tables that persist between job runs and are published together atomically.

    <state folder>/<table>/<part>/*.parquet      immutable data files
    <state folder>/published/0000000007.json     manifest of each table's parts in version 7

A job writes new parts first and publishes the manifest last. If it fails before then, readers and
the restarted job still see the previous version, so there are no partial writes, duplicates or
data loss.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchfeed.sources import files

logger = logging.getLogger(__name__)

# Appended parts are compacted once this many consecutive parts are each below this size.
SMALL_PARTS, SMALL_PART_BYTES = 16, 1 << 30


class ConcurrentRunError(RuntimeError):
    """Raised when another job published to the state folder first; rerun to start from its version."""


class State:
    """The latest version of a state folder, plus any writes made through this instance.

    `marks` holds small metadata values published with the tables, such as a job's last run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.version = self._latest_version()
        manifest_json = (
            files.read_text(spark, self._listing(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's parts, oldest first."""
        return [self._path(table, part) for part in self._parts(table)]

    def replaced_in(self, table: str) -> int:
        """Return the version in which a table was created or last overwritten."""
        return self._entry(table).get("since", 0)

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table, applying its view if it has one."""
        df = self._scan(table, self._parts(table))
        view = self._entry(table).get("view")
        return self.spark.sql(view, parts=df) if view else df

    def read_runs(
        self, table: str, start_time: datetime, end_time: datetime
    ) -> DataFrame:
        """Read only the parts that may contain runs from `start_time` to `end_time`, inclusive."""
        run_ranges = self._entry(table).get("runs", {})
        query_range = (start_time.isoformat(), end_time.isoformat())
        bounds = (
            (part, run_ranges.get(part, query_range)) for part in self._parts(table)
        )
        parts = [
            part
            for part, (start, end) in bounds
            if start <= query_range[1] and end >= query_range[0]
        ]
        return self._scan(table, parts)

    def as_sql(self, table: str) -> str:
        """Return a standalone Spark SQL query equivalent to the current result of `read`."""
        entry = self._entry(table)
        parts_glob = "{" + ",".join(self._parts(table)) + "}"
        relation = (
            f"parquet.`{self._path(table, parts_glob)}` WITH (mergeSchema = true)"
        )
        return (entry.get("view") or "SELECT * FROM {parts}").format(parts=relation)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return a DataFrame backed by the written files."""
        part = self._write(table, df)
        schema = df.schema.jsonValue()
        self._tables[table] = {
            "schema": schema,
            "parts": [part],
            "since": self.version + 1,
        }
        return self._scan(table, [part])

    def replace_split(
        self, df: DataFrame, table_col: Column, columns_by_table: Mapping[str, list]
    ) -> None:
        """Overwrite the tables in `columns_by_table` in one pass, routing rows by `table_col`."""
        temp_dir = files.ManagedFolder(self.spark, self.folder, "_split")
        try:
            df.withColumn("table", table_col).write.partitionBy("table").parquet(
                temp_dir.path
            )
            for table, columns in columns_by_table.items():
                self.replace(table, df.filter(F.lit(False)).select(*columns))
                if files.exists(
                    self.spark, partition_path := f"{temp_dir.path}/table={table}"
                ):
                    self._parts(table).append(self._new_part())
                    files.move(self.spark, partition_path, self.paths(table)[-1])
        finally:
            temp_dir.remove()

    def append(self, table: str, df: DataFrame, view: str | None = None) -> DataFrame:
        """Append `df` to a table as a new part and return a DataFrame backed by that part.

        If the new rows supersede existing ones, pass `view`: SQL that derives the current rows from
        all `{parts}`. It is stored with the table and applies to every reader until the table is
        overwritten.
        """
        if table not in self:
            self.replace(table, df)
        else:
            self._parts(table).append(self._write(table, df))
        if view:
            self._tables[table] |= {"view": view, "schema": df.schema.jsonValue()}
        return self._scan(table, self._parts(table)[-1:])

    def note_runs(self, table: str, run_times: Collection[datetime]) -> None:
        """Record the min and max run time of a table's latest part so `read_runs` can prune it."""
        run_range = [min(run_times).isoformat(), max(run_times).isoformat()]
        self._entry(table).setdefault("runs", {})[self._parts(table)[-1]] = run_range

    def compact(self, table: str, start_index: int, through_view: bool = False) -> None:
        """Compact the parts from `start_index` onward into a single part."""
        entry = self._entry(table)
        source_parts = self._parts(table)[start_index:]
        df = self._scan(table, source_parts)
        df = self.spark.sql(entry["view"], parts=df) if through_view else df
        entry["parts"][start_index:] = [self._write(table, df)]
        run_ranges = [entry.get("runs", {}).pop(part, None) for part in source_parts]
        if all(run_ranges):
            self.note_runs(
                table,
                [
                    datetime.fromisoformat(bound)
                    for run_range in run_ranges
                    for bound in run_range
                ],
            )

    def compact_small_parts(self, table: str) -> None:
        """Compact the latest `SMALL_PARTS` parts if each is smaller than `SMALL_PART_BYTES`.

        This makes the part count scale with data volume rather than the number of batches.
        """
        latest_paths = self.paths(table)[-SMALL_PARTS:]
        sizes = (files.size_in_bytes(self.spark, path) for path in latest_paths)
        if len(latest_paths) == SMALL_PARTS and all(
            size < SMALL_PART_BYTES for size in sizes
        ):
            self.compact(table, -SMALL_PARTS)

    def publish(self) -> None:
        """Atomically commit all pending writes as a new version visible to readers."""
        version = self.version + 1
        manifest_json = json.dumps(
            {"version": version, "marks": self.marks, "tables": self._tables}
        )
        try:
            files.write_text_exclusive(
                self.spark, self._listing(version), manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentRunError(
                f"{self.folder} already has a version {version}"
            ) from exc
        self.version = version
        logger.info("published version %d of %s", version, self.folder)

    def unused_paths(self) -> list[str]:
        """Return the paths of parts that were replaced or orphaned by failed runs, up to this version.

        They can be deleted once no reader uses an older version. Parts of a run that may still be
        in progress are excluded.
        """
        return [
            self._path(table, part)
            for table in sorted(self._tables)
            for part in sorted(files.list_dir(self.spark, f"{self.folder}/{table}"))
            if part not in self._parts(table)
            and int(part.split("-")[0]) <= self.version
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._listing(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _listing(self, version: int) -> str:
        return f"{self.folder}/published/{version:010}.json"

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"{self.folder} holds no table {table}")
        return self._tables[table]

    def _parts(self, table: str) -> list[str]:
        return self._tables[table]["parts"] if table in self else []

    def _path(self, table: str, part: str) -> str:
        return f"{self.folder}/{table}/{part}"

    def _scan(self, table: str, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._entry(table)["schema"])
        )
        return reader.parquet(*(self._path(table, part) for part in parts))

    def _new_part(self) -> str:
        return f"{self.version + 1}-{uuid4().hex}"

    def _write(self, table: str, df: DataFrame) -> str:
        part = self._new_part()
        df.write.parquet(self._path(table, part))
        logger.info("wrote %s", self._path(table, part))
        return part
