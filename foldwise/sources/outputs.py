"""Versioned result tables.

Every write goes to a new numbered version directory and is committed once Spark writes its
``_SUCCESS`` marker. A rerun therefore overwrites a table without deleting any files, and a job
that fails midway leaves the previous version readable.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.operators.skew import top_rows
from foldwise.session import run_concurrently, new_scratch_path, resolve_hadoop_path
from foldwise.sources.tables import READ_OPTIONS, WRITE_OPTIONS

_WHOLE, _ADDED = "whole", "added"
# A merged directory compacts and supersedes the append directories immediately before it.
_MERGED_DIR = "merged"
_MAX_APPENDED_FOLDERS = 16


def find_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob, on any Hadoop-compatible file system."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    file_system, glob = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def next_version(spark: SparkSession, base_dir: str) -> str:
    """Return the next zero-padded version number in ``base_dir``, counting uncommitted versions too."""
    versions = [
        int(path.rsplit("/", 1)[1][:8])
        for path in find_paths(spark, base_dir, "[0-9]" * 8 + "*")
    ]
    return f"{max(versions, default=0) + 1:08d}"


@dataclass(frozen=True)
class Table:
    """A versioned table, consisting of its latest full snapshot plus any later appends."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    # Spark codec that overrides the format's default. Readers detect it from the file extension.
    compression: str | None = None

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, _WHOLE, partition_by)

    def clear(self) -> None:
        """Truncate the table by committing a snapshot with no data files."""
        if self.folders():
            success_marker = (
                f"{self.path}/{next_version(self.spark, self.path)}-{_WHOLE}/_SUCCESS"
            )
            file_system, hadoop_path = resolve_hadoop_path(self.spark, success_marker)
            file_system.create(hadoop_path).close()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, _ADDED, ())

    def append_once(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows`` idempotently, skipping the write if an append with this tag is already committed.

        Recent appends are periodically compacted into one directory; each row is rewritten at most once.
        """
        if not find_paths(self.spark, self.path, f"*-{tag}-{_ADDED}/_SUCCESS"):
            uncompacted_dirs = list(
                takewhile(
                    lambda version_dir: version_dir.endswith(_ADDED),
                    reversed(self.folders()),
                )
            )
            if len(uncompacted_dirs) >= _MAX_APPENDED_FOLDERS:
                self._write(
                    self._load(uncompacted_dirs, rows.schema).hint("rebalance"),
                    _MERGED_DIR,
                    (),
                )
            self._write(rows, f"{tag}-{_ADDED}", ())
        else:
            # The rows may come from a stateful stream, whose state advances only if the batch is evaluated.
            rows.write.format("noop").mode("append").save()

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making repeated loads idempotent."""
        self.append(
            rows.join(self.read(rows.schema), list(keys), "left_anti")
            if self.folders()
            else rows
        )

    def folders(self) -> list[str]:
        """Return the committed version directories that make up the current table, oldest first."""
        active_dirs = []
        for version_dir in (
            path.removesuffix("/_SUCCESS")
            for path in find_paths(self.spark, self.path, "*/_SUCCESS")
        ):
            while active_dirs and (
                version_dir.endswith(_WHOLE)
                or version_dir.endswith(_MERGED_DIR)
                and active_dirs[-1].endswith(_ADDED)
            ):
                active_dirs.pop()
            active_dirs.append(version_dir)
        return active_dirs

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table with the given schema, returning an empty DataFrame if nothing was written."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        version_dirs = self.folders()
        return (
            self._load(version_dirs, struct_type)
            if version_dirs
            else self.spark.createDataFrame([], struct_type).limit(0)
        )

    def _load(self, version_dirs: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            **READ_OPTIONS[self.file_format]
        )
        return reader.schema(schema).load(version_dirs).select(*schema.names)

    def _write(self, rows: DataFrame, suffix: str, partition_by: Sequence[str]) -> None:
        options = {
            **WRITE_OPTIONS[self.file_format],
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        if self.compression:
            options["compression"] = self.compression
        writer = (
            rows.write.format(self.file_format)
            .options(**options)
            .partitionBy(*partition_by)
        )
        writer.save(f"{self.path}/{next_version(self.spark, self.path)}-{suffix}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``newest_by`` for each key.

    Upserts append their rows and reads deduplicate by key, so the result does not depend on
    batch boundaries, arrival order or replayed batches.
    """

    table: Table
    schema: StructType | str
    keys: Sequence[str]
    newest_by: Sequence[str]
    max_folders: int = 16

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, periodically compacting the table to keep reads fast."""
        if len(self.table.folders()) < self.max_folders:
            self.table.append(rows)
        else:
            self.table.replace(
                self._newest(self.table.read(self.schema).unionByName(rows))
            )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to keys that match ``keys_df``."""
        rows = self.table.read(self.schema)
        return self._newest(
            rows
            if keys_df is None
            else rows.join(keys_df, keys_df.columns, "left_semi")
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_rows(rows, self.keys, [F.desc(name) for name in self.newest_by])


class Output:
    """A job's output directory. Defaults to a new scratch path under the shared directory."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, prefix: str = "output"
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, prefix)

    def within(self, name: str) -> "Output":
        """Return an ``Output`` for the subdirectory ``name``."""
        return Output(self.spark, f"{self.path}/{name}")

    def table(
        self, name: str, file_format: str = "parquet", compression: str | None = None
    ) -> Table:
        """Return a handle to the table ``name`` in this directory, whether or not it exists yet."""
        return Table(self.spark, f"{self.path}/{name}", file_format, compression)

    def store(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back."""
        table = self.table(name, file_format)
        table.replace(rows, partition_by)
        if not partition_by:
            return table.read(rows.schema)
        if not find_paths(self.spark, table.folders()[-1], f"{partition_by[0]}=*"):
            return rows.limit(0)
        # Empty partition values are read back as null. Partition columns are never null, so restore the empty string.
        return table.read(rows.schema).fillna("", list(partition_by))

    def report(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write several CSV tables concurrently, then read them back."""

        def build_and_store(name: str) -> DataFrame:
            return self.store(name, builders[name](), "csv")

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_store, name) for name in builders]
                ),
            )
        )
