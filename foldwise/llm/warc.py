"""Indexed WARC archives: write pages with an index, then read back only the requested byte ranges.

Tasks open the archives through PyArrow, so the folder must be on a file system that both PyArrow and
Spark can access: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.batches import arrow_schema
from foldwise.llm.warc_format import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    payload_digest,
)
from foldwise.operators.skew import lookup_join, size_aware_lookup_join
from foldwise.session import (
    resolve_hadoop_path,
    get_shuffle_partitions,
    materialize_to_storage,
)

INDEX_SCHEMA = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS_SCHEMA = (
    "page_id long, record_id string, record_type string, target_uri string, refers_to string, "
    "digest string, payload binary"
)


@dataclass(frozen=True)
class WarcArchive:
    """A folder with ``.warc.gz`` files under ``records`` and a Parquet table of their records under ``index``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        payload_col: str = "html",
        revisit_from_bytes: int = 0,
        date: str = "1970-01-01T00:00:00Z",
        file_bytes: int = 1 << 30,
        compression: int = 3,
    ) -> None:
        """Write one record per row to this folder, which must not have an index yet.

        Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the largest id,
        then URL, becomes a response and the others become revisits of it. Exact duplicates of that row are
        also responses, with the same record id. A null id sorts lowest, a null payload is empty, and a null or
        empty URL is written as ``about:blank``; the index keeps URLs unchanged. Payloads are never truncated,
        other columns are ignored, and empty input gives an empty index.

        Every task attempt writes uniquely named files, and Spark commits the index rows of only one
        attempt. Orphan files left by a lost executor are therefore never read.
        """
        file_system, location = resolve_hadoop_path(self.spark, self.folder)
        records_uri = f"{file_system.makeQualified(location).toString()}/records"
        schema = arrow_schema(INDEX_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in batched(
                _write_files(
                    _rows(batches), records_uri, date, file_bytes, compression
                ),
                4096,
            ):
                yield pa.RecordBatch.from_pylist(list(entries), schema)

        normalized = pages.select(
            pages[id_col].cast("long").alias("page_id"),
            F.make_valid_utf8(pages[url_col].cast("string")).alias("url"),
            F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"),
        )
        _with_originals(normalized, revisit_from_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        ).write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return each record's ``file``, ``offset``, ``length``, ``page_id``, ``url``, ``digest`` and ``record_type``."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(
        self, index_rows: DataFrame, max_gap: int = 1 << 16, max_read: int = 1 << 22
    ) -> DataFrame:
        """Read the records referenced by ``index_rows``, any subset of the index. Revisits have a null ``payload``.

        Byte ranges are sorted, and those at most ``max_gap`` bytes apart are coalesced into one read of
        up to ``max_read`` bytes, or of one record if that is larger. Files are split across tasks in
        chunks of ``max_read`` bytes. A corrupt record raises ``CorruptRecordError``.
        """
        file_system, location = resolve_hadoop_path(self.spark, self.folder)
        records_uri = f"{file_system.makeQualified(location).toString()}/records"
        schema = arrow_schema(RECORDS_SCHEMA)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = _resolve_filesystem(records_uri)
            for file_name, entries in groupby(_rows(batches), itemgetter("file")):
                with arrow_fs.open_input_file(f"{root}/{file_name}") as file:
                    for range_group in coalesce_ranges(
                        map(itemgetter("offset", "length"), entries), max_gap, max_read
                    ):
                        start = range_group[0][0]
                        data = memoryview(
                            file.read_at(sum(range_group[-1]) - start, start)
                        )
                        records = [
                            parse_record(data[offset - start :][:length])
                            for offset, length in range_group
                        ]
                        yield pa.RecordBatch.from_pylist(records, schema)

        # Index rows are small but expensive to process, so Spark must not coalesce these partitions.
        byte_ranges = index_rows.select("file", "offset", "length").repartition(
            get_shuffle_partitions(self.spark),
            "file",
            F.floor(F.col("offset") / max_read),
        )
        return byte_ranges.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, RECORDS_SCHEMA
        )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response in ``records`` that each revisit refers to."""
    responses = records.filter(F.col("record_type") == RESPONSE)
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = records.filter(F.col("record_type") == REVISIT)
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _with_originals(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add the id and URL of the ``original`` that a page duplicates, found by shuffling digests instead of payloads."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = F.struct("page_id", "url")
    groups = hashed.filter(F.length("payload") >= revisit_from_bytes).groupBy("content")
    duplicates = materialize_to_storage(
        groups.agg(F.max(page_key).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Estimate the size as an equivalent number of narrow rows, since URLs can be arbitrarily long.
    size_estimate = (
        duplicates.agg(
            F.sum(1 + F.coalesce(F.octet_length("original.url"), F.lit(0)) / 100)
        ).first()[0]
        or 0
    )
    joined = size_aware_lookup_join(
        hashed, duplicates, ["content"], int(size_estimate), "left"
    )
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.nullif(F.col("original"), page_key).alias("original"),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_files(
    pages: Iterator[dict],
    folder: str,
    date: str,
    file_bytes: int,
    compression_level: int,
) -> Iterator[dict]:
    """Write the pages to new files of about ``file_bytes`` and yield their index entries."""
    arrow_fs, root = _resolve_filesystem(folder)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        arrow_fs.create_dir(root)
        with arrow_fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(
                build_warcinfo_record(file_name, date, compression_level)
            )
            for page in chain([first_page], pages):
                digest = payload_digest(page["payload"])
                length = file.write(
                    build_page_record(page, digest, date, compression_level)
                )
                record_type = REVISIT if page["original"] else RESPONSE
                location = {"file": file_name, "offset": offset, "length": length}
                yield {
                    **location,
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "digest": digest,
                    "record_type": record_type,
                }
                offset += length
                if offset >= file_bytes:
                    break
