import base64
import gzip
import hashlib
import re

import pytest

from foldwise.llm import queries
from foldwise.llm.warc import WarcArchive, coalesce_ranges
from foldwise.llm.warc_format import (
    CorruptRecordError,
    build_page_record,
    parse_record,
    payload_digest,
)
from foldwise.operators import skew
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic test data, including a URL that attempts header injection and a WARC record embedded in a payload.
EDGE_CASE_PAGES = [
    *[
        (1, "http://a/", "same"),
        (2, None, "same"),
        (None, "", "same"),
        (3, "http://b/", None),
        (4, "http://c/é", ""),
    ],
    *[
        (5, "http://d/\r\nWARC-Type: revisit", "é\0\r\n\r\nWARC/1.1\r\n\r\n"),
        (6, "http://e/", generate_text(1, 200_000)),
    ],
    *[(7, "http://f/", "twice"), (7, "http://f/", "twice"), (0, "http://g/", "twice")],
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []])
def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path, pages):
    with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted(
        queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/an archive")
    ) == sort_rows(expected_records(pages))


def test_writes_valid_warc_files_and_range_reads_return_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    pages = [
        (
            i,
            f"http://a/{i}",
            [generate_text(i, 80), generate_text(0, 90), "tiny"][i % 3],
        )
        for i in range(300)
    ]
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        table(spark, pages, PAGES_SCHEMA), revisit_from_bytes=5, file_bytes=10_000
    )
    files = {path.name: path.read_bytes() for path in (tmp_path / "records").iterdir()}
    assert len(files) > 6 and all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for data in files.values()
    )
    for entry in archive.index().collect():
        header, _, block = gzip.decompress(
            files[entry.file][entry.offset :][: entry.length]
        ).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert (
            f"Target-URI: {entry.url}\r\nWARC-Payload-Digest: sha1:{entry.digest}".encode()
            in header
        )
        assert (entry.record_type == "revisit") == (
            entry.page_id % 3 == 1 and entry.page_id != 298
        )

    # Simulate the partially written file that a lost executor would leave behind.
    (tmp_path / "records" / "torn.warc.gz").write_bytes(b"\x1f\x8b")
    records_df = archive.read(
        archive.index().filter("page_id % 6 = 0"), max_gap=3000, max_read=6000
    )
    assert collect_sorted(
        records_df.selectExpr("page_id", "target_uri", "string(payload)")
    ) == sort_rows(pages[::6])


def test_coalesce_ranges_respects_max_gap_and_max_read():
    ranges = [(0, 10), (10, 10), (25, 5), (50, 10), (60, 45), (105, 200)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=50)) == [
        ranges[:3],
        *[[byte_range] for byte_range in ranges[3:]],
    ]


def test_parse_record_rejects_corrupt_records():
    page = {"page_id": 1, "url": "http://a/", "payload": b"content", "original": None}
    member = build_page_record(
        page, payload_digest(b"content"), "2024-01-01T00:00:00Z", 1
    )
    assert parse_record(member)["payload"] == b"content"
    # Deliberately corrupt the record: truncated gzip member, altered payload, truncated record.
    decompressed = gzip.decompress(member)
    for corrupted in (
        member[:-9],
        gzip.compress(decompressed.replace(b"content\r", b"contend\r")),
        gzip.compress(decompressed[:-1]),
    ):
        with pytest.raises(CorruptRecordError):
            parse_record(corrupted)
