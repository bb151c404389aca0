import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from pastward.llm.capture_index import CaptureIndex, url_key
from pastward.llm.warc import (
    format_record,
    parse_record,
    read_pages,
    read_records,
    write_archive,
)
from tests.llm.corpus import generate_text

# Synthetic pages. One body mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *(
        (
            i,
            f"https://www.site{i % 3}.example.org/{i}",
            f"<p>{generate_text(i % 25, 20)}</p>",
        )
        for i in range(10, 50)
    ),
    *((i, "http://busy.example.org/", f"<p>{i}</p>") for i in range(50, 70)),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (-4, "http://bücher.example/東京?b=1&a=2#top", "é🙂" * 900_000),
]
SCHEMA = "page_id bigint, url string, html string"


def _write_warc(spark, folder, pages, **options):
    pages_df = spark.createDataFrame(pages, SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS sha256", "3 AS key"
    )
    return write_archive(
        pages_df, str(folder), captured_at=datetime(2025, 1, 2), **options
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "an archive"
    return folder, _write_warc(spark, folder, PAGES, block_lines=3, file_bytes=2000)


def test_pages_round_trip(archive):
    folder, captures_df = archive
    pages = read_pages(captures_df.select("page_id", "url"), str(folder)).collect()
    assert sorted((row.page_id, row.html) for row in pages) == sorted(
        (i, html or "") for i, _, html in PAGES
    )


def test_duplicate_payloads_become_revisit_records_referring_to_min_id(archive):
    folder, captures_df = archive
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        min_id = min(i for i, _, other in PAGES if (other or "") == (html or ""))
        type_and_ref = ("response", None) if min_id == page_id else ("revisit", min_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    records_df = read_records(captures_df, str(folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert sorted(map(tuple, records_df.collect())) == sorted(expected)


def test_files_are_standard_warc_readable_without_index(archive):
    record_types = []
    for path in (archive[0] / "warc").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert (
                    version == b"WARC/1.1\r\n"
                    and headers["WARC-Date"] == "2025-01-02T00:00:00Z"
                )
                assert stream.read(int(headers["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                record_types.append(headers["WARC-Type"])
    assert (len(record_types), record_types.count("revisit")) == (len(PAGES), 16)


def test_url_lookup_spans_blocks_and_page_lookup_limits_block_reads(spark, archive):
    folder = str(archive[0])
    requests_df = spark.createDataFrame(
        [
            ("HTTPS://www.BUSY.example.org:443",),
            ("http://busy.example.org/",),
            ("http://absent/",),
        ],
        "url string",
    )
    assert sorted(
        row.page_id for row in read_records(requests_df, folder).collect()
    ) == list(range(50, 70))
    index = CaptureIndex(archive[0].as_uri(), CaptureIndex.shards(spark, folder))
    assert len(list(index.captures("org,example,site0)/12 12 "))) == 1
    assert index._block.cache_info().misses <= 2


def test_long_urls_with_common_prefix_have_distinct_keys(spark):
    prefix = "http://example.org/" + "a" * 900
    urls_df = spark.createDataFrame(
        [(prefix + suffix,) for suffix in ("1", "2", "2#top")], "url string"
    )
    first_key, second_key, fragment_key = (
        key for (key,) in urls_df.select(url_key(col("url"))).collect()
    )
    assert first_key != second_key == fragment_key and len(first_key) < 600


def test_url_key_canonicalizes_urls(spark):
    urls_df = spark.createDataFrame(
        [("https://u@WWW.a.Example.com:8080/X?b=1&a=2#f",), ("example.com",), (None,)],
        "url string",
    )
    assert [key for (key,) in urls_df.select(url_key(col("url"))).collect()] == [
        "com,example,a:8080)/x?a=2&b=1",
        "com,example)/",
        ")/",
    ]


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "v", "abc"),
        (4, "v", "abc"),
        (4, "v", "abc"),
        (None, "w", "abc"),
    ]
    captures_df = _write_warc(spark, tmp_path / "a", pages, min_revisit_bytes=3)
    records = read_records(captures_df, str(tmp_path / "a")).collect()
    assert sorted((row.page_id or 0, row.refers_to or 0) for row in records) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 3),
        (4, 3),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        read_records(
            _write_warc(spark, tmp_path / "a", []), str(tmp_path / "a")
        ).collect()
        == []
    )


def test_corrupted_payload_raises_error():
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            format_record(1, "u", b"body", None, None, "2025-01-02T00:00:00Z").replace(
                b"body", b"bodx"
            )
        )


def test_skewed_payload_is_deduplicated_and_restored_for_all_pages(
    slicing_spark, tmp_path
):
    rows = [
        (i, f"https://example.org/{i}", "<p>gone</p>" if i % 4 else f"<p>{i}</p>")
        for i in range(200)
    ]
    pages_df = slicing_spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    )
    write_archive(pages_df, f"{tmp_path}/archive", captured_at=datetime(2025, 1, 1))
    requests_df = pages_df.select("page_id", "url")
    assert (
        read_records(requests_df, f"{tmp_path}/archive")
        .filter("record_type = 'response'")
        .count()
        == 51
    )
    assert (
        sorted(map(tuple, read_pages(requests_df, f"{tmp_path}/archive").collect()))
        == rows
    )
