"""Write pages to WARC 1.1 archives with revisit records, and read them back through a capture index.

An archive is a folder accessible to all executors: `warc/` holds files with one gzip member per record, `index/` and
`shards/` hold the capture index, and `captures/` holds a table of record locations.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from pastward.llm.capture_index import (
    CaptureIndex,
    capture_key,
    create_unique_file,
    url_key,
    write_index,
)
from pastward.llm.tasks import Columns, map_batches, split_text_batches
from pastward.operators.grouping import join_lookup
from pastward.session import materialize
from pastward.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CAPTURE_SCHEMA = (
    "key string, page_id bigint, url string, file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_url string, payload binary"
)
_BATCH_BYTES = 1 << 22


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_target_uri(url)} {digest}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record (HTTP headers without the body) if `refers_to` is set."""
    digest = payload_digest(payload)
    is_revisit = refers_to is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, digest),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a record into column values. Raise `ValueError` if a response's payload has the wrong digest or size."""
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_fields["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (payload_digest(payload), len(payload)) != (digest, size):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload": payload if is_response else None,
    }


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each duplicate page to its original, the page with the smallest id that has the same payload."""
    digests = pages.filter(
        col("page_id").isNotNull() & (octet_length("text") >= min_revisit_bytes)
    )
    digests = materialize(digests.select("page_id", "url", "sha256"))
    first_page = F.min(
        struct(col("page_id").alias("refers_to"), col("url").alias("refers_to_url"))
    )
    originals = digests.groupBy("sha256").agg(
        first_page.alias("first"), F.max("page_id").alias("last")
    )
    originals = originals.filter("last > first.refers_to").select("sha256", "first.*")
    duplicates = join_lookup(
        digests.drop("url"), originals, ["sha256"], sized_by=digests
    ).filter("page_id > refers_to")
    return materialize(duplicates.distinct())


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new `folder` and return the captures.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response and the others as
    revisits. Duplicate rows produce duplicate records, a page without an id is always a response, and a page without
    a URL is recorded as `about:blank`. `captured_at` is in UTC. Only files from successful tasks are indexed, so the
    write tolerates executor loss. Pages are never split across records, empty input produces an empty archive, and
    other columns are ignored.
    """
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        coalesce(col("html").cast("string"), lit("")).alias("text"),
    ).withColumn("sha256", unhex(sha2("text", 256)))
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = Folder(pages.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with ExitStack() as open_files:
            stream = None
            for batch in split_text_batches(batches):
                columns = {
                    "page_id": batch["page_id"],
                    "url": [],
                    "file": [],
                    "offset": [],
                    "length": [],
                }
                for page_id, url, text, refers_to, refers_to_url in zip(
                    *batch.to_pydict().values()
                ):
                    if stream is None or stream.tell() >= file_bytes:
                        open_files.close()
                        name, stream = create_unique_file(f"{uri}/warc", ".warc.gz")
                        open_files.enter_context(stream)
                    record = format_record(
                        page_id, url, text.encode(), refers_to, refers_to_url, date
                    )
                    columns["url"].append(_target_uri(url))
                    columns["file"].append(f"warc/{name}")
                    columns["offset"].append(stream.tell())
                    columns["length"].append(
                        stream.write(gzip.compress(record, 4, mtime=0))
                    )
                yield columns

    records = pages.join(
        _find_revisits(pages, min_revisit_bytes), ["page_id", "sha256"], "left"
    )
    records = records.select("page_id", "url", "text", "refers_to", "refers_to_url")
    locations = map_batches(
        records, write_partition, _CAPTURE_SCHEMA.removeprefix("key string, ")
    )
    locations.select(
        capture_key(col("url"), col("page_id")).alias("key"), "*"
    ).write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.schema(_CAPTURE_SCHEMA).parquet(
        f"{folder}/captures"
    )
    write_index(captures, folder, block_lines)
    return captures


def read_records(requests: DataFrame, folder: str) -> DataFrame:
    """Read the records matching each requested `url`, and also its `page_id` if that column is present.

    URLs are matched by the key of the URL stored in the record. The result has `page_id`, `url`, `record_type`,
    `payload_bytes`, `payload_digest` (Base32 SHA-1), `refers_to`, `refers_to_url` and `payload`, which is null for
    a revisit. Requests are deduplicated, and unmatched requests produce no rows.
    """
    url = col("url").cast("string")
    key = (
        capture_key(url, col("page_id"))
        if "page_id" in requests.columns
        else concat(url_key(url), lit(" "))
    )
    spark = requests.sparkSession
    uri = Folder(spark, folder).uri
    shards = spark.sparkContext.broadcast(CaptureIndex.shards(spark, folder))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, rows, buffered_bytes = CaptureIndex(uri, shards.value), [], 0
        for capture in (
            entry
            for batch in batches
            for key in batch["key"].to_pylist()
            for entry in index.captures(key)
        ):
            record = index.read(*capture)
            rows.append(parse_record(record))
            if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                yield {name: [row[name] for row in rows] for name in rows[0]}
                rows, buffered_bytes = [], 0
        if rows:
            yield {name: [row[name] for row in rows] for name in rows[0]}

    # Keys are small but their records are large, so set the partition count explicitly instead of relying on AQE.
    keys = requests.select(key.alias("key"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        keys.repartitionByRange(num_partitions, "key")
        .distinct()
        .sortWithinPartitions("key")
    )
    return map_batches(keys, fetch_records, _RECORD_SCHEMA)


def read_pages(requests: DataFrame, folder: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for the requested records, resolving revisits to their original payloads."""
    records = materialize(read_records(requests, folder))
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    originals = read_records(
        revisits.selectExpr("refers_to AS page_id", "refers_to_url AS url"), folder
    )
    originals = originals.filter("record_type = 'response'").selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    )
    join_keys = ["refers_to", "payload_digest"]
    resolved_revisits = join_lookup(
        revisits, originals.dropDuplicates(join_keys), join_keys, sized_by=revisits
    )
    pages = records.filter("record_type = 'response'").unionByName(resolved_revisits)
    return pages.selectExpr("page_id", "url", "cast(payload AS string) AS html")
