"""Two-level index of web captures, modeled on the ZipNum CDX format.

Index lines are sorted by URL key and stored in compressed blocks. Each shard has a sparse directory with one entry per
block, and a manifest table lists the shards. A lookup binary-searches the manifest, then the shard's directory, and
reads only the blocks it needs.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    substring,
    trim,
    when,
)

from pastward.llm.tasks import Columns, map_batches
from pastward.sources.folders import Folder

_SHARD_SCHEMA = "last_key string, name string"
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?([^?#]*)(?:\?([^#]*))?"
_MAX_KEY_LENGTH = 512


class CaptureLocation(NamedTuple):
    """File and byte range of a compressed record."""

    file: str
    offset: int
    length: int


def create_unique_file(uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its name and output stream.

    A failed task attempt leaves an orphan file behind, but no table ever references it.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def url_key(url: Column) -> Column:
    """Build a SURT-style key with the host reversed, e.g. `org,example)/a?x=1`, so a site's pages sort together.

    Lowercases the URL, strips the scheme, user info, `www.`, default port and fragment, and sorts the query parameters.
    A null URL is treated as empty, and characters 0x00-0x20 become `+`. Keys over 512 characters are truncated and
    suffixed with a digest of the full key, which keeps index lines short while avoiding collisions.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "+"
    )
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    key = concat(
        array_join(
            reverse(split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(array_sort(split(query, "&")), "&"))
        ),
    )
    truncated_key = concat(substring(key, 1, _MAX_KEY_LENGTH), lit("#"), sha2(key, 256))
    return when(F.length(key) > _MAX_KEY_LENGTH, truncated_key).otherwise(key)


def capture_key(url: Column, page_id: Column) -> Column:
    """Append the page ID to the URL key so that captures of a hot URL can spread across blocks and shards."""
    return concat(
        url_key(url), lit(" "), coalesce(page_id.cast("string"), lit("-")), lit(" ")
    )


def write_index(captures: DataFrame, folder: str, lines_per_block: int) -> None:
    """Index rows of `key`, `file`, `offset` and `length`. The shard manifest is written last and commits the index."""
    uri = Folder(captures.sparkSession, folder).uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        if not (block := list(islice(rows, lines_per_block))):
            return
        name, block_stream = create_unique_file(f"{uri}/index", ".cdx.gz")
        filesystem, path = fs.FileSystem.from_uri(f"{uri}/index/{name}.idx")
        with block_stream, filesystem.open_output_stream(path) as directory_stream:
            while block:
                compressed = gzip.compress(
                    "".join(
                        f"{key}{json.dumps(location)}\n" for key, *location in block
                    ).encode(),
                    6,
                    mtime=0,
                )
                last_key = block[-1][0]
                directory_stream.write(
                    f"{last_key}\t{block_stream.tell()}\t{len(compressed)}\n".encode()
                )
                block_stream.write(compressed)
                block = list(islice(rows, lines_per_block))
        yield {"last_key": [last_key], "name": [name]}

    sorted_df = (
        captures.select("key", *CaptureLocation._fields)
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    map_batches(sorted_df, write_shard, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")


class CaptureIndex:
    """Reader for one archive's index. Lookups are fastest when keys are requested in sorted order."""

    def __init__(self, uri: str, shards: Sequence[tuple[str, str]]) -> None:
        self._system, self._path = fs.FileSystem.from_uri(uri)
        self._shards = sorted((key.encode(), name) for key, name in shards)
        self._open = lru_cache(64)(self._system.open_input_file)
        self._directory = lru_cache(2)(self._read_directory)
        self._block = lru_cache(4)(self._read_block)

    @staticmethod
    def shards(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
        """Collect the last key and name of each shard. The manifest has just one small row per write task."""
        return [
            tuple(row)
            for row in spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{folder}/shards")
            .collect()
        ]

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member from an archive file with a range read and decompress it."""
        return gzip.decompress(
            self._open(f"{self._path}/{file}").read_at(length, offset)
        )

    def captures(self, prefix: str) -> Iterator[CaptureLocation]:
        """Yield the locations of captures whose keys start with `prefix`, in key order."""
        prefix_bytes = prefix.encode()
        for shard_idx in range(
            bisect_left(self._shards, (prefix_bytes,)), len(self._shards)
        ):
            name = self._shards[shard_idx][1]
            directory = self._directory(name)
            for block_idx in range(
                bisect_left(directory, (prefix_bytes,)), len(directory)
            ):
                lines = self._block(name, *directory[block_idx][1:])
                for line_idx in range(bisect_left(lines, prefix_bytes), len(lines)):
                    if not lines[line_idx].startswith(prefix_bytes):
                        return
                    yield CaptureLocation(
                        *json.loads(lines[line_idx].split(b" ", 2)[2])
                    )

    def _read_directory(self, name: str) -> list[tuple[bytes, int, int]]:
        with self._system.open_input_stream(f"{self._path}/index/{name}.idx") as stream:
            entries = [line.split(b"\t") for line in stream.read().splitlines()]
        return [(key, int(offset), int(length)) for key, offset, length in entries]

    def _read_block(self, name: str, offset: int, length: int) -> list[bytes]:
        return self.read(f"index/{name}", offset, length).splitlines()
