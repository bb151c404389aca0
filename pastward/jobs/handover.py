"""Takes a chunked snapshot of a live source table and switches each chunk over to the CDC log.

No locks or long-running transactions are needed. The log position is recorded before and after each chunk is read
(the low and high watermarks). Regardless of when each row was read in that window, replaying the changes between the
watermarks gives the exact state of the chunk at the high watermark. Later changes come from the log (based on
Andreakis and Papapanagiotou, "DBLog", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from pastward.functions.arithmetic import count_at_or_below
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import get_latest_per_key
from pastward.sources.batches import prepare_batch
from pastward.sources.databases import JdbcTable
from pastward.sources.feeds import Feed
from pastward.sources.folders import Folder
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.spec import CREATE, DELETE, SNAPSHOT_READ, UPDATE, TableSpec

SNAPSHOT, LOG = "snapshot", "log"

_LOW, _HIGH = "low", "high"
_CHUNKING_FILE = "chunking.json"


class LogLagError(Exception):
    """Raised when the captured log has not reached a chunk's high watermark yet. The job is safe to retry."""


@dataclass(frozen=True)
class Chunking:
    """Splits a table by integer id, into ranges starting at `bounds` if given, otherwise by id modulo `count`.

    Range chunks can use the database index. Modulo chunks need no knowledge of the id distribution, but each one
    requires a full table scan.
    """

    count: int = 1
    bounds: Sequence[int] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "bounds", sorted(set(self.bounds)))
        object.__setattr__(
            self, "count", len(self.bounds) + 1 if self.bounds else self.count
        )

    def number(self, id_column: str) -> Column:
        """Return the zero-based chunk index of each row."""
        if not self.bounds:
            return pmod(col(id_column), lit(self.count)).cast("bigint")
        bounds = expr(f"array({', '.join(f'{bound}L' for bound in self.bounds)})")
        return count_at_or_below(bounds, len(self.bounds), col(id_column)).cast(
            "bigint"
        )

    def condition(self, id_column: str, index: int) -> str:
        """Return a standard SQL predicate that selects the rows of one chunk."""
        if not self.bounds:
            return f"MOD(MOD({id_column}, {self.count}) + {self.count}, {self.count}) = {index}"
        lower = [f"{id_column} >= {self.bounds[index - 1]}"] if index else []
        return " AND ".join(
            lower
            + [f"{id_column} < {bound}" for bound in self.bounds[index : index + 1]]
        )


class CdcSource(Protocol):
    """A source table with a totally ordered change log."""

    def position(self, spark: SparkSession) -> int:
        """Return the `seq` of the latest change applied to the table."""

    def read_chunk(self, spark: SparkSession, index: int, condition: str) -> DataFrame:
        """Return the rows matching the SQL `condition`, as of the time Spark fetches them."""


@dataclass(frozen=True)
class DatabaseSource:
    """A database table and a scalar query that returns the database's current log position."""

    table: JdbcTable
    position_query: str

    def position(self, spark: SparkSession) -> int:
        return (
            replace(self.table, table=f"({self.position_query}) reached", split_by=None)
            .read(spark)
            .first()[0]
        )

    def read_chunk(self, spark: SparkSession, index: int, condition: str) -> DataFrame:
        subquery = f"(SELECT * FROM {self.table.table} WHERE {condition}) chunk_{index}"
        return replace(self.table, table=subquery).read(spark)


def _stage_chunks(
    source: CdcSource, spec: TableSpec, chunking: Chunking, staging_table: Table
) -> None:
    """Commit each missing chunk with its low watermark, then commit its high watermark.

    Any later log position is a valid high watermark, so a failure between the two commits does not force a re-read.
    """
    spark = staging_table.spark
    folder = Folder(staging_table.spark, staging_table.path)
    if not folder.has(_CHUNKING_FILE):
        folder.write_json(_CHUNKING_FILE, asdict(chunking))
    if folder.read_json(_CHUNKING_FILE) != asdict(chunking):
        raise ValueError(
            f"{staging_table.path} was begun with other chunks: {folder.read_json(_CHUNKING_FILE)}"
        )
    typed_columns = [
        col(field.name).cast(field.type).alias(field.name) for field in spec.fields
    ]
    for index in range(chunking.count):
        if staging_table.progress().offset(_LOW, index) is None:
            low_watermark = Progress({_LOW: {str(index): source.position(spark)}})
            chunk_df = source.read_chunk(
                spark, index, chunking.condition(spec.source_id, index)
            )
            staging_table.write(chunk_df.select(*typed_columns), low_watermark)
        if staging_table.progress().offset(_HIGH, index) is None:
            staging_table.record(
                Progress({_HIGH: {str(index): source.position(spark)}})
            )


def _join_chunk_windows(
    df: DataFrame, chunk_index: Column, windows: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add each row's `chunk` and that chunk's single pair of watermarks, `_low` and `handover_seq`."""
    structs = ", ".join(
        f"struct({index}L, {low}L, {high}L)"
        for index, (low, high) in enumerate(windows)
    )
    windows_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"inline(array({structs})) AS (chunk, _low, handover_seq)"
    )
    return df.withColumn("chunk", chunk_index).join(broadcast(windows_df), "chunk")


def reconcile_chunks(
    chunks: DataFrame,
    events: DataFrame,
    spec: TableSpec,
    chunking: Chunking,
    windows: Sequence[tuple[int, int]],
) -> DataFrame:
    """Replay the events in each chunk's watermark window and return its rows as of the high watermark."""
    seq, (lows, highs) = col("seq"), zip(*windows)
    valid_df = filter_valid_events(
        events.filter(seq.between(min(lows), max(highs))), spec
    ).select("seq", "op", *spec.names)
    joined_df = _join_chunk_windows(valid_df, chunking.number(spec.source_id), windows)
    latest_df = get_latest_per_key(
        joined_df.filter((seq > col("_low")) & (seq <= col("handover_seq"))),
        spec.key,
        ["seq"],
    )
    unchanged_df = chunks.join(latest_df, list(spec.key), "left_anti")
    return unchanged_df.unionByName(
        latest_df.filter(col("op") != DELETE).select(*spec.names)
    )


def hand_over(
    spark: SparkSession,
    *,
    source: DatabaseSource | CdcSource,
    log: Feed,
    spec: TableSpec,
    chunking: Chunking,
    staging: str,
    target: str,
) -> Table:
    """Write a feed with a consistent snapshot of each chunk of a live table, followed by only the later changes.

    Consumers apply the `snapshot` phase and then the `log` phase, each ordered by `position` (the id and the `seq`,
    respectively). Every row includes its `chunk` and that chunk's `handover_seq`. Snapshot rows are read events with
    a null timestamp. The log must have a single partition. Only events that are valid for the source table are
    included, and redelivered events are not deduplicated.

    A restart re-reads at most one chunk, and subsequent runs only append newly logged changes.
    """
    unbounded_fields = tuple(replace(field, max_length=None) for field in spec.fields)
    spec = (
        replace(spec, fields=unbounded_fields)
        .keyed_by(spec.source_id)
        .opened_by(CREATE, UPDATE, SNAPSHOT_READ)
    )
    staging_table = Table(spark, staging)
    feed = Table(spark, target)
    chunk_index = chunking.number(spec.source_id)
    _stage_chunks(source, spec, chunking, staging_table)
    watermarks = staging_table.progress()
    windows = [
        (watermarks.offset(_LOW, index), watermarks.offset(_HIGH, index))
        for index in range(chunking.count)
    ]

    def to_feed_rows(df: DataFrame, phase: str, position_column: str) -> DataFrame:
        ordering_columns = (
            lit(phase).alias("phase"),
            col(position_column).cast("bigint").alias("position"),
        )
        return _join_chunk_windows(df, chunk_index, windows).select(
            *ordering_columns, "chunk", "handover_seq", *spec.content
        )

    if not feed.exists():
        events = log.read(spark)
        required_positions = [high for low, high in windows if low < high]
        if (
            required_positions
            and events.filter(col("seq") >= max(required_positions)).isEmpty()
        ):
            raise LogLagError(
                f"{log.name} has not reached position {max(required_positions)} yet"
            )
        reconciled_df = reconcile_chunks(
            staging_table.read(), events, spec, chunking, windows
        )
        snapshot_df = reconciled_df.withColumns(
            {"op": lit(SNAPSHOT_READ), "ts_ms": lit(None).cast("bigint")}
        )
        feed.write(to_feed_rows(snapshot_df, SNAPSHOT, spec.source_id))

    batch = prepare_batch(log.read(spark, feed.progress()), log, feed.progress())
    batch.write_to(
        feed,
        lambda df: to_feed_rows(filter_valid_events(df, spec), LOG, "seq").filter(
            "position > handover_seq"
        ),
    )
    return feed
