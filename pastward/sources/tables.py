"""Parquet tables with atomic commits, with no dependencies beyond Spark.

A commit writes its rows to a new directory under `data/` and then publishes a small marker under `commits/`. Readers
only see directories that have a marker, so failed or duplicate writes are invisible. Files are never modified or
deleted. A table supports one writer at a time and rejects conflicting commits. Any number of readers and one
compaction may run concurrently with the writer.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from pastward.functions.comparison import any_of
from pastward.operators.buckets import (
    BUCKET,
    bucket_count,
    bucket_part,
    repartition_by_bucket,
    with_bucket,
)
from pastward.operators.grouping import KeyFilter, RowFilter
from pastward.operators.skew import SALT, HotKeys, SkewSource, repartition_with_salt
from pastward.session import create_empty_df
from pastward.sources.folders import Folder
from pastward.sources.progress import Progress
from pastward.spec import CURRENT, TableSpec

DELETED = "_deleted"
# Marks a closed history row that does not supersede a current row, so reads of current rows can skip it.
SETTLED = "_settled"


class CommitConflict(Exception):
    """Raised when another writer has committed concurrently. The table is unchanged, so the job is safe to retry."""


def _new_attempt_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class _Layer:
    """A data directory with the net changes of commits `first` to `last`. It is a full snapshot if `first` is 0.

    Attributes:
        columns: The DDL type of each table column as of commit `last`.
        attempt: The write attempt ID used in the directory name, or None for a metadata-only commit.
        bucket_by: The columns hashed to assign rows to `buckets` subdirectories. Empty if not bucketed.
        compacted: Whether the layer is a compaction of commits that have their own markers.
    """

    first: int
    last: int
    key: list[str]
    partition_by: list[str]
    columns: dict[str, str]
    progress: Progress
    attempt: str | None = field(default_factory=_new_attempt_id)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 1
    compacted: bool = False

    @property
    def folder(self) -> str:
        return f"data/_commit={self.last}/_attempt={self.attempt}"

    @property
    def marker(self) -> str:
        return _commit_marker_name(self.last, self.compacted)


def _commit_marker_name(commit_number: int, compacted: bool) -> str:
    """Return the marker file name. Commits competing for a number get the same name, so only one can be published."""
    return f"{commit_number:010d}-{0 if compacted else commit_number:010d}.json"


def _parse_commit_number(marker: str) -> int:
    return int(marker.partition("-")[0])


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in rows.schema
        if column.name != SETTLED
    }


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{DELETED} IS NOT TRUE") if DELETED in rows.columns else rows
    ).drop(DELETED, SETTLED)


@dataclass(frozen=True)
class Table:
    """A versioned table stored in a directory. Later commits may add columns, which read as null in earlier rows.

    Attributes:
        key: The primary key. Committed rows are upserted by key, or delete the existing row if their `_deleted`
            column is true. Without a key, the table is append-only. Readers only need the path.
        cluster_by: Columns to sort each file by, which enables data skipping for filters on them. `replace` and
            `compact` also repartition the rows by these columns.
        partition_by: Columns to partition the data directories by.
        buckets: If set, optimizes the layout for point lookups on `cluster_by`. Files get Bloom filters, and
            `replace` and `compact` hash the rows into at least this many buckets, or more for a large table.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    buckets: int | None = None

    def version(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        return latest.last if (latest := self._latest()) else None

    def exists(self) -> bool:
        return self.version() is not None

    def progress(self) -> Progress:
        """Return the table's committed progress through its source feeds."""
        progress = latest.progress if (latest := self._latest()) else Progress()
        return dataclasses.replace(progress, home=f"{self.path}/applied")

    def read(
        self, version: int | None = None, narrow: RowFilter | Sequence[RowFilter] = ()
    ) -> DataFrame:
        """Read a snapshot as of the latest commit or an earlier `version`. Later commits do not affect the result.

        `narrow` filters on primary key columns. It is pushed down to each layer before the layers are merged.
        """
        return _drop_deleted_rows(
            self._combine(
                self._layers(version), [narrow] if callable(narrow) else narrow
            )
        )

    def read_since(self, min_clock: int) -> DataFrame:
        """Read the rows committed since the progress clock reached `min_clock`. For append-only tables."""
        layers = [self._latest()]
        while layers[0].first > 0 and layers[0].progress.clock >= min_clock:
            layers.insert(0, self._ending_at(layers[0].first - 1))
        recent_layers = [layer for layer in layers if layer.progress.clock >= min_clock]
        return (
            self._combine(recent_layers)
            if recent_layers
            else create_empty_df(self.spark, layers[-1].columns)
        )

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        if not self.exists():
            self._publish(
                dataclasses.replace(
                    self._whole_table(0, template_df, Progress()), attempt=None
                )
            )

    def replace(
        self,
        rows: DataFrame,
        progress: Progress = Progress(),
        *,
        sized_by: SkewSource | None = None,
        based_on: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`, replacing its data, schema and progress.

        Args:
            sized_by: An alternative source to sample for hot `cluster_by` keys when `rows` is expensive to compute.
            based_on: The version the rows were computed from, which must still be the latest.
        """
        base_version = self.version() if based_on is None else based_on
        rows, sized_by = _drop_deleted_rows(rows), (
            rows if sized_by is None else sized_by
        )
        snapshot = self._whole_table(
            0 if base_version is None else base_version + 1, rows, progress
        )
        self._commit(*self._distribute(rows, snapshot, sized_by))

    def write(
        self,
        rows: DataFrame,
        progress: Progress = Progress(),
        *,
        based_on: int | None = None,
    ) -> None:
        """Atomically commit `rows` and their feed progress. There must be at most one row per key.

        `based_on` is the version the rows were computed from, which must still be the latest.
        """
        latest = self._latest()
        if latest and based_on is not None and latest.last != based_on:
            raise CommitConflict(
                f"{self.path} has reached commit {latest.last} meanwhile"
            )
        self._commit(
            rows,
            (
                self._next_layer(latest, rows, progress)
                if latest
                else self._whole_table(0, rows, progress)
            ),
        )

    def record(self, progress: Progress) -> None:
        """Record progress on an existing table in a metadata-only commit."""
        layer = self._next_layer(
            latest := self._latest(),
            create_empty_df(self.spark, latest.columns),
            progress,
        )
        self._publish(dataclasses.replace(layer, attempt=None))

    def compact(self) -> None:
        """Compact the latest version into a single layer. Concurrent commits still apply on top of it."""
        layers = self._layers()
        if len(layers) > 1:
            # Compaction does not add a commit, so it cannot conflict with the writer.
            snapshot = dataclasses.replace(
                layers[-1], first=0, attempt=_new_attempt_id(), compacted=True
            )
            rows, snapshot = self._restate(layers, snapshot)
            self._write_files(rows, snapshot)
            self._publish(snapshot)

    def layer_count(self) -> int:
        """Return the number of data directories that must be merged on read."""
        return sum(1 for layer in self._layers() if layer.attempt)

    def superseded_paths(self) -> list[str]:
        """List the markers and directories superseded by the last `replace` or `compact`, including failed attempts.

        Superseded ledger parts are listed too. A retention policy can safely delete all of these once the
        currently running jobs and queries have finished.
        """
        base = self._layers()[0]
        markers = [
            name
            for name in self._commits.names()
            if _parse_commit_number(name) <= base.last and name != base.marker
        ]
        data_dirs = [
            f"data/{commit}/{attempt}"
            for commit in Folder(self.spark, f"{self.path}/data").names(hidden=(".",))
            if int(commit.partition("=")[2]) <= base.last
            for attempt in Folder(self.spark, f"{self.path}/data/{commit}").names(
                hidden=(".",)
            )
        ]
        paths = [f"commits/{name}" for name in markers] + [
            path for path in data_dirs if path != base.folder
        ]
        progress = self.progress()
        ledger_paths = [
            path
            for feed in progress.ledgers
            for path in progress.own_ledger(feed).superseded_paths(self.spark)
        ]
        return [f"{self.path}/{path}" for path in paths] + ledger_paths

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")

    @cached_property
    def _known_layers(self) -> dict[str, _Layer]:
        return {}

    def _layer(self, marker: str) -> _Layer:
        if marker not in self._known_layers:
            metadata = self._commits.read_json(marker)
            metadata["compacted"] = marker != _commit_marker_name(
                metadata["last"], False
            )
            self._known_layers[marker] = _Layer(
                **metadata | {"progress": Progress.from_json(metadata["progress"])}
            )
        return self._known_layers[marker]

    def _ending_at(self, commit_number: int) -> _Layer | None:
        markers = (
            _commit_marker_name(commit_number, True),
            _commit_marker_name(commit_number, False),
        )
        return next(
            (self._layer(marker) for marker in markers if self._commits.has(marker)),
            None,
        )

    def _latest(self) -> _Layer | None:
        """Return the latest layer. After the initial directory listing, probe forward from the last cached commit."""
        latest = (
            self._known_layers[max(self._known_layers)] if self._known_layers else None
        )
        if latest is None or not self._commits.has(latest.marker):
            markers = self._markers()
            return self._layer(markers[max(markers)]) if markers else None
        while next_layer := self._ending_at(latest.last + 1):
            latest = next_layer
        return latest

    def _markers(self) -> dict[int, str]:
        """Map each commit number to its marker, preferring the compacted layer if there is one."""
        return {
            _parse_commit_number(name): name for name in reversed(self._commits.names())
        }

    def _layers(self, version: int | None = None) -> list[_Layer]:
        """Return the layers that make up a version, oldest first."""
        markers = self._markers()
        commit_number = max(markers, default=-1) if version is None else version
        layers = []
        while commit_number >= 0:
            if commit_number not in markers:
                raise FileNotFoundError(
                    f"commit {commit_number} of {self.path} does not exist"
                )
            layers.insert(0, self._layer(markers[commit_number]))
            commit_number = layers[0].first - 1
        return layers

    def _scan(
        self,
        layers: Sequence[_Layer],
        columns: dict[str, str],
        narrow: Sequence[RowFilter] = (),
    ) -> DataFrame:
        """Read the layers' rows with their `_commit` number. A bucketed layer requires a separate scan."""
        if SETTLED in layers[-1].partition_by:
            columns = columns | {SETTLED: "boolean"}
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        scans = []
        key_filters = [
            row_filter for row_filter in narrow if isinstance(row_filter, KeyFilter)
        ]
        for (bucket_by, buckets), layer_group in groupby(
            layers, lambda layer: (layer.bucket_by, layer.buckets)
        ):
            partition_schema = f"_commit bigint, _attempt string{f', {BUCKET} int' if bucket_by else ''}"
            reader = self.spark.read.schema(f"{schema}, {partition_schema}").option(
                "basePath", f"{self.path}/data"
            )
            rows = reader.parquet(
                *(f"{self.path}/{layer.folder}" for layer in layer_group)
            )
            for bucket_ids in filter(
                None,
                (key_filter.buckets(bucket_by, buckets) for key_filter in key_filters),
            ):
                rows = rows.filter(f"{BUCKET} IN ({', '.join(map(str, bucket_ids))})")
            scans.append(rows.selectExpr(*(f"`{name}`" for name in columns), "_commit"))
        return reduce(
            lambda rows, row_filter: row_filter(rows),
            narrow,
            reduce(DataFrame.union, scans),
        )

    def _combine(
        self, layers: Sequence[_Layer], narrow: Sequence[RowFilter] = ()
    ) -> DataFrame:
        """Merge the layers, dropping rows superseded by a later layer. Tombstones are retained.

        Using an anti join on the later layers' keys allows predicate pushdown on any column.
        """
        if not layers:
            raise FileNotFoundError(f"no table has been committed to {self.path}")
        key, columns = layers[-1].key, layers[-1].columns

        def scan(selected_layers: Sequence[_Layer]) -> DataFrame:
            return self._scan(selected_layers, columns, narrow)

        data_layers = [layer for layer in layers if layer.attempt]
        if not data_layers:
            return create_empty_df(self.spark, columns)
        if len(data_layers) == 1 or not key:
            return scan(data_layers).drop("_commit")
        key_condition = " AND ".join(f"older.`{name}` = later.`{name}`" for name in key)
        is_superseded = expr(f"{key_condition} AND older._commit < later._commit")
        retained_df = (
            scan(data_layers[:-1])
            .alias("older")
            .join(scan(data_layers[1:]).alias("later"), is_superseded, "left_anti")
        )
        return retained_df.union(scan(data_layers[-1:])).drop("_commit")

    def _restate(
        self, layers: Sequence[_Layer], snapshot: _Layer
    ) -> tuple[DataFrame, _Layer]:
        """Merge the layers and repartition the result for writing as `snapshot`.

        If `cluster_by` is a subset of the key, repartitioning co-locates each key's rows. They can then be
        deduplicated within each partition, which takes one shuffle. Joining first would add two more.
        """
        data_layers = [layer for layer in layers if layer.attempt]
        if (
            len(data_layers) < 2
            or not self.cluster_by
            or not set(self.cluster_by) <= set(snapshot.key)
        ):
            rows = _drop_deleted_rows(self._combine(layers))
            return self._distribute(
                rows,
                snapshot,
                self._scan(data_layers, snapshot.columns) if data_layers else rows,
            )
        rows = self._scan(data_layers, snapshot.columns)
        hot_keys = HotKeys.of(rows, self.cluster_by)
        num_buckets = bucket_count(hot_keys.rows, self.buckets) if self.buckets else 1
        partition_cols = (
            {"_part": bucket_part(hot_keys, num_buckets)} if num_buckets > 1 else {}
        )
        salt_cols = (
            {SALT: when(hot_keys.is_hot, xxhash64(*snapshot.key))} if hot_keys else {}
        )
        partitioned_df = rows.withColumns(partition_cols | salt_cols).repartition(
            *(partition_cols or self.cluster_by), *salt_cols
        )
        key_window = Window.partitionBy(
            *dict.fromkeys([*self.cluster_by, *snapshot.key]),
            *partition_cols,
            *salt_cols,
        )
        windowed_df = partitioned_df.withColumn(
            "_last_commit", F.max("_commit").over(key_window)
        )
        should_keep = (col("_commit") == col("_last_commit")) | any_of(
            col(name).isNull() for name in snapshot.key
        )
        deduped_df = _drop_deleted_rows(
            windowed_df.filter(should_keep).drop(
                "_commit", "_last_commit", *partition_cols, *salt_cols
            )
        )
        if num_buckets == 1:
            return deduped_df, snapshot
        bucketed_layer = dataclasses.replace(
            snapshot, bucket_by=list(self.cluster_by), buckets=num_buckets
        )
        return with_bucket(deduped_df, self.cluster_by, num_buckets), bucketed_layer

    def _distribute(
        self, rows: DataFrame, snapshot: _Layer, sized_by: SkewSource
    ) -> tuple[DataFrame, _Layer]:
        if not self.cluster_by:
            return rows, snapshot
        hot_keys = HotKeys.of(sized_by, self.cluster_by)
        salt_by = self.key or rows.columns
        if (
            not self.buckets
            or (num_buckets := bucket_count(hot_keys.rows, self.buckets)) == 1
        ):
            return (
                repartition_with_salt(rows, self.cluster_by, salt_by, hot_keys),
                snapshot,
            )
        bucketed_layer = dataclasses.replace(
            snapshot, bucket_by=list(self.cluster_by), buckets=num_buckets
        )
        return (
            repartition_by_bucket(rows, num_buckets, hot_keys, salt_by),
            bucketed_layer,
        )

    def _whole_table(
        self, commit_number: int, rows: DataFrame, progress: Progress
    ) -> _Layer:
        return _Layer(
            0,
            commit_number,
            list(self.key),
            list(self.partition_by),
            _get_column_types(rows),
            progress,
        )

    def _next_layer(
        self, latest: _Layer, rows: DataFrame, progress: Progress
    ) -> _Layer:
        if latest.key != list(self.key):
            raise ValueError(
                f"{self.path} has the primary key {latest.key}, not {list(self.key)}"
            )
        columns = latest.columns | _get_column_types(rows)
        if mismatched_cols := [
            name
            for name, data_type in latest.columns.items()
            if columns[name] != data_type
        ]:
            raise TypeError(
                f"a commit cannot change the type of columns of {self.path}: {mismatched_cols}"
            )
        commit_number = latest.last + 1
        return _Layer(
            commit_number,
            commit_number,
            latest.key,
            latest.partition_by,
            columns,
            latest.progress.merged(progress),
        )

    def _write_files(self, rows: DataFrame, layer: _Layer) -> None:
        if SETTLED not in layer.partition_by:
            rows = rows.drop(SETTLED)
        elif SETTLED not in rows.columns:
            rows = rows.withColumn(SETTLED, lit(False))
        partition_cols = (
            [*layer.partition_by, BUCKET] if layer.bucket_by else layer.partition_by
        )
        writer = (
            rows.sortWithinPartitions(*partition_cols, *self.cluster_by)
            if self.cluster_by
            else rows
        ).write
        if self.buckets:
            bloom_options = (
                f"parquet.bloom.filter.enabled#{name}" for name in self.cluster_by
            )
            writer = writer.options(
                **dict.fromkeys(
                    [*bloom_options, "parquet.bloom.filter.adaptive.enabled"], True
                )
            )
        writer.partitionBy(*partition_cols).parquet(f"{self.path}/{layer.folder}")

    def _publish(self, layer: _Layer) -> None:
        try:
            self._commits.write_json(layer.marker, asdict(layer))
        except FileExistsError as error:
            raise CommitConflict(
                f"{self.path} has reached commit {layer.last} meanwhile"
            ) from error
        self._known_layers[layer.marker] = layer

    def _commit(self, rows: DataFrame, layer: _Layer) -> None:
        self._write_files(rows, layer)
        if (latest := self._latest()) and latest.last >= layer.last:
            raise CommitConflict(
                f"{self.path} has reached commit {layer.last} meanwhile"
            )
        self._publish(layer)


def history_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    """Return a history table clustered by business key.

    Current rows and the rows that close them are partitioned separately from the rest.
    """
    return Table(
        spark,
        path,
        spec.primary_key,
        spec.history_key,
        (CURRENT, SETTLED),
        spec.buckets,
    )


def read_current(history: Table, version: int | None, narrow: RowFilter) -> DataFrame:
    """Read a history table's current rows, scanning only files with current rows or rows that supersede them."""

    def exclude_settled(rows: DataFrame) -> DataFrame:
        return rows.filter(~col(SETTLED)) if SETTLED in rows.columns else rows

    return history.read(version, [exclude_settled, narrow]).filter(CURRENT)
