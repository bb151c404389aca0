"""Maintenance jobs that rewrite history tables.

Each job reads the `history` table, or `rows` if given, and overwrites the table in a single commit. A failed job
leaves the table unchanged. If a consumer commits concurrently, the job fails rather than overwrite that commit. The
table's progress is preserved unless a job states otherwise.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit

from pastward.functions.time import truncate_to_month
from pastward.operators import rewrites
from pastward.operators.audits import find_constraint_violations
from pastward.session import materialize
from pastward.sources.progress import Progress
from pastward.sources.tables import Table, history_table
from pastward.spec import END, TableSpec

_log = logging.getLogger(__name__)


class _RewriteSource:
    """The input `rows` of a rewrite job and the table version that its result will replace."""

    def __init__(
        self, spark: SparkSession, history: str, spec: TableSpec, rows: DataFrame | None
    ) -> None:
        self._table = history_table(spark, history, spec)
        self._version = self._table.version()
        self.rows = self._table.read(self._version) if rows is None else rows

    def commit(self, result_df: DataFrame, keep_progress: bool = True) -> Table:
        progress = self._table.progress() if keep_progress else Progress()
        self._table.replace(
            result_df.select(*self.rows.columns),
            progress,
            sized_by=self.rows,
            based_on=self._version,
        )
        return self._table


def repair_history(
    spark: SparkSession, *, history: str, spec: TableSpec, rows: DataFrame | None = None
) -> DataFrame:
    """Fix overlaps, inverted intervals and incorrect flags, then commit and return the rows with `repaired`."""
    rewrite = _RewriteSource(spark, history, spec, rows)
    repaired_df = materialize(rewrites.repair(rewrite.rows, spec))
    rewrite.commit(repaired_df)
    return repaired_df


def coalesce_history(
    spark: SparkSession, *, history: str, spec: TableSpec, rows: DataFrame | None = None
) -> DataFrame:
    """Merge adjacent identical versions, then commit and return the rows with `merged_versions`."""
    rewrite = _RewriteSource(spark, history, spec, rows)
    merged_df = materialize(rewrites.coalesce_versions(rewrite.rows, spec))
    rewrite.commit(merged_df)
    return merged_df


def roll_back_history(
    spark: SparkSession,
    *,
    history: str,
    spec: TableSpec,
    moment: datetime,
    rows: DataFrame | None = None,
) -> Table:
    """Restore the history to its state at `moment` and reset its progress so that changes can be replayed."""
    rewrite = _RewriteSource(spark, history, spec, rows)
    return rewrite.commit(rewrites.roll_back(rewrite.rows, moment), keep_progress=False)


def purge_history(
    spark: SparkSession,
    *,
    history: str,
    spec: TableSpec,
    cutoff: datetime,
    report: str,
    rows: DataFrame | None = None,
) -> Table:
    """Remove keys that have had no active version since `cutoff`, for example to enforce a retention policy.

    No files are deleted, so earlier table versions remain readable. The `report` table is overwritten with every
    history `path` that may still contain purged rows. Delete those paths to remove the rows permanently.
    """
    rewrite = _RewriteSource(spark, history, spec, rows)
    table = rewrite.commit(rewrites.drop_expired_keys(rewrite.rows, spec, cutoff))
    paths = from_json(lit(json.dumps(table.superseded_paths())), "array<string>")
    Table(spark, report).replace(
        spark.range(0, 1, 1, 1).select(explode(paths).alias("path"))
    )
    return table


def resync_history(
    spark: SparkSession,
    *,
    history: str,
    source: DataFrame,
    taken_at: datetime,
    spec: TableSpec,
) -> DataFrame:
    """Reconcile the current versions with a snapshot of the source table to recover from lost changes.

    Closed and new versions are written in a single commit. Returns all rows of the table with their `action`:
    opened, closed or unchanged. The job is idempotent.
    """
    table = history_table(spark, history, spec)
    version = table.version()
    upserts_df = materialize(
        rewrites.compute_resync_upserts(table.read(version), source, spec, taken_at)
    )
    if not upserts_df.isEmpty():
        table.write(upserts_df.drop("action"), based_on=version)
    unchanged_df = table.read(version).join(
        upserts_df, list(spec.primary_key), "left_anti"
    )
    return upserts_df.unionByName(unchanged_df.withColumn("action", lit("unchanged")))


def archive_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    """Return the archive table of closed versions, partitioned by the month they ended (`archive_month`)."""
    return Table(spark, path, spec.primary_key, spec.history_key, ("archive_month",))


def archive_history(
    spark: SparkSession,
    *,
    history: str,
    spec: TableSpec,
    cutoff: datetime,
    archive: str,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Move versions closed by `cutoff` to the archive, and return the rows of both tables with their `tier`.

    The archive is upserted first, by primary key, so a failure between the two commits loses no data and a rerun
    creates no duplicates.
    """
    rewrite = _RewriteSource(spark, history, spec, rows)
    target_table = archive_table(spark, archive, spec)
    should_archive = rewrites.is_closed_by(cutoff)
    archive_df = rewrite.rows.filter(should_archive).withColumn(
        "archive_month", truncate_to_month(END)
    )
    target_table.write(archive_df.hint("rebalance", "archive_month"))
    live_df = (
        rewrite.commit(rewrite.rows.filter(~should_archive))
        .read()
        .withColumn("tier", lit("live"))
    )
    return live_df.unionByName(
        target_table.read().withColumn("tier", lit("archive")), allowMissingColumns=True
    )


def migrate_history(
    spark: SparkSession,
    *,
    rows: DataFrame,
    spec: TableSpec,
    renames: Mapping[str, str],
    target: str,
    violations: str,
    strict: bool = False,
) -> Table:
    """Overwrite `target` with renamed columns and timestamps truncated to seconds, and validate its constraints.

    Existing rows may predate the constraints. The `violations` table is overwritten with the key of each violating
    row. By default these rows are still migrated; with `strict`, the job fails before modifying the target.
    """
    target_spec = spec.renamed(renames)
    violations_table = Table(spark, violations)
    migrated_df = materialize(rewrites.truncate_to_seconds(rows, spec, renames))
    violations_table.replace(find_constraint_violations(migrated_df, target_spec))
    if violation_counts := dict(
        violations_table.read().groupBy("violation").count().collect()
    ):
        if strict:
            raise ValueError(
                f"rows break the constraints of {target}: {violation_counts}"
            )
        _log.warning("rows break the constraints of %s: %s", target, violation_counts)
    table = history_table(spark, target, target_spec)
    table.replace(migrated_df)
    return table


def compact_history(spark: SparkSession, *, history: str, spec: TableSpec) -> Table:
    """Compact a fragmented history into one layer, distributed by business key, without blocking its consumer."""
    table = history_table(spark, history, spec)
    layer_count = table.layer_count()
    table.compact()
    _log.info(
        "compacted %d layers of %s, which no longer needs: %s",
        layer_count,
        history,
        table.superseded_paths(),
    )
    return table
