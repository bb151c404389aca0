"""Queries that run the streaming jobs over archived feeds.

Each feed is replayed in chunks. The job is stopped after each chunk and restarted from its checkpoint.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from pastward.operators.wire import decode
from pastward.plans.datasets import (
    ASSETS,
    PROBES,
    SNAPSHOT_TIME,
    WALLETS,
    archive,
    copy_stored_history,
    load,
)
from pastward.session import create_empty_df, new_work_dir, new_work_paths
from pastward.sources.feeds import FolderFeed
from pastward.sources.tables import Table, history_table
from pastward.spec import CURRENT, END, OP_TYPE, SNAPSHOT_READ, START, Field, TableSpec
from pastward.streaming import facts, views
from pastward.streaming.consumer import (
    ConsumerHalted,
    start_consumer,
    start_multi_table_consumer,
)
from pastward.streaming.deduplication import start_deduplication
from pastward.streaming.end_to_end import (
    start_capture_to_history,
    start_snapshot_to_history,
)
from pastward.streaming.health import start_monitored_consumer
from pastward.streaming.idempotent import OPENING_SEQ, start_idempotent_consumer
from pastward.streaming.producer import start_producer
from pastward.streaming.reordering import start_reordering_consumer
from pastward.streaming.runner import replay
from pastward.streaming.totals import start_totals

EVOLVING_ASSETS = replace(
    ASSETS,
    fields=(
        *ASSETS.fields,
        Field("grade", "bigint", optional=True),
        Field("tradable", "boolean", optional=True),
    ),
)

CAPTURED_TABLES = {
    "asset": ASSETS,
    "asset_tmp": replace(ASSETS, table="asset_tmp"),
    "asset_capitalised": replace(ASSETS, table="Asset"),
    "asset_staged": replace(ASSETS, database="stagedb"),
    "login": TableSpec(
        fields=(
            Field("owner_id", "bigint"),
            Field("ok", "boolean"),
            Field("score", "double"),
        ),
        key=("owner_id",),
        database="testdb",
        table="login",
    ),
    "mail": TableSpec(
        fields=(
            Field("id", "bigint"),
            Field("to", "array<bigint>"),
            Field("body", "string"),
        ),
        key=("id",),
        database="testdb",
        table="mail",
    ),
}


def _create_job_paths(
    spark: SparkSession, job_name: str, *path_names: str
) -> dict[str, str]:
    """Return new paths for a job's checkpoint and each of `path_names`, keyed by argument name."""
    return new_work_paths(spark, job_name, "checkpoint", *path_names)


def _read_history(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return history_table(spark, paths["history"], ASSETS).read()


def producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset table's CDC envelopes to the change topic and return each message with its decoded event."""
    envelopes = archive(spark, data_dir, "cdc_envelopes")
    topic = FolderFeed(new_work_dir(spark, "topic"))
    paths = _create_job_paths(spark, "producer")
    replay(
        partial(
            start_producer,
            spark,
            source=envelopes.feed,
            spec=ASSETS,
            topic=topic,
            **paths,
        ),
        envelopes,
    )
    return decode(topic.read(spark), ASSETS).select(
        "seq", *ASSETS.content, col("value").alias("message")
    )


def consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change topic into an empty history table, quarantining messages that cannot be decoded or stored."""
    messages = archive(spark, data_dir, "topic_messages")
    paths = _create_job_paths(spark, "consumer", "history", "quarantine")
    replay(
        partial(start_consumer, spark, topic=messages.feed, spec=ASSETS, **paths),
        messages,
    )
    return _read_history(spark, paths)


def consumer_idempotent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a history table idempotently, routing events over an hour late to a separate table."""
    messages = archive(spark, data_dir, "topic_messages")
    paths = _create_job_paths(spark, "idempotent", "history", "quarantine", "too_old")
    replay(
        partial(
            start_idempotent_consumer, spark, topic=messages.feed, spec=ASSETS, **paths
        ),
        messages,
    )
    return _read_history(spark, paths).select(*ASSETS.history_types, OPENING_SEQ)


def consumer_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history written by a fail-fast consumer that halts at the topic's first invalid message.

    That message's `seq` and reject reason are recorded in the stream's logged error and in the quarantine table.
    """
    messages = archive(spark, data_dir, "topic_messages")
    paths = _create_job_paths(spark, "strict", "history", "quarantine")
    try:
        replay(
            partial(
                start_consumer,
                spark,
                topic=messages.feed,
                spec=ASSETS,
                strict=True,
                **paths,
            ),
            messages,
        )
    except StreamingQueryException as exc:
        if ConsumerHalted.__name__ not in str(exc):
            raise
    return _read_history(spark, paths)


def consumer_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into a copy of the stored history, then reprocess the whole log with a new checkpoint."""
    changes = archive(spark, data_dir, "asset_changes")
    paths = _create_job_paths(spark, "resumed", "history", "quarantine")
    copy_stored_history(spark, data_dir, paths["history"])
    start_query = partial(
        start_consumer, spark, topic=changes.feed, layout="events", spec=ASSETS, **paths
    )
    replay(start_query, changes)
    start_query(**_create_job_paths(spark, "fresh")).awaitTermination()
    return _read_history(spark, paths)


def capture_to_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer end to end, from raw envelopes through the change topic to the history table."""
    envelopes = archive(spark, data_dir, "cdc_envelopes")
    topic = FolderFeed(new_work_dir(spark, "topic"))
    paths = _create_job_paths(spark, "capture", "history", "quarantine")

    def start_pipeline() -> StreamingQuery:
        _, consumer = start_capture_to_history(
            spark, source=envelopes.feed, topic=topic, spec=ASSETS, **paths
        )
        return consumer

    replay(start_pipeline, envelopes)
    return _read_history(spark, paths)


def snapshot_to_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source table's snapshot and then its changes through the change topic into a history table."""
    changes = archive(spark, data_dir, "asset_changes")
    topic = FolderFeed(new_work_dir(spark, "topic"))
    paths = _create_job_paths(spark, "takeover", "history", "quarantine")
    inputs = {
        "table": load(spark, data_dir, "item_assets"),
        "taken_at": SNAPSHOT_TIME,
        "changes": changes.feed,
    }
    replay(
        lambda: start_snapshot_to_history(
            spark, topic=topic, spec=ASSETS, **inputs, **paths
        )[1],
        changes,
    )
    return _read_history(spark, paths)


def history_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream envelopes into a history table whose schema evolves when the source adds `grade` and `tradable`."""
    envelopes = archive(spark, data_dir, "cdc_envelopes")
    paths = _create_job_paths(spark, "evolution", "history", "quarantine")
    start_query = partial(
        start_consumer,
        spark,
        topic=envelopes.feed,
        layout="envelopes",
        spec=EVOLVING_ASSETS,
        **paths,
    )
    replay(start_query, envelopes, parts=3)
    history_df = _read_history(spark, paths)
    full_schema_df = history_df.unionByName(
        create_empty_df(spark, EVOLVING_ASSETS.history_types), allowMissingColumns=True
    )
    return full_schema_df.select(*ASSETS.history_types, "grade", "tradable")


def _to_common_schema(history_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialize the key and attributes as JSON so that histories of different tables can be unioned."""

    def to_json_column(column_names: tuple[str, ...]) -> Column:
        return to_json(struct(*column_names), {"ignoreNullFields": "false"})

    return history_df.select(
        lit(spec.database).alias("source_db"),
        lit(spec.table).alias("source_table"),
        to_json_column(spec.primary_key[:-1]).alias("row_key"),
        START,
        to_json_column(spec.attributes).alias("attributes"),
        END,
        CURRENT,
        OP_TYPE,
    )


def stream_multi_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history table for each table in the shared CDC feed and return their union."""
    envelopes = archive(spark, data_dir, "cdc_envelopes")
    paths = _create_job_paths(spark, "multi-table", "folder")
    table_options = {"specs": CAPTURED_TABLES, "default": "asset"}
    replay(
        partial(
            start_multi_table_consumer,
            spark,
            source=envelopes.feed,
            **table_options,
            **paths,
        ),
        envelopes,
    )
    history_dfs = (
        _to_common_schema(
            history_table(spark, f"{paths['folder']}/history/{name}", spec).read(), spec
        )
        for name, spec in CAPTURED_TABLES.items()
    )
    return reduce(DataFrame.union, history_dfs)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the backlog, throughput, rejects, latency and alerts for each batch."""
    messages = archive(spark, data_dir, "topic_messages")
    paths = _create_job_paths(spark, "health", "history", "quarantine", "health")
    feeds = {"topic": messages.feed, "upstream": messages.records}
    replay(
        partial(start_monitored_consumer, spark, spec=ASSETS, **feeds, **paths),
        messages,
        parts=3,
    )
    return Table(spark, paths["health"]).read()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic, dropping duplicates of messages seen in the preceding hour."""
    messages = archive(spark, data_dir, "topic_messages")
    deduplicated_topic = FolderFeed(new_work_dir(spark, "kept"))
    paths = _create_job_paths(spark, "dedupe", "memory")
    replay(
        partial(
            start_deduplication,
            spark,
            source=messages.feed,
            topic=deduplicated_topic,
            **paths,
        ),
        messages,
    )
    return deduplicated_topic.read(spark).drop("partition")


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each owner's current holding, for readers that do not need history."""
    changes = archive(spark, data_dir, "asset_changes")
    paths = _create_job_paths(spark, "holdings", "target")
    replay(
        partial(
            views.start_current_state, spark, source=changes.feed, spec=ASSETS, **paths
        ),
        changes,
    )
    return views.holdings_table(spark, paths["target"], ASSETS).read()


def stream_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the wallet count, total balance and maximum balance by currency and status from the change feed."""
    changes = archive(spark, data_dir, "wallet_changes")
    paths = _create_job_paths(spark, "totals", "state", "target")
    spec = WALLETS.opened_by(*WALLETS.open_ops, SNAPSHOT_READ)
    agg_options = {"group_by": ["currency", "status"], "amount": "balance"}
    replay(
        partial(
            start_totals, spark, source=changes.feed, spec=spec, **agg_options, **paths
        ),
        changes,
    )
    columns = (
        "currency",
        "status",
        "members AS wallets",
        "total AS total_balance",
        "highest AS max_balance",
    )
    return Table(spark, paths["target"]).read().selectExpr(*columns)


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creates, updates and deletes in one-hour windows that slide every 15 minutes."""
    changes = archive(spark, data_dir, "asset_changes")
    paths = _create_job_paths(spark, "rates", "target")
    replay(
        partial(views.start_change_rates, spark, source=changes.feed, **paths), changes
    )
    return views.rates_table(spark, paths["target"]).read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each owner's changes with a maximum gap of 30 minutes, updating sessions as late events arrive."""
    changes = archive(spark, data_dir, "asset_changes")
    paths = _create_job_paths(spark, "sessions", "target")
    replay(
        partial(
            views.start_edit_sessions, spark, source=changes.feed, spec=ASSETS, **paths
        ),
        changes,
    )
    return views.sessions_table(spark, paths["target"], ASSETS).read()


def stream_reorder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history in capture-time order, routing events over an hour late to a separate table."""
    changes = archive(spark, data_dir, "asset_changes")
    paths = _create_job_paths(spark, "reorder", "history", "too_late", "buffer")
    replay(
        partial(
            start_reordering_consumer, spark, source=changes.feed, spec=ASSETS, **paths
        ),
        changes,
    )
    return _read_history(spark, paths)


def stream_probe_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming probes and enrich each with its owner's stored history version as of the probe time."""
    probes = archive(spark, data_dir, "owner_probes", "probe_id")
    paths = _create_job_paths(spark, "enrichment", "target")
    inputs = {"facts": probes.feed, "history": load(spark, data_dir, "asset_history")}
    replay(
        partial(
            facts.start_enrichment,
            spark,
            columns=PROBES,
            spec=ASSETS,
            **inputs,
            **paths,
        ),
        probes,
    )
    enriched_df = PROBES.table(spark, paths["target"]).read()
    return enriched_df.select(
        "probe_id", "owner_id", "probe_ts", "amount", "source_id", "asset_info"
    )


def stream_live_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an as-of lookup for each incoming probe, correcting the result when an earlier change arrives late."""
    probes = archive(spark, data_dir, "owner_probes", "probe_id")
    changes = archive(spark, data_dir, "asset_changes")
    inputs = {
        "facts": probes.feed,
        "changes": changes.feed,
        "history": load(spark, data_dir, "asset_history"),
    }
    paths = _create_job_paths(spark, "live-answers", "target", "log")
    replay(
        partial(
            facts.start_live_as_of,
            spark,
            columns=PROBES,
            spec=ASSETS,
            **inputs,
            **paths,
        ),
        probes,
        changes,
    )
    return (
        PROBES.table(spark, paths["target"])
        .read()
        .select("probe_id", "source_id", "asset_info")
    )


def stream_recent_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the probe and change streams to find probes within ten minutes after a change to their owner's assets."""
    probes = archive(spark, data_dir, "owner_probes", "probe_id")
    changes = archive(spark, data_dir, "asset_changes")
    inputs = {"facts": probes.feed, "changes": changes.feed}
    paths = _create_job_paths(spark, "alerts", "target", "fact_log", "change_log")
    start_query = partial(
        facts.start_recent_change_alerts,
        spark,
        columns=PROBES,
        spec=ASSETS,
        **inputs,
        **paths,
    )
    replay(start_query, probes, changes)
    return PROBES.table(spark, paths["target"]).read().drop("probe_ts")
