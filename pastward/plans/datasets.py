"""Schemas and loaders for the asset dataset: the source table of assets and owners, its CDC feeds, and owner facts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pastward.jobs.loading import seed_history
from pastward.session import new_work_dir
from pastward.sources.feeds import MESSAGE_SCHEMA, FolderFeed
from pastward.sources.tables import Table
from pastward.spec import CREATE, SNAPSHOT_READ, UPDATE, Field, TableSpec
from pastward.streaming.facts import FactColumns
from pastward.streaming.runner import Archive

# Column names in row images and serialized messages, plus the history table's constraints.
ASSETS = TableSpec(
    fields=(
        Field("id", "bigint"),
        Field("owner_id", "bigint", wire_name="ownerId", former_name="user_id"),
        Field(
            "asset_info",
            "string",
            wire_name="assetInfo",
            former_name="account",
            not_null=True,
            max_length=255,
        ),
    ),
    key=("owner_id",),
    source_id="id",
    database="testdb",
    table="asset",
)

# Spec for the source table, which has no length limit and also accepts snapshot read events.
ASSET_ROWS = TableSpec(
    fields=tuple(replace(field, max_length=None) for field in ASSETS.fields),
    key=("id",),
    source_id="id",
    open_ops=(CREATE, UPDATE, SNAPSHOT_READ),
)

WALLETS = TableSpec(
    fields=(
        Field("owner_id", "bigint"),
        Field("currency", "string"),
        Field("balance", "decimal(18,2)"),
        Field("status", "string"),
        Field("tags", "array<string>"),
    ),
    key=("owner_id", "currency"),
)

PROBES = FactColumns(id="probe_id", at="probe_ts")

FORMER_NAMES = {
    field.name: field.former_name for field in ASSETS.fields if field.former_name
}

# Timestamp of the `item_assets` snapshot, and the cutover from `asset_history` to `asset_changes`.
SNAPSHOT_TIME = datetime(2025, 3, 1)

_WALLET_IMAGE = "struct<balance: decimal(18,2), status: string, tags: array<string>>"

SCHEMAS = {
    "asset_changes": (
        "seq bigint, op string, id bigint, owner_id bigint, asset_info string, ts_ms bigint, "
        "registered_at timestamp_ntz"
    ),
    "asset_history": ", ".join(
        f"{name} {data_type}" for name, data_type in ASSETS.history_types.items()
    ),
    "item_assets": "id bigint, owner_id bigint, asset_info string",
    "asset_dumps": "id bigint, user_id bigint, account string, dump_date date",
    "topic_messages": MESSAGE_SCHEMA,
    "cdc_envelopes": "seq bigint, value string",
    "wallet_changes": (
        "seq bigint, op string, owner_id bigint, currency string, ts_ms bigint, "
        f"before {_WALLET_IMAGE}, after {_WALLET_IMAGE}"
    ),
    "owner_probes": "probe_id bigint, owner_id bigint, probe_ts timestamp_ntz, channel string, amount decimal(12,2)",
    "report_periods": "period_id bigint, label string, period_start timestamp_ntz, period_end timestamp_ntz",
}


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a dataset table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def archive(
    spark: SparkSession, folder: str, table: str, order_by: str = "seq"
) -> Archive:
    """Return an `Archive` for replaying a table as a stream through a feed in a new work directory."""
    return Archive(
        load(spark, folder, table),
        FolderFeed(new_work_dir(spark, table), SCHEMAS[table], table),
        order_by,
    )


def copy_stored_history(spark: SparkSession, folder: str, path: str) -> Table:
    """Seed a table at `path` with a copy of the stored history for a job to modify."""
    return seed_history(
        spark, rows=load(spark, folder, "asset_history"), spec=ASSETS, history=path
    )
