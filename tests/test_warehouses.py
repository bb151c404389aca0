"""Tests for history tables in the Spark catalog and over JDBC, using the embedded Derby database bundled with Spark."""

import uuid
from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from pastward.jobs import loading
from pastward.jobs.loading import (
    merge_changes,
    reset_warehouse,
    seed_history,
    upsert_warehouse,
)
from pastward.jobs.reporting import AsOfRequest, answer_requests, look_up
from pastward.operators.lookups import lookup
from pastward.plans.datasets import ASSETS
from pastward.sources.catalog import publish_history
from pastward.sources.databases import JdbcTable
from pastward.sources.feeds import FolderFeed
from pastward.sources.tables import CommitConflict, Table
from pastward.streaming.consumer import start_consumer
from pastward.spec import Field, TableSpec
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    at,
    collect_multiset,
    expected_history,
    create_df,
    physical_plan,
    random_events,
    version,
)

STORED_HISTORY = [
    version(1, 17, 2, "old", 3),
    version(1, 17, 3, "old", None, "u"),
    version(9, 99, 1, "other", None),
]
CHANGE_LOG = random_events(100, seed=7)

CREATE_HISTORY = """
CREATE TABLE history (
  source_id BIGINT NOT NULL, owner_id BIGINT NOT NULL, effective_start_ts TIMESTAMP NOT NULL,
  asset_info VARCHAR(255) NOT NULL CHECK (asset_info <> 'refused'), effective_end_ts TIMESTAMP,
  is_current BOOLEAN NOT NULL, op_type VARCHAR(1) NOT NULL, PRIMARY KEY (source_id, owner_id, effective_start_ts))"""


@pytest.fixture
def warehouse(spark):
    table = JdbcTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "history",
        split_by="owner_id",
        connections=3,
        create_staging="CREATE TABLE {staging} AS SELECT * FROM {table} WITH NO DATA",
    )
    table.execute(spark, CREATE_HISTORY)
    return table


def test_jdbc_read_is_partitioned_by_range(spark, warehouse):
    assert warehouse.read(spark).isEmpty()
    warehouse.upsert(create_df(spark, HISTORY, STORED_HISTORY * 2), ASSETS.primary_key)
    df = warehouse.read(spark)
    assert (collect_multiset(df), df.rdd.getNumPartitions()) == (
        Counter(STORED_HISTORY),
        3,
    )


def test_upsert_rejects_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.upsert(
            create_df(spark, HISTORY, STORED_HISTORY).drop("effective_end_ts"),
            ASSETS.primary_key,
        )


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, warehouse):
    warehouse.upsert(create_df(spark, HISTORY, STORED_HISTORY), ASSETS.primary_key)
    expected = expected_history(CHANGE_LOG, STORED_HISTORY)
    for expected_upserts in (expected - Counter(STORED_HISTORY), Counter()):
        upserted_df = upsert_warehouse(
            spark,
            events=create_df(spark, EVENT_SCHEMA, CHANGE_LOG),
            spec=ASSETS,
            warehouse=warehouse,
        )
        assert (
            collect_multiset(upserted_df.drop("action")),
            collect_multiset(warehouse.read(spark)),
        ) == (expected_upserts, expected)


def test_upsert_fetches_only_rows_for_batch_keys(spark, warehouse, monkeypatch):
    warehouse.upsert(create_df(spark, HISTORY, STORED_HISTORY), ASSETS.primary_key)
    original_read = JdbcTable.read
    fetched_rows = Counter()

    def read_and_record(table, session):
        fetched_rows.update(collect_multiset(original_read(table, session)))
        return original_read(table, session)

    monkeypatch.setattr(JdbcTable, "read", read_and_record)
    upsert_warehouse(
        spark,
        events=create_df(spark, EVENT_SCHEMA, [(1, "d", 1, 17, None, 9)]),
        spec=ASSETS,
        warehouse=warehouse,
    )
    assert fetched_rows == Counter(STORED_HISTORY[:2])


def test_upsert_does_not_overwrite_concurrent_commit(spark, tmp_path, monkeypatch):
    table = seed_history(
        spark,
        rows=create_df(spark, HISTORY, STORED_HISTORY),
        spec=ASSETS,
        history=f"{tmp_path}/history",
    )
    concurrent_events = [(1, "u", 1, 17, "rival", 8)]
    original_materialize = loading.materialize

    def materialize_after_concurrent_merge(df):
        merge_changes(
            spark,
            records=create_df(spark, EVENT_SCHEMA, concurrent_events),
            spec=ASSETS,
            history=table.path,
            quarantine=f"{tmp_path}/bad",
        )
        return original_materialize(df)

    monkeypatch.setattr(loading, "materialize", materialize_after_concurrent_merge)
    with pytest.raises(CommitConflict):
        upsert_warehouse(
            spark,
            events=create_df(spark, EVENT_SCHEMA, [(2, "u", 1, 17, "new", 9)]),
            spec=ASSETS,
            warehouse=table.path,
        )
    assert collect_multiset(table.read()) == expected_history(
        concurrent_events, STORED_HISTORY
    )


def test_reset_creates_table_with_constraints_and_loads_only_valid_rows(
    spark, warehouse, tmp_path
):
    target = replace(warehouse, table="created")
    assert reset_warehouse(spark, spec=ASSETS, warehouse=target).isEmpty()
    target.upsert(
        create_df(spark, HISTORY, [version(5, 5, 5, "former", None)]),
        ASSETS.primary_key,
    )
    valid_rows = [*STORED_HISTORY, version(2**62, 3, 1500, " É ", 1)]
    invalid_rows = [version(1, 2, 1, "x" * 256, None), version(1, 3, 1, "", None, "u ")]
    loaded_df = reset_warehouse(
        spark,
        spec=ASSETS,
        warehouse=target,
        rows=create_df(spark, HISTORY, valid_rows + invalid_rows),
        quarantine=str(tmp_path),
    )
    assert (
        collect_multiset(loaded_df),
        collect_multiset(Table(spark, str(tmp_path)).read().drop("reason")),
    ) == (Counter(valid_rows), Counter(invalid_rows))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.execute(spark, "INSERT INTO created SELECT * FROM created")
    with pytest.raises(Py4JJavaError, match="NULL"):
        target.execute(spark, "UPDATE created SET asset_info = NULL")
    assert (
        replace(target, distribution="DISTRIBUTED BY HASH({key})")
        .history_ddl(ASSETS)
        .endswith("BY HASH(owner_id)")
    )


def test_lookups_push_down_key_filters_to_database(spark, warehouse):
    warehouse.upsert(create_df(spark, HISTORY, STORED_HISTORY), ASSETS.primary_key)
    requests = [
        AsOfRequest({"owner_id": 17}, at(2)),
        AsOfRequest({"owner_id": 17}, at(3)),
        AsOfRequest({"owner_id": 5}, at(3)),
    ]
    result_df = answer_requests(
        spark, history=warehouse.read(spark), spec=ASSETS, requests=requests
    )
    assert collect_multiset(result_df) == Counter(
        [(17, at(2), 1, at(2), "old", at(3)), (17, at(3), 1, at(3), "old", None)]
    )
    assert "PushedFilters: [*Or(" in physical_plan(result_df)
    assert collect_multiset(
        look_up(
            spark,
            history=warehouse.read(spark),
            spec=ASSETS,
            key={"owner_id": 99},
            moment=at(1),
        )
    ) == Counter([("other",)])


def test_failed_insert_rolls_back_closing_of_previous_version(spark, warehouse):
    warehouse.upsert(create_df(spark, HISTORY, STORED_HISTORY), ASSETS.primary_key)
    events_df = create_df(spark, EVENT_SCHEMA, [(1, "u", 1, 17, "refused", 9)])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        upsert_warehouse(spark, events=events_df, spec=ASSETS, warehouse=warehouse)
    assert collect_multiset(warehouse.read(spark)) == Counter(STORED_HISTORY)
    tables_df = (
        JdbcTable(warehouse.url, "sys.systables").read(spark).filter("tabletype = 'T'")
    )
    assert collect_multiset(tables_df, "tablename") == Counter([("HISTORY",)])


def test_consumer_keeps_warehouse_table_up_to_date(spark, warehouse, tmp_path):
    topic = FolderFeed(f"{tmp_path}/topic", EVENT_SCHEMA)
    paths = {
        name: f"{tmp_path}/{name}" for name in ("history", "quarantine", "checkpoint")
    }
    for batch in (CHANGE_LOG[:40], CHANGE_LOG[40:]):
        topic.append(create_df(spark, EVENT_SCHEMA, batch))
        query = start_consumer(
            spark,
            topic=topic,
            layout="events",
            spec=ASSETS,
            warehouse=warehouse,
            **paths,
        )
        query.awaitTermination()
    assert collect_multiset(warehouse.read(spark)) == expected_history(CHANGE_LOG)


def test_catalog_table_is_fully_replaced_and_supports_bucket_pruning(spark, tmp_path):
    def publish(rows):
        history_df = create_df(spark, HISTORY, rows)
        publish_history(
            spark,
            history=history_df,
            name="published",
            spec=ASSETS,
            buckets=4,
            location=str(tmp_path),
        )

    publish(STORED_HISTORY[:1])
    publish(STORED_HISTORY)
    with pytest.raises(SparkRuntimeException, match="null_asset_info"):
        publish([version(1, 7, 1, None, None)])
    published_df = spark.table("published")
    assert collect_multiset(published_df) == Counter(STORED_HISTORY)
    assert [table.name for table in spark.catalog.listTables(pattern="published*")] == [
        "published"
    ]

    assert collect_multiset(
        lookup(published_df, ASSETS, {"owner_id": 99}, at(5))
    ) == Counter([("other",)])
    plan = physical_plan(
        published_df.filter("owner_id = 99").groupBy("owner_id").count()
    )
    assert "SelectedBucketsCount: 1 out of 4" in plan and "Exchange" not in plan


def test_catalog_write_task_count_scales_with_row_count(spark, tmp_path):
    def publish_and_count_files(owner_count):
        history_df = create_df(
            spark,
            HISTORY,
            [version(1, owner, 1, "A", None) for owner in range(owner_count)],
        )
        location = tmp_path / str(owner_count)
        publish_history(
            spark,
            history=history_df,
            name="sized",
            spec=ASSETS,
            buckets=2,
            location=str(location),
            rows_per_task=100,
        )
        assert spark.table("sized").count() == owner_count
        return len(list(location.glob("*/*.parquet")))

    assert (publish_and_count_files(100), publish_and_count_files(800)) == (2, 8)


def test_ddl_requires_max_length_or_type_override_for_string_columns():
    notes_spec = TableSpec(fields=(Field("id", "bigint"), Field("note")), key=("id",))
    with pytest.raises(ValueError, match="note needs a max_length"):
        JdbcTable("url", "history").history_ddl(notes_spec)
    assert "note TEXT," in JdbcTable(
        "url", "history", type_names={"string": "TEXT"}
    ).history_ddl(notes_spec)
