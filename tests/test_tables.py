"""Table commits are atomic, and reads stay correct and efficient as commits accumulate."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, get, raise_error, when

from pastward.jobs.loading import merge_changes
from pastward.jobs.reporting import look_up
from pastward.operators.grouping import BROADCAST_KEYS, build_key_filter
from pastward.plans.datasets import ASSETS
from pastward.sources.folders import Folder
from pastward.sources.progress import Progress
from pastward.sources.tables import CommitConflict, Table, history_table, read_current
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    InjectedFailure,
    at,
    collect_multiset,
    create_df,
    numbered,
    count_scanned_rows,
    setting,
    version,
)

ROW_SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a table, oddly named", ("key",), ("key",))
    table.replace(
        create_df(spark, ROW_SCHEMA, [(1, "a"), (2, "b")]), Progress({"feed": {"0": 5}})
    )
    return table


def test_commits_upsert_and_delete_by_key(spark, table):
    table.write(
        create_df(
            spark,
            f"{ROW_SCHEMA}, _deleted boolean",
            [(1, None, True), (2, "B", False), (3, "c", None)],
        )
    )
    table.write(create_df(spark, ROW_SCHEMA, []))
    table.write(create_df(spark, ROW_SCHEMA, [(3, "C")]))
    assert collect_multiset(Table(spark, table.path).read()) == Counter(
        [(2, "B"), (3, "C")]
    )


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.write(create_df(spark, ROW_SCHEMA, [(1, "A")]))
    table.replace(create_df(spark, ROW_SCHEMA, [(9, "z")]))
    assert collect_multiset(snapshot_df) == Counter([(1, "a"), (2, "b")])
    assert collect_multiset(table.read(version=1)) == Counter([(1, "A"), (2, "b")])
    assert (collect_multiset(table.read()), table.progress()) == (
        Counter([(9, "z")]),
        Progress(),
    )


def test_failed_write_leaves_table_unchanged(spark, table, fail_next_commit):
    initial_state = collect_multiset(table.read()), table.progress(), table.version()
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn(
                "value", when(col("key") == 1, "x").otherwise(raise_error("no"))
            )
        )
    fail_next_commit(table.path)
    with pytest.raises(InjectedFailure):
        table.write(
            create_df(spark, ROW_SCHEMA, [(1, "A")]), Progress({"feed": {"0": 6}})
        )
    assert (
        collect_multiset(table.read()),
        table.progress(),
        table.version(),
    ) == initial_state

    table.write(create_df(spark, ROW_SCHEMA, [(2, "B")]))
    assert collect_multiset(table.read()) == Counter([(1, "a"), (2, "B")])


def test_commits_allow_new_columns_but_reject_type_and_key_changes(spark, table):
    table.write(
        create_df(
            spark,
            f"{ROW_SCHEMA}, tags array<string>",
            [(2, "b", None), (3, "c", ["x"])],
        )
    )
    assert collect_multiset(table.read(), "key", get("tags", 0)) == Counter(
        [(1, None), (2, None), (3, "x")]
    )
    with pytest.raises(TypeError, match="value"):
        table.write(create_df(spark, "key int, value int", []))
    with pytest.raises(ValueError, match="primary key"):
        Table(spark, table.path, ("value",)).write(create_df(spark, ROW_SCHEMA, []))


def test_concurrent_write_raises_commit_conflict(spark, table, monkeypatch):
    original_write_files = Table._write_files

    def write_with_concurrent_commit(writer, df, layer):
        original_write_files(writer, df, layer)
        if writer is table:
            Table(spark, table.path, table.key).write(
                create_df(spark, ROW_SCHEMA, [(1, "rival")])
            )

    monkeypatch.setattr(Table, "_write_files", write_with_concurrent_commit)
    with pytest.raises(CommitConflict):
        table.write(create_df(spark, ROW_SCHEMA, [(1, "loser")]))
    assert collect_multiset(table.read()) == Counter([(1, "rival"), (2, "b")])


@pytest.mark.parametrize(
    ("loser", "winner"), [("replace", "write"), ("write", "replace")]
)
def test_concurrent_commit_between_conflict_check_and_marker_write_is_preserved(
    spark, table, monkeypatch, loser, winner
):
    original_publish = Table._publish

    def publish_after_concurrent_commit(writer, layer):
        if writer is table:
            getattr(Table(spark, table.path, table.key), winner)(
                create_df(spark, ROW_SCHEMA, [(1, "rival"), (2, "b")])
            )
        original_publish(writer, layer)

    monkeypatch.setattr(Table, "_publish", publish_after_concurrent_commit)
    with pytest.raises(CommitConflict):
        getattr(table, loser)(create_df(spark, ROW_SCHEMA, [(1, "loser")]))
    assert collect_multiset(table.read()) == Counter([(1, "rival"), (2, "b")])


def test_only_compaction_rewrites_commits_and_writer_caches_commit_listing(
    spark, table, monkeypatch
):
    table.write(create_df(spark, "key int, _deleted boolean", [(1, True)]))
    with monkeypatch.context() as patched:
        patched.delattr(Folder, "names")
        for commit_number in range(2, 11):
            table.write(
                create_df(spark, ROW_SCHEMA, [(2, str(commit_number))]),
                Progress({"feed": {"0": 10 + commit_number}}),
            )
            assert (table.version(), table.progress().offsets) == (
                commit_number,
                {"feed": {"0": 10 + commit_number}},
            )
    assert (table.layer_count(), table.superseded_paths()) == (11, [])
    table.compact()
    assert (table.layer_count(), collect_multiset(table.read()), table.version()) == (
        1,
        Counter([(2, "10")]),
        10,
    )


def test_read_current_scan_size_is_independent_of_closed_version_count(spark, tmp_path):
    def measure_scanned_rows(table_name, batch_size):
        paths = {
            "history": f"{tmp_path}/{table_name}",
            "quarantine": f"{tmp_path}/{table_name}-bad",
        }
        events = numbered(("u", 1, 7, "A", ts_ms) for ts_ms in range(3 * batch_size))
        for start in range(0, len(events), batch_size):
            history = merge_changes(
                spark,
                records=create_df(
                    spark, EVENT_SCHEMA, events[start : start + batch_size]
                ),
                spec=ASSETS,
                **paths,
            )
        current_df = read_current(history, None, lambda df: df)
        scanned_count = count_scanned_rows(current_df)
        assert collect_multiset(current_df) == Counter(
            [version(1, 7, len(events) - 1, "A", None, "u")]
        )
        return scanned_count

    assert 0 < measure_scanned_rows("few", 2) == measure_scanned_rows("many", 500)


def test_compaction_preserves_concurrent_commit(spark, table, monkeypatch):
    table.write(create_df(spark, ROW_SCHEMA, [(1, "A")]))
    original_publish = Table._publish

    def publish_after_concurrent_commit(writer, layer):
        if writer is table:
            Table(spark, table.path, table.key).write(
                create_df(spark, ROW_SCHEMA, [(2, "B")]), Progress({"feed": {"0": 9}})
            )
        original_publish(writer, layer)

    monkeypatch.setattr(Table, "_publish", publish_after_concurrent_commit)
    table.compact()
    assert (table.layer_count(), table.progress().offsets) == (2, {"feed": {"0": 9}})
    assert collect_multiset(table.read()) == Counter([(1, "A"), (2, "B")])

    superseded_paths = table.superseded_paths()
    assert len(superseded_paths) == 4 and all(
        Path(path).exists() for path in superseded_paths
    )
    assert not [file for file in table.read().inputFiles() if "_commit=0" in file]


@pytest.mark.parametrize("limit", [1, 1000])
def test_key_filter_reads_only_batch_keys(spark, table, limit):
    table.write(
        create_df(
            spark,
            f"{ROW_SCHEMA}, _deleted boolean",
            [(1, "A", False), (2, None, True), (3, "c", False)],
        )
    )
    keys_df = create_df(spark, "key bigint", [(1,), (1,), (2,), (9,)])
    with setting(spark, BROADCAST_KEYS, limit):
        for key_count in (None, 4, 10**9):
            assert collect_multiset(
                table.read(narrow=build_key_filter(keys_df, key_count))
            ) == Counter([(1, "A")])


def test_created_table_is_empty_until_written(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("key",))
    table.create(create_df(spark, ROW_SCHEMA, [(1, "only its columns count")]))
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "int"), ("value", "string")],
        0,
    )
    table.write(create_df(spark, ROW_SCHEMA, [(1, "a")]))
    table.create(create_df(spark, "other int", []))
    assert collect_multiset(table.read()) == Counter([(1, "a")])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_lookup_pushes_down_key_filter_to_every_layer(spark, tmp_path):
    history = history_table(spark, str(tmp_path), ASSETS)
    history.replace(
        create_df(
            spark, HISTORY, [version(1, 7, 1, "A", None), version(2, 8, 1, "B", None)]
        )
    )
    history.write(
        create_df(
            spark, HISTORY, [version(1, 7, 1, "A", 5), version(1, 7, 5, "C", None)]
        )
    )

    result_df = look_up(
        spark, history=history.path, spec=ASSETS, key={"owner_id": 7}, moment=at(9)
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 3 and all(
        "EqualTo(owner_id,7)" in filters for filters in pushed_filters
    )
    assert collect_multiset(result_df) == Counter([("C",)])
    assert collect_multiset(
        history.read().filter("is_current"), "asset_info"
    ) == Counter([("B",), ("C",)])
