"""Table layouts enable bucket pruning and data skipping, as measured by Spark's scan metrics."""

from dataclasses import replace

from pastward.jobs import ingest
from pastward.jobs.loading import merge_changes
from pastward.jobs.reporting import publish_by_time
from pastward.operators.buckets import bucket_count
from pastward.operators.grouping import BROADCAST_KEYS, build_key_filter
from pastward.operators.history import apply_changes
from pastward.operators.lookups import as_of
from pastward.plans.datasets import ASSETS
from pastward.sources.tables import Table, history_table, read_current
from tests.support import (
    EVENT_SCHEMA,
    at,
    collect_multiset,
    create_df,
    numbered,
    sum_scan_metric,
    setting,
)

NUM_OWNERS = 60_000
HOUR_MS = 3_600_000


def versions(spark, start_expr="0", duration_expr="NULL"):
    """Build one version per even owner ID. The start and duration are SQL expressions in hours."""

    def to_timestamp_sql(hours):
        return f"timestampadd(HOUR, {hours}, TIMESTAMP_NTZ '1970-01-01')"

    return spark.range(NUM_OWNERS).selectExpr(
        "id AS source_id",
        "2 * id AS owner_id",
        f"{to_timestamp_sql(start_expr)} AS effective_start_ts",
        "'A' AS asset_info",
        f"{to_timestamp_sql(f'{start_expr} + {duration_expr}')} AS effective_end_ts",
        f"{duration_expr} IS NULL AS is_current",
        "'c' AS op_type",
    )


def test_merging_ten_owners_scans_only_their_buckets(spark, tmp_path, monkeypatch):
    spec = replace(ASSETS, buckets=100)
    captured_dfs = []
    history = history_table(spark, f"{tmp_path}/history", spec)
    history.replace(versions(spark))
    monkeypatch.setattr(
        ingest,
        "read_current",
        lambda *args: captured_dfs.append(read_current(*args)) or captured_dfs[-1],
    )

    change_log = numbered(
        ("u", 1, 5000 * owner, "B", ts_ms) for ts_ms in (10, 20) for owner in range(10)
    )
    for batch in (change_log[:10], change_log[10:]):
        events_df = create_df(
            spark, EVENT_SCHEMA.replace("owner_id bigint", "owner_id int"), batch
        )
        merge_changes(
            spark,
            records=events_df,
            spec=spec,
            history=history.path,
            quarantine=f"{tmp_path}/bad",
        )
    assert sum_scan_metric(captured_dfs[0], "numFiles") <= 10
    assert all(
        sum_scan_metric(df, "numOutputRows") < 0.12 * NUM_OWNERS and df.count() == 10
        for df in captured_dfs
    )

    expected_df = apply_changes(
        versions(spark), create_df(spark, EVENT_SCHEMA, change_log), ASSETS
    )
    history_table(spark, history.path, replace(spec, buckets=3)).compact()
    assert (
        history.read().exceptAll(expected_df).isEmpty()
        and history.read().count() == NUM_OWNERS + 20
    )


def test_buckets_are_pruned_when_key_count_exceeds_broadcast_limit(spark, tmp_path):
    history = history_table(spark, str(tmp_path), replace(ASSETS, buckets=100))
    history.replace(versions(spark))
    owners_df = spark.range(36).selectExpr("int(5000 * (id % 12)) AS owner_id")
    with setting(spark, BROADCAST_KEYS, 5):
        matched_df = read_current(history, None, build_key_filter(owners_df))
    assert sum_scan_metric(matched_df, "numFiles") <= 12
    assert collect_multiset(matched_df.select("owner_id")) == collect_multiset(
        owners_df.distinct()
    )


def test_bloom_filters_skip_files_for_absent_keys_within_min_max_range(spark, tmp_path):
    absent_key_filter = build_key_filter(
        spark.range(1, 2 * NUM_OWNERS, 40_000).selectExpr("id + 20000 AS owner_id")
    )
    rows_scanned = {}
    for num_buckets in (None, 1):
        table = Table(
            spark,
            f"{tmp_path}/{num_buckets}",
            ASSETS.primary_key,
            ("owner_id",),
            buckets=num_buckets,
        )
        table.replace(versions(spark))
        rows_scanned[num_buckets] = sum_scan_metric(
            table.read(narrow=absent_key_filter), "numOutputRows"
        )
    assert rows_scanned[1] == 0 < rows_scanned[None]


def test_key_filter_supports_string_null_and_composite_keys(spark, tmp_path):
    rows = [
        (name, part, 0.5)
        for name in ("it's", "검\\", "", None)
        for part in (-(2**63), 1, None)
    ]
    table = Table(spark, str(tmp_path), cluster_by=("name", "part"), buckets=4)
    table.replace(create_df(spark, "name string, part bigint, share double", rows))
    lookup_df = create_df(
        spark, "name string, part bigint, share double", rows[::4] + rows[-1:]
    )
    assert collect_multiset(
        table.read(narrow=build_key_filter(lookup_df.select("name", "part")))
    ) == collect_multiset(lookup_df)
    counts = [
        table.read(narrow=build_key_filter(keys_df)).count()
        for keys_df in (lookup_df.select("share"), lookup_df.limit(0))
    ]
    assert counts == [12, 0]


def test_bucket_count_scales_with_row_count():
    assert [bucket_count(num_rows, 2) for num_rows in (0, 10**9, 10**13)] == [
        2,
        250,
        4096,
    ]


def test_snapshot_of_time_clustered_history_skips_out_of_range_versions(
    spark, tmp_path
):
    duration_expr = (
        "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 89 = 0 THEN 4000 ELSE id % 9 - 1 END"
    )
    history_df = versions(spark, "int(id / 6)", duration_expr)
    with setting(spark, "parquet.page.row.count.limit", 500):
        clustered_df = publish_by_time(
            spark, history=history_df, spec=ASSETS, target=str(tmp_path)
        ).read()
    for as_of_ts in (at(-1), at(5000 * HOUR_MS), at(9990 * HOUR_MS + 1)):
        snapshot_df = as_of(clustered_df, as_of_ts).select(*history_df.columns)
        assert sum_scan_metric(snapshot_df, "numOutputRows") < 0.1 * NUM_OWNERS
        assert collect_multiset(snapshot_df) == collect_multiset(
            as_of(history_df, as_of_ts)
        )
    assert clustered_df.count() == NUM_OWNERS
