"""Each registered query returns the same rows as its reference SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from pastward.plans.datasets import SCHEMAS
from pastward.plans.registry import all_queries
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import physical_plan

QUERIES = all_queries()

# These queries return estimates, timings or configuration-dependent tables, so they are tested separately.
WITHOUT_SQL = {
    "approx_active_owners",
    "approx_capture_lag",
    "approx_hot_owners",
    "approx_version_lifetimes",
    "change_volume_baseline",
    "owner_change_model",
    "stream_feed_health",
    "stream_multi_table_history",
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# A column has the same type in every query. Unlisted columns default to bigint.
TYPES = {
    "string": (
        "account action alert anomaly asset_info attributes captured_info change currency field fields json_type "
        "member message net_op new_asset_info new_value old_asset_info old_value op op_type phase previous_asset_info"
        " problem reason registered_info reject_reason row_key source_db source_table status tier value violation"
    ),
    "timestamp_ntz": (
        "appended_at as_of effective_end_ts effective_start_ts event_ts from_ts gap_end gap_start hour_start "
        "old_end_ts probe_ts session_end session_start since_ts to_ts transfer_ts valid_from valid_to window_start"
    ),
    "date": "archive_month day dump_date end_date month start_date",
    "boolean": (
        "changed held_throughout is_current redelivered repaired still_valid tradable unusual value_lost"
    ),
    "double": "expected messages_per_second probability seconds",
    "decimal(18,2)": "balance max_balance",
    "decimal(28,2)": "total_balance",
    "decimal(12,2)": "amount",
    "array<string>": "tags",
}
WIDENED = {("as_of_rollup", "amount"): "decimal(28,2)"}


def get_declared_type(query, column):
    matching_types = (
        data_type for data_type, columns in TYPES.items() if column in columns.split()
    )
    return WIDENED.get((query, column)) or next(matching_types, "bigint")


def get_reference_sql(name):
    module_name = f"{inspect.getmodule(QUERIES[name]).__name__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_set(request, spark, slicing_spark, data_folder, tmp_path_factory):
    """Return a Spark session and a data directory. Edge-case tables use a session that splits hot keys."""
    if request.param == "sample":
        return spark, f"{data_folder}/sf0.001"
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        write_edge_case_tables(data_dir)
        return slicing_spark, str(data_dir)
    write_empty_tables(data_dir)
    return spark, str(data_dir)


@pytest.fixture(scope="module")
def results(request, data_set):
    """Yield a future for each selected query's plan, column types and rows.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    spark, data_dir = data_set
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return physical_plan(result_df), result_df.dtypes, result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(data_set):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_set[1]}/{table}.parquet").create_view(table)
        yield connection


def test_only_exempt_queries_lack_reference_sql():
    assert {name for name in QUERIES if get_reference_sql(name) is None} == WITHOUT_SQL


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, results, database):
    plan, dtypes, actual = results[name].result()
    assert dtypes == [
        (column, get_declared_type(name, column)) for column in actual.column_names
    ]
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in WITHOUT_SQL:
        return

    database.register("actual", actual)
    database.execute(f"CREATE OR REPLACE TABLE expected AS {get_reference_sql(name)}")
    assert actual.column_names == database.table("expected").columns
    extra_rows = database.sql(
        "SELECT * FROM actual EXCEPT ALL SELECT * FROM expected"
    ).fetchall()
    missing_rows = database.sql(
        "SELECT * FROM expected EXCEPT ALL SELECT * FROM actual"
    ).fetchall()
    assert (extra_rows, missing_rows) == ([], [])
