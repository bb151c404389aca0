"""Test data builders and a pure Python reference implementation of the history table."""

import json
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pastward.plans.datasets import SCHEMAS

EVENT_SCHEMA = (
    "seq bigint, op string, id bigint, owner_id bigint, asset_info string, ts_ms bigint"
)
HISTORY = SCHEMAS["asset_history"]
RAW_MESSAGE_SCHEMA = "seq bigint, value string"


class InjectedFailure(Exception):
    """Raised deliberately by a test to simulate a failure."""


def create_arrow_table(schema, rows):
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute `df` and return the number of rows read by its file scans."""
    return sum_scan_metric(df, "numOutputRows")


def sum_scan_metric(df, name):
    """Execute `df` and return the sum of a metric across its file scans."""
    df = df.select("*")
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += node.metrics().apply(name).value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def count_shuffled_rows(spark, action):
    """Run `action` with automatic broadcast joins disabled and return the number of shuffle records written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def at(ms):
    return None if ms is None else datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def numbered(rows, start_seq=1):
    """Prepend a sequential `seq` value to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start_seq)]


def version(source_id, owner_id, start_ms, asset_info, end_ms, op_type="c"):
    """Build a history row, marked as current when `end_ms` is None."""
    return (
        source_id,
        owner_id,
        at(start_ms),
        asset_info,
        at(end_ms),
        end_ms is None,
        op_type,
    )


def message(op, row_id, owner_id, asset_info, ts_ms):
    return json.dumps(
        {
            "op": op,
            "id": row_id,
            "ownerId": owner_id,
            "assetInfo": asset_info,
            "ts_ms": ts_ms,
        }
    )


def make_envelope(
    op, row_id, owner_id, asset_info, ts_ms, table="asset", **extra_columns
):
    image = {
        "id": row_id,
        "owner_id": owner_id,
        "asset_info": asset_info,
        **extra_columns,
    }
    image_field = "before" if op == "d" else "after"
    return json.dumps(
        {
            "op": op,
            "ts_ms": ts_ms,
            image_field: image,
            "source": {"db": "testdb", "table": table},
        }
    )


def random_events(count, seed, span_ms=40):
    """Generate a change log with ties, late events, unsupported operations and invalid values.

    Owner 17 is a hot key with about a third of the events.
    """
    rng = random.Random(seed)
    return numbered(
        (
            rng.choice("ccuuuuddrC"),
            rng.choice([1, 1, 2, 2, 3, 4, None]),
            rng.choice([17, 17, 17, 1, 2, 3, 4, 5, 6]),
            rng.choice(["a", "a", "A", "b", "c", "", None, "x" * 256]),
            rng.randrange(span_ms),
        )
        for _ in range(count)
    )


def is_usable(event):
    _, op, row_id, _, asset_info, _ = event
    return op == "d" or (
        op in ("c", "u")
        and row_id is not None
        and asset_info is not None
        and len(asset_info) <= 255
    )


def expected_history(events, existing_rows=()):
    """Compute the expected history by applying events one at a time, in input order, to a table with a primary key."""
    table = {row[:3]: row for row in existing_rows}
    for _, op, row_id, owner_id, asset_info, ts_ms in filter(is_usable, events):
        current_rows = [row for row in table.values() if row[1] == owner_id and row[5]]
        table |= {row[:3]: (*row[:4], at(ts_ms), False, row[6]) for row in current_rows}
        if op != "d":
            new_version = version(row_id, owner_id, ts_ms, asset_info, None, op)
            table[new_version[:3]] = new_version
    return Counter(table.values())
