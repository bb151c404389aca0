"""Skew-aware window functions match Spark's built-in ones while splitting hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from pastward.operators import timeline
from pastward.operators.grouping import join_lookup, get_latest_per_key
from pastward.operators.skew import HotKeys, repartition_with_salt
from tests.support import collect_multiset, create_df, physical_plan

SCHEMA = "key string, day int, seq int, value int"


@pytest.fixture(scope="module")
def skewed(slicing_spark):
    """Return a DataFrame with two hot keys, one of them null. Most rows share one day and most values are null."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 6 + [f"cold {i}" for i in range(14)]
    days = [None, 1, 1, 1, 1, 2]
    values = [None] * 30 + list(range(-5, 5))
    rows = [
        (rng.choice(keys), rng.choice(days), seq, rng.choice(values))
        for seq in range(1500)
    ]
    return create_df(slicing_spark, SCHEMA, rows)


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(slicing_spark):
    slicing_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    slicing_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_detects_only_hot_keys(skewed):
    assert set(
        collect_multiset(skewed.filter(HotKeys.of(skewed, ["key"]).is_hot), "key")
    ) == {("hot",), (None,)}
    assert not HotKeys.of(skewed, ["seq"])


def test_scans_match_builtin_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("day", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    partition_window = Window.partitionBy("key")
    cases = [
        (timeline.lag_value("value"), lag("value").over(window)),
        (timeline.lead_value("value"), lead("value").over(window)),
        (timeline.lag_value("seq"), lag("seq").over(window)),
        (timeline.lead_value("seq"), lead("seq").over(window)),
        (timeline.last_non_null("value"), last("value", ignorenulls=True).over(window)),
        (timeline.running_max("value"), F.max("value").over(window)),
        (timeline.running_min("value"), F.min("value").over(window)),
        (timeline.max_before("seq"), F.max("seq").over(preceding_window)),
        (timeline.overall_max("seq"), F.max("seq").over(partition_window)),
        (timeline.running_sum("value"), coalesce(F.sum("value").over(window), lit(0))),
        (timeline.row_number(), row_number().over(window)),
        (timeline.total("value"), F.sum("value").over(partition_window)),
    ]
    scans = {f"scan_{i}": scan for i, (scan, _) in enumerate(cases)}
    result_df = timeline.scan(skewed, ["key"], ["day", "seq"], **scans)
    assert collect_multiset(result_df) == collect_multiset(
        skewed.select("*", *(expected_col for _, expected_col in cases))
    )


def test_chained_scan_can_use_previous_scan_output(skewed):
    numbered_timeline = timeline.Timeline.of(skewed, ["key"], ["seq"]).scan(
        number=timeline.row_number()
    )
    summed_df = numbered_timeline.scan(triangle=timeline.running_sum("number")).rows
    assert summed_df.filter("triangle * 2 <> number * (number + 1)").isEmpty()


def test_unrepresentative_sample_does_not_affect_results(skewed):
    sample_df = skewed.withColumn("seq", col("seq") * 3 - 2000)
    result_df = timeline.scan(
        skewed, ["key"], ["seq"], sample_df, next_seq=timeline.lead_value("seq")
    )
    assert collect_multiset(result_df) == collect_multiset(
        skewed.select("*", lead("seq").over(Window.partitionBy("key").orderBy("seq")))
    )


@pytest.mark.usefixtures("uncoalesced")
def test_hot_keys_are_split_across_tasks(skewed):
    result_df = timeline.scan(
        skewed, ["key"], ["day", "seq"], next_seq=timeline.lead_value("seq")
    )
    assert largest_task_share(result_df.filter("next_seq IS NOT NULL")) < 0.3
    assert (
        largest_task_share(repartition_with_salt(skewed, ["key"], ["seq"], skewed))
        < 0.3
    )


@pytest.mark.usefixtures("uncoalesced")
def test_salted_repartition_splits_only_hot_keys(skewed):
    repartitioned_df = repartition_with_salt(
        skewed, ["key"], ["seq"], skewed
    ).withColumn("task", spark_partition_id())
    task_counts_df = repartitioned_df.groupBy("key").agg(
        count_distinct("task").alias("tasks")
    )
    assert set(collect_multiset(task_counts_df.filter("tasks > 1"), "key")) == {
        ("hot",),
        (None,),
    }


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    session = spark.newSession()
    # AQE splits partitions over five times the median size, which needs more shuffle partitions than other tests use.
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(40_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 17, id) AS key", "id"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"], "left"
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_lookup_join_balances_partitions_without_aqe(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.pastward.hotKeyRows", "1000")
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "'noon' AS at", "id"
    )
    lookup_df = (
        df.filter("id % 5 > 0")
        .groupBy(col("key").cast("int"), "at")
        .agg(F.min("id").alias("first"))
    )
    unsalted_df, salted_df = (
        join_lookup(df, lookup_df, ["key", "at"], how, sample_df)
        for sample_df in (None, df)
    )
    partition_sizes = [
        sorted(collect_multiset(joined_df, spark_partition_id()).values())
        for joined_df in (unsalted_df, salted_df)
    ]
    assert [sizes[-1] > 2 * sizes[len(sizes) // 2] for sizes in partition_sizes] == [
        True,
        False,
    ]
    assert salted_df.columns == unsalted_df.columns and collect_multiset(
        salted_df
    ) == collect_multiset(unsalted_df)


def test_latest_per_key_and_lookup_join_are_null_safe(spark):
    df = create_df(
        spark, SCHEMA, [(None, None, 1, 10), (None, 1, 0, 20), ("a", None, 2, 30)]
    )
    latest_df = get_latest_per_key(df, ["key"], ["day"])
    assert set(collect_multiset(latest_df, "key", "value")) == {(None, 20), ("a", 30)}
    joined_df = join_lookup(
        df.select("key", "seq"), latest_df.select("key", "value"), ["key"]
    )
    assert set(collect_multiset(joined_df)) == {
        (None, 1, 20),
        (None, 0, 20),
        ("a", 2, 30),
    }
