"""Publishing a large batch shuffles as few rows as possible."""

from datetime import datetime

from pastward.operators.wire import decode
from pastward.plans.datasets import ASSETS
from pastward.sources.batches import prepare_batch
from pastward.sources.feeds import FolderFeed
from pastward.sources.progress import Progress
from pastward.streaming.producer import start_snapshot_producer
from tests.support import EVENT_SCHEMA, create_df, count_shuffled_rows, setting


def test_snapshot_is_sequenced_and_range_partitioned_in_one_shuffle(
    slicing_spark, tmp_path
):
    spark = slicing_spark
    num_rows = 10_000
    topic = FolderFeed(f"{tmp_path}/topic")
    source_df = spark.range(0, num_rows, 1, 4).selectExpr(
        f"id * 7 % {num_rows} AS id", "id AS owner_id", "'A' AS asset_info"
    )
    inputs = {
        "table": source_df,
        "taken_at": datetime(2025, 3, 1),
        "changes": FolderFeed(f"{tmp_path}/changes", EVENT_SCHEMA),
    }

    def publish():
        producer = start_snapshot_producer(
            spark, spec=ASSETS, topic=topic, checkpoint=f"{tmp_path}/state", **inputs
        )
        producer.awaitTermination()

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert count_shuffled_rows(spark, publish) < 1.5 * num_rows
    paths = sorted(tmp_path.glob("topic/batch-*/part-*.parquet"))
    file_dfs = [spark.read.schema(topic.schema).parquet(str(path)) for path in paths]
    published = [
        tuple(row)
        for df in file_dfs
        for row in decode(df, ASSETS).select("seq", "id").collect()
    ]
    assert len(file_dfs) > 1
    assert published == [(row_id + 1, row_id) for row_id in range(num_rows)]


def test_ledger_merges_earlier_batches_without_shuffling_them(spark, tmp_path):
    first_df = spark.range(5000).selectExpr("id * 100 AS seq")
    progress = prepare_batch(first_df, "feed", Progress(home=str(tmp_path))).progress
    batches = []
    second_df = create_df(spark, "seq bigint", [(499_901,)])
    assert (
        count_shuffled_rows(
            spark, lambda: batches.append(prepare_batch(second_df, "feed", progress))
        )
        < 100
    )
    assert (
        prepare_batch(first_df.union(second_df), "feed", batches[0].progress).size == 0
    )
