"""Replayable record logs backed by a Kafka topic or a directory of Parquet files.

Every record has a `partition` and a `seq`. Within a partition, `seq` is unique and defines the arrival order.
All records with the same business key must share a partition, except for the consumer in `streaming.partitions`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, unix_micros, when

from pastward.functions.comparison import all_of
from pastward.functions.time import from_micros, utc_now
from pastward.sources.folders import Folder
from pastward.sources.progress import Progress

MESSAGE_SCHEMA = "seq bigint, value string, appended_at timestamp_ntz"

_BATCH_PREFIX = "batch-"
_PROGRESS_FILE = "_progress.json"
_EARLIEST = -2


def with_partition(df: DataFrame) -> DataFrame:
    """Default the `partition` column to 0 where it is missing or null."""
    partition = coalesce("partition", lit(0)) if "partition" in df.columns else lit(0)
    return df.withColumn("partition", partition)


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by Parquet files in a directory or its subdirectories.

    Files that arrive together may contain rows in any order, but their `seq` values must exceed those of all
    earlier files. `publish` ensures this by renaming a fully written subdirectory into place, which requires a
    file system with atomic renames.

    Attributes:
        name: The key under which tables track their progress for this feed. Defaults to the path.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.path)

    def _load(self, reader) -> DataFrame:
        configured_reader = reader.schema(f"{self.schema}, partition int").option(
            "recursiveFileLookup", True
        )
        return with_partition(configured_reader.parquet(self.path))

    def create(self, spark: SparkSession) -> None:
        """Create the feed directory so it can be read before any records are written."""
        Folder(spark, self.path).create()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that starts from the earliest record."""
        self.create(spark)
        return self._load(spark.readStream)

    def read(self, spark: SparkSession, after: Progress = Progress()) -> DataFrame:
        """Batch-read the available records past the offsets in `after`."""
        return self._load(spark.read).filter(after.unseen(self.name))

    def _batches(self, folder: Folder) -> list[str]:
        return [name for name in folder.names() if name.startswith(_BATCH_PREFIX)]

    def progress(self, spark: SparkSession) -> Progress:
        """Return the upstream progress committed with this feed's latest batch."""
        folder = Folder(spark, self.path)
        batches = self._batches(folder)
        progress = Progress.from_json(
            folder.read_json(f"{batches[-1]}/{_PROGRESS_FILE}") if batches else {}
        )
        # Feed readers ignore names that start with an underscore.
        return replace(progress, home=f"{self.path}/_applied")

    def append(self, df: DataFrame, progress: Progress = Progress()) -> None:
        """Atomically append the records without modifying them."""
        spark = df.sparkSession
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        folder = Folder(spark, self.path)
        batch_number = max(
            (
                int(name.removeprefix(_BATCH_PREFIX)) + 1
                for name in self._batches(folder)
            ),
            default=0,
        )
        df.write.parquet(f"{self.path}/{staging_dir}")
        folder.write_json(
            f"{staging_dir}/{_PROGRESS_FILE}",
            asdict(self.progress(spark).merged(progress)),
        )
        folder.rename(staging_dir, f"{_BATCH_PREFIX}{batch_number:010d}")

    def publish(
        self,
        messages: DataFrame,
        key_cols: Sequence[str],
        progress: Progress = Progress(),
    ) -> None:
        """Append messages with their existing `seq`, range-partitioned and sorted by it to preserve per-key order."""
        self.publish_sorted(
            messages.repartitionByRange("seq").sortWithinPartitions("seq"), progress
        )

    def publish_sorted(
        self, messages: DataFrame, progress: Progress = Progress()
    ) -> None:
        """Publish messages that are already range-partitioned and sorted by `seq`."""
        if "appended_at" not in messages.columns:
            messages = messages.withColumn("appended_at", utc_now())
        self.append(messages, progress)


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic, using offsets as `seq`. Requires Spark's Kafka connector on the classpath.

    Attributes:
        options: Additional connector options, such as `maxOffsetsPerTrigger` or security settings.
        name: The key under which tables track their progress for this feed. Defaults to the topic.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name or self.topic)

    def reader_options(
        self, after: Progress = Progress(), partitions: Sequence[int] = ()
    ) -> dict[str, str]:
        """Build the Kafka reader options. Any `partitions` with no offset in `after` start from the earliest offset."""
        offsets = after.offsets.get(self.name)
        if offsets:
            start_offsets = dict.fromkeys(map(str, partitions), _EARLIEST) | {
                p: seq + 1 for p, seq in offsets.items()
            }
            position_options = {
                "assign": json.dumps({self.topic: sorted(map(int, start_offsets))}),
                "startingOffsets": json.dumps({self.topic: start_offsets}),
            }
        else:
            position_options = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **position_options,
            **self.options,
        }

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since topic creation is managed on the Kafka cluster."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def read(self, spark: SparkSession, after: Progress = Progress()) -> DataFrame:
        """Batch-read the available records past the offsets in `after`."""
        partitions = self._partitions(spark) if after.offsets.get(self.name) else ()
        return from_kafka(
            spark.read.format("kafka")
            .options(**self.reader_options(after, partitions))
            .load()
        )

    def _partitions(self, spark: SparkSession) -> range:
        """Fetch the topic's partition IDs using the admin client bundled with the connector."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.reader_options().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        client = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            properties
        )
        try:
            return range(
                client.describeTopics([self.topic])
                .allTopicNames()
                .get()[self.topic]
                .partitions()
                .size()
            )
        finally:
            client.close()

    def progress(self, spark: SparkSession) -> Progress:
        """Return empty progress. Kafka does not track publisher progress, so a retried batch is redelivered."""
        return Progress()

    def publish(
        self,
        messages: DataFrame,
        key_cols: Sequence[str],
        progress: Progress = Progress(),
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka(messages, key_cols).write.format("kafka").options(**options).save()


Feed = FolderFeed | KafkaFeed


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to feed records, keeping the Kafka `key` for republishing."""
    return df.select(
        "partition",
        col("offset").alias("seq"),
        col("key").cast("string").alias("key"),
        col("value").cast("string").alias("value"),
        from_micros(unix_micros("timestamp")).alias("appended_at"),
    )


def to_kafka(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Convert messages to UTF-8 encoded rows for the Kafka sink.

    Kafka only guarantees ordering per producer and partition, so a single task sends all messages for a key, in
    `seq` order. Messages whose key columns are all null get a null Kafka key and keep their source partition ID to
    preserve ordering. The topic therefore needs at least as many partitions as the source.
    """
    is_keyless = all_of(col(name).isNull() for name in key_cols)
    keyed_df = with_partition(messages).select(
        when(~is_keyless, concat_ws("|", *key_cols)).alias("key"),
        when(is_keyless, col("partition")).alias("partition"),
        "seq",
        "value",
    )
    sorted_df = keyed_df.repartition("key", "partition").sortWithinPartitions("seq")
    return sorted_df.select(
        col("key").cast("binary"), "partition", col("value").cast("binary")
    )
