"""Starts streaming queries and replays archived feeds through them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.comparison import all_of
from pastward.sources.feeds import FolderFeed

# Allowed error in a range boundary, as a fraction of one range's size.
_QUANTILE_RELATIVE_ERROR = 0.02


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `handler` on every micro-batch. Spark may redeliver a batch, so the handler must be idempotent."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.foreachBatch(lambda batch_df, _: handler(batch_df))
        .trigger(**trigger)
        .start()
    )


def split_into_ranges(
    records: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split records into `num_ranges` consecutive ranges of roughly equal size by the integer column `order_col`."""
    if num_ranges <= 1:
        return [records]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = records.approxQuantile(
        order_col, quantiles, _QUANTILE_RELATIVE_ERROR / num_ranges
    ) or [0] * len(quantiles)

    def filter_range(low: float | None, high: float | None) -> DataFrame:
        lower = [] if low is None else [col(order_col) > int(low)]
        upper = [] if high is None else [col(order_col) <= int(high)]
        return records.filter(all_of(lower + upper))

    return [filter_range(low, high) for low, high in pairwise([None, *bounds, None])]


@dataclass(frozen=True)
class Archive:
    """Archived records and the feed to replay them to, ordered by the integer column `order`."""

    records: DataFrame
    feed: FolderFeed
    order: str = "seq"


def replay(
    start_query: Callable[[], StreamingQuery], *archives: Archive, parts: int = 2
) -> None:
    """Append archives to their feeds in chunks, running the query to completion after each chunk.

    An archive's files are unordered, so limiting the files per batch would break arrival order. Splitting by range
    preserves the order and bounds the batch size.
    """
    for chunks in zip(
        *(
            split_into_ranges(archive.records, archive.order, parts)
            for archive in archives
        )
    ):
        for archive, records in zip(archives, chunks):
            archive.feed.append(records)
        start_query().awaitTermination()
