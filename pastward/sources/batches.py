"""Applies one batch of a feed to several destinations, each exactly once."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_set, struct, to_json, when

from pastward.session import cached
from pastward.sources.feeds import Feed, FolderFeed, KafkaFeed, with_partition
from pastward.sources.ledger import Ledger, seq_bitmask, find_unapplied_records, word
from pastward.sources.progress import Progress
from pastward.sources.tables import Table

Selection = Callable[[DataFrame], DataFrame]

_REDELIVERED = "_reread"


class OutOfOrder(Exception):
    """Records have come that lie behind what was applied, and that were never applied themselves."""


@dataclass(frozen=True)
class Batch:
    """The new records of a feed.

    Every destination records its own progress, so after a stop between two writes each takes just what it lacks.

    Attributes:
        progress: The progress once these records are applied.
        counts: The number of these records by their `outcome`.
    """

    records: DataFrame
    feed: str
    progress: Progress
    counts: Counter[str]

    @property
    def size(self) -> int:
        return self.counts.total()

    def unseen_by(self, table: Table) -> DataFrame | None:
        """The records that the table lacks; None if it needs no commit. A missing table needs one even for none."""
        held = table.progress()
        if held.covers(self.progress) and table.exists():
            return None
        return self.records.filter(held.unseen(self.feed))

    def write_to(self, table: Table, select: Selection) -> None:
        """Commits `select` of the records that the table has not seen."""
        if (unseen := self.unseen_by(table)) is not None:
            table.write(select(unseen), self.progress)

    def upsert_into(self, table: Table, rows: DataFrame) -> None:
        """Commits rows computed from the whole batch, which are safe to upsert over those from a part of it."""
        if self.unseen_by(table) is not None:
            table.write(rows, self.progress)

    def set_aside(self, outcome: str, table: Table, select: Selection) -> None:
        """As `write_to`, for the records with a rare `outcome`. A batch without any is not read again."""
        if self.counts[outcome]:
            self.write_to(
                table, lambda records: select(records.filter(col("outcome") == outcome))
            )
        elif not table.exists():
            table.create(select(self.records))

    def publish_to(
        self,
        topic: Feed,
        key: Sequence[str],
        select: Selection,
        is_sorted: bool = False,
    ) -> None:
        """Publishes `select` of the records that the topic has not seen.

        `is_sorted` says that `select` leaves each task a consecutive range of `seq`, in order.
        """
        held = topic.progress(self.records.sparkSession)
        if not held.covers(self.progress):
            messages = select(self.records.filter(held.unseen(self.feed)))
            if is_sorted and isinstance(topic, FolderFeed):
                topic.publish_sorted(messages, self.progress)
            else:
                topic.publish(messages, key, self.progress)


def _get_feed_name(feed: Feed | str) -> str:
    return feed if isinstance(feed, str) else feed.name


def _validate_redelivered(
    reread: DataFrame, feed: str, after: Progress, first: int | None, last: int | None
) -> None:
    """Fails unless each of the records, which lie from `first` to `last` and not beyond `after`, was applied."""
    if first is None or not (ledgers := after.ledgers_of(feed)):
        return
    strays = find_unapplied_records(
        reread.select("partition", "seq"), ledgers, first, last
    )
    if (
        found := strays.groupBy("partition")
        .agg(F.count("*"), F.min("seq"), F.max("seq"))
        .collect()
    ):
        places = "; ".join(
            f"{count} in partition {part}, from seq {low} to {high}"
            for part, count, low, high in found
        )
        raise OutOfOrder(
            f"new records of {feed} lie behind what has been applied, and need a higher seq: {places}"
        )


def filter_new_records(
    records: DataFrame, feed: Feed | str, after: Progress
) -> DataFrame:
    """The records beyond `after`. The others must be a reread: a new one among them raises `OutOfOrder`."""
    records = with_partition(records)
    is_new = after.unseen(_get_feed_name(feed))
    if after.ledgers_of(_get_feed_name(feed)):
        reread = records.filter(~is_new)
        _validate_redelivered(
            reread,
            _get_feed_name(feed),
            after,
            *reread.agg(F.min("seq"), F.max("seq")).first(),
        )
    return records.filter(is_new)


def _collect_batch_stats(
    places: DataFrame, ledger: Ledger | None
) -> tuple[list[dict], Ledger | None]:
    """The `count` and the `first` and `last` seq for each `partition` and `outcome`, and the ledger with the new ones.

    The job that writes the bitmaps yields the tallies as observed metrics. As a set, they cannot count a task twice.
    Only the new words are shuffled; the parts that the ledger takes in are copied as they are.
    """
    measures = (
        F.count("*").alias("count"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    tallies = places.groupBy("partition", "outcome").agg(*measures)
    if ledger is None:
        return [row.asDict() for row in tallies.collect()], None
    grown, absorbed = ledger.grown()
    tally = when(
        col("outcome").isNotNull(),
        struct("partition", "outcome", "count", "first", "last"),
    )
    words = places.groupBy("partition", word().alias("word")).agg(
        bit_or(seq_bitmask()).alias("bits")
    )
    both = words.unionByName(tallies, allowMissingColumns=True)
    observed = both.observe(
        observation := Observation(), to_json(collect_set(tally)).alias("tallies")
    )
    marks = observed.filter("word IS NOT NULL").select("partition", "word", "bits")
    (
        marks.union(absorbed.read(places.sparkSession)) if absorbed.parts else marks
    ).write.parquet(grown.paths[-1])
    return json.loads(observation.get["tallies"]), grown


def _build_batch(
    records: DataFrame, new: DataFrame, source: Feed | str, after: Progress
) -> Batch:
    feed = _get_feed_name(source)
    place = ("int(partition) AS partition", "bigint(seq) AS seq")
    places = new.selectExpr(
        *place, "outcome" if "outcome" in new.columns else "'read' AS outcome"
    )
    reread = records.filter(~after.unseen(feed))
    if after.ledgers_of(feed):
        places = places.union(reread.selectExpr(*place, f"'{_REDELIVERED}'"))
    # A broker assigns the offsets itself, so it cannot deliver a new record behind an old one.
    tallies, ledger = _collect_batch_stats(
        places, None if isinstance(source, KafkaFeed) else after.own_ledger(feed)
    )

    offsets, counts, behind = {}, Counter(), []
    for tally in sorted(tallies, key=lambda tally: tally["last"]):
        if tally["outcome"] == _REDELIVERED:
            behind += [tally["first"], tally["last"]]
        else:
            offsets[str(tally["partition"])] = tally["last"]
            counts[tally["outcome"]] += tally["count"]
    _validate_redelivered(
        reread, feed, after, min(behind, default=None), max(behind, default=None)
    )
    return Batch(new, feed, after.extended(feed, offsets, counts, ledger), counts)


def prepare_batch(records: DataFrame, feed: Feed | str, after: Progress) -> Batch:
    """The `new_records` beyond `after`, which is the progress of the destination that is written last.

    One action counts them, notes their offsets and looks for rereads. Only a reread takes a second, to be checked.
    """
    records = with_partition(records)
    return _build_batch(
        records, records.filter(after.unseen(_get_feed_name(feed))), feed, after
    )


@contextmanager
def open_batch(
    records: DataFrame, feed: Feed | str, after: Progress
) -> Iterator[Batch]:
    """As `measure_batch`, for records that are too costly to compute once for each destination."""
    records = with_partition(records)
    with cached(records.filter(after.unseen(_get_feed_name(feed)))) as new:
        yield _build_batch(records, new, feed, after)
