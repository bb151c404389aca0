"""Tracks how much of each feed has been applied to a table or topic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_element_at

from pastward.sources.ledger import Ledger, batch_count

Counters = dict[str, dict[str, int]]


def _merge_max(
    left: dict[str, dict], right: dict[str, dict], key: Callable | None = None
) -> dict[str, dict]:
    merged = {feed: dict(values) for feed, values in left.items()}
    for feed, values in right.items():
        for name, value in values.items():
            merged.setdefault(feed, {})[name] = max(
                value, left.get(feed, {}).get(name, value), key=key
            )
    return merged


def lookup_by_partition(values: Mapping[str, int]) -> Column:
    """Look up the value for a record's `partition`, returning null if there is none."""
    entries = ", ".join(
        f"{int(partition)}, {int(value)}L" for partition, value in values.items()
    )
    return try_element_at(
        expr(f"cast(map({entries}) AS map<int, bigint>)"), col("partition")
    )


@dataclass(frozen=True)
class Progress:
    """Feed progress, committed atomically with the rows it describes to keep the two consistent.

    A feed should deliver each partition in `seq` order. Skipping records at or below the committed offset then makes
    retries, restarts and replays idempotent. The ledgers verify that skipped records were actually applied.

    Attributes:
        offsets: The highest applied `seq` per feed and partition.
        counts: The cumulative record count per feed and outcome.
        clock: The latest record timestamp seen, in epoch microseconds, for jobs that expire state.
        clocks: The latest record timestamp per feed and partition, for jobs that merge partitions.
        ledgers: The parts that store the applied offsets, per feed and ledger directory.
        home: The ledger base directory of the sink this progress was read from. If None, no ledger is written.
    """

    offsets: Counters = field(default_factory=dict)
    counts: Counters = field(default_factory=dict)
    clock: int | None = None
    clocks: Counters = field(default_factory=dict)
    ledgers: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    home: str | None = field(default=None, compare=False)

    @classmethod
    def from_json(cls, content: Mapping[str, object]) -> Progress:
        return cls(
            **{f.name: content[f.name] for f in fields(cls) if f.name in content}
        )

    def merged(self, other: Progress) -> Progress:
        return Progress(
            _merge_max(self.offsets, other.offsets),
            _merge_max(self.counts, other.counts),
            max(
                (clock for clock in (self.clock, other.clock) if clock is not None),
                default=None,
            ),
            _merge_max(self.clocks, other.clocks),
            _merge_max(self.ledgers, other.ledgers, batch_count),
            self.home,
        )

    def extended(
        self,
        feed: str,
        offsets: dict[str, int],
        counts: Counter[str],
        ledger: Ledger | None,
    ) -> Progress:
        """Return the progress after applying new records from a feed. `ledger` must already include those records."""
        totals = dict(counts + Counter(self.counts.get(feed, {})))
        ledgers = {feed: {ledger.folder: ledger.parts}} if ledger and counts else {}
        return self.merged(Progress({feed: offsets}, {feed: totals}, ledgers=ledgers))

    def ledgers_of(self, feed: str) -> list[Ledger]:
        """Return all ledgers for a feed. A table written by several successive jobs may have one per job."""
        return [
            Ledger(folder, parts)
            for folder, parts in self.ledgers.get(feed, {}).items()
        ]

    def own_ledger(self, feed: str) -> Ledger | None:
        """Return the ledger that will record the feed's next batch, or None if `home` is unset."""
        if self.home is None:
            return None
        sink_ledgers = (
            ledger
            for ledger in self.ledgers_of(feed)
            if ledger.folder.startswith(f"{self.home}/")
        )
        return next(sink_ledgers, Ledger.new(self.home))

    def offset(self, feed: str, partition: int = 0) -> int | None:
        return self.offsets.get(feed, {}).get(str(partition))

    def covers(self, other: Progress) -> bool:
        return _merge_max(self.offsets, other.offsets) == self.offsets

    def unseen(self, feed: str) -> Column:
        """Return a predicate matching records whose `seq` is past the committed offset, if any, of their partition."""
        if not (offsets := self.offsets.get(feed)):
            return lit(True)
        offset = lookup_by_partition(offsets)
        return offset.isNull() | (col("seq") > offset)
