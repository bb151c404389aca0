"""Tracks exactly which offsets of a feed have been applied, using a Parquet table of bitmaps.

A feed's `seq` may have gaps, so a high-water mark alone cannot distinguish a replayed record from a late-arriving
one. The ledger therefore stores one bit per offset. Each row holds a `partition`, the index of a 64-bit `word`, and
its `bits`. Unlike Spark's built-in 4 KB bitmaps, words can be combined in a hash aggregate, and they waste few bits
on sparse offsets. A word that spans multiple batches has one row per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright

from pastward.sources.folders import Folder

_SCHEMA = "partition int, word bigint, bits bigint"


def _parse_last_batch(part: str) -> int:
    return int(part.partition("-")[0])


def batch_count(parts: Sequence[str]) -> int:
    """Return the number of batches recorded in the given ledger parts."""
    return _parse_last_batch(parts[-1]) if parts else 0


def word() -> Column:
    """Return the index of the bitmap word that contains a record's `seq`."""
    return shiftright(col("seq").cast("bigint"), 6)


def seq_bitmask() -> Column:
    """Return the bitmask for a record's `seq` within its bitmap word."""
    return expr("shiftleft(1L, int(seq & 63))")


@dataclass(frozen=True)
class Ledger:
    """The subdirectories (parts) of a ledger table. A part is only valid once a sink has committed its name."""

    folder: str
    parts: list[str]

    @classmethod
    def new(cls, base_dir: str) -> Ledger:
        return cls(f"{base_dir}/{uuid.uuid4().hex}", [])

    @property
    def paths(self) -> list[str]:
        return [f"{self.folder}/{part}" for part in self.parts]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_SCHEMA).parquet(*self.paths)

    def grown(self) -> tuple[Ledger, Ledger]:
        """Return the ledger with a new final part for the next batch, and the parts to compact into that part.

        Parts are compacted like carries in a binary counter, so a million batches need at most twenty parts.
        """
        batch_number = batch_count(self.parts) + 1
        num_retained = batch_number.bit_count() - 1
        next_ledger = Ledger(
            self.folder,
            [*self.parts[:num_retained], f"{batch_number}-{uuid.uuid4().hex}"],
        )
        return next_ledger, Ledger(self.folder, self.parts[num_retained:])

    def superseded_paths(self, spark: SparkSession) -> list[str]:
        """Return the paths of parts that were superseded by compaction or left by failed attempts."""
        orphans = (
            name
            for name in Folder(spark, self.folder).names()
            if name not in self.parts
        )
        return Ledger(
            self.folder,
            [
                name
                for name in orphans
                if _parse_last_batch(name) <= batch_count(self.parts)
            ],
        ).paths


def find_unapplied_records(
    df: DataFrame, ledgers: Sequence[Ledger], min_seq: int, max_seq: int
) -> DataFrame:
    """Return the records not found in any ledger. Every `seq` must be between `min_seq` and `max_seq`, inclusive."""
    is_same_word = (col("partition") == col("_partition")) & (word() == col("word"))
    is_bit_set = col("bits").bitwiseAND(seq_bitmask()) != 0
    for ledger in ledgers:
        applied_df = ledger.read(df.sparkSession).filter(
            col("word").between(min_seq >> 6, max_seq >> 6)
        )
        df = df.join(
            applied_df.withColumnRenamed("partition", "_partition"),
            is_same_word & is_bit_set,
            "left_anti",
        )
    return df
