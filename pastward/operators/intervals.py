"""Range joins between timestamps and validity intervals, with a cost that scales with the output size.

An equi-join on the key with a range condition compares each fact with every interval of its key, which is
quadratic for a hot key. These joins sort timestamps and interval bounds together instead. Intervals may overlap,
be open-ended, or be empty. Apart from the join keys, the two sides must not share column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from pastward.functions.arithmetic import bit_positions, floor_div, shift_right
from pastward.functions.comparison import all_of, is_nonempty_interval, valid_at
from pastward.functions.time import to_micros
from pastward.operators.grouping import join_lookup, get_latest_per_key
from pastward.operators.timeline import (
    Scan,
    last_non_null,
    running_max,
    running_sum,
    scan,
    total,
    next_non_null,
)
from pastward.session import materialize
from pastward.spec import END, START

_INSTANTS_PER_BLOCK = 64
_MAX_CALENDAR_BINS = 256
_MAX_BROADCAST_BINS = 100_000


@dataclass(frozen=True)
class Intervals:
    """Distinct rows, each valid from `start` (inclusive) to `end` (exclusive, null if open-ended)."""

    rows: DataFrame
    start: str = START
    end: str = END

    def non_empty(self) -> DataFrame:
        return self.rows.filter(is_nonempty_interval(self.start, self.end))


def scan_as_of(
    facts: DataFrame,
    at: str,
    changes: DataFrame,
    start_col: str,
    seq_col: str | None,
    keys: Sequence[str],
    /,
    **scans: Scan,
) -> DataFrame:
    """Evaluate `scans` for each distinct fact over its key's changes, up to and including the fact's timestamp.

    The scans read the `change` struct. The integer column `seq_col`, if given, orders changes with equal timestamps.
    """
    tagged_changes = changes.select(
        *keys,
        col(start_col).alias("_at"),
        lit(False).alias("_is_fact"),
        (col(seq_col) if seq_col else lit(0)).cast("bigint").alias("_tie"),
        struct(*(name for name in changes.columns if name not in keys)).alias("change"),
    )

    def union_with_changes(df: DataFrame) -> DataFrame:
        sort_cols = {
            "_at": col(at),
            "_is_fact": lit(True),
            "_tie": xxhash64(*facts.columns),
        }
        return df.withColumns(sort_cols).unionByName(
            tagged_changes, allowMissingColumns=True
        )

    scanned = scan(
        union_with_changes(facts.distinct()),
        keys,
        ["_at", "_is_fact", "_tie"],
        union_with_changes(facts),
        **scans,
    )
    return scanned.filter("_is_fact").select(*facts.columns, *scans)


def join_latest_change(
    facts: DataFrame,
    at: str,
    changes: DataFrame,
    start_col: str,
    seq_col: str | None,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each distinct fact to its key's latest change at or before `at`, as the struct `output_col` (null if none)."""
    return scan_as_of(
        facts,
        at,
        changes,
        start_col,
        seq_col,
        keys,
        **{output_col: last_non_null("change")},
    )


def _rank(
    facts: DataFrame, at: str, intervals: Intervals, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Rank each key's distinct timestamps from 1, and find the range of ranks that each interval covers.

    Return the timestamps with `_rank`, and the intervals that cover any with `_low` (inclusive) and `_high` (exclusive).
    """
    value_cols = [name for name in intervals.rows.columns if name not in keys]
    bounds = (
        intervals.non_empty()
        .select("*", explode(array(intervals.start, intervals.end)).alias("_at"))
        .filter(all_of(col(name).isNotNull() for name in (*keys, "_at")))
        .withColumns({"_instants": lit(0), "_tie": xxhash64(*value_cols)})
    )
    timestamps = (
        facts.select(*keys, col(at).alias("_at"))
        .dropna()
        .withColumn("_instants", lit(1))
    )
    ranked = scan(
        timestamps.distinct().unionByName(bounds, allowMissingColumns=True),
        keys,
        ["_at", "_instants", "_tie"],
        timestamps.unionByName(bounds, allowMissingColumns=True),
        _rank=running_sum("_instants"),
        _ranks=total("_instants"),
    )
    # Both outputs derive from these rows, so materialize them to avoid reading, sorting and partitioning twice.
    ranked = materialize(ranked.drop("_tie"))
    bound_rank = when(col(intervals.end).isNull(), col("_ranks")).otherwise(
        col("_rank")
    )
    covering = (
        ranked.filter(col("_instants") == 0)
        .groupBy(*keys, *value_cols)
        .agg((F.min("_rank") + 1).alias("_low"), (F.max(bound_rank) + 1).alias("_high"))
        .filter(col("_low") < col("_high"))
    )
    return (
        ranked.filter(col("_instants") == 1).select(
            *keys, col("_at").alias(at), "_rank"
        ),
        covering,
    )


def join_covering(
    facts: DataFrame,
    at: str,
    intervals: Intervals,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each fact to every interval of its key that covers its timestamp. `how` is "left" or "inner".

    The join key includes a block of consecutive timestamps, and an interval is replicated only to blocks it overlaps.
    This spreads a hot key across many tasks, and only an interval's first and last blocks contain non-matches.
    """
    timestamps, covering = _rank(facts, at, intervals, keys)
    blocks = timestamps.select(
        *keys, at, floor_div("_rank", _INSTANTS_PER_BLOCK).alias("_block")
    )
    block_ids = sequence(
        floor_div("_low", _INSTANTS_PER_BLOCK),
        floor_div(col("_high") - 1, _INSTANTS_PER_BLOCK),
    )
    value_cols = [name for name in intervals.rows.columns if name not in keys]
    join_key = struct(*keys, "_block")
    interval_blocks = covering.withColumn("_block", explode(block_ids)).select(
        join_key.alias("_piece"), *value_cols
    )
    join_condition = (join_key == col("_piece")) & valid_at(
        col(at), intervals.start, intervals.end
    )
    facts_with_block = join_lookup(facts, blocks, [*keys, at], how, sized_by=facts)
    return facts_with_block.join(interval_blocks, join_condition, how).select(
        *facts.columns, *value_cols
    )


def join_best_covering(
    facts: DataFrame,
    at: str,
    intervals: Intervals,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Left join each fact to the covering interval of its key that sorts highest by `order_by`.

    The other covering intervals are never joined to the fact. If `order_by` begins with the start column, one sorted
    pass resolves nearly all facts: to the most recently started interval, or to none if all have ended. The rest fall
    in an interval that ends after a later-starting one, and are looked up among the overlapped intervals only.
    """
    if order_by[0] != intervals.start:
        return _search_best_covering(facts, at, intervals, keys, order_by)
    swept = materialize(_sweep_intervals(facts, at, intervals, keys, order_by))
    resolved = swept.filter("_is_fact AND NOT _unsure").select("_fact.*", "_interval.*")
    unresolved = swept.filter("_unsure").select("_fact.*")
    if unresolved.isEmpty():
        return resolved
    overlapped = replace(
        intervals, rows=swept.filter("NOT _is_fact").select(*keys, "_interval.*")
    )
    return resolved.unionByName(
        _search_best_covering(unresolved, at, overlapped, keys, order_by)
    )


def _sweep_intervals(
    facts: DataFrame,
    at: str,
    intervals: Intervals,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Match each `_fact` to the most recently started `_interval`, if that interval covers it.

    Also return each `_interval` that overlaps the next. A fact is flagged `_unsure` if only earlier intervals cover it.
    """
    value_cols = [name for name in intervals.rows.columns if name not in keys]
    tiebreakers = {f"_tie_{index}": name for index, name in enumerate(order_by[1:])}
    starts = intervals.non_empty().filter(
        all_of(col(name).isNotNull() for name in (*keys, intervals.start))
    )
    starts = starts.select(
        *keys,
        col(intervals.start).alias("_at"),
        lit(False).alias("_is_fact"),
        *(col(name).alias(alias) for alias, name in tiebreakers.items()),
        struct(*value_cols).alias("_interval"),
    )
    tagged_facts = facts.select(
        *keys,
        col(at).alias("_at"),
        lit(True).alias("_is_fact"),
        F.hash(
            *(
                f"`{name}`"
                for name, data_type in facts.dtypes
                if "map<" not in data_type
            )
        ).alias("_tie"),
        struct("*").alias("_fact"),
    )
    timestamp = col("_at")
    is_fact = col("_is_fact")
    end = col("_interval")[intervals.end]
    swept = scan(
        tagged_facts.unionByName(starts, allowMissingColumns=True),
        keys,
        ["_at", "_is_fact", *tiebreakers, "_tie"],
        _last=last_non_null("_interval"),
        _reach=running_max(end),
        _any_open=running_max(~is_fact & end.isNull()),
        _next=next_non_null(when(~is_fact, timestamp)),
    )
    in_last_interval = valid_at(
        timestamp, f"_last.`{intervals.start}`", f"_last.`{intervals.end}`"
    )
    is_unresolved = (
        is_fact & ~in_last_interval & (col("_any_open") | (col("_reach") > timestamp))
    )
    is_overlapped = col("_next").isNotNull() & (end.isNull() | (end > col("_next")))
    return swept.filter(is_fact | is_overlapped).select(
        *keys,
        "_is_fact",
        "_fact",
        when(~is_fact | in_last_interval, col("_last")).alias("_interval"),
        is_unresolved.eqNullSafe(True).alias("_unsure"),
    )


def _search_best_covering(
    facts: DataFrame,
    at: str,
    intervals: Intervals,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute `join_best_covering` with a segment tree, which supports any `order_by` and any overlaps.

    A key's timestamps are the leaves. Each interval is assigned to the few nodes that make up its range, each node
    keeps its highest-sorting interval, and each timestamp takes the highest among its ancestors.
    """
    timestamps, covering = _rank(facts, at, intervals, keys)
    value_cols = [name for name in intervals.rows.columns if name not in keys]

    levels = covering.withColumn(
        "_level", explode(bit_positions(col("_high") - col("_low")))
    )
    first = shift_right(col("_low") - 1, "_level") + 1
    stop = shift_right("_high", "_level")
    boundary_nodes = array(when(first % 2 == 1, first), when(stop % 2 == 1, stop - 1))
    assigned = levels.filter(first < stop).select(
        *keys, "_level", explode(boundary_nodes).alias("_node"), *value_cols
    )
    nodes = get_latest_per_key(
        assigned.filter(col("_node").isNotNull()), [*keys, "_level", "_node"], order_by
    )

    ancestors = timestamps.withColumn(
        "_level", explode(bit_positions("_rank"))
    ).withColumn("_node", shift_right("_rank", "_level"))
    candidates = join_lookup(
        ancestors, nodes, [*keys, "_level", "_node"], sized_by=ancestors
    )
    candidates = candidates.select(*keys, at, *value_cols)
    return join_lookup(
        facts,
        get_latest_per_key(candidates, [*keys, at], order_by),
        [*keys, at],
        "left",
        sized_by=facts,
    )


def join_overlapping(
    left: Intervals, right: Intervals, keys: Sequence[str]
) -> DataFrame:
    """Join intervals of the same key that overlap for a positive duration, adding the overlap as `from_ts` and `to_ts`.

    Whenever two intervals overlap, one starts within the other.
    """
    right_starts = join_covering(right.non_empty(), right.start, left, keys, "inner")
    left_starts = join_covering(left.non_empty(), left.start, right, keys, "inner")
    pairs = right_starts.unionByName(
        left_starts.filter(col(left.start) > col(right.start))
    )
    return pairs.withColumns(
        {
            "from_ts": greatest(left.start, right.start),
            "to_ts": least(left.end, right.end),
        }
    )


def join_calendar(intervals: Intervals, calendar: Intervals) -> DataFrame:
    """Join each interval to every calendar period that it overlaps for a positive duration.

    Periods must have an end, and apply to all keys. The calendar's span is split into equal-width bins that serve as
    the join key. To avoid duplicates, a pair is kept only in the bin where its overlap begins.
    """
    periods = calendar.non_empty()
    num_periods, min_start, max_end = periods.agg(
        count("*"), to_micros(F.min(calendar.start)), to_micros(F.max(calendar.end))
    ).first()
    min_start, max_end = min_start or 0, max_end or 0
    num_bins = min(max(num_periods, 1), _MAX_CALENDAR_BINS)
    bin_width = (max_end - min_start) // num_bins + 1

    def to_bin(micros: Column) -> Column:
        return floor_div(micros - min_start, bin_width)

    def explode_bins(
        df: DataFrame, start_col: str, end_col: str, first_bin_col: str
    ) -> DataFrame:
        first = greatest(to_micros(start_col), lit(min_start))
        last = least(to_micros(end_col), lit(max_end)) - 1
        in_range = df.filter(first <= last).withColumn(first_bin_col, to_bin(first))
        return in_range.withColumn(
            "_cell", explode(sequence(col(first_bin_col), to_bin(last)))
        )

    period_bins = explode_bins(periods, calendar.start, calendar.end, "_period_cell")
    if num_periods * num_bins <= _MAX_BROADCAST_BINS:
        period_bins = broadcast(period_bins)
    pairs = explode_bins(
        intervals.non_empty(), intervals.start, intervals.end, "_interval_cell"
    ).join(period_bins, "_cell")
    has_overlap = greatest(intervals.start, calendar.start) < least(
        intervals.end, calendar.end
    )
    is_first_shared_bin = col("_cell") == greatest("_interval_cell", "_period_cell")
    return pairs.filter(is_first_shared_bin & has_overlap).drop(
        "_cell", "_interval_cell", "_period_cell"
    )
