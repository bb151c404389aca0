"""Mix corpus sources according to target weights, using only built-in Spark functions.

Weights are converted to per-source token targets, entropy balancing turns those into per-document sampling rates, and
the rates are rounded to integer copy counts that track the targets. Planning reads the text once and never shuffles it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from pastward.llm.balancing import balance
from pastward.operators.grouping import join_lookup
from pastward.operators.timeline import row_number, scan
from pastward.session import materialize

# A function that adds a `weight` column to a DataFrame with `source` and `source_size` columns.
Weighting = Callable[[DataFrame], DataFrame]

_TOKEN = r"[^\x20\x09-\x0D]+"
_MIN_BUCKET_SIZE = 256
_GAP_FILL_PASSES = 3


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source by name. Unlisted and null sources get `default`."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(default)))


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_sort_keys = sources.withColumns(
            {"_all": lit(0), "_is_null": col("source").isNull()}
        )
        ranked = scan(
            with_sort_keys, ["_all"], ["_is_null", "source"], _rank=row_number()
        )
        weight_index = ((col("_rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit(list(map(float, weights)))[weight_index].alias("weight"),
        )

    return assign_weights


def allocate_token_budget(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a `target` column that splits `share` times the total token count across sources by `weight`.

    Each target is capped at `max_copies` times the source size. The excess is redistributed among the other sources
    until no target exceeds its cap or all are capped. Sources without a positive weight get a target of 0.
    """
    weight = when(col("weight") > 0, col("weight").cast("double")).otherwise(0.0)
    cap = (col("source_size") * max_copies).cast("double")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        capped = allocation > cap
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(capped),
            F.sum(when(capped, cap)),
            F.sum(when(~capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = (
            weight * (share * total_tokens - (capped_tokens or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _document_hash(documents: DataFrame) -> Column:
    return xxhash64(
        *(documents[name].cast("string") for name in ("doc_id", "source", "text"))
    )


def _compute_document_stats(
    documents: DataFrame, keep_means: Sequence[Column]
) -> DataFrame:
    """Return each distinct document's `size`, `features`, row count (`rows`) and total `tokens` across duplicates."""
    size = regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(_TOKEN)
    ).cast("bigint")
    raw_features = array(*keep_means).cast("array<double>")
    features = transform(
        raw_features,
        lambda value: when(F.abs(value) < float("inf"), value).otherwise(0.0),
    )
    doc_hash = _document_hash(documents).alias("identity")
    source = col("source").cast("string")
    df = documents.withColumn("size", size).select(
        "doc_id", doc_hash, source, "size", features.alias("features")
    )
    return df.groupBy(*df.columns).agg(
        count("*").alias("rows"), F.sum("size").alias("tokens")
    )


def _logit(share: Column) -> Column:
    return log(share) - log1p(-share)


def _fill_token_shortfalls(candidates: DataFrame) -> DataFrame:
    """Greedily assign an `extra` copy, in `priority` order, to documents that fit within their source's `gap`.

    Each pass skips documents larger than the remaining gap. The last pass may overshoot if that reduces the error.
    """
    by_source = Window.partitionBy("source")
    gap = col("gap")
    tokens = col("tokens")
    cumulative = by_source.orderBy("priority", "identity", "features").rowsBetween(
        Window.unboundedPreceding, 0
    )
    df = candidates.withColumn("extra", lit(False))
    for overshoot in [0.0] * _GAP_FILL_PASSES + [0.5]:
        fits = ~col("extra") & ((1 - overshoot) * tokens <= gap)
        df = df.withColumn(
            "now",
            fits
            & (F.sum(when(fits, tokens)).over(cumulative) - overshoot * tokens <= gap),
        )
        added_tokens = F.sum(when(col("now"), tokens).otherwise(0)).over(by_source)
        df = df.withColumns(
            {"extra": col("extra") | col("now"), "gap": gap - added_tokens}
        )
    return df.drop("now")


def _round_rates_to_copies(rates: DataFrame) -> DataFrame:
    """Add `copies`: the floor of the rate, plus one for enough documents to bring each source to its target.

    Extra copies are drawn by Pareto sampling (Rosén, 1997), with probability close to the rate's fractional part.
    To avoid sorting a whole source, a histogram of priorities resolves all documents outside the two buckets at the
    target cutoff. Both the bucket count and the bucket size are about the square root of the source's document count.
    """
    base_copies = floor("rate")
    doc_count = col("documents")
    uniform_draw = (shiftrightunsigned("identity", 12) + 0.5) / 2**52
    # Priorities are logistic, so a unit interval holds at most a quarter of them. Integer rates get a null priority.
    buckets_per_unit = doc_count / greatest(sqrt(doc_count), lit(_MIN_BUCKET_SIZE)) / 4
    prioritized = rates.withColumn(
        "priority", _logit(uniform_draw) - _logit(col("rate") - base_copies)
    )
    prioritized = prioritized.withColumn(
        "bucket", floor(col("priority") * buckets_per_unit)
    )

    buckets = prioritized.groupBy("source", "target", "bucket").agg(
        F.sum("tokens").alias("offered"),
        F.sum(base_copies * col("tokens")).alias("settled"),
    )
    by_source = Window.partitionBy("source")
    tokens = col("offered")
    bucket_order = by_source.orderBy(col("bucket").asc_nulls_last())
    shortfall = (
        col("target")
        - F.sum("settled").over(by_source)
        - (F.sum(tokens).over(bucket_order) - tokens)
    )
    buckets = buckets.withColumn("missing", shortfall).filter("bucket IS NOT NULL")
    cutoff_gap = when((col("missing") > 0) & (col("missing") < tokens), col("missing"))
    gap = coalesce(cutoff_gap, lag(cutoff_gap).over(bucket_order)).alias("gap")
    decisions = materialize(
        buckets.select(
            "source", "bucket", (col("missing") >= tokens).alias("extra"), gap
        )
    )

    joined = join_lookup(
        prioritized.filter("bucket IS NOT NULL"), decisions, ["source", "bucket"]
    )
    resolved = joined.filter("gap IS NULL").unionByName(
        _fill_token_shortfalls(joined.filter("gap IS NOT NULL"))
    )
    resolved = resolved.unionByName(
        prioritized.filter("bucket IS NULL"), allowMissingColumns=True
    )
    return resolved.withColumn(
        "copies", base_copies + col("extra").eqNullSafe(True).cast("int")
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    keep_means: Sequence[Column] = (),
    slack: float = 0.01,
) -> DataFrame:
    """Compute how many copies of each row of `documents` (`doc_id`, `source`, `text`) to include in the mix.

    Returns one row per input row with `doc_id`, `source`, `size` (in tokens, split on ASCII whitespace), `source_size`,
    `target`, the sampling `rate`, `copies`, `taken` (tokens across those copies) and `identity` (a join key for
    `apply_mix`). Each source ends up within half a document of its target, and usually within a few tokens.

    Args:
        weighting: Assigns a weight to each source. A null source is treated like any other.
        share: Size of the mix as a fraction of the total token count.
        max_copies: Maximum number of copies of a document.
        keep_means: Numeric expressions over the columns of `documents` and `size` whose token-weighted means the
            mix should preserve, such as a language indicator. Null and non-finite values are treated as 0.
        slack: How much the mean constraints are relaxed to meet the targets; see `balancing.balance`.

    Null and empty texts have size 0 and no copies, and long texts are not truncated. Duplicate rows are each counted
    and get the same number of copies. Sampling is based on a row hash, so it is deterministic. Empty input gives an
    empty plan, and other columns are ignored regardless of their names.
    """
    if share < 0 or max_copies < 1 or slack <= 0:
        raise ValueError(
            "share must not be negative, and max_copies and slack must be positive"
        )
    doc_stats = materialize(_compute_document_stats(documents, keep_means))
    sources = doc_stats.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), count("*").alias("documents")
    )
    targets = allocate_token_budget(
        materialize(weighting(materialize(sources))), share, max_copies
    )

    cells = (
        doc_stats.filter("size > 0")
        .groupBy("source", "features")
        .agg(F.sum("tokens").alias("tokens"))
    )
    tilt, multipliers = balance(
        materialize(cells), targets, len(keep_means), max_copies, slack
    )
    source_params = join_lookup(targets, multipliers, ["source"], "left")
    rates = join_lookup(doc_stats, source_params, ["source"], sized_by=doc_stats)
    rates = materialize(
        rates.withColumn("rate", when(col("size") > 0, tilt.rate).otherwise(0.0))
    )

    exploded = _round_rates_to_copies(rates).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    tokens = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        tokens,
        "identity",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as many times as `plan` specifies, keeping all columns and adding a zero-based `copy`."""
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "identity")
        .agg(F.max("copies").alias("copies"))
    )
    copy_counts = copy_counts.select(
        struct("doc_id", "identity").alias("document"), "copies"
    )
    df = documents.drop("copy")
    df = df.select(
        struct(df["*"]).alias("row"),
        struct("doc_id", _document_hash(df)).alias("document"),
    )
    copy_index = explode(sequence(lit(0), col("copies") - 1))
    return df.join(copy_counts, "document").select("row.*", copy_index.alias("copy"))
