"""Mine collocations: phrases whose parts co-occur far more often than expected by chance.

Only the highest-order n-grams are counted, using a right-padded sliding window that starts at each word. Every
occurrence of a shorter phrase is the prefix of exactly one such window, so a ROLLUP over the window's columns yields
counts for all n-gram orders, down to the total word count, without exploding each order separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from pastward.llm.phrase_runs import RARE_WORD_MARKER, extract_run_words
from pastward.operators.grouping import join_lookup
from pastward.session import materialize

UNDETERMINED = "und"

_PAD = ""
_TOP_K_BUCKETS = 256


def count_phrases(documents: DataFrame, *, min_count: int, max_words: int) -> DataFrame:
    """Return the exact `count` per `lang` of each `phrase` of up to `max_words` words seen at least `min_count` times.

    `size` is the number of words in the phrase. The empty phrase (size 0) holds the total word count.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    words = extract_run_words(
        documents.select(lang, col("text").cast("string")), min_count, max_words
    )
    run_window = Window.partitionBy("lang", "run", "starts").orderBy("place")
    word_cols = [f"w{i}" for i in range(max_words)]
    lead_cols = {
        name: lead("word", offset, _PAD).over(run_window)
        for offset, name in enumerate(word_cols)
        if offset
    }
    ngrams = words.withColumns({word_cols[0]: col("word"), **lead_cols}).filter(
        "place < starts"
    )
    ngram_counts = ngrams.groupBy("lang", *word_cols).agg(F.sum("count").alias("count"))

    prefixes = ngram_counts.rollup("lang", *word_cols).agg(
        F.sum("count").alias("count")
    )
    # Catalyst pushes this filter below the aggregation, so prefixes that end in padding are never shuffled.
    valid_prefixes = prefixes.filter(
        col("lang").isNotNull() & ~coalesce(*reversed(word_cols)).eqNullSafe(_PAD)
    )
    size = sum(col(name).isNotNull().cast("int") for name in word_cols)
    phrases = valid_prefixes.select(
        "lang", concat_ws(" ", *word_cols).alias("phrase"), size.alias("size"), "count"
    )
    return phrases.filter(
        (col("count") >= min_count) & (col("phrase") != RARE_WORD_MARKER)
    )


def _slice_phrase(num_words: Column) -> Column:
    """Return the first `num_words` words of `phrase`. A negative value takes words from the end instead."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `percent` percent of their count.

    Counts never increase as a phrase grows, so it is enough to check the phrases that are one word longer.
    """
    subphrase = explode(
        array(_slice_phrase(col("size") - 1), _slice_phrase(1 - col("size")))
    )
    extension_counts = candidates.filter("size > 2").select(
        "lang", subphrase.alias("phrase"), "count"
    )
    extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    joined = candidates.join(extension_counts, ["lang", "phrase"], "left")
    return joined.filter(
        col("longer").isNull() | (100 * col("longer") < percent * col("count"))
    ).drop("longer")


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("size") - 1)))
    parts = {
        "l": _slice_phrase(col("cut")),
        "r": _slice_phrase(col("cut") - col("size")),
        "n": lit(""),
    }
    splits = joined = materialize(
        splits.withColumns({f"{name}_phrase": part for name, part in parts.items()})
    )
    for name in parts:
        lookup = counts.filter("size = 0" if name == "n" else "size > 0")
        lookup = lookup.select(
            "lang", col("phrase").alias(f"{name}_phrase"), col("count").alias(name)
        )
        joined = join_lookup(
            joined, lookup, ["lang", f"{name}_phrase"], sized_by=splits
        )
    score = expr(
        "(1000 * cast(count AS decimal(19)) * n) DIV (cast(l AS decimal(19)) * r) AS score"
    )
    weakest_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    scored = joined.groupBy("lang", "phrase", col("count").alias("a"), "n").agg(
        weakest_split
    )
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def score_collocations(
    documents: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Score every frequent `phrase` of two to `max_words` words, per `lang`, in `documents` (`lang`, `text`).

    ASCII letters are lowercased and words are split on spaces and tabs. Phrases never cross `.,;:!?` or a line break.
    `a` is the phrase count, including overlapping occurrences, and `n` is the language's total word count. Each
    two-way split of the phrase has left and right part counts `l` and `r`, and a `score` of `1000 * a * n / (l * r)`
    using exact floor division. The lowest-scoring split is reported, with ties going to the earliest. A phrase is
    dropped if a longer frequent phrase containing it has at least `absorbed_percent` percent of its count.

    A null language becomes `und`. Null and empty texts have no words, long texts are not truncated, and duplicate rows
    are each counted. Empty input returns no phrases. Other columns are ignored, regardless of their names.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be positive, and max_words at least 2")
    counts = materialize(
        count_phrases(documents, min_count=min_count, max_words=max_words)
    )
    return _score_weakest_splits(
        _drop_subsumed_phrases(counts.filter("size > 1"), absorbed_percent), counts
    )


def top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` phrases per language with a 1-based `rank`, ordered by score, frequency, then phrase bytes.

    Phrases are first ranked within hash buckets so that no single task sorts an entire language.
    """
    sort_cols = (desc("score"), desc("a"), "phrase")
    for bucket_cols in ([pmod(xxhash64("phrase"), lit(_TOP_K_BUCKETS))], []):
        rank = row_number().over(
            Window.partitionBy("lang", *bucket_cols).orderBy(*sort_cols)
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= k)
    return scored.select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
