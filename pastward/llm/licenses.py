"""Licence notice detection with prioritized rules, using only built-in Spark functions.

Each text is tokenized and checked for rule keywords in one pass. Only rules whose keyword is present are evaluated.
They run on a copy of the text with each word's index appended, so offsets can be read directly from a match.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    lower,
    product,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from pastward.llm.license_rules import PRIORITIES, RULES, Rule
from pastward.llm.tasks import select_text_columns

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NUMBER = r"#\d+"
# Confidence that a text declares a licence, given a single kept detection of each priority.
_CONFIDENCE = dict(zip(PRIORITIES, (0.5, 0.8, 0.95, 0.95)))


def _numbered_pattern(pattern: str) -> str:
    """Rewrite a rule pattern to match whole words in indexed text such as " mit#7 license#8 "."""
    indexed = re.sub(
        r" \??",
        lambda space: f"(?:{_NUMBER} ){space[0][1:]}",
        pattern.replace("~", r"(?:\w+ ){0,3}"),
    )
    return f" (?:{indexed}){_NUMBER}"


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Encode the rules as a single JSON literal, which Spark parses once during query planning."""
    rows = [
        {**rule._asdict(), "rule": i, "pattern": _numbered_pattern(rule.pattern)}
        for i, rule in enumerate(rules)
    ]
    fields = "rule: int, label: string, priority: int, keyword: string, pattern: string"
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _find_rule_matches(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or one row with null match fields for a document with no matches."""
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    # Full lowercasing is faster than translating only A-Z, and it preserves word boundaries and keyword matches.
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0)
    df = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", words.alias("words")
    )
    df = df.withColumns(
        {
            "n_words": size("words").cast("bigint"),
            "present": array_intersect("words", keywords),
        }
    )

    tokens = regexp_extract_all(
        translate("text", string.ascii_uppercase, string.ascii_lowercase), lit(_WORD), 0
    )
    numbered = array_join(
        transform(tokens, lambda word, index: concat(lit(" "), word, lit("#"), index)),
        "",
    )
    # Use a generator to stop Catalyst from inlining these expressions into the per-rule loop.
    match_input = when(
        size("present") > 0,
        array(struct(col("present"), concat(numbered, lit(" ")).alias("numbered"))),
    )
    df = df.select("doc_id", "text_hash", "n_words", inline_outer(match_input))

    def match_rule(rule: Column) -> Column:
        def to_detection(match: Column) -> Column:
            start = regexp_extract(match, r"#(\d+)", 1).cast("bigint").alias("start")
            end = (substring_index(match, "#", -1).cast("bigint") + 1).alias("end")
            return struct(
                start,
                end,
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            )

        return transform(
            regexp_extract_all("numbered", rule["pattern"], 0), to_detection
        )

    candidate_rules = F.filter(
        _rule_table(rules), lambda rule: array_contains("present", rule["keyword"])
    )
    matches = when(
        col("present").isNotNull(), flatten(transform(candidate_rules, match_rule))
    )
    return df.select("doc_id", "text_hash", "n_words", inline_outer(matches))


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, the `labels` of kept detections and a `score` for each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each detection has word offsets
    `start` (zero-based) and `end` (exclusive), a `rule` index, a `label`, a `priority` and a `kept` flag. A detection
    is suppressed if a higher-priority one overlaps it or an equal-priority one contains it; ties on span and priority
    go to the earlier rule. `score` is 0 with no detections and approaches 1 with many high-confidence ones.

    Null or empty texts have no words or detections, and duplicate rows are deduplicated. Only match positions are
    shuffled, not text. Texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    document_keys = ["doc_id", "text_hash"]
    matches = (
        _find_rule_matches(select_text_columns(documents), rules)
        .repartition(*document_keys)
        .distinct()
    )
    forward = Window.partitionBy(*document_keys).orderBy("start", desc("end"), "rule")
    # A running minimum over following rows would be quadratic, so reverse the sort and use a preceding frame.
    backward = Window.partitionBy(*document_keys).orderBy(
        desc("start"), "end", desc("rule")
    )
    preceding, following = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (forward, backward)
    )

    priority = col("priority")
    is_suppressed = lit(False)
    for level in sorted({rule.priority for rule in rules}):
        max_prev_end = F.max(when(priority == level, col("end"))).over(preceding)
        min_next_start = F.min(when(priority == level, col("start"))).over(following)
        overlapped = (priority < level) & (
            (max_prev_end > col("start")) | (min_next_start < col("end"))
        )
        is_suppressed |= coalesce(
            overlapped | ((priority == level) & (max_prev_end >= col("end"))),
            lit(False),
        )

    detection = when(
        priority.isNotNull(),
        struct("start", "end", "rule", "label", "priority", "kept"),
    )
    error_prob = create_map(
        *(lit(x) for level, prob in _CONFIDENCE.items() for x in (level, 1 - prob))
    )[priority]
    is_kept = col("kept") & priority.isNotNull()
    return (
        matches.withColumn("kept", ~is_suppressed)
        .groupBy(*document_keys, "n_words")
        .agg(
            array_sort(collect_list(detection)).alias("detections"),
            array_sort(collect_set(when(is_kept, col("label")))).alias("labels"),
            (1 - product(when(is_kept, error_prob).otherwise(1.0))).alias("score"),
        )
        .drop("text_hash")
    )
