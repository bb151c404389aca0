"""Build a trie of conversation prefixes and aggregate its subtrees by depth band.

Each node is a distinct sequence of leading turns. Its subtree totals show what a prefix cache, or a trainer that packs
conversations as trees, would save at that node.

Depths are split into bands of fixed height, and a node contributes its values only to ancestors in its own band. The
band roots form a tree that is shallower by a factor of the band height. That tree is aggregated recursively, and each
root then propagates its final total to the band above. The band height bounds the number of copies of each node, and
the number of rounds is logarithmic in the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    get,
    lit,
    md5,
    octet_length,
    sha2,
    sort_array,
    substring,
    unhex,
    when,
)

from pastward.functions.arithmetic import floor_div
from pastward.llm.tasks import Columns, map_batches
from pastward.operators.grouping import join_lookup
from pastward.operators.timeline import Timeline, lead_value, row_number, running_sum
from pastward.session import materialize

_TOTALS = ("n_leaves", "saved_tokens")
_HALVES = ("high", "low")
_IDS_A_CHUNK = 1 << 16
_DIGESTS_A_BATCH = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, stored as two DataFrames.

    Attributes:
        nodes: One row per `node` (a 16-byte id), with its `depth`, the minimum `conv_id` sharing the prefix, its
            `parent` and `parent_conv_id`, its conversation count `n_convs`, its child count `n_children`, and the
            `tokens` of its last turn. `n_leaves` counts the leaves of its subtree, which includes the node itself,
            and `saved_tokens` is the sum of `tokens * (n_convs - 1)` over that subtree.
        ends: One row per `conv_id`, with the terminal `node` of that conversation.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return `ends_sha256` per terminal `node`: the hash of the ascending, comma-separated ids that end there.

        Id ranges are sorted and concatenated in parallel. SHA-256 is sequential, so each node's chunks are then
        streamed through a single hasher without being held in memory together.
        """
        ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).cast("binary")
        chunks = self.ends.groupBy(
            "node", floor_div("conv_id", _IDS_A_CHUNK).alias("chunk")
        ).agg(ids.alias("ids"))
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "chunk")
            .select("node", "ids")
        )
        return map_batches(
            sorted_chunks, _hash_chunks, "node binary, ends_sha256 string"
        )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def compute_digest(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node, compute_digest(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    while digest_batch := dict(islice(digests, _DIGESTS_A_BATCH)):
        yield {"node": list(digest_batch), "ends_sha256": list(digest_batch.values())}


def _hash_turns(
    turns: DataFrame, conversations: DataFrame, tokens: Column
) -> DataFrame:
    """Replace each turn's role and text with a `digest`, and add a root row with a null digest per conversation."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(sha2(concat_ws(" ", octet_length("role"), "role", "text"), 256))
    conv_id = col("conv_id").cast("bigint")
    token_count = coalesce(tokens.cast("bigint"), lit(0))
    normalized = turns.withColumns({"role": role, "text": text})
    hashed_turns = materialize(
        normalized.select(
            conv_id, "turn", digest.alias("digest"), token_count.alias("tokens")
        )
    )
    root_rows = (
        hashed_turns.select("conv_id").union(conversations.select(conv_id)).distinct()
    )
    rows = hashed_turns.unionByName(
        root_rows.withColumn("tokens", lit(0)), allowMissingColumns=True
    )
    return rows.filter("conv_id IS NOT NULL")


def _steps(rows: DataFrame) -> DataFrame:
    """Return each conversation's path from the root, with the `node` and its `parent` at every `depth`.

    A prefix is identified by the sum of its turn hashes, each salted with its depth. Unlike a hash chain, a running
    sum can be computed in slices, which supports conversations too long for a single task to sort.
    """
    timeline = Timeline.of(rows, ["conv_id"], ["turn", "digest"]).scan(
        place=row_number(), next=lead_value("digest")
    )
    salted_hash = sha2(
        concat(col("digest"), col("place").cast("string").cast("binary")), 256
    )
    terms = {
        half: coalesce(
            conv(substring(salted_hash, 1 + 16 * i, 16), 16, 10).cast("decimal(20)"),
            lit(0),
        )
        for i, half in enumerate(_HALVES)
    }
    prefix_sums = timeline.scan(
        **{half: running_sum(term) for half, term in terms.items()}
    ).rows

    def to_node_id(*sums: Column) -> Column:
        return unhex(md5(concat_ws(" ", *sums)))

    return prefix_sums.select(
        "conv_id",
        (col("place") - 1).alias("depth"),
        to_node_id(*map(col, _HALVES)).alias("node"),
        when(
            col("place") > 1,
            to_node_id(*(col(half) - term for half, term in terms.items())),
        ).alias("parent"),
        "tokens",
        col("next").isNull().alias("ends"),
    )


def _with_ancestors(steps: DataFrame, height: int) -> DataFrame:
    """Add each node's `ancestors` within its parent's band, top down. For a band root, that is the band above."""
    band_window = Window.partitionBy(
        "conv_id", floor_div(col("depth") - 1, height)
    ).orderBy("depth")
    return materialize(
        steps.withColumn("ancestors", collect_list("parent").over(band_window))
    )


def _sum_by_node(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )


def _roll_up(
    nodes: DataFrame, steps: DataFrame, deepest: int, height: int
) -> DataFrame:
    """Compute each node's subtree totals from the per-node values in `nodes` and the paths in `steps`."""
    is_band_root = col("depth") % height == 0
    band_path = when(is_band_root, array("node")).otherwise(
        array_append("ancestors", col("node"))
    )
    partial_totals = _sum_by_node(
        nodes.select(explode(band_path).alias("node"), *_TOTALS)
    )
    if deepest < height:
        return partial_totals

    partial_totals = materialize(partial_totals)
    root_steps = steps.filter(is_band_root).select(
        "conv_id",
        "node",
        floor_div("depth", height).alias("depth"),
        get("ancestors", 0).alias("parent"),
    )
    root_steps = _with_ancestors(root_steps, height)
    band_roots = (
        root_steps.select("node", "depth", "ancestors")
        .distinct()
        .join(partial_totals, "node")
    )
    root_totals = _roll_up(band_roots, root_steps, deepest // height, height)
    root_contributions = (
        nodes.filter(is_band_root).select("node", "ancestors").join(root_totals, "node")
    )
    return _sum_by_node(
        partial_totals.union(root_contributions.select(explode("ancestors"), *_TOTALS))
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    band_height: int = 8,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns are ordered by `turn`, nulls first, with ties broken by a hash of role and text. Two turns are equal if their
    roles and full texts match, treating null as empty. Duplicate rows count as separate turns, and rows with a null
    `conv_id` are dropped. The root has depth 0 and is shared by all conversations; with no conversations, the trie is
    empty. Texts of any length are hashed map-side and never shuffled. Other columns are ignored.

    Args:
        conversations: Additional conversations, by `conv_id`. Those with no turns end at the root.
        tokens: The size of a turn. Defaults to the length of its text in UTF-8 bytes.
        band_height: Larger values mean fewer rounds but more copies of each node. Does not affect the result.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    extra_conversations = turns.limit(0) if conversations is None else conversations
    hashed_turns = _hash_turns(
        turns, extra_conversations, octet_length("text") if tokens is None else tokens
    )
    steps = _with_ancestors(_steps(hashed_turns), band_height)
    nodes = steps.groupBy("node", "depth", "parent", "tokens", "ancestors").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_and("ends").cast("bigint").alias("n_leaves"),
        ((count("*") - 1) * col("tokens")).alias("saved_tokens"),
    )
    nodes = materialize(nodes)
    totals = _roll_up(
        nodes, steps, nodes.agg(F.max("depth")).first()[0] or 0, band_height
    )

    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    enriched = join_lookup(
        nodes.drop("ancestors", *_TOTALS), parents, ["parent"], "left", sized_by=nodes
    )
    enriched = (
        enriched.join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
        .join(totals, "node")
    )
    columns = (
        "node",
        "depth",
        "conv_id",
        "parent",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "tokens",
        *_TOTALS,
    )
    return PrefixTrie(
        enriched.select(*columns), steps.filter("ends").select("conv_id", "node")
    )
