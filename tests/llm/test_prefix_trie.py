"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from pastward.llm import prefix_trie
from pastward.llm.prefix_trie import build_trie
from tests.support import collect_multiset, create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
INTERNAL_COLUMNS = (
    "node depth parent digest tokens place next ends ancestors high low".split()
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in INTERNAL_COLUMNS)
    )


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    rows = Counter()
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        digest = (
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows[
            conv_ids[0],
            len(node),
            parent_id,
            len(conv_ids),
            child_counts[node],
            n_leaves,
            saved_tokens,
            digest,
        ] += 1
    return rows


def collect_trie_nodes(trie):
    return collect_multiset(
        trie.nodes.join(trie.end_digests(), "node", "left"), *COLUMNS, "ends_sha256"
    )


def generate_branching_conversations(seed, count):
    """Generate conversations that each branch from an earlier one at a random depth. About a third are duplicates of one."""
    rng = random.Random(seed)
    messages = [
        (role, text)
        for role in ("user", "bot", None)
        for text in ("hi", "", None, "é🙂", "x" * 70_000)
    ]
    conversations = [rng.choices(messages, k=17)]
    for _ in range(count):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(0, len(parent))]
            + rng.choices(messages, k=rng.randint(0, 3))
        )
    conversations += [conversations[0][:5]] * (count // 2) + [[]]
    return dict(
        zip(rng.sample(range(-(10**6), 10**6), len(conversations)), conversations)
    )


@pytest.mark.parametrize(
    ("sliced", "band_height"), [(False, 2), (True, 5), (False, 100)]
)
def test_trie_matches_brute_force_at_any_band_height(
    spark, slicing_spark, sliced, band_height
):
    session = slicing_spark if sliced else spark
    conversations = generate_branching_conversations(band_height, 60)
    conversations[10**6] = [
        ("user", str(turn % 2)) for turn in range(120 if sliced else 3)
    ]
    ids = create_df(session, "conv_id bigint", zip(conversations))
    trie = build_trie(
        create_turns_df(session, conversations), ids, band_height=band_height
    )
    assert collect_trie_nodes(trie) == brute_force_trie(conversations)


def test_roll_up_rounds_grow_logarithmically_with_depth(spark, monkeypatch):
    max_ancestor_counts = []
    original_roll_up = prefix_trie._roll_up

    def spy_roll_up(nodes, *args):
        max_ancestor_counts.append(nodes.agg(F.max(size("ancestors"))).first()[0])
        return original_roll_up(nodes, *args)

    monkeypatch.setattr(prefix_trie, "_roll_up", spy_roll_up)
    trie = build_trie(
        create_turns_df(spark, dict.fromkeys((1, 2), [("user", "ab")] * 1000)),
        band_height=32,
    )
    assert max_ancestor_counts == [32, 31]
    assert collect_multiset(trie.nodes, "depth", "saved_tokens") == Counter(
        (d, 2 * min(1001 - d, 1000)) for d in range(1001)
    )


def test_null_turns_sort_first_ties_are_deterministic_and_duplicates_count_as_turns(
    spark,
):
    tied = [(5, "a", "b c"), (5, "a b", "c")]
    rows = [
        (1, None, "u", "first"),
        (1, *tied[0]),
        (1, *tied[1]),
        (2, 0, "u", "first"),
        (2, *tied[1]),
        (2, *tied[0]),
    ]
    rows += [(3, 0, "u", "first")] * 2 + [(None, 0, "u", "nobody's")]
    trie = build_trie(create_df(spark, TURN_SCHEMA, rows), tokens=lit(1))
    assert sorted(
        collect_multiset(trie.nodes, "depth", "conv_id", "n_convs", "saved_tokens")
    ) == [(0, 1, 3, 4), (1, 1, 3, 4), (2, 1, 2, 2), (2, 3, 1, 0), (3, 1, 2, 1)]


def test_empty_input_returns_no_nodes(spark):
    assert not collect_trie_nodes(build_trie(create_df(spark, TURN_SCHEMA, [])))
