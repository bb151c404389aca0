import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pastward.llm.packing import pack_pieces
from pastward.llm.packing_plan import (
    group_lengths,
    optimise_configurations,
    plan_patterns,
)
from pastward.llm.tokenization import (
    assemble_sequences,
    tokenize_into_pieces,
    tokenizer_file,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    create_documents_with_ids,
)


def _count_sequences(patterns):
    return sum(pattern.count for pattern in patterns)


@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**9) | st.integers(1, 5), max_size=25
    ),
    st.integers(1, 12),
)
@settings(deadline=None)
def test_plan_packs_every_piece_once_within_capacity(histogram, groups):
    packed_counts = Counter()
    for count, runs, used_capacity in plan_patterns(histogram, 60, groups, 1 / 6):
        assert (
            count > 0
            and 0
            < used_capacity
            == sum(length * repeats for length, repeats in runs)
            <= 60
        )
        for length, repeats in runs:
            packed_counts[length] += count * repeats
    assert packed_counts == histogram


def _min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        _min_sequence_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_plans_are_within_one_sequence_of_brute_force_optimum():
    rng, gap_counts = random.Random(0), Counter()
    for _ in range(200):
        lengths = [rng.randint(1, 45) for _ in range(rng.randint(1, 8))]
        gap_counts[
            _count_sequences(plan_patterns(Counter(lengths), 60, 64, 1 / 6))
            - _min_sequence_count(lengths, 60)
        ] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 190


def test_groups_have_equal_cardinality_and_round_up():
    sizes, demand = group_lengths({10: 1, 11: 2, 12: 1, 20: 1, 30: 1}, 3)
    assert (sizes.tolist(), demand.tolist()) == ([11, 12, 30], [2, 2, 2])


def test_configurations_beat_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    _, counts = optimise_configurations(
        np.array(list(histogram)), np.array(list(histogram.values()), float), 101
    )
    assert counts.sum() == pytest.approx(900)
    assert _count_sequences(plan_patterns(histogram, 101, 50, 1 / 6)) == 900


def test_padding_is_negligible_for_realistic_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    assert (
        _count_sequences(plan_patterns(Counter(lengths.tolist()), 2048, 64, 1 / 6))
        < 1.002 * lengths.sum() / 2048
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packing(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 12 o'clock<|endoftext|>, é ́ ΟΔΟΣ\x1f b",
        *(generate_text(i, rng.randint(1, 150)) for i in range(80)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents(spark, texts), tokenizer_file(name), capacity=256
        ),
        capacity=256,
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= 256
    token_ids = defaultdict(list)
    for row in sorted(packed_df.drop("ids").collect()):
        assert row.start == 256 * row.piece == len(token_ids[row.doc_id])
        token_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert token_ids == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i, text in enumerate(texts)
    }
    assert sum(map(len, sequences.values())) == sum(map(len, token_ids.values()))


def test_packs_duplicate_rows_and_null_ids_at_distinct_offsets(spark):
    pieces = tokenize_into_pieces(
        create_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, "c d")]),
        tokenizer_file("word_bpe_49k.json"),
    )
    packed_rows = pack_pieces(
        pieces.selectExpr("*", "'x' AS rank", "'y' AS offset")
    ).collect()
    assert sorted((row.sequence_id, row.offset, row.rank) for row in packed_rows) == [
        (0, 0, "x"),
        (0, 3, "x"),
        (0, 6, "x"),
    ]


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_documents(spark, []), tokenizer_file("word_bpe_49k.json")
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 3000)], "doc_id bigint, piece int, length bigint"
            )
        )
