import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pastward.llm.language_model import _tokenize, train_language_model
from pastward.llm.recurrent import END, UNITS, Network
from pastward.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    spaced_words,
    create_documents_with_ids,
)
from tests.support import setting


@pytest.fixture
def network():
    weights = Network.initial(np.ones(UNITS), 4).weights.astype(np.float64)
    return Network(weights + np.random.default_rng(1).normal(0, 0.3, len(weights)), 4)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.choice([END, 5, 40, 900], (2, 6, 3))
    state = rng.normal(size=(4, 3))
    gradient, _ = network.gradient(inputs, targets, state)
    for direction in rng.normal(size=(5, len(gradient))) * 1e-6:
        log_prob_plus, log_prob_minus = (
            Network(network.weights + step, 4).window(inputs, targets, state)[0].sum()
            for step in (direction, -direction)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-4
        )


def test_factored_probabilities_sum_to_one(network):
    log_probs, _ = network.window(
        np.full((1, UNITS), 7), np.arange(UNITS)[None], np.full((4, UNITS), 0.3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    texts = [
        [*np.random.default_rng(size).integers(1, UNITS, size), END]
        for size in (0, 50, 7, 23)
    ]
    batched = network.log_likelihoods(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)]), steps=4
    )
    unbatched = [
        network.window(
            np.roll(units, 1)[:, None], np.array(units)[:, None], np.zeros((4, 1))
        )[0].sum()
        for units in texts
    ]
    assert batched == pytest.approx(unbatched)


def _generate_predictable_text(seed):
    """Generate synthetic text in which each word determines the next."""
    start = random.Random(seed).randrange(20)
    return " ".join(f"w{(start + i) % 20}" for i in range(100))


def test_counts_are_exact_and_word_order_is_learned(spark):
    training = [
        *map(_generate_predictable_text, range(400)),
        *(generate_text(i, 40) for i in range(40)),
        None,
        "Two words",
        "Two words",
    ]
    model = train_language_model(
        create_documents(spark, training).coalesce(2), common_tokens=60
    )
    shuffled = " ".join(
        random.Random(0).sample(_generate_predictable_text(1000).split(), 100)
    )
    texts = [
        _generate_predictable_text(1000),
        shuffled,
        generate_text(3, 40),
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(model.score(create_documents(spark, texts)))

    counts = Counter(
        token for text in training for token in [*spaced_words(text), None]
    )
    assert (model.total, model.distinct) == (counts.total(), len(counts))
    for i, text in enumerate(texts):
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (actual[i].n_tokens, actual[i].n_known, actual[i].base_score) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )
        assert -math.inf < actual[i].score < 0
    assert (
        actual[0].score > actual[0].base_score / 2
        and actual[0].score > actual[1].score + 50
    )


def _reference_unit_probabilities(network, units):
    """Yield the probability of each unit using the textbook GRU and two-level softmax equations."""
    state = np.zeros(network.hidden)
    class_size = network.members
    for previous, unit in zip([END, *units], units):
        input_proj = np.split(network.input @ network.embedding[previous], 3)
        hidden_proj = np.split(network.recurrent @ state, 3)
        update = 1 / (
            1
            + np.exp(
                -input_proj[0] - hidden_proj[0] - np.linspace(0, 4, network.hidden)
            )
        )
        reset = 1 / (1 + np.exp(-input_proj[1] - hidden_proj[1]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(unit, class_size)
        class_scores = np.exp(network.to_class @ [*state, 1])
        member_scores = np.exp(
            network.to_member[class_id * class_size : (class_id + 1) * class_size]
            @ [*state, 1]
        )
        yield class_scores[class_id] / class_scores.sum() * member_scores[
            member_id
        ] / member_scores.sum()


def test_score_is_sum_of_token_log_probabilities(spark):
    def tokenize_text(text):
        return _tokenize(pa.array([text], pa.string()))[0].tolist()

    training = [generate_text(seed, 60) for seed in range(80)]
    model = train_language_model(
        create_documents(spark, training).coalesce(1), common_tokens=60
    )
    counts = Counter(token for text in training for token in tokenize_text(text))
    unit_by_token = dict(
        zip(model.scorer.common_tokens.tolist(), model.scorer.common_units.tolist())
    )

    def probability_within_unit(token):
        bucket_counts = [
            count
            for other, count in counts.items()
            if other not in unit_by_token and other % 512 == token % 512
        ]
        singletons = bucket_counts.count(1) + 1
        doubletons = bucket_counts.count(2) + 1
        return (
            1
            if token in unit_by_token
            else (counts[token] or min(2 * doubletons / singletons, 0.5))
            / (sum(bucket_counts) + singletons)
        )

    texts = [training[0], generate_text(500, 300), "never seen, never SEEN", "", None]
    actual = collect_by_id(model.score(create_documents(spark, texts).coalesce(1)))
    network = Network(model.scorer.weights.astype(np.float64), *model.scorer.sizes)
    for i, tokens in enumerate(map(tokenize_text, texts)):
        units = [
            unit_by_token.get(token, UNITS - 512 + token % 512) for token in tokens
        ]
        factors = [
            *_reference_unit_probabilities(network, units),
            *map(probability_within_unit, tokens),
        ]
        assert actual[i].score == pytest.approx(np.log10(factors).sum(), rel=1e-4)


def test_probabilities_sum_to_one_with_more_than_256_classes():
    network = Network.initial(np.arange(1.0, 901), 4, classes=300, members=3)
    log_probs, _ = network.window(
        np.full((1, 900), 7), np.arange(900)[None], np.zeros((4, 900), np.float32)
    )
    assert np.exp(log_probs[0]) == pytest.approx(
        np.arange(1, 901) / (450 * 901), rel=1e-4
    )


def test_larger_softmax_assigns_each_word_a_distinct_unit(spark):
    words = [f"word{i}" for i in range(700)]
    documents = create_documents(spark, [" ".join(words)] * 20).coalesce(1)
    model = train_language_model(documents, classes=40, members=33)
    assert sorted(model.scorer.common_units) == list(range(701))
    row = model.score(
        create_documents(spark, ["word1 word699 unseen"]).coalesce(1)
    ).first()
    assert (row.n_tokens, row.n_known) == (4, 3) and -math.inf < row.score < 0
    with pytest.raises(ValueError, match="more than 512"):
        train_language_model(documents, classes=16, members=32)


def test_handles_empty_tables_duplicate_rows_and_null_ids(spark):
    model = train_language_model(create_documents(spark, []))
    assert model.score(create_documents(spark, [])).collect() == []
    rows = model.score(
        create_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    ).collect()
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        (3, 0, pytest.approx(0))
    ] * 3
    assert all(-math.inf < row.score < 0 for row in rows)


def test_salting_preserves_scores_and_spreads_skewed_rare_tokens_across_partitions(
    spark, slicing_spark
):
    training = [
        "common common common seldom",
        *(generate_text(seed, 30) for seed in range(20)),
    ]
    texts = [f"seldom unseen seldom {generate_text(seed, 3)}" for seed in range(600)]
    unsalted, salted = (
        train_language_model(create_documents(session, training), common_tokens=3)
        for session in (spark, slicing_spark)
    )
    expected = collect_by_id(unsalted.score(create_documents(spark, texts)))
    actual = collect_by_id(salted.score(create_documents(slicing_spark, texts)))
    assert len(actual) == len(texts) and all(
        tuple(actual[i]) == pytest.approx(tuple(expected[i])) for i in expected
    )

    token = int(_tokenize(pa.array(["seldom"]))[0][0])
    skewed_df = slicing_spark.range(4000).select(
        col("id").alias("row"), lit(token).alias("token")
    )
    with (
        setting(slicing_spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(slicing_spark, "spark.sql.adaptive.enabled", False),
    ):
        partition_sizes = Counter(
            salted._with_counts(materialize(skewed_df))
            .select(spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 4000 / 3


def test_model_is_independent_of_partitioning(spark):
    documents = create_documents(
        spark, [generate_text(seed, 80) for seed in range(200)]
    )
    expected, actual = (
        train_language_model(documents.repartition(n_partitions)).scorer.weights
        for n_partitions in (1, 16)
    )
    assert expected.tolist() == actual.tolist()
