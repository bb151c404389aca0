"""Score whole documents with a gated recurrent language model trained on the full training corpus.

A token's probability factorizes as P(class) * P(unit | class) * P(token | unit). The most frequent tokens each get a
dedicated unit. All others share a unit with similarly spelled tokens, within which probabilities come from corpus
counts and ignore context. The network's size therefore depends on the number of classes and members per class, while
the vocabulary stays in a Spark DataFrame and is unbounded. Tokens are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pastward.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    find_in_sorted,
    list_sums,
    mix64,
)
from pastward.llm.recurrent import CLASSES, MEMBERS, Network, Trainer
from pastward.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    split_text_batches,
    select_text_columns,
)
from pastward.llm.words import split_words
from pastward.operators.skew import SALT, HotKeys
from pastward.session import materialize

_SHARED_UNITS = 512
_PUNCTUATION_FLAGS = (
    np.array([(byte in b".!?") + 2 * (byte in b",;:") for byte in range(256)]) << 16
)
_SHARED_UNIT_LOOKUP = (
    mix64(np.arange(3 << 16, dtype=np.uint64)) % np.uint64(_SHARED_UNITS)
).astype(np.uint16)
_END_TOKEN = 0
_BASE_SMOOTHING = 0.1
_TOKEN_BUFFER_SIZE = 1 << 22
# Each document is used in one round. Short warm-up rounds let all shards start the long one in the same loss basin.
_TRAINING_SCHEDULE = ((0, 2, 0.02), (2, 8, 0.01), (8, 32, 0.004))
_SHARD_TOKENS = 1 << 22
# Weights are quantized to integer multiples of this before averaging, because floating-point sums are order-dependent.
_WEIGHT_STEP = 2.0**-24


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with an end token after each text, and each text's offsets into them.

    The low bits are not random: they hash the word's first two bytes together with whether it ends a sentence
    or a clause. They select the token's shared unit, which is used unless it has a dedicated one.
    """
    words = split_words(texts)
    shared_units = _SHARED_UNIT_LOOKUP[
        _PUNCTUATION_FLAGS[words.data[words.ends - 1]] + words.heads(2).view(np.int64)
    ]
    hashes = ((words.hashes() & ~np.uint64(_SHARED_UNITS - 1)) | shared_units).view(
        np.int64
    )
    return np.insert(hashes, words.bounds[1:], _END_TOKEN), words.bounds + np.arange(
        len(words.bounds)
    )


def _shared_unit_ids(tokens: np.ndarray, num_units: int) -> np.ndarray:
    """Return each token's shared unit ID. Shared units occupy the end of the ID range."""
    return num_units - _SHARED_UNITS + (tokens & (_SHARED_UNITS - 1))


def _tokens_to_units(
    dedicated_tokens: np.ndarray, tokens: np.ndarray, num_units: int
) -> np.ndarray:
    """Map tokens to unit IDs. `dedicated_tokens` holds the end token, then the most frequent tokens by rank."""
    ranks = pc.fill_null(pc.index_in(tokens, pa.array(dedicated_tokens)), -1).to_numpy()
    return np.where(ranks >= 0, ranks, _shared_unit_ids(tokens, num_units)).astype(
        np.min_scalar_type(-num_units - 1)
    )


def _buffer_encoded_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable[[pa.RecordBatch], tuple]
) -> Iterator[list[tuple]]:
    """Yield encoded batches in groups of a few million tokens, measured by the first element of each result."""
    buffer, num_tokens = [], 0
    for batch in split_text_batches(batches):
        buffer.append(encode(batch))
        if (num_tokens := num_tokens + len(buffer[-1][0])) >= _TOKEN_BUFFER_SIZE:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the `count` of every `token`, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffer in _buffer_encoded_batches(
            batches, lambda batch: _tokenize(batch["text"])
        ):
            tokens, counts = np.unique(
                np.concatenate([tokens for tokens, _ in buffer]), return_counts=True
            )
            yield {"token": tokens, "count": counts}

    partial_counts = map_batches(
        select_text_columns(documents).select("text"),
        count_partition,
        "token bigint, count bigint",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _Scorer:
    """Model state that is broadcast to every task. Its size is bounded by the model's hyperparameters."""

    weights: np.ndarray
    sizes: tuple[int, int, int]
    steps: int
    # The most frequent tokens in ascending hash order, with their units and counts.
    common_tokens: np.ndarray
    common_units: np.ndarray
    common_counts: np.ndarray
    # Per unit, log10 of its total mass and of the mass assigned to a single unseen token.
    log_mass: np.ndarray
    log_unseen: np.ndarray

    def encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return unit IDs and order-independent sums per document. Rare tokens are listed and scored as unseen."""
        tokens, offsets = _tokenize(batch["text"])
        common_idx = find_in_sorted(self.common_tokens, tokens)
        shared_units = _shared_unit_ids(tokens, len(self.log_mass))
        units = np.where(
            common_idx >= 0, self.common_units[common_idx], shared_units
        ).astype(self.common_units.dtype)
        counts = np.where(common_idx >= 0, self.common_counts[common_idx], 0)
        is_rare = counts == 0
        token_log_probs = (
            np.where(is_rare, self.log_unseen[units], np.log10(np.maximum(counts, 1)))
            - self.log_mass[units]
        )
        rare_counts = list_sums(is_rare.astype(np.int64), offsets)
        return units, {
            "doc_id": batch["doc_id"],
            "n_tokens": pa.array(np.diff(offsets)),
            "n_known": pa.array(np.diff(offsets) - rare_counts),
            "base": pa.array(list_sums(np.log10(counts + _BASE_SMOOTHING), offsets)),
            "score": pa.array(list_sums(token_log_probs, offsets)),
            "rare": to_list_array(tokens[is_rare], offsets_from_sizes(rare_counts)),
        }

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        network = Network(self.weights, *self.sizes)
        for buffer in _buffer_encoded_batches(batches, self.encode):
            columns = {
                name: pa.concat_arrays([stats[name] for _, stats in buffer])
                for name in buffer[0][1]
            }
            units, offsets = np.concatenate(
                [units for units, _ in buffer]
            ), offsets_from_sizes(columns["n_tokens"].to_numpy())
            log_likelihoods = network.log_likelihoods(
                units, offsets, self.steps
            ) / math.log(10)
            yield {**columns, "score": columns["score"].to_numpy() + log_likelihoods}


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network with its corpus vocabulary and its `total` and `distinct` token counts."""

    vocabulary: DataFrame
    total: int
    distinct: int
    scorer: _Scorer

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents, returning one row per input row, including duplicates.

        The result has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability of the
        whole text) and `base_score` (the same under a unigram model with add-0.1 smoothing). A null text is treated as
        empty and has only the end token. Counts of common tokens are looked up within tasks, so only rare tokens need
        a join. The hidden state is carried through texts of any length. Empty input returns no rows, and other columns
        are ignored.
        """
        scorer = documents.sparkSession.sparkContext.broadcast(self.scorer)
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>"
        scored = map_batches(
            select_text_columns(documents),
            lambda batches: scorer.value.score(batches),
            schema,
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

        log_unseen = self.scorer.log_unseen[-_SHARED_UNITS:].tolist()
        token_log_unseen = lit(log_unseen)[
            pmod("token", lit(_SHARED_UNITS)).cast("int")
        ]
        known_rare_tokens = self._with_counts(
            scored.select("row", explode("rare").alias("token"))
        )
        corrections = known_rare_tokens.groupBy("row").agg(
            count("*").alias("known_gain"),
            F.sum(log10(col("count") / _BASE_SMOOTHING + 1)).alias("base_gain"),
            F.sum(log10("count") - token_log_unseen).alias("score_gain"),
        )
        log_normalizer = math.log10(self.total + _BASE_SMOOTHING * (self.distinct + 1))
        return (
            scored.drop("rare")
            .join(corrections, "row", "left")
            .na.fill(0, corrections.columns[1:])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("known_gain")).alias("n_known"),
                (
                    col("base") + col("base_gain") - col("n_tokens") * log_normalizer
                ).alias("base_score"),
                (col("score") + col("score_gain")).alias("score"),
            )
        )

    def _with_counts(self, rare_tokens: DataFrame) -> DataFrame:
        """Inner join to the vocabulary on `token` to add the training `count`.

        Hot keys are salted because a token that was rare in training may be frequent in the texts being scored.
        """
        if hot_keys := HotKeys.of(rare_tokens, ["token"]):
            return (
                hot_keys.salted(rare_tokens)
                .join(hot_keys.replicated(self.vocabulary), ["token", SALT])
                .drop(SALT)
            )
        return rare_tokens.join(self.vocabulary, "token")


def _shards(
    documents: DataFrame, dedicated_tokens: np.ndarray, num_units: int, num_shards: int
) -> DataFrame:
    """Encode each distinct row as binary `units`. The row hash (`luck`) sets its `shard` and its order within it."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            tokens, offsets = _tokenize(batch["text"])
            units = _tokens_to_units(dedicated_tokens, tokens, num_units)
            buffers = [
                None,
                pa.py_buffer(offsets * units.itemsize),
                pa.py_buffer(units),
            ]
            yield {
                "luck": batch["luck"],
                "units": pa.Array.from_buffers(pa.large_binary(), len(batch), buffers),
            }

    hashed = documents.select(xxhash64("text", "doc_id").alias("luck"), "text")
    encoded = map_batches(hashed, encode_batches, "luck bigint, units binary")
    return (
        encoded.withColumn("shard", pmod("luck", lit(num_shards)))
        .repartition("shard")
        .distinct()
    )


def _train_round(
    shards: DataFrame, network: Network, learning_rate: float, steps: int
) -> Network:
    """Train a replica of the network on each shard and average the replicas' weights."""
    initial_weights = shards.sparkSession.sparkContext.broadcast(network.weights)
    sizes = network.sizes
    unit_dtype = np.min_scalar_type(-network.classes * network.members - 1)

    def train_shard(shard: pa.Table) -> Columns:
        trainer = Trainer(Network(initial_weights.value, *sizes), learning_rate, steps)
        trainer.train(
            np.frombuffer(
                b"".join(shard.sort_by("luck")["units"].to_pylist()), unit_dtype
            )
        )
        quantized_weights = np.rint(trainer.network.weights / _WEIGHT_STEP).astype(
            np.int64
        )
        return {"place": np.arange(len(quantized_weights)), "weight": quantized_weights}

    shard_weights = map_groups(
        shards, ["shard"], train_shard, "place int, weight bigint"
    )
    averaged = (
        shard_weights.groupBy("place")
        .agg((F.sum("weight") / count("*") * _WEIGHT_STEP).alias("weight"))
        .toArrow()
    )
    initial_weights.unpersist()
    return (
        Network(
            averaged.sort_by("place")["weight"].to_numpy().astype(np.float32), *sizes
        )
        if len(averaged)
        else network
    )


def _get_top_tokens(
    vocabulary: DataFrame, count_histogram: DataFrame, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end token and up to `max_tokens` of the most frequent tokens, in rank order, with their counts."""
    bins = (
        count_histogram.groupBy("count")
        .agg(F.sum("tokens").alias("tokens"))
        .orderBy(desc("count"))
        .toArrow()
    )
    count_cutoff = int(
        [
            *bins["count"].to_numpy()[
                np.cumsum(bins["tokens"].to_numpy()) > max_tokens
            ],
            0,
        ][0]
    )
    top_tokens = vocabulary.filter(
        (col("count") > count_cutoff) | (col("token") == _END_TOKEN)
    ).toArrow()
    tokens = top_tokens["token"].to_numpy()
    counts = top_tokens["count"].to_numpy()
    order = np.lexsort((tokens, -counts, tokens != _END_TOKEN))
    return (
        (tokens[order], counts[order])
        if len(top_tokens)
        else (np.array([_END_TOKEN]), np.array([0]))
    )


def _unit_masses(
    unit_stats: np.ndarray,
    dedicated_tokens: np.ndarray,
    counts: np.ndarray,
    num_dedicated: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's total mass and the mass it assigns to a single unseen token.

    `unit_stats` holds each shared unit's total, singleton and doubleton counts. Unseen tokens together get the same
    mass as the singletons (Good-Turing), and their number comes from Chao's estimator.
    """
    unit_stats = unit_stats.astype(float)
    np.subtract.at(
        unit_stats,
        dedicated_tokens % _SHARED_UNITS,
        np.column_stack([counts, counts == 1, counts == 2]),
    )
    totals, singletons, doubletons = (unit_stats + [0, 1, 1]).T
    dedicated_mass = np.pad(
        np.maximum(counts, 1.0), (0, num_dedicated - len(counts)), constant_values=1e-9
    )
    unseen_mass = np.minimum(2 * doubletons / singletons, 0.5)
    return np.concatenate([dedicated_mass, totals + singletons]), np.concatenate(
        [np.ones(num_dedicated), unseen_mass]
    )


def train_language_model(
    documents: DataFrame,
    *,
    hidden: int = 16,
    steps: int = 16,
    classes: int = CLASSES,
    members: int = MEMBERS,
    common_tokens: int = 1 << 19,
) -> RecurrentModel:
    """Count every token in `documents` and train the network for one epoch.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Token counts include
    duplicate rows. `hidden` is the hidden state size and `steps` is the truncated backpropagation length. Counts for up
    to `common_tokens` tokens are broadcast, and the rest are joined. With empty input, every token is unseen.

    The network has `classes * members` units, of which 512 are shared. The rest are dedicated to the end token and the
    most frequent of the `common_tokens` (511 words by default). Compute per token scales with `classes + members`.

    Training runs on deduplicated shards of about four million tokens. A hash of each row determines its shard and its
    order within the shard, so the model does not depend on how the input is partitioned.
    """
    num_units = classes * members
    if min(classes, members) < 1 or (num_dedicated := num_units - _SHARED_UNITS) < 1:
        raise ValueError(
            f"classes and members must be positive, and their product more than {_SHARED_UNITS}"
        )
    documents = select_text_columns(documents)
    vocabulary = materialize(count_tokens(documents))
    count_histogram = vocabulary.groupBy(
        pmod("token", lit(_SHARED_UNITS)).alias("unit"), "count"
    )
    count_histogram = count_histogram.agg(count("*").alias("tokens"))
    stat_exprs = (
        "tokens",
        "count * tokens",
        "if(count = 1, tokens, 0)",
        "if(count = 2, tokens, 0)",
    )
    unit_stats = np.zeros((_SHARED_UNITS, len(stat_exprs)), np.int64)
    for unit, *values in (
        count_histogram.groupBy("unit")
        .agg(*(F.sum(F.expr(expr)) for expr in stat_exprs))
        .collect()
    ):
        unit_stats[unit] = values
    tokens, counts = _get_top_tokens(vocabulary, count_histogram, common_tokens)
    dedicated_tokens = tokens[:num_dedicated]
    unit_mass, unseen_mass = _unit_masses(
        unit_stats[:, 1:], dedicated_tokens, counts[:num_dedicated], num_dedicated
    )

    network = Network.initial(unit_mass, hidden, classes, members)
    bucket = pmod(xxhash64("doc_id"), lit(_TRAINING_SCHEDULE[-1][1]))
    for start, end, learning_rate in _TRAINING_SCHEDULE:
        num_shards = (
            math.ceil(
                unit_stats[:, 1].sum()
                * (end - start)
                / _TRAINING_SCHEDULE[-1][1]
                / _SHARD_TOKENS
            )
            or 1
        )
        shards = _shards(
            documents.filter((bucket >= start) & (bucket < end)),
            dedicated_tokens,
            num_units,
            num_shards,
        )
        network = _train_round(shards, network, learning_rate, steps)
    order = np.argsort(tokens)
    common_lookup = (
        tokens[order],
        _tokens_to_units(dedicated_tokens, tokens[order], num_units),
        counts[order],
    )
    scorer = _Scorer(
        network.weights,
        network.sizes,
        steps,
        *common_lookup,
        np.log10(unit_mass),
        np.log10(unseen_mass),
    )
    return RecurrentModel(
        vocabulary, int(unit_stats[:, 1].sum()), int(unit_stats[:, 0].sum()), scorer
    )
