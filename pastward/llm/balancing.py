"""Entropy balancing (Hainmueller, 2012) with capped sampling rates, solved by Newton's method in Spark.

Finds the rates that meet each source's token target while staying closest to one in token-weighted relative entropy.
They have the form `min(ceiling, exp(multiplier + dot(slopes, features)))`, with one multiplier per source and one slope
per feature whose mean the mix should preserve. The multipliers and slopes minimize the convex dual.

Each document belongs to one source, so the source block of the dual's Hessian is diagonal. Spark eliminates this block
per source (the Schur complement), and the multipliers stay in a table. Only a linear system with one row per feature
is solved on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from pastward.operators.grouping import join_lookup
from pastward.operators.skew import HotKeys
from pastward.session import materialize

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Tilt:
    """Maps a row's `features` and its source's `multiplier`, `target` and `source_size` to a sampling rate."""

    means: Sequence[float]
    deviations: Sequence[float]
    slopes: Sequence[float]
    ceiling: float

    @property
    def scores(self) -> list[Column]:
        """The feature z-scores relative to the corpus."""
        moments = enumerate(zip(self.means, self.deviations))
        return [(col("features")[i] - mean) / stddev for i, (mean, stddev) in moments]

    @property
    def exponent(self) -> Column:
        return sum(
            (slope * score for slope, score in zip(self.slopes, self.scores)),
            col("multiplier"),
        )

    @property
    def is_free(self) -> Column:
        """Whether a source's rates can vary. They are fixed if its target is zero or reaches its capacity."""
        return (col("target") > 0) & (col("target") < self.ceiling * col("source_size"))

    @property
    def rate(self) -> Column:
        capped_rate = least(exp(self.exponent), lit(self.ceiling))
        return (
            when(self.is_free, capped_rate)
            .when(col("target") > 0, self.ceiling)
            .otherwise(0.0)
        )


@dataclass(frozen=True)
class _DualState:
    """The dual evaluated at given multipliers and slopes, with the Newton step for the slopes."""

    tilt: Tilt
    sources: DataFrame
    objective: float
    violation: float
    step: np.ndarray

    def moved(self, step_size: float) -> tuple[Tilt, DataFrame]:
        """Apply the scaled Newton step to the slopes and back-substitute to update each source's multiplier."""
        residual = sum(
            (col("cross")[i] * step for i, step in enumerate(self.step.tolist())),
            col("excess"),
        )
        multiplier = col("multiplier") - step_size * residual / col("curvature")
        slopes = (self.tilt.slopes + step_size * self.step).tolist()
        tilt = Tilt(self.tilt.means, self.tilt.deviations, slopes, self.tilt.ceiling)
        return tilt, self.sources.select(
            "source", "source_size", "target", multiplier.alias("multiplier")
        )


def _sum_terms(terms: Iterable[Column]) -> Column:
    return array(*map(F.sum, terms)).cast("array<double>")


def _dual_terms_by_source(df: DataFrame, tilt: Tilt) -> DataFrame:
    """Aggregate each source's contribution to the dual objective, gradient and Hessian."""
    scores = tilt.scores
    sampled_tokens = col("tokens") * tilt.rate
    # Once a rate is capped it no longer depends on its exponent, and the dual becomes linear.
    overshoot = greatest(tilt.exponent - math.log(tilt.ceiling), lit(0.0))
    uncapped_tokens = when(tilt.is_free & (overshoot == 0), sampled_tokens).otherwise(
        0.0
    )
    terms_df = df.groupBy("source", "source_size", "target", "multiplier").agg(
        F.sum(sampled_tokens * (1 + overshoot)).alias("mass"),
        (F.sum(sampled_tokens) - col("target")).alias("excess"),
        F.sum(uncapped_tokens).alias("movable"),
        _sum_terms(sampled_tokens * score for score in scores).alias("drift"),
        _sum_terms(uncapped_tokens * score for score in scores).alias("cross"),
        _sum_terms(
            uncapped_tokens * score_i * score_j
            for score_i in scores
            for score_j in scores
        ).alias("spread"),
    )
    fixed_rate_term = sum(
        (col("drift")[i] * slope for i, slope in enumerate(tilt.slopes)), lit(0.0)
    )
    objective = when(
        tilt.is_free, col("mass") - col("multiplier") * col("target")
    ).otherwise(fixed_rate_term)
    # The excess damps the step when nearly all rates are capped, and goes to zero at the solution.
    curvature = greatest(col("movable"), F.abs("excess"), lit(_TOLERANCE))
    return terms_df.withColumns({"objective": objective, "curvature": curvature})


def _evaluate_dual(df: DataFrame, tilt: Tilt, slack: float) -> _DualState:
    sources_df, indices = materialize(_dual_terms_by_source(df, tilt)), range(
        dim := len(tilt.slopes)
    )
    cross = col("cross")
    excess = col("excess")
    curvature = col("curvature")
    (
        token_budget,
        objective,
        max_target_error,
        drift,
        gradient_correction,
        schur_complement,
    ) = sources_df.agg(
        F.sum("target"),
        F.sum("objective"),
        F.max(F.abs(excess) / greatest("target", lit(1.0))),
        _sum_terms(col("drift")[i] for i in indices),
        _sum_terms(cross[i] * excess / curvature for i in indices),
        _sum_terms(
            col("spread")[i * dim + j] - cross[i] * cross[j] / curvature
            for i in indices
            for j in indices
        ),
    ).first()
    slopes = np.array(tilt.slopes)
    gradient = np.array(drift) / token_budget + slack * slopes
    hessian = np.reshape(schur_complement, (dim, dim)) / token_budget + slack * np.eye(
        dim
    )
    step = np.linalg.solve(
        hessian, np.array(gradient_correction) / token_budget - gradient
    )
    violation = np.abs(gradient).max(initial=max_target_error)
    return _DualState(
        tilt,
        sources_df,
        objective / token_budget + slack / 2 * slopes @ slopes,
        violation,
        step,
    )


def _initial_tilt(token_counts: DataFrame, feature_count: int, ceiling: float) -> Tilt:
    features = [col("features")[i] for i in range(feature_count)]
    tokens = col("tokens")
    total_tokens, sums, sums_of_squares = token_counts.agg(
        F.sum(tokens),
        _sum_terms(tokens * x for x in features),
        _sum_terms(tokens * x * x for x in features),
    ).first()
    if not total_tokens:
        return Tilt([], [], [], ceiling)
    means = np.array(sums) / total_tokens
    variances = np.array(sums_of_squares) / total_tokens - means**2
    stddevs = np.sqrt(np.where(variances > _TOLERANCE**2 * means**2, variances, 1.0))
    return Tilt(means.tolist(), stddevs.tolist(), [0.0] * feature_count, ceiling)


def balance(
    token_counts: DataFrame,
    targets: DataFrame,
    feature_count: int,
    ceiling: float,
    slack: float,
) -> tuple[Tilt, DataFrame]:
    """Solve for the tilt and the `multiplier` of each `source` that has tokens.

    `token_counts` is a materialized table of `tokens` per `source` and `features` array. The `targets` (`source`,
    `source_size`, `target`) are hard constraints. Matching the feature means as well may be infeasible, so they are
    soft constraints: each mean deviates from the corpus mean by `slack` times its slope, in standard deviations.
    A backtracking line search halves any step that does not decrease the dual objective.
    """
    tilt = _initial_tilt(token_counts, feature_count, float(ceiling))
    hot_keys = HotKeys.of(token_counts, ["source"])
    initial_multiplier = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    sources_df = targets.select(
        "source", "source_size", "target", initial_multiplier.alias("multiplier")
    )
    if targets.filter("target > 0").isEmpty():
        return tilt, sources_df.select("source", "multiplier")

    best, step_size = None, 1.0
    for _ in range(_MAX_ITERATIONS):
        state = _evaluate_dual(
            join_lookup(token_counts, sources_df, ["source"], sized_by=hot_keys),
            tilt,
            slack,
        )
        if state.violation <= _TOLERANCE:
            return tilt, state.sources.select("source", "multiplier")
        best, step_size = (
            (state, 1.0)
            if not best or state.objective < best.objective + 1e-12
            else (best, step_size / 2)
        )
        tilt, sources_df = best.moved(step_size)
    raise ArithmeticError(
        f"the rates have not settled after {_MAX_ITERATIONS} passes; allow more slack"
    )
