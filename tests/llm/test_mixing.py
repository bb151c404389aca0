import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, log1p

from pastward.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, spaced_words
from tests.support import create_df, physical_plan

INTERNAL_COLUMNS = "size rate copies copy target weight features tokens rows identity bucket gap extra".split()


def documents(spark, rows):
    df = create_df(spark, "doc_id bigint, source string, text string", rows)
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in {*CLASHING_COLUMNS, *INTERNAL_COLUMNS}),
    )


def corpus(sizes_by_source, seed=0):
    """Generate rows with log-normal text lengths from a mapping of source to (document count, median length)."""
    rng = random.Random(seed)
    sources = [
        (source, median_length)
        for source, (count, median_length) in sizes_by_source.items()
        for _ in range(count)
    ]
    lengths = [
        1 + int(rng.lognormvariate(0, 1) * median_length)
        for _, median_length in sources
    ]
    return [(i, source, "w " * lengths[i]) for i, (source, _) in enumerate(sources)]


def exact_targets(rows, cycle=(5, 2, 1)):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(spaced_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: cycle[i % len(cycle)] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = Fraction(
            sizes.total() - sum(capped.values()),
            sum(weights[s] for s in sources if s not in capped),
        )
        targets = {
            source: capped.get(source, scale * weights[source]) for source in sources
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sources
                if targets[source] > 3 * sizes[source]
            }
        ):
            return sizes, targets
        capped |= newly_capped


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def test_targets_are_exact_and_sampled_sizes_are_within_tolerance(slicing_spark):
    rows = corpus(
        {
            "B": (3, 5),
            "a": (900, 20),
            "b": (60, 40),
            "é": (40, 30),
            "￮": (99, 9),
            "🙂": (1, 4),
            None: (30, 9),
        }
    )
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS[:-1]] + [
        (7, "blank", None),
        (8, "a", "w " * 3000),
        *rows[:5],
    ]
    input_df = documents(slicing_spark, rows)
    plan = plan_mix(input_df, cyclic_weights(5, 2, 1), keep_means=[log1p("size")])
    assert "Python" not in physical_plan(plan) and "Arrow" not in physical_plan(plan)
    plan_rows, (sizes, targets) = plan.collect(), exact_targets(rows)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (i, len(spaced_words(t))) for i, _, t in rows
    )
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan_rows
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan_rows
    )
    for source, source_rows in group_by_source(plan_rows).items():
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    assert (
        abs(sum(row.taken for row in group_by_source(plan_rows)["a"]) - targets["a"])
        < 5
    )

    mixed_df = apply_mix(input_df, plan)
    assert set(mixed_df.columns) == set(input_df.columns)
    expected = Counter(
        (row.doc_id, copy) for row in plan_rows for copy in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, row.copy)
            for row in mixed_df.select("doc_id", "copy").collect()
        )
        == expected
    )


def rates_by_bisection(sizes, sources, targets, slack):
    """Compute reference sampling rates, solving the dual for the slope and multipliers by nested bisection instead of Newton's method."""
    feature = np.log1p(sizes)
    mean = np.average(feature, weights=sizes)
    z_score = (feature - mean) / np.sqrt(
        np.average((feature - mean) ** 2, weights=sizes)
    )

    def find_root(func):
        low, high = -40.0, 40.0
        for _ in range(60):
            low, high = (
                (low, middle)
                if func(middle := (low + high) / 2) > 0
                else (middle, high)
            )
        return low

    def compute_rates(slope):
        rates = np.zeros(len(sizes))
        for source, target in targets.items():
            mask = sources == source
            shift = find_root(
                lambda shift: sizes[mask]
                @ np.minimum(3, np.exp(shift + slope * z_score[mask]))
                - target
            )
            rates[mask] = np.minimum(3, np.exp(shift + slope * z_score[mask]))
        return rates

    return compute_rates(
        find_root(
            lambda slope: (sizes * compute_rates(slope)) @ z_score / sizes.sum()
            + slack * slope
        )
    )


def test_rates_are_optimal_preserve_mean_and_are_independent_of_partitioning(spark):
    rows = corpus({"long": (80, 150), "middle": (700, 40), "short": (2500, 10)})
    plans = [
        sorted(
            plan_mix(
                input_df, cyclic_weights(5, 2, 1), keep_means=[log1p("size")]
            ).collect()
        )
        for input_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(5),
        )
    ]
    assert [row.copies for row in plans[0]] == [row.copies for row in plans[1]]
    columns = (
        np.array([row[name] for row in plans[0]])
        for name in ("size", "source", "rate", "copies")
    )
    sizes, sources, rates, copies = columns
    targets = {
        source: float(target) for source, target in exact_targets(rows)[1].items()
    }
    assert rates == pytest.approx(
        rates_by_bisection(sizes, sources, targets, 0.01), abs=1e-4
    )

    uniform_rates = np.array(
        [targets[source] / sizes[sources == source].sum() for source in sources]
    )
    input_mean, untilted_mean, tilted_mean = (
        np.average(np.log1p(sizes), weights=sizes * rate)
        for rate in (1, uniform_rates, rates)
    )
    assert input_mean < tilted_mean < input_mean + (untilted_mean - input_mean) / 5
    for mask in (rates % 1 < 0.3, rates % 1 > 0.7):
        assert copies[mask].mean() == pytest.approx(rates[mask].mean(), abs=0.06)


def test_named_weights_with_budget_exceeding_available_data(spark):
    input_df = documents(spark, [(1, "a", "x y"), (2, "b", "x"), (3, None, "x y z")])
    plan = plan_mix(
        input_df,
        named_weights({"a": 1, "b": 9}),
        share=10,
        max_copies=2,
        keep_means=[lit(None)],
    )
    assert sorted(plan.select("doc_id", "target", "copies").collect()) == [
        (1, 4, 2),
        (2, 2, 2),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", " ")]])
def test_samples_nothing_from_input_without_words(spark, rows):
    plan = plan_mix(
        documents(spark, rows), cyclic_weights(5, 2, 1), keep_means=[log1p("size")]
    )
    assert plan.select("size", "source_size", "target", "taken").collect() == [
        (0, 0, 0, 0)
    ] * len(rows)
