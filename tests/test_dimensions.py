"""Tests that surrogate keys are stable and facts reference the correct dimension versions."""

from collections import Counter

import pytest

from pastward.jobs.dimensions import load_dimension, load_star
from pastward.plans.datasets import ASSETS, PROBES
from tests.support import (
    HISTORY,
    InjectedFailure,
    at,
    collect_multiset,
    create_df,
    count_shuffled_rows,
    version,
)

FACTS = [
    *[(1, 7, at(15))] * 2,
    (2, 7, at(25)),
    (3, 8, at(15)),
    (4, 9, at(15)),
    (5, None, None),
    (6, 7, at(5)),
]


def test_surrogate_keys_are_stable_and_only_changed_facts_are_updated(
    box, fail_next_commit
):
    dimension = box.table("dimension")
    target = box.table("target")

    def run_load(history_rows, fact_rows):
        inputs = {
            "history": create_df(box.spark, HISTORY, history_rows),
            "facts": create_df(
                box.spark,
                "probe_id bigint, owner_id bigint, probe_ts timestamp_ntz",
                fact_rows,
            ),
        }
        star_df = load_star(
            box.spark,
            columns=PROBES,
            spec=ASSETS,
            dimension=dimension.path,
            target=target.path,
            **inputs,
        )
        return [
            (row.version_key, row.asset_info)
            for row in star_df.orderBy("probe_id").collect()
        ]

    unknown_member = (0, None)
    first_result = run_load(
        [version(1, 7, 10, "A", None), version(2, 8, 10, "rolled back", None)], FACTS
    )
    assert first_result == [
        (1, "A"),
        (1, "A"),
        (2, "rolled back"),
        unknown_member,
        unknown_member,
        unknown_member,
    ]

    updated_history = [
        version(0, 9, 10, "late", None),
        version(1, 7, 10, "replaced", 20),
        version(1, 7, 20, "B", None),
    ]
    fail_next_commit(target.path)
    with pytest.raises(InjectedFailure):
        run_load(updated_history, [])
    assert set(box.rows("target", "version_key")) < set(
        box.rows("dimension", "version_key")
    )

    second_result = run_load(updated_history, [(7, 7, at(20))])
    assert second_result == [
        (1, "replaced"),
        (4, "B"),
        unknown_member,
        (3, "late"),
        unknown_member,
        unknown_member,
        (4, "B"),
    ]
    assert set(
        collect_multiset(
            box.spark.read.parquet(f"{target.path}/data/_commit=1"), "probe_id"
        )
    ) == set(zip([2, 3, 4, 7]))
    assert box.rows("dimension", "version_key", "retired") == Counter(
        (key, key == 2) for key in range(5)
    )
    table_versions = dimension.version(), target.version()
    assert (
        run_load(updated_history, FACTS),
        (dimension.version(), target.version()),
    ) == (second_result, table_versions)


def test_shuffles_are_limited_to_key_assignment_and_referenced_dimension_rows(box):
    paths = {
        "dimension": box.table("dimension").path,
        "target": box.table("target").path,
    }
    versions = [version(n, 7, 10 * n, f"item {n}", 10 * n + 10) for n in range(3000)]
    history_df = create_df(box.spark, HISTORY, versions)

    def run_load(df):
        load_dimension(box.spark, history=df, spec=ASSETS, dimension=paths["dimension"])

    run_load(create_df(box.spark, HISTORY, versions[:100]))
    assert count_shuffled_rows(box.spark, lambda: run_load(history_df)) < 4000
    facts_df = create_df(
        box.spark, "probe_id bigint, owner_id bigint, probe_ts timestamp_ntz", FACTS[:3]
    )
    star_df = load_star(
        box.spark,
        history=history_df,
        facts=facts_df,
        columns=PROBES,
        spec=ASSETS,
        **paths,
    )
    assert count_shuffled_rows(box.spark, lambda: star_df.select("*").collect()) < 100
    assert collect_multiset(
        star_df, "probe_id", "version_key", "asset_info"
    ) == Counter([(1, 2, "item 1"), (2, 3, "item 2")])
