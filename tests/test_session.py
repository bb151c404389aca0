"""Session helpers write intermediate results to storage shared by all executors and restore the caller's config."""

from types import SimpleNamespace

import pytest

from pastward.session import (
    CHECKPOINT_DIR,
    cached,
    materialize,
    overridden,
    get_shared_dir,
)


def make_fake_session(master, **settings):
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_session("yarn", **{CHECKPOINT_DIR: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=CHECKPOINT_DIR):
            get_shared_dir(make_fake_session(master))


def test_local_sessions_reuse_same_temp_dir():
    assert get_shared_dir(make_fake_session("local[2]")) == get_shared_dir(
        make_fake_session("local")
    )


def test_materialize_writes_to_shared_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(spark.conf.get(CHECKPOINT_DIR) in file for file in df.inputFiles())


def test_cached_coalesces_small_batch_and_unpersists_on_exit(spark):
    def make_shuffled_df(num_groups):
        return (
            spark.range(1000, numPartitions=4)
            .selectExpr(f"id % {num_groups}")
            .distinct()
        )

    with cached(make_shuffled_df(50)) as cached_df:
        assert cached_df.rdd.getNumPartitions() == 1
    assert not cached_df.storageLevel.useMemory

    persisted_df = make_shuffled_df(60).persist()
    assert persisted_df.rdd.getNumPartitions() == 8
    persisted_df.unpersist()


def test_overridden_config_is_restored_after_exception(spark):
    config_key = "spark.sql.shuffle.partitions"
    with pytest.raises(ZeroDivisionError), overridden(spark, config_key, "3"):
        raise ZeroDivisionError
    assert spark.conf.get(config_key) == "8"
