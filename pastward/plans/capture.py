"""Queries that convert raw CDC envelopes and topic messages to typed change events, and events back to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pastward.jobs import capture
from pastward.operators import envelopes
from pastward.plans.datasets import ASSETS, SNAPSHOT_TIME, load
from pastward.session import new_work_dir, new_work_paths
from pastward.sources.feeds import FolderFeed
from pastward.sources.tables import Table


def _build_dead_letter_table(spark: SparkSession, folder: str) -> Table:
    feed = load(spark, folder, "cdc_envelopes")
    target = new_work_dir(spark, "dead-letters")
    return capture.collect_dead_letters(
        spark, envelopes=feed, spec=ASSETS, dead_letters=target
    )


def envelope_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the typed event table from the asset table's archived envelopes."""
    feed = load(spark, folder, "cdc_envelopes")
    paths = new_work_paths(spark, "normalize", "events", "dead_letters")
    events, _ = capture.normalize_envelopes(spark, envelopes=feed, spec=ASSETS, **paths)
    return events.read().drop("partition")


def envelope_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dead-letter table of rejected asset envelopes, stored unchanged with their reject reason."""
    return _build_dead_letter_table(spark, folder).read().drop("partition")


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Recover events from dead letters that were wrapped in `payload` or used legacy column names."""
    dead_letters = _build_dead_letter_table(spark, folder)
    target = new_work_dir(spark, "recovered")
    recovered = capture.redrive_dead_letters(
        spark, spec=ASSETS, dead_letters=dead_letters.path, events=target
    )
    return recovered.read().select("seq", *ASSETS.content)


def envelope_table_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route the shared CDC feed to one folder per source table, and count envelopes by table and operation."""
    feed = load(spark, folder, "cdc_envelopes")
    target = new_work_dir(spark, "routed")
    return envelopes.count_envelopes(
        capture.route_envelopes(spark, envelopes=feed, target=target).read(), "op"
    )


def envelope_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns and JSON types in each captured table's row images to detect schema drift."""
    return envelopes.detect_schema_drift(load(spark, folder, "cdc_envelopes"))


def envelope_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose `before` image does not match the asset's previous event, indicating a lost change."""
    mismatch_labels = {"owner_id": "owner_differs", "asset_info": "info_differs"}
    return envelopes.detect_lost_changes(
        load(spark, folder, "cdc_envelopes"), ASSETS, mismatch_labels
    )


def event_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the stored events to a topic in the wire format, and read the messages back."""
    topic = FolderFeed(
        new_work_dir(spark, "topic"), "seq bigint, owner_id bigint, value string"
    )
    capture.publish_events(
        spark, events=load(spark, folder, "asset_changes"), spec=ASSETS, topic=topic
    )
    return topic.read(spark).select("seq", "owner_id", col("value").alias("message"))


def topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decode the topic into an events table and a rejects table, and return their union."""
    messages = load(spark, folder, "topic_messages")
    paths = new_work_paths(spark, "decode", "events", "rejects")
    events, rejects = capture.decode_messages(
        spark, messages=messages, spec=ASSETS, **paths
    )
    return (
        events.read()
        .unionByName(rejects.read(), allowMissingColumns=True)
        .drop("partition", "value")
    )


def initial_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Starts a feed with the assets that exist already, as snapshot reads ahead of all logged changes."""
    feed = capture.start_feed(
        spark,
        source=load(spark, folder, "item_assets"),
        taken_at=SNAPSHOT_TIME,
        events=load(spark, folder, "asset_changes"),
        spec=ASSETS,
        target=new_work_dir(spark, "feed"),
    )
    return feed.read()
