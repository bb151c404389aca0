"""The command line: runs a job from a configuration file, or a ready-made query over a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pastward.config import Config, ConfigError, Settings, parse_setting
from pastward.jobs import capture, dimensions, handover, loading, maintenance, reporting
from pastward.plans.registry import all_queries
from pastward.session import create_session
from pastward.sources.catalog import publish_history
from pastward.streaming import (
    consumer,
    deduplication,
    end_to_end,
    facts,
    health,
    idempotent,
    partitions,
    producer,
    reordering,
    totals,
    views,
)

# Maps each job `type` in the configuration to the function that runs it.
JOB_TYPES: dict[str, Callable] = {
    "producer": producer.start_producer,
    "consumer": consumer.start_consumer,
    "capture_to_history": end_to_end.start_capture_to_history,
    "snapshot_to_history": end_to_end.start_snapshot_to_history,
    "monitored_consumer": health.start_monitored_consumer,
    "multi_table_consumer": consumer.start_multi_table_consumer,
    "reordering_consumer": reordering.start_reordering_consumer,
    "idempotent_consumer": idempotent.start_idempotent_consumer,
    "partitioned_consumer": partitions.start_partitioned_consumer,
    "drain_partitions": partitions.drain_partitions,
    "totals": totals.start_totals,
    "deduplication": deduplication.start_deduplication,
    "current_state": views.start_current_state,
    "change_rates": views.start_change_rates,
    "edit_sessions": views.start_edit_sessions,
    "enrichment": facts.start_enrichment,
    "live_as_of": facts.start_live_as_of,
    "recent_change_alerts": facts.start_recent_change_alerts,
    "initial_snapshot": capture.start_feed,
    "snapshot_handover": handover.hand_over,
    "normalize": capture.normalize_envelopes,
    "dead_letters": capture.collect_dead_letters,
    "redrive": capture.redrive_dead_letters,
    "route": capture.route_envelopes,
    "decode": capture.decode_messages,
    "publish_events": capture.publish_events,
    "quarantine": capture.quarantine_unusable,
    "compact_log": capture.compact_events,
    "mirror": capture.mirror_source,
    "seed": loading.seed_history,
    "backfill": loading.backfill_history,
    "merge": loading.merge_changes,
    "catch_up": loading.catch_up,
    "warehouse_upsert": loading.upsert_warehouse,
    "warehouse_reset": loading.reset_warehouse,
    "late_corrections": loading.correct_late_events,
    "star": dimensions.load_star,
    "repair": maintenance.repair_history,
    "resync": maintenance.resync_history,
    "coalesce": maintenance.coalesce_history,
    "rollback": maintenance.roll_back_history,
    "archive": maintenance.archive_history,
    "purge": maintenance.purge_history,
    "migrate": maintenance.migrate_history,
    "compact": maintenance.compact_history,
    "publish_to_catalog": publish_history,
    "publish_by_time": reporting.publish_by_time,
    "lookup": reporting.look_up,
    "requests": reporting.answer_requests,
    "period_snapshots": reporting.snapshot_periods,
    "activity_summaries": reporting.summarize_activity,
}

_POLL_INTERVAL_SECONDS = 1


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set or override an argument",
    )
    common.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to a new Parquet folder",
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="pastward", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job of a configuration file"
    )
    run_parser.add_argument("config", help="a TOML file")
    run_parser.add_argument("job", help="a name under [jobs]")
    query_parser = subparsers.add_parser(
        "query", parents=[common], help="run a ready-made query"
    )
    query_parser.add_argument("name")
    query_parser.add_argument("folder", help="the folder that holds the tables")
    subparsers.add_parser("list", help="describe the job types and the queries")
    return parser


def _print_summaries(title: str, functions: Mapping[str, Callable]) -> None:
    print(title)
    for name, function in functions.items():
        print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _get_function(functions: Mapping[str, Callable], name: str | None) -> Callable:
    if name not in functions:
        raise ConfigError(f"expected one of {', '.join(functions)}; not {name!r}")
    return functions[name]


def _call_with_settings(
    config: Config, name: str, function: Callable, settings: Settings, *args: object
) -> object:
    spark = create_session(f"pastward {name}", config.spark_settings())
    return function(
        spark, *args, **config.arguments(spark, function, settings, spark, *args)
    )


def _handle_result(result: object, output_path: str | None, num_rows: int) -> None:
    """Writes or shows a DataFrame, or waits for streaming queries to terminate. If one fails, all are stopped."""
    if isinstance(result, DataFrame):
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=False)
    results = result if isinstance(result, tuple) else (result,)
    streams = running = [item for item in results if isinstance(item, StreamingQuery)]
    try:
        while running:
            running = [
                stream
                for stream in running
                if not stream.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for stream in streams:
            stream.stop()


def _execute(args: argparse.Namespace) -> None:
    overrides = {}
    for assignment in args.set:
        for name, value in parse_setting(assignment).items():
            overrides[name] = (
                overrides.get(name, {}) | value if isinstance(value, dict) else value
            )

    if args.command == "query":
        result = _call_with_settings(
            Config({}),
            args.name,
            _get_function(all_queries(), args.name),
            overrides,
            args.folder,
        )
    else:
        config = Config.load(args.config)
        settings = {**config.entry("jobs", args.job), **overrides}
        job = _get_function(JOB_TYPES, settings.pop("type", None))
        result = _call_with_settings(config, args.job, job, settings)
    _handle_result(result, args.output, args.rows)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_summaries("Job types", JOB_TYPES)
        _print_summaries("Queries", all_queries())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _execute(args)
    except ConfigError as error:
        parser.error(str(error))
