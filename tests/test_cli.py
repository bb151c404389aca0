"""Tests for the CLI and the example configuration. All passwords are fake."""

import inspect
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from pastward.cli import JOB_TYPES, main
from pastward.config import Config, ConfigError, parse_setting
from pastward.jobs.loading import catch_up, upsert_warehouse
from pastward.plans.datasets import ASSETS
from pastward.sources.feeds import FolderFeed, KafkaFeed
from pastward.sources.tables import Table
from pastward.streaming.health import HealthLimits, start_monitored_consumer
from tests.support import (
    EVENT_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    collect_multiset,
    make_envelope,
    create_df,
    version,
)

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "assets.toml")


@pytest.fixture
def home(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("PASTWARD_HOME", str(tmp_path))
    monkeypatch.setattr("pastward.cli.create_session", lambda name, settings: spark)
    return tmp_path


def test_example_config_runs_end_to_end(spark, home, capsys):
    source = FolderFeed(f"{home}/envelopes", RAW_MESSAGE_SCHEMA)
    source.append(
        create_df(
            spark,
            RAW_MESSAGE_SCHEMA,
            [(1, make_envelope("c", 1, 7, "first bow", 1000))],
        )
    )
    main(["run", EXAMPLE_CONFIG_PATH, "both"])
    source.append(
        create_df(
            spark,
            RAW_MESSAGE_SCHEMA,
            [(2, make_envelope("u", 1, 7, "second bow", 2000))],
        )
    )
    for job in ("producer", "consumer", "compact"):
        main(["run", EXAMPLE_CONFIG_PATH, job])
    expected = [
        version(1, 7, 1000, "first bow", 2000),
        version(1, 7, 2000, "second bow", None, "u"),
    ]
    assert collect_multiset(Table(spark, f"{home}/history").read()) == Counter(expected)

    main(
        [
            "run",
            EXAMPLE_CONFIG_PATH,
            "lookup",
            "--set",
            "key.owner_id=7",
            "--set",
            "moment=1970-01-01T00:00:01.5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "first bow" in stdout and "second bow" not in stdout


def test_stream_failure_propagates_to_cli(spark, home):
    FolderFeed(f"{home}/changes").publish(
        create_df(spark, RAW_MESSAGE_SCHEMA, [(1, None)]), []
    )
    with pytest.raises(Exception, match="seq 1 of partition 0: bad_json"):
        main(["run", EXAMPLE_CONFIG_PATH, "consumer", "--set", "strict=true"])


def test_query_accepts_parameters_and_writes_output(spark, home, data_folder):
    date_args = ["--set", "first_day=2024-02-01", "--set", "last_day=2024-02-02"]
    main(
        [
            "query",
            "daily_holder_counts",
            f"{data_folder}/sf0.001",
            *date_args,
            "--output",
            f"{home}/out",
        ]
    )
    assert collect_multiset(spark.read.parquet(f"{home}/out"), "day") == Counter(
        [(date(2024, 2, 1),), (date(2024, 2, 2),)]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "missing.toml", "consumer"], "cannot read"),
        (["run", EXAMPLE_CONFIG_PATH, "nothing"], "[jobs] has no entry 'nothing'"),
        (["run", EXAMPLE_CONFIG_PATH, "consumer", "--set", "topik=changes"], "topik"),
        (
            ["run", EXAMPLE_CONFIG_PATH, "consumer", "--set", "layout=xml"],
            "expected one of",
        ),
        (
            ["run", EXAMPLE_CONFIG_PATH, "lookup", "--set", "moment=yesterday"],
            "type datetime",
        ),
        (
            ["run", EXAMPLE_CONFIG_PATH, "consumer", "--set", "warehouse=warehouse"],
            "WAREHOUSE_PASSWORD is not set",
        ),
        (["query", "nothing", "."], "expected one of"),
    ],
)
@pytest.mark.usefixtures("home")
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_example_job_settings_match_job_signatures():
    for settings in Config.load(EXAMPLE_CONFIG_PATH).sections["jobs"].values():
        inspect.signature(JOB_TYPES[settings.pop("type")]).bind(None, **settings)


def test_converts_settings_to_typed_arguments(spark, home, monkeypatch):
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    config = Config.load(EXAMPLE_CONFIG_PATH)
    paths = {"history": "h", "quarantine": "q"}
    create_df(spark, EVENT_SCHEMA, [(1, "c", 1, 7, "A", 10)]).write.parquet(
        f"{home}/events"
    )

    settings = {
        "topic": "kafka_changes",
        "spec": "asset",
        "limits": {"behind": {"hours": 2}},
        "health": "",
        **paths,
    }
    consumer_args = config.arguments(
        spark, start_monitored_consumer, settings | {"checkpoint": ""}, spark
    )
    assert (
        isinstance(consumer_args["topic"], KafkaFeed)
        and consumer_args["spec"] == ASSETS
    )
    assert consumer_args["limits"] == HealthLimits(behind=timedelta(hours=2))

    settings = {
        name: value
        for name, value in config.entry("jobs", "warehouse_upsert").items()
        if name != "type"
    }
    warehouse = config.arguments(spark, upsert_warehouse, settings, spark)["warehouse"]
    assert warehouse.options["password"] == "made-up" and "made-up" not in repr(
        warehouse
    )

    backlogs = [{"feed": "events", "records": settings["events"]}]
    (backlog,) = config.arguments(
        spark, catch_up, {"backlogs": backlogs, "spec": "asset", **paths}, spark
    )["backlogs"]
    assert backlog.records.count() == 1


def test_parses_setting_as_toml_or_plain_text():
    assert parse_setting("moment=2025-01-01T00:00:00") == {
        "moment": datetime(2025, 1, 1)
    }
    assert parse_setting("history=s3a://bucket/a=b") == {"history": "s3a://bucket/a=b"}
    with pytest.raises(ConfigError):
        parse_setting("strict")


def test_lists_jobs_and_queries_with_descriptions(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "  consumer: Reads a feed" in stdout and "  as_of_join: Every probe" in stdout
    )
