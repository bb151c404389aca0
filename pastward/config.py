"""Loads a deployment's TOML configuration and converts job settings to function arguments.

`[tables]`, `[feeds]` and `[databases]` define named resources. A job's settings are the keyword arguments of the
function that runs it; each is converted according to that argument's type hint. `${NAME}` in a string is expanded
from the environment when a job first needs it, which keeps credentials out of the file.
"""

from __future__ import annotations

import inspect
import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, is_dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from pastward.sources.databases import JdbcTable
from pastward.sources.feeds import Feed, FolderFeed, KafkaFeed
from pastward.sources.tables import Table
from pastward.spec import TableSpec

Settings = Mapping[str, Any]


class ConfigError(ValueError):
    """Raised when the configuration is invalid or incomplete."""


def _expand_env_vars(text: str) -> str:
    def get_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise ConfigError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    return re.sub(r"\$\{(\w+)\}", get_env_var, text)


def parse_setting(assignment: str) -> dict[str, Any]:
    """Parses a command-line `name=value` as TOML, falling back to a plain string value."""
    name, separator, value = assignment.partition("=")
    if not separator:
        raise ConfigError(f"expected name=value, not {assignment!r}")
    try:
        return tomllib.loads(assignment)
    except tomllib.TOMLDecodeError:
        return {name.strip(): value}


@dataclass(frozen=True)
class Config:
    """A parsed configuration file."""

    sections: Settings

    @classmethod
    def load(cls, path: str) -> Config:
        try:
            return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error

    def spark_settings(self) -> dict[str, str]:
        return {
            name: _expand_env_vars(str(value))
            for name, value in self.sections.get("spark", {}).items()
        }

    def entry(self, section: str, name: str) -> Settings:
        entries = self.sections.get(section, {})
        if not isinstance(name, str) or name not in entries:
            raise ConfigError(
                f"[{section}] has no entry {name!r}; it has {sorted(entries)}"
            )
        return entries[name]

    def arguments(
        self, spark: SparkSession, target: Callable, settings: Settings, *args: object
    ) -> dict[str, Any]:
        """Converts settings to keyword arguments for a function or dataclass called with positional `args`."""
        try:
            inspect.signature(target).bind(*args, **settings)
        except TypeError as error:
            raise ConfigError(f"{target.__name__}: {error}") from error
        type_hints = get_type_hints(target)
        return {
            name: self._convert(spark, value, type_hints[name])
            for name, value in settings.items()
        }

    def _build(self, spark: SparkSession, target_cls: type, settings: Settings) -> Any:
        return target_cls(**self.arguments(spark, target_cls, settings))

    def _feed(self, spark: SparkSession, name: str) -> Feed:
        settings = {"name": name, **self.entry("feeds", name)}
        return self._build(
            spark, KafkaFeed if "topic" in settings else FolderFeed, settings
        )

    def _database(self, spark: SparkSession, name: str) -> JdbcTable:
        return self._build(spark, JdbcTable, self.entry("databases", name))

    def _rows(self, spark: SparkSession, source: Settings) -> DataFrame:
        match source:
            case {"feed": name}:
                return self._feed(spark, name).read(spark)
            case {"database": name}:
                return self._database(spark, name).read(spark)
            case {"table": path}:
                return Table(spark, _expand_env_vars(path)).read(source.get("version"))
            case {"catalog": name}:
                return spark.table(name)
            case {"path": _}:
                return spark.read.load(
                    **self._convert(spark, source, Mapping[str, object])
                )
        raise ConfigError(
            f"rows come from a feed, database, table, catalog or path, not from {source!r}"
        )

    def _convert(self, spark: SparkSession, value: Any, target_type: Any) -> Any:
        origin = get_origin(target_type)
        type_args = get_args(target_type)
        allowed_types = type_args if origin is UnionType else (target_type,)
        if FolderFeed in allowed_types:
            return self._feed(spark, value)
        if JdbcTable in allowed_types and (
            str not in allowed_types or value in self.sections.get("databases", {})
        ):
            return self._database(spark, value)
        if DataFrame in allowed_types and not (
            str in allowed_types and isinstance(value, str)
        ):
            return self._rows(spark, value)
        if target_type is TableSpec:
            return self._build(spark, TableSpec, self.entry("tables", value))
        if is_dataclass(allowed_types[0]) and JdbcTable not in allowed_types:
            return self._build(spark, allowed_types[0], value)
        if origin is Mapping:
            return {
                name: self._convert(spark, item, type_args[1])
                for name, item in value.items()
            }
        if origin in (Sequence, tuple):
            if not isinstance(value, list):
                raise ConfigError(f"expected a list, not {value!r}")
            return tuple(self._convert(spark, item, type_args[0]) for item in value)
        if origin is Literal and value not in type_args:
            raise ConfigError(f"expected one of {list(type_args)}, not {value!r}")
        if timedelta in allowed_types:
            return timedelta(**value)
        if target_type is datetime and type(value) is date:
            return datetime.combine(value, time())
        if target_type in (datetime, date, int, bool) and not isinstance(
            value, target_type
        ):
            raise ConfigError(
                f"expected a value of type {target_type.__name__}, not {value!r}"
            )
        return _expand_env_vars(value) if isinstance(value, str) else value
