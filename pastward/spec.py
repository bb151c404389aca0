"""Specification of a CDC source table: its schema, keys and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

SOURCE_ID = "source_id"
START = "effective_start_ts"
END = "effective_end_ts"
CURRENT = "is_current"
OP_TYPE = "op_type"

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"
CHANGE_OPS = (CREATE, UPDATE, DELETE)

# Order events by capture time, breaking ties within a millisecond by arrival order.
CAPTURE_ORDER = ("ts_ms", "seq")


@dataclass(frozen=True)
class Field:
    """A column of a source table.

    Attributes:
        name: The column name in row images, change events and the history table.
        type: A Spark DDL type.
        wire_name: The field name in topic messages, if different from `name`.
        former_name: A legacy name that is also accepted during a dead-letter redrive.
        not_null: Whether the history table rejects versions where this column is null.
        max_length: The maximum length allowed in the history table, in code points.
        optional: Whether the column may not exist in the source table yet.
    """

    name: str
    type: str = "string"
    wire_name: str | None = None
    former_name: str | None = None
    not_null: bool = False
    max_length: int | None = None
    optional: bool = False

    @property
    def on_wire(self) -> str:
        return self.wire_name or self.name


@dataclass(frozen=True)
class TableSpec:
    """The schema of a source table and the configuration of its SCD Type 2 history.

    Change events have the columns `seq`, `op`, the fields and `ts_ms`.

    Attributes:
        fields: The columns of the source table.
        key: The business key. Every event closes the open version for its key.
        source_id: The source table's row ID column, stored as `source_id` in the history table.
        database: The database to select from a shared CDC feed. None matches any database.
        table: The table to select from a shared CDC feed. None matches any table.
        open_ops: The operations that open a new version.
        buckets: The minimum number of key hash buckets in the history table. A small batch reads only the buckets
            containing its keys.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    source_id: str | None = None
    database: str | None = None
    table: str | None = None
    open_ops: tuple[str, ...] = (CREATE, UPDATE)
    buckets: int = 1

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a table needs a business key")
        if missing_cols := set(self.identity) - set(self.names):
            raise ValueError(
                f"key columns are not among the fields: {sorted(missing_cols)}"
            )
        if DELETE in self.open_ops:
            raise ValueError("a delete cannot open a version")

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def identity(self) -> tuple[str, ...]:
        """The source ID and business key columns, which are present even in delete events."""
        source_id = (self.source_id,) if self.source_id else ()
        return tuple(dict.fromkeys(source_id + self.key))

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.identity)

    @property
    def non_key(self) -> tuple[str, ...]:
        """The attribute columns, plus the source ID unless it is part of the business key."""
        return tuple(name for name in self.names if name not in self.key)

    @property
    def content(self) -> tuple[str, ...]:
        """The columns that are identical across duplicate deliveries of an event."""
        return ("op", *self.names, "ts_ms")

    @property
    def history_key(self) -> tuple[str, ...]:
        return tuple(map(self.stored_name, self.key))

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (*map(self.stored_name, self.identity), START)

    @property
    def version_order(self) -> tuple[str, ...]:
        """The columns that sort a key's versions, oldest first."""
        return (
            START,
            *(name for name in self.primary_key[:-1] if name not in self.history_key),
        )

    @property
    def history_types(self) -> dict[str, str]:
        """The history table schema, as an ordered mapping of column names to DDL types."""
        types = {field.name: field.type for field in self.fields}
        return {
            **{self.stored_name(name): types[name] for name in self.identity},
            START: "timestamp_ntz",
            **{name: types[name] for name in self.attributes},
            END: "timestamp_ntz",
            CURRENT: "boolean",
            OP_TYPE: "string",
        }

    def stored_name(self, name: str) -> str:
        """Map an event column name to its name in the history table."""
        return SOURCE_ID if name == self.source_id else name

    def keyed_by(self, *key: str) -> TableSpec:
        return replace(self, key=key)

    def opened_by(self, *ops: str) -> TableSpec:
        return replace(self, open_ops=ops)

    def renamed(self, column_mapping: Mapping[str, str]) -> TableSpec:
        """Return a copy of the spec with columns renamed according to `column_mapping`."""
        return replace(
            self,
            fields=tuple(
                replace(field, name=column_mapping.get(field.name, field.name))
                for field in self.fields
            ),
            key=tuple(column_mapping.get(name, name) for name in self.key),
            source_id=column_mapping.get(self.source_id, self.source_id),
        )

    def with_optional(self, available_cols: Iterable[str]) -> TableSpec:
        """Return a copy of the spec, dropping optional fields that are missing from `available_cols`."""
        available_cols = set(available_cols)
        return replace(
            self,
            fields=tuple(
                f for f in self.fields if not f.optional or f.name in available_cols
            ),
        )
