"""JDBC access to external database tables. The JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from pastward.spec import END, OP_TYPE, TableSpec

_SQL_TYPES = {"timestamp_ntz": "TIMESTAMP", "double": "DOUBLE PRECISION"}


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC.

    Attributes:
        options: Options for Spark's JDBC source, including `user` and `password`.
        split_by: An integer column used to range-partition parallel reads.
        connections: The maximum number of concurrent read or write tasks.
        insert_replaces: Whether an insert replaces the row with the same primary key, as in primary-key warehouses.
        create_staging: A DDL template that creates an empty `{staging}` table with the schema of `{table}`.
        type_names: A mapping from Spark types to database types that have non-standard names. Unbounded `string` has
            no standard SQL type, so it must be mapped here if any string field has no `max_length`.
        distribution: A clause appended to the table DDL, where `{key}` is replaced with the business key.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    connections: int = 8
    insert_replaces: bool = False
    create_staging: str = "CREATE TABLE {staging} AS SELECT * FROM {table} WHERE 1 = 0"
    type_names: Mapping[str, str] = field(default_factory=dict)
    distribution: str = ""

    def _options(self, **overrides: object) -> dict[str, object]:
        return {
            "url": self.url,
            "preferTimestampNTZ": "true",
            **self.options,
            **overrides,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table. The `split_by` bounds only control partitioning and do not filter rows."""
        partition_options = {}
        if self.split_by is not None:
            bounds_sql = f"SELECT MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest FROM {self.table}"
            lower, upper = spark.read.load(
                format="jdbc", **self._options(dbtable=f"({bounds_sql}) bounds")
            ).first()
            partition_options = {
                "partitionColumn": self.split_by,
                "lowerBound": lower or 0,
                "upperBound": upper or 0,
                "numPartitions": self.connections,
            }
        return spark.read.load(
            format="jdbc", **self._options(dbtable=self.table, **partition_options)
        )

    @contextmanager
    def rows_of(self, keys_df: DataFrame) -> Iterator[DataFrame]:
        """Stage the keys in the database and yield the matching rows, readable only inside the `with` block."""
        spark = keys_df.sparkSession
        staging = self._staging_name()
        keys_df = keys_df.dropna().distinct()
        string_cols = [
            name for name, data_type in keys_df.dtypes if data_type == "string"
        ]
        lengths_row = (
            keys_df.agg(*(F.max(octet_length(name)) for name in string_cols)).first()
            if string_cols
            else ()
        )
        max_lengths = {
            name: length or 1 for name, length in zip(string_cols, lengths_row)
        }
        columns = ", ".join(
            self._column(name, data_type, max_lengths.get(name))
            for name, data_type in keys_df.dtypes
        )
        with self._staged(keys_df, staging, f"CREATE TABLE {staging} ({columns})"):
            join_condition = " AND ".join(
                f"{staging}.{name} = {self.table}.{name}" for name in keys_df.columns
            )
            query = f"(SELECT * FROM {self.table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})) wanted"
            yield replace(self, table=query).read(spark)

    def history_ddl(self, spec: TableSpec) -> str:
        """Return the DDL for the spec's history table, including its primary key and constraints."""
        max_lengths = {spec.stored_name(f.name): f.max_length for f in spec.fields} | {
            OP_TYPE: 1
        }
        nullable_cols = {
            END,
            *(
                f.name
                for f in spec.fields
                if f.name in spec.attributes and not f.not_null
            ),
        }
        columns = (
            self._column(name, data_type, max_lengths.get(name))
            + ("" if name in nullable_cols else " NOT NULL")
            for name, data_type in spec.history_types.items()
        )
        definition = (
            f"{', '.join(columns)}, PRIMARY KEY ({', '.join(spec.primary_key)})"
        )
        distribution = self.distribution.format(key=", ".join(spec.history_key))
        return f"CREATE TABLE {self.table} ({definition}) {distribution}".strip()

    def recreate_history(self, spark: SparkSession, spec: TableSpec) -> None:
        """Drop the table if it exists and recreate it empty. Nothing is dropped if DDL generation fails."""
        self.execute(
            spark,
            *([f"DROP TABLE {self.table}"] if self._exists(spark) else []),
            self.history_ddl(spec),
        )

    def _exists(self, spark: SparkSession) -> bool:
        """Check whether the table exists, since not every database supports DROP IF EXISTS.

        If the probe fails for an unrelated reason, the subsequent statements will fail too.
        """
        try:
            self.execute(spark, f"DELETE FROM {self.table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _column(self, name: str, data_type: str, max_length: int | None) -> str:
        if max_length:
            return f"{name} VARCHAR({max_length})"
        if data_type == "string" and data_type not in self.type_names:
            raise ValueError(
                f"{name} needs a max_length, or type_names the database's name for a string of any length"
            )
        return f"{name} {({**_SQL_TYPES, **self.type_names}).get(data_type, data_type.upper())}"

    def _staging_name(self) -> str:
        return f"{self.table}_stage_{uuid.uuid4().hex[:12]}"

    @contextmanager
    def _staged(self, df: DataFrame, staging: str, create_sql: str) -> Iterator[None]:
        self.execute(df.sparkSession, create_sql)
        try:
            df.write.save(
                format="jdbc",
                mode="append",
                **self._options(dbtable=staging, numPartitions=self.connections),
            )
            yield
        finally:
            self.execute(df.sparkSession, f"DROP TABLE {staging}")

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Atomically upsert full rows by primary key.

        Tasks load a staging table in parallel, then a single database transaction merges it into the target.
        The merge deduplicates the staged rows, since a retried task may write them twice.
        """
        spark = df.sparkSession
        staging = self._staging_name()
        target_cols = spark.read.load(
            format="jdbc", **self._options(dbtable=self.table)
        ).columns
        if {name.lower() for name in target_cols} != {
            name.lower() for name in df.columns
        }:
            raise ValueError(
                f"{self.table} has the columns {target_cols}, not {df.columns}"
            )
        with self._staged(
            df, staging, self.create_staging.format(staging=staging, table=self.table)
        ):
            self.execute(spark, *self._move_statements(staging, key_cols))

    def _move_statements(self, staging: str, key_cols: Sequence[str]) -> list[str]:
        insert_sql = f"INSERT INTO {self.table} SELECT DISTINCT * FROM {staging}"
        if self.insert_replaces:
            return [insert_sql]
        join_condition = " AND ".join(
            f"{staging}.{name} = {self.table}.{name}" for name in key_cols
        )
        return [
            f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
            insert_sql,
        ]

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single database transaction. No row data is transferred over the connection."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
