"""JDBC sink with exactly-once writes per batch.

Spark's JDBC writer can only insert, and a retried task may insert duplicates. Executors therefore write
to a staging table, and a single transaction then merges its rows into the target and records the write
id in a write log. Tables deduplicated by arrival order store their arrival metadata in a companion table,
so the target has exactly its declared columns. All statements are standard SQL.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.keyed import deduplicate_by_arrival
from tillstream.schemas import (
    ARRIVAL,
    MONEY,
    MONEY_TOTAL,
    TIME,
    KeepPolicy,
    SchemaMismatch,
    Table,
    ddl,
)
from tillstream.session import cached
from tillstream.sinks.retry import with_retries

POSTGRES_TYPES = {
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    TIME: "TIMESTAMP",
    MONEY: "NUMERIC(10, 2)",
    MONEY_TOTAL: "NUMERIC(38, 2)",
}


@dataclass(frozen=True)
class JdbcSettings:
    """Database connection, batching and retry settings. The JDBC driver jar must be on the classpath.

    `names` maps declared table names to their names in the database.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str = "org.postgresql.Driver"
    batch_size: int = 200
    retries: int = 5
    retry_wait_seconds: float = 1.0
    connections: int = 16
    names: Mapping[str, str] = field(default_factory=dict)
    column_types: Mapping[str, str] = field(default_factory=POSTGRES_TYPES.copy)


class StagingCountMismatch(RuntimeError):
    """The staging table's row count differs from the batch's, e.g. after losing an executor mid-write."""


class JdbcStore:
    """A store backed by a relational database. Missing tables are created automatically."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings):
        self.spark = spark
        self.settings = settings
        self._prepared: set[str] = set()

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Append or upsert rows, unless a write with this id has already been committed."""
        self._deliver(table, df, write_id or uuid.uuid4().hex, replace=False)

    def replace(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with `df` in a single transaction."""
        self._deliver(table, df, write_id or uuid.uuid4().hex, replace=True)

    def read(self, table: Table) -> DataFrame:
        """Read the table over parallel connections, range-partitioned by its first column."""
        self._prepare(table)
        predicates = self._ranges(table)
        df = self.spark.read.jdbc(
            self.settings.url,
            self._name(table),
            predicates=predicates,
            properties=self._options(),
        )
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )

    def check(self, table: Table) -> None:
        """Validate the target against the declared schema. A decimal column is accepted for a declared double."""
        self._prepare(table)

    def _deliver(
        self, table: Table, df: DataFrame, write_id: str, replace: bool
    ) -> None:
        with cached(deduplicate_by_arrival(table.conform(df), table)) as batch_df:
            row_count = batch_df.count()
            if not row_count and not replace:
                return
            with_retries(
                lambda: self._attempt(table, batch_df, row_count, write_id, replace),
                (Py4JJavaError, PySparkException, StagingCountMismatch),
                self.settings.retries,
                self.settings.retry_wait_seconds,
            )

    def _attempt(
        self,
        table: Table,
        df: DataFrame,
        expected_count: int,
        write_id: str,
        replace: bool,
    ) -> None:
        self._prepare(table)
        write_log = self._name(table, "_writes")
        staging_table = _quote_identifier(f"stage_{uuid.uuid4().hex}")
        if self._value(
            f'SELECT 1 FROM {write_log} WHERE "write_id" = {_quote_literal(write_id)}'
        ):
            return
        try:
            self._stage(df, staging_table)
            if (
                int(self._value(f"SELECT COUNT(*) FROM {staging_table}"))
                != expected_count
            ):
                raise StagingCountMismatch(
                    f"expected {expected_count} staged rows for {table.name}"
                )
            self._execute(
                f"INSERT INTO {write_log} VALUES ({_quote_literal(write_id)})",
                *self._merge(table, staging_table, replace),
            )
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        write_options = {
            "batchsize": str(self.settings.batch_size),
            "numPartitions": str(self.settings.connections),
        }
        df.write.jdbc(
            self.settings.url, staging_table, properties=self._options() | write_options
        )

    def _merge(self, table: Table, staging_table: str, replace: bool) -> Iterator[str]:
        """Yield the SQL statements that merge staged rows into the target and its companion table."""
        target_schemas = self._parts(table)
        sql_types = self.settings.column_types
        staged_exprs = {
            name: f"CAST(s.{_quote_identifier(name)} AS {sql_types[dtype]})"
            for name, dtype in table.written_columns.items()
        }
        if replace:
            yield from (f"DELETE FROM {target}" for target in target_schemas)
        elif table.key:
            key_match = _key_match_condition(table.key, staged_exprs)
            if table.by_arrival:
                yield f"DELETE FROM {staging_table} s WHERE {self._loses(table, staged_exprs, key_match)}"
            for target in target_schemas:
                yield f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {key_match})"
        insert_source = (
            f'{staging_table} s WHERE NOT s."deleted"'
            if table.deletes
            else f"{staging_table} s"
        )
        for target, columns in target_schemas.items():
            yield f"INSERT INTO {target} ({_column_list(columns)}) SELECT {', '.join(map(staged_exprs.get, columns))} FROM {insert_source}"

    def _loses(
        self, table: Table, staged_exprs: Mapping[str, str], key_match: str
    ) -> str:
        """Build the predicate for staged rows to discard because the stored row takes precedence."""
        arrives_later = _sorts_after(list(ARRIVAL), staged_exprs)
        stored_is_later = f"EXISTS (SELECT 1 FROM {self._name(table, '_arrivals')} t WHERE {key_match} AND {arrives_later})"
        if table.keep is KeepPolicy.LAST_ARRIVAL:
            return stored_is_later
        return f"EXISTS (SELECT 1 FROM {self._name(table)} t WHERE {key_match}) AND NOT {stored_is_later}"

    def _parts(self, table: Table) -> dict[str, Mapping[str, str]]:
        schemas = {self._name(table): table.columns}
        if table.by_arrival:
            schemas[self._name(table, "_arrivals")] = {
                name: table.columns[name] for name in table.key
            } | ARRIVAL
        return schemas

    def _prepare(self, table: Table) -> None:
        if table.name in self._prepared:
            return
        for name, columns in self._parts(table).items():
            self._create(name, columns, table.key)
        self._create(
            self._name(table, "_writes"), {"write_id": "string"}, ("write_id",)
        )
        actual_dtypes = self.spark.read.jdbc(
            self.settings.url, self._name(table), properties=self._options()
        ).dtypes
        normalized_dtypes = [
            (
                name,
                (
                    "double"
                    if dtype.startswith("decimal")
                    and table.columns.get(name) == "double"
                    else dtype
                ),
            )
            for name, dtype in actual_dtypes
        ]
        if normalized_dtypes != list(table.columns.items()):
            raise SchemaMismatch(
                f"{self._name(table)} holds {ddl(dict(actual_dtypes))}"
            )
        self._prepared.add(table.name)

    def _create(
        self, name: str, columns: Mapping[str, str], key_columns: Sequence[str]
    ) -> None:
        if self._exists(name):
            return
        column_defs = [
            f"{_quote_identifier(column)} {self.settings.column_types[dtype]}"
            for column, dtype in columns.items()
        ]
        # Composite keys get a plain index: their trailing columns are nullable, which a primary key forbids.
        primary_key = (
            [f"PRIMARY KEY ({_column_list(key_columns)})"]
            if len(key_columns) == 1
            else []
        )
        index_ddl = (
            [
                f'CREATE INDEX "key_{uuid.uuid4().hex}" ON {name} ({_column_list(key_columns)})'
            ]
            if len(key_columns) > 1
            else []
        )
        self._execute(
            f"CREATE TABLE {name} ({', '.join(column_defs + primary_key)})", *index_ddl
        )

    def _ranges(self, table: Table) -> list[str]:
        name, dtype = next(iter(table.columns.items()))
        column = _quote_identifier(name)
        num_partitions = self.settings.connections
        from_non_null = f"FROM {self._name(table)} WHERE {column} IS NOT NULL"
        row_count = int(self._value(f"SELECT COUNT(*) {from_non_null}"))
        if not row_count:
            return ["1 = 1"]
        quantiles = (
            self._value(
                f"SELECT {column} {from_non_null} ORDER BY 1 OFFSET {row_count * i // num_partitions} ROWS FETCH NEXT ROW ONLY"
            )
            for i in range(num_partitions)
        )
        bounds = [
            _quote_literal(value) if dtype in ("string", "date", TIME) else value
            for value in dict.fromkeys(quantiles)
        ]
        inner_ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _name(self, table: Table, suffix: str = "") -> str:
        return _quote_identifier(
            self.settings.names.get(table.name, table.name) + suffix
        )

    def _login(self) -> dict[str, str]:
        credentials = {"user": self.settings.user, "password": self.settings.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _options(self) -> dict[str, str]:
        return {
            "driver": self.settings.driver,
            "preferTimestampNTZ": "true",
            **self._login(),
        }

    def _exists(self, name: str) -> bool:
        with self._transaction() as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {name} WHERE 1 = 0")
            except Py4JJavaError:
                return False
            return True

    def _value(self, query: str) -> str | None:
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            return result.getString(1) if result.next() else None

    def _execute(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.executeUpdate(command)
            statement.getConnection().commit()

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement on a new connection, rolling back uncommitted changes on exit."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._login().items():
            properties.setProperty(name, value)
        # DriverManager does not see jars that were added with --jars or --packages.
        driver_class = (
            jvm.java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.settings.driver)
        )
        with closing(
            driver_class.newInstance().connect(self.settings.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            finally:
                connection.rollback()


def _key_match_condition(
    key_columns: Sequence[str], staged_exprs: Mapping[str, str]
) -> str:
    """Build the join condition: plain equality on the first column so the index applies, null-safe on the rest."""
    first, *rest = key_columns
    null_safe_conditions = [
        f"(t.{_quote_identifier(name)} = {staged_exprs[name]} OR t.{_quote_identifier(name)} IS NULL AND s.{_quote_identifier(name)} IS NULL)"
        for name in rest
    ]
    return " AND ".join(
        [f"t.{_quote_identifier(first)} = {staged_exprs[first]}", *null_safe_conditions]
    )


def _sorts_after(columns: Sequence[str], staged_exprs: Mapping[str, str]) -> str:
    first, *rest = columns
    stored_col = f"t.{_quote_identifier(first)}"
    tiebreaker = (
        f" OR {stored_col} = {staged_exprs[first]} AND {_sorts_after(rest, staged_exprs)}"
        if rest
        else ""
    )
    return f"({stored_col} > {staged_exprs[first]}{tiebreaker})"


def _column_list(columns: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, columns))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
