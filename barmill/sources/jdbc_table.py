"""JDBC access to a relational table with a primary key."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampNTZType

from barmill.operators.filters import filter_tickers_and_dates
from barmill.schemas import TableSpec

# VARCHAR length for columns that declare none. Longer values are rejected, as some databases silently truncate them.
_DEFAULT_TEXT_LENGTH = 4000
_SQL_TYPES = {DoubleType(): "DOUBLE PRECISION", TimestampNTZType(): "TIMESTAMP"}
_DEFAULT_OPTIONS = {
    "numPartitions": "16",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


def _quote_columns(*columns: str) -> str:
    return ", ".join(f'"{column}"' for column in columns)


class JdbcTable:
    """A database table whose declared column types and primary key are preserved across loads.

    Executors write rows in parallel to a staging table with no primary key. A single transaction then
    inserts the distinct staged rows into the target, so loads are atomic and task retries create no
    duplicates. All statements are standard SQL. ``options`` are Spark's JDBC options, where
    ``numPartitions`` limits the number of concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        spec: TableSpec,
        options: Mapping[str, str] | None = None,
    ):
        self.spec = spec
        self._spark = spark
        self._name = name
        self._created = False
        self._options = {**_DEFAULT_OPTIONS, **(options or {}), "url": url}

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read all rows, or those from ``start`` to ``end`` inclusive, in parallel by ``date`` range."""
        self._create_if_absent()
        date_col = _quote_columns("date")
        lower, upper = (
            self._reader(
                f"(SELECT MIN({date_col}) AS lo, MAX({date_col}) AS hi FROM {self._name}) b"
            )
            .load()
            .first()
        )
        reader = self._reader(self._name)
        if lower is not None:
            lower, upper = sorted([start or lower, end or upper])
            reader = reader.options(
                partitionColumn="date", lowerBound=str(lower), upperBound=str(upper)
            )
        rows = filter_tickers_and_dates(reader.load(), start=start, end=end)
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.spec.schema)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows within the date range of ``rows``."""
        min_date, max_date = rows.agg(F.min("date"), F.max("date")).first()
        return self.read(min_date, max_date).filter(lit(min_date is not None))

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the table's contents with ``rows``."""
        with self._staged(rows, self.spec.columns) as staging:
            self._execute(f"DELETE FROM {self._name}", self._insert_from(staging))

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Delete the keys in ``removed`` and upsert ``rows``, which must be unique by key."""
        with ExitStack() as stack:
            staging_tables = [
                stack.enter_context(self._staged(rows, self.spec.columns))
            ]
            if removed is not None:
                staging_tables.append(
                    stack.enter_context(self._staged(removed, self.spec.keys))
                )
            conditions = [
                f"EXISTS (SELECT 1 FROM {staging} s WHERE {self._same_key()})"
                for staging in staging_tables
            ]
            delete_statements = [
                f"DELETE FROM {self._name} WHERE {condition}"
                for condition in conditions
            ]
            self._execute(*delete_statements, self._insert_from(staging_tables[0]))

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. ``rows`` must be unique by key."""
        with self._staged(rows, self.spec.columns) as staging:
            key_exists = f"EXISTS (SELECT 1 FROM {self._name} WHERE {self._same_key()})"
            self._execute(f"{self._insert_from(staging)} WHERE NOT {key_exists}")

    def recover(self) -> None:
        """Do nothing, since the database rolls back interrupted loads."""

    def drop_if_created(self) -> None:
        """Drop the table only if this instance created it."""
        if self._created:
            self._execute(f"DROP TABLE {self._name}")
            self._created = False

    def create_statements(self) -> list[str]:
        """Return the DDL for the table and for an index on each primary key column after the first."""
        column_definitions = [
            f"{_quote_columns(field.name)} {self._sql_type(field)}{'' if self.spec.allows_null(field.name) else ' NOT NULL'}"
            for field in self.spec.schema
        ]
        return [
            f"CREATE TABLE {self._name} ({', '.join(column_definitions)}, PRIMARY KEY ({_quote_columns(*self.spec.keys)}))",
            *(
                f"CREATE INDEX {self._name.rpartition('.')[2]}_by_{key} ON {self._name} ({_quote_columns(key)})"
                for key in self.spec.keys[1:]
            ),
        ]

    def _sql_type(self, field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return f"VARCHAR({self.spec.max_lengths.get(field.name, _DEFAULT_TEXT_LENGTH)})"
        return _SQL_TYPES.get(field.dataType, field.dataType.simpleString().upper())

    def _staged_value(self, column: str) -> str:
        # In some databases Spark writes strings as CLOBs, which can't be compared.
        column_ref = f"s.{_quote_columns(column)}"
        is_string = isinstance(self.spec.schema[column].dataType, StringType)
        return (
            f"CAST({column_ref} AS VARCHAR({_DEFAULT_TEXT_LENGTH}))"
            if is_string
            else column_ref
        )

    def _same_key(self) -> str:
        return " AND ".join(
            f"{self._name}.{_quote_columns(key)} = {self._staged_value(key)}"
            for key in self.spec.keys
        )

    def _insert_from(self, staging: str) -> str:
        values = ", ".join(map(self._staged_value, self.spec.columns))
        return f"INSERT INTO {self._name} ({_quote_columns(*self.spec.columns)}) SELECT DISTINCT {values} FROM {staging} s"

    def _reader(self, table: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(**self._options, dbtable=table)

    @contextmanager
    def _staged(self, rows: DataFrame, columns: Sequence[str]) -> Iterator[str]:
        """Write ``columns`` of ``rows`` to a new staging table, yield its name, and drop it on exit."""
        self._create_if_absent()
        staging = f"{self._name}_{uuid.uuid4().hex[:12]}"
        rows = rows.select(*columns)
        rows.limit(0).write.format("jdbc").options(
            **self._options, dbtable=staging
        ).save()
        try:
            rows.write.format("jdbc").options(**self._options, dbtable=staging).save(
                mode="append"
            )
            self._refuse_long_text(staging, columns)
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _refuse_long_text(self, staging: str, columns: Sequence[str]) -> None:
        string_columns = [
            name
            for name in columns
            if isinstance(self.spec.schema[name].dataType, StringType)
        ]
        too_long = [
            f"LENGTH({_quote_columns(name)}) > {self.spec.max_lengths.get(name, _DEFAULT_TEXT_LENGTH)}"
            for name in string_columns
        ]
        count_query = (
            f"(SELECT COUNT(*) AS n FROM {staging} WHERE {' OR '.join(too_long)}) c"
        )
        if string_columns and (
            invalid_count := self._reader(count_query).load().first()[0]
        ):
            raise ValueError(
                f"Nothing was loaded: {invalid_count} rows hold text that is too long for {self._name}."
            )

    def _create_if_absent(self) -> None:
        # There is no portable "table not found" error. Any other failure will also fail the CREATE TABLE.
        try:
            self._reader(self._name).load()
        except (Py4JJavaError, PySparkException):
            self._execute(*self.create_statements())
            self._created = True

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
