"""JDBC source and sink for copying tables to and from a relational database."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from hearthline.schemas import PRIMARY_KEYS

# SQL type for string key columns in tables created by a copy.
TEXT_KEY_TYPE = "VARCHAR(1000)"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, int | Decimal):
        return f"{Decimal(value):f}"
    raise TypeError(
        f"A key must consist of text, integers or decimals, not of {type(value).__name__}."
    )


def _build_lower_bound_predicate(columns: Sequence[str], values: Sequence) -> str:
    """Build a SQL predicate for `columns >= values`, compared lexicographically."""
    column = columns[0]
    value = _to_sql_literal(values[0])
    if len(columns) == 1:
        return f"{column} >= {value}"
    return f"{column} >= {value} AND ({column} > {value} OR {_build_lower_bound_predicate(columns[1:], values[1:])})"


@dataclass(frozen=True)
class Database:
    """A JDBC database that exposes the same `table` method as a warehouse.

    `options`, such as user and password, are passed to Spark's JDBC source. Reads and writes use up to `connections`
    connections. Reads are range-partitioned on key quantiles, which are computed using standard SQL.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    keys: Mapping[str, list[str]] = field(default_factory=PRIMARY_KEYS.copy)
    connections: int = 8
    batch_size: int = 1_000

    def table(self, name: str) -> "DatabaseTable":
        """Return a handle to the named table, which need not exist yet."""
        return DatabaseTable(self, name)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed through JDBC."""

    database: Database
    name: str

    def _options(self) -> dict[str, str]:
        database = self.database
        batch_size = str(database.batch_size)
        return {
            "url": database.url,
            "dbtable": self.name,
            "batchsize": batch_size,
            "fetchsize": batch_size,
            **database.options,
        }

    def create(self, template_df: DataFrame) -> None:
        """Create the table with the schema of `template_df` if it does not exist."""
        self.append(template_df.limit(0))

    def _first_row(self, query: str) -> Row | None:
        options = self._options() | {"dbtable": f"({query}) answer"}
        return (
            self.database.spark.read.format("jdbc")
            .options(**options, pushDownLimit=False)
            .load()
            .first()
        )

    def key_ranges(self) -> list[str]:
        """Return predicates that split the table into at most `connections` disjoint partitions of similar size.

        The database computes the boundaries by paging through the key in its own collation, so they handle skewed keys
        and only boundary rows are fetched. Rows with a null in any key column go to the first partition.
        """
        database = self.database
        dialect = database.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )
        key_columns = [
            dialect.quoteIdentifier(name) for name in database.keys[self.name]
        ]
        key_sql = ", ".join(key_columns)
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        row_count = self._first_row(
            f"SELECT COUNT(*) AS total FROM {self.name} WHERE {key_not_null}"
        )[0]
        rows_per_partition = max(math.ceil(row_count / database.connections), 1)
        lower_bounds = [key_not_null]
        for _ in range(database.connections - 1):
            remaining_keys_sql = f"SELECT {key_sql} FROM {self.name} WHERE {lower_bounds[-1]} ORDER BY {key_sql}"
            if (
                boundary := self._first_row(
                    f"{remaining_keys_sql} OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROWS ONLY"
                )
            ) is None:
                break
            lower_bounds.append(
                f"{key_not_null} AND {_build_lower_bound_predicate(key_columns, boundary)}"
            )
        return [
            f"({start}) AND NOT ({stop})"
            for start, stop in pairwise(["1 = 1", *lower_bounds[1:], "1 = 0"])
        ]

    def read(self) -> DataFrame:
        """Read the table lazily. The result reflects the table's contents at the time an action runs."""
        return self.database.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self.key_ranges(),
            properties=self._options(),
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table. Each connection commits its partition in a single transaction."""
        writer = df.write.format("jdbc").options(
            **self._options(), numPartitions=self.database.connections
        )
        # Some databases cannot compare values of Spark's default SQL type for string columns.
        if string_keys := [
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name in self.database.keys[self.name]
        ]:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"`{name}` {TEXT_KEY_TYPE}" for name in string_keys),
            )
        writer.mode("append").save()
