"""JDBC connectors for a relational target database.

Connection settings are always caller arguments; nothing is hard-coded.
A plain JDBC read is one task, so large tables should be read in parallel:
by a numeric ``partitionColumn`` range, or by ``predicates`` (one per
partition), which also works for text keys such as reservation ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        for key, value in (("user", self.user), ("password", self.password),
                           ("driver", self.driver)):
            if value is not None:
                opts[key] = value
        return opts


@dataclass(frozen=True)
class RangePartitioning:
    """Split a read on a numeric or date column into ``num_partitions`` ranges."""

    column: str
    lower_bound: int | str
    upper_bound: int | str
    num_partitions: int


def modulo_predicates(hash_expr: str, num_partitions: int) -> list[str]:
    """One WHERE clause per partition over a database-side hash of a text key.

    ``hash_expr`` is written in the database's own SQL, e.g. ``abs(hashtext(id))``
    for PostgreSQL; together the clauses cover every row exactly once, except
    rows where the expression is NULL, which get a clause of their own.
    """
    clauses = [f"mod({hash_expr}, {num_partitions}) = {i}" for i in range(num_partitions)]
    return clauses + [f"({hash_expr}) IS NULL"]


def read_jdbc(spark: SparkSession, conn: JdbcConnection, table: str,
              partitioning: RangePartitioning | None = None,
              predicates: list[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan a whole table; filters and column pruning are pushed to the database."""
    if predicates:
        props = {k: v for k, v in conn.options().items() if k != "url"}
        props["fetchsize"] = str(fetch_size)
        return spark.read.jdbc(conn.url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    if partitioning is not None:
        reader = reader.options(
            partitionColumn=partitioning.column,
            lowerBound=str(partitioning.lower_bound),
            upperBound=str(partitioning.upper_bound),
            numPartitions=str(partitioning.num_partitions),
        )
    return reader.load()


def overwrite_jdbc(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000,
                   column_types: str | None = None, truncate: bool = True) -> None:
    """Replace a table's content with a query result (truncating keeps its definition)."""
    writer = (df.write.format("jdbc").mode("overwrite").options(**conn.options())
              .option("dbtable", table).option("batchsize", batch_size)
              .option("truncate", str(truncate).lower()))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def append_jdbc(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000,
                isolation_level: str = "READ_COMMITTED") -> None:
    """Insert rows in batches, one transaction per partition; empty input writes nothing."""
    if df.isEmpty():
        return
    (df.write.format("jdbc").mode("append").options(**conn.options())
     .option("dbtable", table).option("batchsize", batch_size)
     .option("isolationLevel", isolation_level).save())


def ensure_jdbc_table(spark: SparkSession, df_schema_source: DataFrame, conn: JdbcConnection,
                      table: str, column_types: str | None = None) -> None:
    """Create an empty table with the frame's columns if it does not exist (``ignore`` mode)."""
    writer = (df_schema_source.limit(0).write.format("jdbc").mode("ignore")
              .options(**conn.options()).option("dbtable", table))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
