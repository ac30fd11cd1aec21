"""Read the booking tables from a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads select the declared columns in order, so a scan
only reads the columns a query needs once Catalyst prunes the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators.columns import lower_case_mapping, select_rename


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with a schema, read exactly its columns with its types.

    Declaring the schema spares the driver from reading Parquet footers to
    infer it; a file whose column types differ from the declaration fails.
    """
    if schema is None:
        return spark.read.parquet(table_path(base_dir, name))
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class BookingTables:
    """The six tables the wide table is built from, facts with lower-case columns."""

    reservations: DataFrame
    activities: DataFrame
    reviews: DataFrame
    profiles: DataFrame
    catalogue: DataFrame
    payments: DataFrame


def lower_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping order and values."""
    return select_rename(df, lower_case_mapping(df.columns))


def read_raw_facts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three incoming fact tables with their header names."""
    return tuple(
        read_table(spark, base_dir, name, schema)
        for name, schema in schemas.FACT_RAW_SCHEMAS.items()
    )


def read_lookups(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Traveller profiles, activity catalogue and payment types."""
    return tuple(
        read_table(spark, base_dir, name, schema)
        for name, schema in schemas.LOOKUP_SCHEMAS.items()
    )


def load_booking_tables(spark: SparkSession, base_dir: str) -> BookingTables:
    reservations, activities, reviews = read_raw_facts(spark, base_dir)
    profiles, catalogue, payments = read_lookups(spark, base_dir)
    return BookingTables(
        reservations=lower_columns(reservations),
        activities=lower_columns(activities),
        reviews=lower_columns(reviews),
        profiles=profiles,
        catalogue=catalogue,
        payments=payments,
    )


def read_stored(spark: SparkSession, base_dir: str, fact: str) -> DataFrame:
    """The rows a fact's target table already holds (``<fact>_db``)."""
    schema = schemas.lower_schema(schemas.FACT_RAW_SCHEMAS[fact])
    return read_table(spark, base_dir, fact + schemas.STORED_SUFFIX, schema)
