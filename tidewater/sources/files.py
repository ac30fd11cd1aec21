"""CSV and Parquet files: typed reads, exact round trips and delimited copies.

Round-trip rules: values are never trimmed, quotes are doubled (RFC 4180),
an empty string is written as ``""`` and NULL as an empty unquoted field, so
reading back with the same schema returns the same rows, leading zeros,
spaces, commas, quotes, line breaks and non-ASCII text included.  Reads allow
quoted line breaks (``multiLine``), so each exported file is read by one task;
writers produce one file per task, which keeps reads parallel at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.journal import current, replace

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
# NULL is written as an empty unquoted field and empty text as "".  On read, an
# unquoted empty field comes back as this marker and then as NULL, while "" stays
# empty text; a value made of exactly this one control character would read as NULL.
_READ_NULL_MARKER = "\u0000"


def csv_write_options(sep: str = ",", line_sep: str | None = None) -> dict[str, object]:
    opts = dict(_COMMON, sep=sep, nullValue="", emptyValue='""')
    if line_sep is not None:
        opts["lineSep"] = line_sep
    return opts


def csv_read_options(sep: str = ",") -> dict[str, object]:
    return dict(_COMMON, sep=sep, multiLine=True, nullValue=_READ_NULL_MARKER, emptyValue="")


def incoming_csv_options(sep: str = ",") -> dict[str, object]:
    """For raw files: checked headers, no bad values, one row per line."""
    return csv_read_options(sep) | {"multiLine": False, "enforceSchema": False, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Write a header CSV folder, replacing whatever the path held."""
    df.write.mode("overwrite").options(**csv_write_options(sep), compression=compression).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";", line_sep: str = "\r\n") -> None:
    """Write a copy with another separator and line end (``;`` and CRLF by default).

    Quotes are added only where a value needs them; output is uncompressed
    and replaces any earlier copy.
    """
    df.write.mode("overwrite").options(**csv_write_options(sep, line_sep)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a CSV written by ``write_csv`` back with the given column types."""
    return (spark.read.schema(schema).options(**csv_read_options(sep))
            .option("mode", "FAILFAST").csv(path))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",") -> DataFrame:
    """Read a raw CSV with declared types, failing on a header that does not match.

    ``enforceSchema=False`` makes Spark check each file's header against the
    declared names, and ``FAILFAST`` raises on a value that does not parse.
    Incoming files have no line breaks inside values, so large ones are split
    over tasks.
    """
    return spark.read.schema(schema).options(**incoming_csv_options(sep)).csv(path)


def read_inferred_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV letting Spark infer the types (an extra pass over the data)."""
    return spark.read.options(**csv_read_options(sep)).option("inferSchema", True).csv(path)


def read_csv_with_types(spark: SparkSession, path: str, overrides: dict[str, T.DataType],
                        sep: str = ",") -> DataFrame:
    """Infer the types but pin some columns, e.g. keep a phone's leading zero as text.

    Casting after an inferred read is too late (``08123`` has become ``8123``),
    so the inferred schema is patched and the file is read again with it.
    """
    inferred = read_inferred_csv(spark, path, sep).schema
    unknown = [c for c in overrides if c not in inferred.fieldNames()]
    if unknown:
        raise ValueError(f"override for columns not in the file: {unknown}")
    patched = T.StructType([
        T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred.fields
    ])
    return read_csv(spark, path, patched, sep)


ORDER_COLUMN = "_ord"


def file_order(row: "F.Column | None" = None) -> "F.Column":
    """Position of each row in its input: ``(time, file, block, pos)``, oldest file first.

    The same order holds for a load of all files at once and for a stream that
    takes them in portions.  Parquet gives the row index within the file; for
    CSV pass ``row``, a number that grows within a file.  Read this on the scan
    itself, before any projection hides the file metadata.
    """
    return F.struct(
        F.col("_metadata.file_modification_time").alias("time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").cast("long").alias("block"),
        (F.col("_metadata.row_index") if row is None else row).cast("long").alias("pos"),
    )


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet", with_order: bool = False) -> DataFrame:
    """Read an incoming file with declared names and types, failing on a header mismatch.

    For CSV the header is checked by Spark; for Parquet the file's column names
    must equal the declared ones, in order, and values are cast to the declared
    types (a cast that cannot succeed raises under ANSI mode).  ``with_order``
    adds ``_ord``, the row's position in the input, for rules judged in file order.
    """
    if fmt == "csv":
        df = read_typed_csv(spark, path, schema)
        order = file_order(F.monotonically_increasing_id())
    else:
        df = spark.read.format(fmt).load(path)
        if df.columns != schema.fieldNames():
            raise ValueError(f"header mismatch in {path}: found {df.columns}, "
                             f"expected {schema.fieldNames()}")
        order = file_order()
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, order.alias(ORDER_COLUMN)) if with_order else df.select(*cols)


def backup_table(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Snapshot a table to a header CSV that takes the previous backup's place once complete; returns its rows.

    Files that are only kept can be compressed (``gzip``): each is read by one task in any case.
    """
    folder = replace(df.sparkSession, path, lambda to: write_csv(df, to, compression=compression))
    return read_csv(df.sparkSession, folder, df.schema)


def read_backup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the last complete backup."""
    return read_csv(spark, current(spark, path), schema)
