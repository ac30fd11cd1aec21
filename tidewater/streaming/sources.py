"""Streaming readers for the incoming fact files and helpers to run queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.loads import FactSpec
from tidewater.sources.files import ORDER_COLUMN, file_order, incoming_csv_options

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_PREALLOCATION_CONF = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
STATE_ROW_COUNT_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
STATE_SETTINGS = {
    STATE_PROVIDER_CONF: ROCKSDB_PROVIDER,
    # A join opens four stores per partition; each would reserve megabytes for files that stay small.
    STATE_PREALLOCATION_CONF: "false",
    # Counting rows looks every key up before it is written, only for ``numRowsTotal`` in the progress.
    STATE_ROW_COUNT_CONF: "false",
}


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB; what the session already chose stays as it is."""
    for conf, value in STATE_SETTINGS.items():
        if spark.conf.get(conf, None) in (None, ""):
            spark.conf.set(conf, value)


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file source needs a folder or a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def fact_stream(spark: SparkSession, path: str, spec: FactSpec, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving fact files as a stream with declared types, lower-case columns and ``_ord``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = reader.options(**incoming_csv_options()).csv(path)
        order = file_order(F.lit(None))  # streams cannot number rows; the load does so per batch
    else:
        raw = reader.format(fmt).load(path)
        order = file_order()
    return raw.select(*[F.col(f.name).alias(f.name.lower()) for f in spec.raw_schema.fields],
                      order.alias(ORDER_COLUMN))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
