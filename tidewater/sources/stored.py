"""Stored target tables kept as Parquet folders, appended one load at a time.

``StoredTable`` is the bucketed, catalog-registered form used for the fact
targets; the path functions below serve plain appended tables such as the
masked wide table.

A stored table is a folder with one sub-folder per load, ``load_id=<id>``.
A load writes its rows into its own sub-folder with ``overwrite``, so running
the same load again (after a stop, or a replayed stream batch) replaces its
earlier attempt instead of adding rows twice.  Readers see the union of all
loads; a load judging new rows reads every load but its own.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidewater.sources.journal import Journal, current, latest, replace

LOAD_COLUMN = "load_id"
CREATED_LOAD = "created"
BUCKETS_CONF = "tidewater.stored.buckets"
MERGED_LOAD = "merged"  # the partition that holds the rows of all compacted loads
MERGED_FROM = "merged_from"  # the load that each of its rows came with
MERGED_BUCKETS_PER_GB = 8


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType(), True)])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table has a folder; the folders of its loads, however many, are not listed for that."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with the schema unless one exists; True if created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(
        f"{path}/{LOAD_COLUMN}={CREATED_LOAD}")
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               exclude_load: str | None = None) -> DataFrame:
    """All stored rows, optionally without one load (pruned at the folder level)."""
    df = spark.read.schema(_with_load(schema)).parquet(path)
    if exclude_load is not None:
        df = df.filter(F.col(LOAD_COLUMN) != F.lit(exclude_load))
    return df.drop(LOAD_COLUMN)


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write one load's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{LOAD_COLUMN}={load_id}")


def read_load(spark: SparkSession, path: str, schema: T.StructType, load_id: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{LOAD_COLUMN}={load_id}")


def seed_table(df: DataFrame, path: str, load_id: str = "seed") -> None:
    """Start a table from rows already stored elsewhere (e.g. a database export)."""
    write_load(df, path, load_id)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole (non-appended) table, such as the wide table or a lookup; returns the stored rows.

    The old copy stays in use until the new one is complete (see ``journal``).
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        replace(df.sparkSession, path, lambda folder: df.write.parquet(folder)))


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that ``overwrite_table`` keeps."""
    return spark.read.schema(schema).parquet(current(spark, path))


def _bucketed_name(folder: str) -> str:
    return "tidewater_buckets_" + hashlib.sha1(folder.encode()).hexdigest()[:16]


def overwrite_buckets(df: DataFrame, path: str, buckets: int, key: str = "id_reservasi") -> DataFrame:
    """Like ``overwrite_table``, with the rows bucketed by ``key``; returns the stored rows.

    Stored tables with the same number of buckets then take these rows over
    without another shuffle.
    """
    def write(folder: str) -> None:
        (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
         .option("path", folder).saveAsTable(_bucketed_name(folder)))

    replace(df.sparkSession, path, write)
    return read_buckets(df.sparkSession, path, df.schema)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``overwrite_buckets`` keeps, by buckets if this session's catalog knows them."""
    name = _bucketed_name(current(spark, path))
    return spark.table(name) if spark.catalog.tableExists(name) else read_current(spark, path, schema)


def read_loads(spark: SparkSession, path: str, schema: T.StructType, prefix: str) -> DataFrame:
    """Rows of every load whose id starts with ``prefix`` (e.g. all stream batches)."""
    df = spark.read.schema(_with_load(schema)).parquet(path)
    return df.filter(F.col(LOAD_COLUMN).startswith(prefix)).drop(LOAD_COLUMN)


def full_gigabytes(files: DataFrame) -> int:
    """The full gigabytes in the files that a plain read takes its rows from."""
    sizes = files.select("_metadata.file_path", "_metadata.file_size").distinct()
    return (sizes.agg(F.sum("file_size")).first()[0] or 0) >> 30


@dataclass(frozen=True)
class StoredTable:
    """A fact target stored as a bucketed, load-partitioned Parquet table.

    Rows are bucketed by ``bucket_key`` (the reservation id) into the
    same number of parts in every load, and the table is registered in the session
    catalog over its folder.  Joins and semi joins on the key then read the
    stored side already hash-partitioned, so only the incoming side is
    shuffled, and a filter on a few key values reads only their buckets.
    Each load is a ``load_id`` partition replaced as a whole, so repeating a
    load id replaces its earlier attempt.

    The number of buckets is settled when the table is made and kept beside
    it: ``buckets``, else the session's ``tidewater.stored.buckets``, else its
    number of shuffle partitions.  Choose it so that one bucket of the full
    table is about a gigabyte (thousands for a 100 TB table).
    """

    path: str
    schema: T.StructType
    bucket_key: str = "id_reservasi"
    buckets: int | None = None

    @property
    def name(self) -> str:
        return "tidewater_stored_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]

    def in_use(self, spark: SparkSession) -> StoredTable:
        """The table as it lies in its current folder: itself, or the copy that was last compacted."""
        copy = latest(spark, self._copies)
        return self if copy is None else self._copy(copy)

    @property
    def _copies(self) -> str:
        return f"{self.path}_{MERGED_LOAD}"

    def _copy(self, folder: str, buckets: int | None = None) -> StoredTable:
        schema = T.StructType(self.schema.fields + [T.StructField(MERGED_FROM, T.StringType(), True)])
        return StoredTable(folder, schema, self.bucket_key, buckets)

    def bucket_count(self, spark: SparkSession) -> int:
        """The table's number of buckets, settled and written down if it has none yet."""
        layout = f"{self.path}_layout"
        try:
            return spark.read.schema("buckets int").parquet(layout).first()["buckets"]
        except AnalysisException:
            chosen = self.buckets or int(spark.conf.get(BUCKETS_CONF, None)
                                         or spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(chosen,)], "buckets int").coalesce(1).write.parquet(layout)
            return chosen

    def ensure(self, spark: SparkSession) -> bool:
        """Register the table (creating its folder if missing); True if it was new."""
        return self.in_use(spark)._register(spark)

    def _register(self, spark: SparkSession) -> bool:
        existed = table_exists(spark, self.path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, `{LOAD_COLUMN}` string) "
            f"USING parquet PARTITIONED BY ({LOAD_COLUMN}) "
            f"CLUSTERED BY ({self.bucket_key}) INTO {self.bucket_count(spark)} BUCKETS "
            f"LOCATION '{self.path}'")
        if existed:
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return not existed

    def _loads(self, spark: SparkSession) -> list[str]:
        """The loads that have a partition of their own, as long as the catalog's own list of them."""
        names = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return [name for name in names if name != MERGED_LOAD]

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every stored row with the load it came with, in ``load_id``.

        A compacted load that was run again has a partition of its own, which
        takes the place of its merged rows.
        """
        table = self.in_use(spark)
        return self._but_taken_back(self._by_load(table, spark.table(table.name)))

    @property
    def _withdrawals(self) -> Journal:
        return Journal(f"{self.path}_taken_back")

    def taken_back(self, spark: SparkSession) -> set[str]:
        """The loads that were taken back and not run again since."""
        gone: set[str] = set()
        for name, value in self._withdrawals.history(spark):
            gone = gone | set(json.loads(value)) if name == "taken_back" else gone - {value}
        return gone

    def take_back(self, spark: SparkSession, load_ids: list[str]) -> None:
        """Take the loads' rows out of the table; doing so again changes nothing."""
        self._withdrawals.add(spark, "taken_back", json.dumps(load_ids))

    def read_taken_back(self, spark: SparkSession, load_ids: list[str]) -> DataFrame:
        """The rows that loads stored, also when they were taken back, as long as the table was not compacted since."""
        table = self.in_use(spark)
        rows = self._by_load(table, spark.table(table.name))
        return rows.where(F.col(LOAD_COLUMN).isin(load_ids)).drop(LOAD_COLUMN)

    def _but_taken_back(self, rows: DataFrame) -> DataFrame:
        gone = self.taken_back(rows.sparkSession)
        return rows.where(~F.col(LOAD_COLUMN).isin(gone)) if gone else rows

    def _by_load(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        if table is self:
            return rows
        again = F.col(MERGED_FROM).isin(table._loads(rows.sparkSession))
        return (rows.where((F.col(LOAD_COLUMN) != MERGED_LOAD) | ~again)
                .withColumn(LOAD_COLUMN, F.coalesce(MERGED_FROM, LOAD_COLUMN)).drop(MERGED_FROM))

    def read(self, spark: SparkSession, exclude_load: str | None = None) -> DataFrame:
        df = self.read_all(spark)
        if exclude_load is not None:
            df = df.filter(F.col(LOAD_COLUMN) != F.lit(exclude_load))
        return df.drop(LOAD_COLUMN)

    def write_load(self, df: DataFrame, load_id: str) -> None:
        """Replace the load's partition with ``df``'s rows, at most one file per bucket."""
        table = self.in_use(df.sparkSession)
        if table is not self:
            df = df.withColumn(MERGED_FROM, F.lit(None).cast("string"))
        table._insert(df, f"{LOAD_COLUMN} = '{load_id}'")
        if table is not self:  # a load without rows must still take the place of its merged rows
            df.sparkSession.sql(f"ALTER TABLE {table.name} ADD IF NOT EXISTS PARTITION ({LOAD_COLUMN} = '{load_id}')")
        if load_id in self.taken_back(df.sparkSession):
            self._withdrawals.add(df.sparkSession, "run_again", load_id)

    def write_merged(self, df: DataFrame) -> None:
        """Start the table from the rows of many loads, each named in ``load_id``, in as few files as compaction leaves."""
        self._merge(df, self.bucket_count(df.sparkSession))

    def _merge(self, rows: DataFrame, buckets: int) -> None:
        def write(folder: str) -> None:
            copy = self._copy(folder, buckets)
            copy._register(rows.sparkSession)
            copy._insert(rows.withColumnRenamed(LOAD_COLUMN, MERGED_FROM), f"{LOAD_COLUMN} = '{MERGED_LOAD}'")

        replace(rows.sparkSession, self._copies, write)

    def write_loads(self, df: DataFrame) -> None:
        """Start the table from the rows of many loads, each named in ``load_id`` and kept in its own partition.

        Every load gets a file per bucket, so a history of many small loads
        wants few buckets.  The loads are dealt over all tasks, whatever the
        number of buckets.
        """
        spark = df.sparkSession
        bucket = F.pmod(F.hash(self.bucket_key), F.lit(self.bucket_count(spark)))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._insert_as_dealt(
            df.select(*self.schema.fieldNames(), LOAD_COLUMN).repartition(tasks, LOAD_COLUMN, bucket), LOAD_COLUMN)

    def _insert(self, df: DataFrame, partition: str) -> None:
        buckets = self.bucket_count(df.sparkSession)
        self._insert_as_dealt(df.select(*self.schema.fieldNames()).repartition(buckets, self.bucket_key), partition)

    def _insert_as_dealt(self, rows: DataFrame, partition: str) -> None:
        spark, view = rows.sparkSession, "tidewater_load_" + uuid.uuid4().hex[:12]
        rows.createOrReplaceTempView(view)
        try:
            spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({partition}) SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)

    def read_load(self, spark: SparkSession, load_id: str) -> DataFrame:
        return self.read_all(spark).filter(F.col(LOAD_COLUMN) == F.lit(load_id)).drop(LOAD_COLUMN)

    def read_loads(self, spark: SparkSession, prefix: str) -> DataFrame:
        return self.read_all(spark).filter(F.col(LOAD_COLUMN).startswith(prefix)).drop(LOAD_COLUMN)

    def files(self, spark: SparkSession) -> list[str]:
        """The data files that hold the table."""
        return spark.table(self.in_use(spark).name).inputFiles()

    def compact(self, spark: SparkSession) -> str | None:
        """Merge the files of all loads into few; returns the folder that this leaves unused, if any.

        No row and no row's load changes.  The new copy is complete before it
        takes the old one's place, so a stop at any point leaves the table as it
        was; the number of buckets follows its size.  Loads of the same table wait
        until this has finished.
        """
        self.ensure(spark)
        table = self.in_use(spark)
        if table is not self and not table._loads(spark) and not self.taken_back(spark):
            return None
        # Read as plain files: a scan by buckets would make Spark leave out the shuffle that gathers each bucket.
        files = spark.read.schema(_with_load(table.schema)).parquet(table.path)
        self._merge(self._but_taken_back(self._by_load(table, files)),
                    MERGED_BUCKETS_PER_GB * (1 + full_gigabytes(files)))
        return table.path
