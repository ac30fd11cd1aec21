"""Load the incoming fact files into their stored tables, inserting only new rows.

One load reads the file with declared types (failing on a header mismatch)
and writes a ``;``-separated CRLF copy of every input row.  It then judges
the rows against the stored rows that share a reservation id with the file
(see ``tidewater.operators.loads``).  The stored tables are bucketed by that
id, so this restriction never shuffles the stored side, and small id sets are
broadcast.  The judged rows are written once to the load's work folder and
read back, so the inserted rows (the load's own partition of the stored
table), the quarantined rows with their reason and the counts all come from
one computation.  Re-running a load with the same ``load_id`` replaces its
earlier attempt; a new load of the same file inserts nothing, because every
row is then stored.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import loads
from tidewater.session import new_run_dir, remove_own
from tidewater.sources import stored
from tidewater.sources.files import ORDER_COLUMN, read_declared, write_delimited
from tidewater.sources.tables import read_stored, read_table, table_path

SEED_LOAD = "seed"


@dataclass(frozen=True)
class LoadPaths:
    """Where one fact's load reads and writes."""

    incoming: str     # the incoming file or folder
    target: str       # the stored table (one sub-folder per load)
    quarantine: str   # quarantined rows with their reason, one sub-folder per load
    copy: str         # ';'-separated CRLF copy of every input row
    judged: str       # the load's judged row versions, kept for audit and reuse


@dataclass(frozen=True)
class LoadResult:
    inserted: DataFrame
    counts: DataFrame


def new_load_id() -> str:
    return "load-" + uuid.uuid4().hex[:12]


def load_fact(spark: SparkSession, spec: loads.FactSpec, paths: LoadPaths, load_id: str,
              fmt: str = "parquet") -> LoadResult:
    """Run one insert-only load and return the inserted rows and the row counts."""
    raw = read_declared(spark, paths.incoming, spec.raw_schema, fmt, with_order=True)
    write_delimited(raw.drop(ORDER_COLUMN), paths.copy)
    incoming = raw.select(*[F.col(f.name).alias(f.name.lower()) for f in spec.raw_schema.fields],
                          ORDER_COLUMN)
    target = stored.StoredTable(paths.target, spec.schema)
    target.ensure(spark)
    existing = loads.restrict_to_batch(target.read(spark, exclude_load=load_id), incoming)
    judged_path = f"{paths.judged}/{stored.LOAD_COLUMN}={load_id}"
    loads.judge(incoming, existing, spec).versions.write.mode("overwrite").parquet(judged_path)
    judged = loads.Judgement(spark.read.parquet(judged_path), spec)
    target.write_load(judged.inserted(), load_id)
    judged.quarantined().write.mode("overwrite").parquet(
        f"{paths.quarantine}/{stored.LOAD_COLUMN}={load_id}")
    return LoadResult(target.read_load(spark, load_id), judged.counts())


def load_all_facts(spark: SparkSession, incoming: dict[str, str], target_dir: str,
                   work_dir: str, load_id: str | None = None,
                   fmt: str = "parquet") -> dict[str, LoadResult]:
    """Load the three fact files into their stored tables under ``target_dir``.

    ``incoming`` maps each fact table name to its file; stored tables live at
    ``<target_dir>/<name>``; quarantine and copies go under ``work_dir``.
    """
    load_id = load_id or new_load_id()
    jobs = {}
    for spec in loads.FACTS:
        paths = LoadPaths(
            incoming=incoming[spec.name],
            target=f"{target_dir}/{spec.name}",
            quarantine=f"{work_dir}/quarantine/{spec.name}",
            copy=f"{work_dir}/copies/{spec.name}/{load_id}",
            judged=f"{work_dir}/judged/{spec.name}",
        )
        jobs[spec.name] = (spec, paths)
    # The three loads share nothing, so their Spark jobs are submitted from
    # separate threads and scheduled side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(load_fact, spark, spec, paths, load_id, fmt)
                   for name, (spec, paths) in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def seed_targets(spark: SparkSession, base_dir: str, target_dir: str,
                 specs: list[loads.FactSpec]) -> None:
    """Start each target table from the rows the data folder says are already stored."""
    def seed(spec: loads.FactSpec) -> None:
        table = stored.StoredTable(f"{target_dir}/{spec.name}", spec.schema)
        table.ensure(spark)
        table.write_load(read_stored(spark, base_dir, spec.name), SEED_LOAD)

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        for f in [pool.submit(seed, spec) for spec in specs]:
            f.result()


def _one_fact(spark: SparkSession, base_dir: str, spec: loads.FactSpec, label: str) -> DataFrame:
    run = new_run_dir(spark, label)
    seed_targets(spark, base_dir, f"{run}/target", [spec])
    paths = LoadPaths(incoming=table_path(base_dir, spec.name), target=f"{run}/target/{spec.name}",
                      quarantine=f"{run}/quarantine/{spec.name}", copy=f"{run}/copy/{spec.name}",
                      judged=f"{run}/judged/{spec.name}")
    return load_fact(spark, spec, paths, new_load_id()).inserted


def ingest_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming reservations into the stored table; returns the inserted rows."""
    return _one_fact(spark, base_dir, loads.RESERVATIONS, "ingest_reservations")


def ingest_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming activities, inserting only rows not already stored."""
    return _one_fact(spark, base_dir, loads.ACTIVITIES, "ingest_activities")


def ingest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming reviews, inserting only rows not already stored."""
    return _one_fact(spark, base_dir, loads.REVIEWS, "ingest_reviews")


def ingest_all_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all three fact files as one job and report row counts per table."""
    run = new_run_dir(spark, "ingest_all_facts")
    seed_targets(spark, base_dir, f"{run}/target", loads.FACTS)
    results = load_all_facts(
        spark, {s.name: table_path(base_dir, s.name) for s in loads.FACTS},
        f"{run}/target", f"{run}/work")
    counts = [r.counts for r in results.values()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


UNKEYED_INSERTED_SQL = """
SELECT DISTINCT {cols} FROM {table} i
WHERE NOT ({wide})
  AND NOT EXISTS (SELECT 1 FROM {table}_db s WHERE {same})"""


def _unkeyed_sql(spec: loads.FactSpec) -> str:
    raw = spec.raw_schema.fieldNames()
    cols = ", ".join(f"i.{r} AS {r.lower()}" for r in raw)
    wide = " OR ".join(f"coalesce(length(i.{r}) > {spec.widths[r.lower()]}, false)"
                       for r in raw if r.lower() in spec.widths)
    same = " AND ".join(f"s.{r.lower()} IS NOT DISTINCT FROM i.{r}" for r in raw)
    return UNKEYED_INSERTED_SQL.format(cols=cols, table=spec.name, wide=wide, same=same)


INGEST_ACTIVITIES_SQL = _unkeyed_sql(loads.ACTIVITIES)
INGEST_REVIEWS_SQL = _unkeyed_sql(loads.REVIEWS)

_RES_COLS = schemas.RESERVATIONS_RAW.fieldNames()
_RES_WIDE = " OR ".join(f"coalesce(length({r}) > {schemas.RESERVATION_WIDTHS[r.lower()]}, false)"
                        for r in _RES_COLS if r.lower() in schemas.RESERVATION_WIDTHS)
INGEST_RESERVATIONS_SQL = f"""
WITH inc AS (
  SELECT {", ".join(f"{r} AS {r.lower()}" for r in _RES_COLS)},
         row_number() OVER () AS pos
  FROM reservasi_wisata WHERE NOT ({_RES_WIDE}) AND ID_Reservasi IS NOT NULL),
cand AS (
  SELECT *, 0 AS src FROM (SELECT *, CAST(NULL AS BIGINT) AS pos FROM reservasi_wisata_db)
  UNION ALL SELECT *, 1 AS src FROM inc),
ref AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_reservasi ORDER BY src, pos) AS k
                 FROM cand) WHERE k = 1)
SELECT {", ".join(r.lower() for r in _RES_COLS)} FROM ref WHERE src = 1"""


def summarize_quarantine(spark: SparkSession, work_dir: str, load_id: str | None = None) -> DataFrame:
    """Rows set aside per fact table and reason, from the loads' quarantine folders."""
    out = None
    for spec in loads.FACTS:
        schema = spec.schema.add("reason", "string").add(stored.LOAD_COLUMN, "string")
        rows = spark.read.schema(schema).parquet(f"{work_dir}/quarantine/{spec.name}")
        if load_id is not None:
            rows = rows.filter(F.col(stored.LOAD_COLUMN) == load_id)
        part = (rows.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(spec.name).alias("table_name"), "reason", "n"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all three fact files and report the rows set aside per table and reason."""
    run = new_run_dir(spark, "quarantine_summary")
    seed_targets(spark, base_dir, f"{run}/target", loads.FACTS)
    load_id = new_load_id()
    load_all_facts(spark, {s.name: table_path(base_dir, s.name) for s in loads.FACTS},
                   f"{run}/target", f"{run}/work", load_id=load_id)
    return summarize_quarantine(spark, f"{run}/work", load_id)


_LOADED_SQL = "\nUNION ALL ".join(
    f"SELECT load_id, '{spec.name}' AS table_name, 1 AS i, 0 AS q FROM {spec.name}_loads" for spec in loads.FACTS)
LOAD_HISTORY_SQL = f"""
SELECT load_id, table_name, CAST(sum(i) AS BIGINT) AS inserted_rows, CAST(sum(q) AS BIGINT) AS quarantined_rows
FROM ({_LOADED_SQL}
UNION ALL SELECT load_id, table_name, 0, 1 FROM load_quarantine) GROUP BY ALL"""


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows each load inserted into and kept out of each fact table."""
    rows = read_table(spark, base_dir, "load_quarantine").select(
        "load_id", "table_name", F.lit(0).alias("inserted"), F.lit(1).alias("quarantined"))
    for spec in loads.FACTS:
        rows = rows.unionByName(read_table(spark, base_dir, f"{spec.name}_loads").select(
            "load_id", F.lit(spec.name).alias("table_name"), F.lit(1).alias("inserted"), F.lit(0).alias("quarantined")))
    return rows.groupBy("load_id", "table_name").agg(
        F.sum("inserted").alias("inserted_rows"), F.sum("quarantined").alias("quarantined_rows"))


COMPACT_STORED_LOADS_SQL = "\nUNION ALL ".join(
    f"SELECT '{spec.name}_loads' AS table_name, count(DISTINCT load_id) AS loads, count(*) AS stored_rows "
    f"FROM {spec.name}_loads" for spec in loads.FACTS)


def restore_history(spark: SparkSession, base_dir: str, target_dir: str) -> dict[str, stored.StoredTable]:
    """Store the three fact tables as their loads left them, each load in files of its own.

    Small loads bring one file each: the number of buckets follows the size of the table.
    """
    def restore(spec: loads.FactSpec) -> stored.StoredTable:
        rows = read_table(spark, base_dir, f"{spec.name}_loads")
        table = stored.StoredTable(f"{target_dir}/{spec.name}", spec.schema, buckets=1 + stored.full_gigabytes(rows))
        table.ensure(spark)
        table.write_loads(rows.withColumn(stored.LOAD_COLUMN, F.col(stored.LOAD_COLUMN).cast("string")))
        return table

    with ThreadPoolExecutor(max_workers=len(loads.FACTS)) as pool:
        return dict(zip([spec.name for spec in loads.FACTS], pool.map(restore, loads.FACTS)))


def compact_stored_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the files that many small loads left into few; counts loads, rows and files per stored table."""
    run = new_run_dir(spark, "compact_stored_loads")

    def compacted(table: tuple[str, stored.StoredTable]) -> DataFrame:
        name, facts = table
        replaced = facts.compact(spark)
        if replaced is not None:
            remove_own(spark, replaced)
        return facts.read_all(spark).agg(
            F.lit(f"{name}_loads").alias("table_name"), F.countDistinct(stored.LOAD_COLUMN).alias("loads"),
            F.count(F.lit(1)).alias("stored_rows"), F.lit(len(facts.files(spark))).cast("long").alias("files"))

    tables = restore_history(spark, base_dir, f"{run}/facts")
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return reduce(DataFrame.unionByName, pool.map(compacted, tables.items()))
