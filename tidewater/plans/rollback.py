"""Take back the latest loads after a wrong delivery.

All tables of a :class:`BookingStore` keep their rows by load, the wide table
included: a wide row belongs to the latest load among its reservation, activity
and review.  Taking back loads therefore rewrites nothing.  Which loads go is
settled and noted first, so a rollback that was stopped ends with the same loads
when it is run again.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import enrich, loads
from tidewater.operators.privacy import mask_phones
from tidewater.plans.refresh import BookingStore, run_steps
from tidewater.plans.wide_sql import wide_sql
from tidewater.session import new_run_dir
from tidewater.sources.journal import Journal
from tidewater.sources.stored import LOAD_COLUMN, StoredTable
from tidewater.sources.tables import BookingTables, read_lookups, read_table

LOADS_TAKEN_BACK = 5
QUARANTINE = "table_name string, reason string, row_text string"


def tables_by_load(spark: SparkSession, store: BookingStore) -> dict[str, StoredTable]:
    """Every table of the store that loads add to."""
    quarantine = spark.createDataFrame([], QUARANTINE).schema
    return {spec.name: store.fact(spec) for spec in loads.FACTS} | {
        "wide": store.wide_loads, "masked": StoredTable(store.masked, schemas.WIDE),
        "quarantine": StoredTable(f"{store.folder}/quarantine", quarantine, bucket_key="row_text")}


def latest_loads(spark: SparkSession, tables: dict[str, StoredTable], number: int) -> list[str]:
    """The ``number`` latest numbered loads that stored fact rows, and any later ones that only set rows aside."""
    def ids(names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            tables[name].read_all(spark).select(F.col(LOAD_COLUMN).cast("long").alias("id")).distinct()
            for name in names]).distinct()

    newest = ids([spec.name for spec in loads.FACTS]).orderBy(F.col("id").desc()).limit(number)
    lowest = newest.agg(F.min("id")).first()[0]
    return [] if lowest is None else [str(row.id) for row in ids(list(tables)).where(F.col("id") >= lowest).collect()]


def roll_back(spark: SparkSession, store: BookingStore, number: int = LOADS_TAKEN_BACK) -> DataFrame:
    """Take the latest loads out of all tables of the store; returns the wide rows that disappear."""
    tables = tables_by_load(spark, store)
    for table in tables.values():
        table.ensure(spark)
    gone = run_steps(
        spark, Journal(f"{store.folder}/rollback_steps"),
        {name: lambda ids, table=table: table.take_back(spark, json.loads(ids)) for name, table in tables.items()},
        begin=lambda: json.dumps(sorted(latest_loads(spark, tables, number))))
    return store.wide_loads.read_taken_back(spark, json.loads(gone))


_LOAD_IDS_SQL = " UNION ".join(f"SELECT load_id FROM {spec.name}_loads" for spec in loads.FACTS)
_KEPT_SQL = ",\n".join(f"kept_{spec.name} AS (SELECT * FROM {spec.name}_loads WHERE load_id < (SELECT min(load_id) FROM newest))"
                       for spec in loads.FACTS)
ROLL_BACK_LOADS_SQL = (
    f"WITH newest AS (SELECT load_id FROM ({_LOAD_IDS_SQL}) ORDER BY load_id DESC LIMIT {LOADS_TAKEN_BACK}),\n{_KEPT_SQL},\n"
    + wide_sql("wide", *(f"{spec.name}_loads" for spec in loads.FACTS)) + ",\n"
    + wide_sql("kept", *(f"kept_{spec.name}" for spec in loads.FACTS))
    + "\nSELECT * FROM wide EXCEPT ALL SELECT * FROM kept")


def restore_store(spark: SparkSession, base_dir: str, store: BookingStore) -> None:
    """Fill the store with all past loads and the wide, masked and quarantined rows that each of them brought."""
    tables = tables_by_load(spark, store)
    facts = {spec.name: read_table(spark, base_dir, f"{spec.name}_loads") for spec in loads.FACTS}
    wide = enrich.wide_table_by_load(BookingTables(*facts.values(), *read_lookups(spark, base_dir)))

    def fill(name: str, rows: DataFrame) -> None:
        tables[name].write_merged(rows.withColumn(LOAD_COLUMN, F.col(LOAD_COLUMN).cast("string")))

    def fill_wide() -> None:
        fill("wide", wide)
        fill("masked", mask_phones(tables["wide"].read_all(spark)))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        steps = [pool.submit(fill_wide), pool.submit(fill, "quarantine", read_table(spark, base_dir, "load_quarantine")),
                 *[pool.submit(fill, name, rows) for name, rows in facts.items()]]
        for step in steps:
            step.result()


def roll_back_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take back the five latest loads; returns the wide rows that disappear with them."""
    store = BookingStore(new_run_dir(spark, "roll_back_loads"))
    restore_store(spark, base_dir, store)
    return roll_back(spark, store)
