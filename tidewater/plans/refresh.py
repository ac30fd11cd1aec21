"""Keep the stored bookings, and everything made from them, up to date as files come in.

Both jobs load the three incoming fact files into their stored tables first.
:func:`extend_wide` then adds to the stored wide table what the load brings;
:func:`refresh` rebuilds it from everything stored, masks it, checks it and backs
it up.

A job notes every step that it has finished.  Started again after a stop, it
takes up the load that it left unfinished, under the same id, and goes on after
the last finished step; the step that was cut short writes its part anew in place
of what it had written, so no row is stored twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import enrich, loads
from tidewater.operators.privacy import mask_phones
from tidewater.operators.quality import wide_checks
from tidewater.plans import publish
from tidewater.plans.loads import (
    INGEST_ACTIVITIES_SQL,
    INGEST_RESERVATIONS_SQL,
    INGEST_REVIEWS_SQL,
    SEED_LOAD,
    load_all_facts,
    new_load_id,
    seed_targets,
)
from tidewater.plans.wide_sql import wide_sql
from tidewater.session import new_run_dir
from tidewater.sources.files import backup_table
from tidewater.sources.journal import Journal
from tidewater.sources.stored import LOAD_COLUMN, StoredTable, overwrite_buckets, overwrite_table, read_buckets
from tidewater.sources.tables import BookingTables, read_lookups, table_path


@dataclass(frozen=True)
class BookingStore:
    """The folder in which stored tables, their wide table and its copies live."""

    folder: str

    def fact(self, spec: loads.FactSpec) -> StoredTable:
        return StoredTable(f"{self.folder}/facts/{spec.name}", spec.schema)

    @property
    def wide_loads(self) -> StoredTable:
        """The wide table as it grows, one part per load."""
        return StoredTable(f"{self.folder}/data_final_loads", schemas.WIDE)

    @property
    def wide(self) -> str:
        """The wide table as it is rebuilt."""
        return f"{self.folder}/data_final"

    @property
    def masked(self) -> str:
        return f"{self.folder}/data_final_masked"

    @property
    def checks(self) -> str:
        return f"{self.folder}/checks"

    @property
    def backup(self) -> str:
        return f"{self.folder}/data_final_backup"

    def tables(self, spark: SparkSession, lookups: tuple[DataFrame, DataFrame, DataFrame],
               of_load: str | None = None, but_load: str | None = None) -> BookingTables:
        """Everything stored, or only what one load inserted, or all but that."""
        def rows(spec: loads.FactSpec) -> DataFrame:
            table = self.fact(spec)
            table.ensure(spark)
            return table.read(spark, exclude_load=but_load) if of_load is None else table.read_load(spark, of_load)

        return BookingTables(*map(rows, loads.FACTS), *lookups)


def run_steps(spark: SparkSession, journal: Journal, steps: dict[str, Callable[[str], object]],
              begin: Callable[[], str] = new_load_id) -> str:
    """Run the steps, each given the load's id (or whatever ``begin`` settles), and return that.

    An unfinished load is taken up where it stopped; otherwise a new one starts.
    """
    load_id = journal.last(spark, "started")
    if load_id is None or load_id == journal.last(spark, "finished"):
        load_id = begin()
        journal.add(spark, "started", load_id)
    for name, step in steps.items():
        if journal.last(spark, name) != load_id:
            step(load_id)
            journal.add(spark, name, load_id)
    journal.add(spark, "finished", load_id)
    return load_id


def _load_facts(spark: SparkSession, incoming: dict[str, str], store: BookingStore) -> Callable[[str], object]:
    return lambda load_id: load_all_facts(spark, incoming, f"{store.folder}/facts", f"{store.folder}/work", load_id)


def extend_wide(spark: SparkSession, incoming: dict[str, str], lookups: tuple[DataFrame, DataFrame, DataFrame],
                store: BookingStore) -> DataFrame:
    """Load the files and add to the stored wide table the rows that the load brings; returns those rows."""
    wide = store.wide_loads
    wide.ensure(spark)

    def add(load_id: str) -> None:
        wide.write_load(enrich.added_wide_rows(store.tables(spark, lookups, but_load=load_id),
                                               store.tables(spark, lookups, of_load=load_id)), load_id)

    load_id = run_steps(spark, Journal(f"{store.folder}/extend_steps"),
                        {"facts": _load_facts(spark, incoming, store), "wide": add})
    return wide.read_load(spark, load_id)


def refresh(spark: SparkSession, incoming: dict[str, str], lookups: tuple[DataFrame, DataFrame, DataFrame],
            store: BookingStore) -> DataFrame:
    """Load the files, then rebuild, mask, check and back up the wide table; returns the masked wide rows.

    Rows that fail a check are counted in the check report and stay.
    """
    def stored_wide() -> DataFrame:
        return read_buckets(spark, store.wide, schemas.WIDE)

    def rebuild_wide(load_id: str) -> None:
        buckets = StoredTable(store.masked, schemas.WIDE).bucket_count(spark)
        overwrite_buckets(enrich.wide_table(store.tables(spark, lookups)), store.wide, buckets)

    run_steps(spark, Journal(f"{store.folder}/refresh_steps"), {
        "facts": _load_facts(spark, incoming, store),
        "wide": rebuild_wide,
        "masked": lambda load_id: publish.append_new_rows(mask_phones(stored_wide()), store.masked, load_id),
        "checks": lambda load_id: overwrite_table(
            wide_checks(stored_wide()).withColumn(LOAD_COLUMN, F.lit(load_id)), store.checks),
        "backup": lambda load_id: backup_table(stored_wide(), store.backup, "gzip"),
    })
    return mask_phones(stored_wide())


_STORED_SQL = ",\n".join(
    f"all_{spec.name} AS (SELECT * FROM {spec.name}_db UNION ALL SELECT * FROM ({inserted}))"
    for spec, inserted in zip(loads.FACTS, (INGEST_RESERVATIONS_SQL, INGEST_ACTIVITIES_SQL, INGEST_REVIEWS_SQL)))
_WIDE_ALL_SQL = f"WITH {_STORED_SQL},\n" + wide_sql("wide", *(f"all_{spec.name}" for spec in loads.FACTS))
EXTEND_WIDE_TABLE_SQL = (_WIDE_ALL_SQL + ",\n" + wide_sql("before", *(f"{spec.name}_db" for spec in loads.FACTS))
                         + "\nSELECT * FROM wide EXCEPT ALL SELECT * FROM before")
REFRESH_BOOKINGS_SQL = _WIDE_ALL_SQL + publish.MASKED_WIDE_SELECT_SQL


def _incoming(base_dir: str) -> dict[str, str]:
    return {spec.name: table_path(base_dir, spec.name) for spec in loads.FACTS}


def extend_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming files over what is stored and return the wide rows that this adds."""
    store = BookingStore(new_run_dir(spark, "extend_wide_table"))
    lookups = read_lookups(spark, base_dir)
    seed_targets(spark, base_dir, f"{store.folder}/facts", loads.FACTS)
    store.wide_loads.ensure(spark)
    store.wide_loads.write_load(enrich.wide_table(store.tables(spark, lookups)), SEED_LOAD)
    return extend_wide(spark, _incoming(base_dir), lookups, store)


def refresh_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the incoming files over what is stored and bring the wide table and all its copies up to date."""
    store = BookingStore(new_run_dir(spark, "refresh_bookings"))
    seed_targets(spark, base_dir, f"{store.folder}/facts", loads.FACTS)
    return refresh(spark, _incoming(base_dir), read_lookups(spark, base_dir), store)
