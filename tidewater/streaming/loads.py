"""Insert-only loads from arriving files, one micro-batch at a time.

Each micro-batch is judged with the batch load's rules against the stored
table, which already holds every row inserted by earlier batches, so rows
are judged in arrival order.  Only stored rows sharing a reservation id with
the batch take part, read from the bucketed stored table without shuffling
it.  A batch writes its inserted and quarantined rows into folders named after its batch id with ``overwrite``; if the query
stops after writing but before committing, the replayed batch excludes its
own folder when judging and rewrites the same rows, so nothing is inserted
twice and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import loads
from tidewater.sources import stored
from tidewater.sources.files import ORDER_COLUMN

STREAM_LOAD_PREFIX = "stream"


def batch_load_id(name: str, batch_id: int) -> str:
    return f"{STREAM_LOAD_PREFIX}-{name}-{batch_id:012d}"


def ingest_stream(rows: DataFrame, spec: loads.FactSpec, target: str, quarantine: str,
                  checkpoint: str, name: str = "main", available_now: bool = True,
                  judged: str | None = None) -> StreamingQuery:
    """Start loading a fact stream (lower-case columns plus ``_ord``) into ``target``.

    Each batch's judged rows are written under ``judged`` (default: beside the
    quarantine folder) and read back, so the insert never reads the table it
    replaces a partition of.
    """
    judged = judged or quarantine.rstrip("/") + "_judged"
    spark = rows.sparkSession
    table = stored.StoredTable(target, spec.schema)
    table.ensure(spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(name, batch_id)
        position = F.coalesce(F.col(ORDER_COLUMN)["pos"], F.monotonically_increasing_id())
        batch = batch.withColumn(ORDER_COLUMN, F.col(ORDER_COLUMN).withField("pos", position)).persist()
        nearby = loads.restrict_to_batch(table.read(batch.sparkSession, exclude_load=load_id), batch)
        judged_path = f"{judged}/{stored.LOAD_COLUMN}={load_id}"
        try:
            loads.judge(batch, nearby, spec).versions.write.mode("overwrite").parquet(judged_path)
        finally:
            batch.unpersist()
        outcome = loads.Judgement(batch.sparkSession.read.parquet(judged_path), spec)
        table.write_load(outcome.inserted(), load_id)
        outcome.quarantined().write.mode("overwrite").parquet(
            f"{quarantine}/{stored.LOAD_COLUMN}={load_id}")

    writer = rows.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
