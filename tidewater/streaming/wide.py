"""The wide booking table maintained from three fact streams.

Reservations and activities meet their (static, broadcast) lookups as they
arrive; the two stream-stream inner joins on ``id_reservasi`` keep every row
in state and emit each matching reservation × activity × review exactly
once, whichever side arrives last.  The output is append-only, so it goes to
a Parquet file sink whose metadata log makes the table exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater import schemas
from tidewater.operators import enrich
from tidewater.operators.privacy import mask_phones
from tidewater.sources.tables import BookingTables


def wide_stream(reservations: DataFrame, activities: DataFrame, reviews: DataFrame,
                profiles: DataFrame, catalogue: DataFrame, payments: DataFrame) -> DataFrame:
    """Streaming wide rows from streaming facts (lower-case columns) and static lookups."""
    tables = BookingTables(
        reservations=reservations.select(*schemas.RESERVATIONS.fieldNames()),
        activities=activities.select(*schemas.ACTIVITIES.fieldNames()),
        reviews=reviews.select(*schemas.REVIEWS.fieldNames()),
        profiles=profiles, catalogue=catalogue, payments=payments,
    )
    return enrich.wide_table(tables)


def append_to_table(rows: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once across restarts."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def masked_stream(wide: DataFrame) -> DataFrame:
    """Wide rows with phones masked, for the masked table."""
    return mask_phones(wide)
