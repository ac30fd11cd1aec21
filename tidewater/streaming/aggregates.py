"""Report aggregates kept current over streaming rows.

Aggregation state is one row per group (activity, payment type, month and
activity, or a single row), so it stays small however much data arrives.  No
watermark is set: a late 2023 booking still updates its own month.  Each
micro-batch replaces the small result table whole (complete mode through
``foreachBatch``), so a replayed batch rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import month_start, parse_day_first
from tidewater.operators.filters import negative_or_null
from tidewater.operators.quality import report_rows
from tidewater.operators.reports import share_of_counts


def rating_by_activity(wide: DataFrame) -> DataFrame:
    return wide.groupBy("nama_aktivitas").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").cast("long").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )


def payment_counts(wide: DataFrame) -> DataFrame:
    return wide.groupBy("jenis_pembayaran").agg(F.count(F.lit(1)).alias("n"))


def payment_share_result(counts: DataFrame) -> DataFrame:
    """Shares and positions over the current per-payment counts (a handful of rows)."""
    return share_of_counts(counts, "jenis_pembayaran")


def monthly_avg_cost(wide: DataFrame) -> DataFrame:
    month = month_start(parse_day_first("tanggal_reservasi"))
    return (wide.groupBy(month.alias("month"), "nama_aktivitas")
            .agg(F.avg("total_biaya").alias("avg_cost")))


def date_failures(dates: DataFrame) -> DataFrame:
    """Per table: rows, NULL dates and non-NULL dates that are not strict ``dd/MM/yy``.

    ``dates`` holds ``table_name`` and ``date`` text, one row per fact row.
    """
    return dates.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("date").isNotNull() & parse_day_first("date").isNull()).alias("bad_dates"),
    )


QUALITY_RULES = ["null_phone", "bad_cost"]


def quality_counts(reservations: DataFrame) -> DataFrame:
    return reservations.agg(
        F.count_if(F.col("nomor_telepon").isNull()).alias("null_phone"),
        F.count_if(negative_or_null("total_biaya")).alias("bad_cost"),
    )


def quality_result(counts: DataFrame) -> DataFrame:
    return report_rows(counts, QUALITY_RULES)


def keep_result(aggregate: DataFrame, result_path: str, checkpoint: str,
                finish: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing ``result_path`` each batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.write.mode("overwrite").parquet(result_path)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
