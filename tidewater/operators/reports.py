"""The dashboard's reports over the wide table (or its typed extract).

Each report is a hash aggregate, which Spark splits into a map-side partial
aggregate and a final one, so only one row per group and task crosses the
network.  The two table calculations (share, rank) and the report orders run
as windows over the aggregated rows only: one row per payment type, activity
or preference, a number bounded by the lookup tables, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start
from tidewater.operators.filters import bin_measure, filter_members

# The rating-sum report's fixed activity order; other names follow in code-point order.
ACTIVITY_REPORT_ORDER = ["Tur Mangrove", "Snorkeling", "BBQ", "Camping", "Bersepeda"]
# Width of the cost bins the workbook defines on total_biaya.
COST_BIN_SIZE = 284723
HEADLINE_MEASURES = ["jumlah_orang", "rating", "total_biaya"]


def count_by(df: DataFrame, dim: str, counted: str, name: str = "n") -> DataFrame:
    """Non-NULL, non-distinct count of ``counted`` per value of ``dim``.

    A NULL ``dim`` forms its own group; a group whose counted values are all
    NULL gets 0.
    """
    return df.groupBy(dim).agg(F.count(counted).alias(name))


def sort_by_label(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).asc())


def list_rank(col: str, order: list[str]) -> Column:
    """1-based position of the value in ``order``, NULL for values not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return F.nullif(pos, F.lit(0))


def sort_by_list(df: DataFrame, col: str, order: list[str]) -> DataFrame:
    """Fixed order for the listed values, then any other values ascending."""
    return df.orderBy(list_rank(col, order).asc_nulls_last(), F.col(col).asc_nulls_last())


def sort_by_measure(df: DataFrame, dim: str, measure: str) -> DataFrame:
    """Largest measure first, NULL measures last, ties by the dimension."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(dim).asc_nulls_last())


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows for a quick look; ordered only when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the (few, aggregated) rows 1, 2, 3 ... in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def monthly_avg_cost(extract: DataFrame) -> DataFrame:
    """Mean cost per booking month and activity over the typed extract.

    ``month`` is the first day of the booking month (NULL for an unparsed
    date); the mean ignores NULL costs and is NULL when a group has none.
    """
    return (extract
            .groupBy(month_start("tanggal_reservasi").alias("month"), "nama_aktivitas")
            .agg(F.avg("total_biaya").alias("avg_cost")))


def rating_sum_by_activity(wide: DataFrame) -> DataFrame:
    """Sum of ratings per activity, positioned in the report's fixed activity order."""
    sums = wide.groupBy("nama_aktivitas").agg(F.sum("rating").cast("long").alias("rating_sum"))
    return with_position(
        sums,
        list_rank("nama_aktivitas", ACTIVITY_REPORT_ORDER).asc_nulls_last(),
        F.col("nama_aktivitas").asc_nulls_last(),
    )


def rating_avg_by_activity(wide: DataFrame) -> DataFrame:
    """Mean rating per activity with ``position`` 1 for the best-rated one."""
    avgs = wide.groupBy("nama_aktivitas").agg(F.avg("rating").alias("avg_rating"))
    return with_position(avgs, F.col("avg_rating").desc_nulls_last(),
                         F.col("nama_aktivitas").asc_nulls_last())


def headline_totals(wide: DataFrame) -> DataFrame:
    """Sums of party size, rating and cost as three ``(measure, value)`` rows."""
    sums = wide.agg(*[F.sum(m).cast("long").alias(m) for m in HEADLINE_MEASURES])
    return sums.unpivot([], HEADLINE_MEASURES, "measure", "value")


def payment_counts(wide: DataFrame) -> DataFrame:
    return count_by(wide, "jenis_pembayaran", "id_reservasi")


def share_of_counts(counts: DataFrame, dim: str) -> DataFrame:
    """Add each group's share of the total count and its position by ``dim``."""
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.withColumn("share", F.try_divide(F.col("n").cast("double"), total))
    return with_position(shares, F.col(dim).asc_nulls_last())


def payment_share(wide: DataFrame) -> DataFrame:
    """Each payment type's share of wide rows, positioned by payment name."""
    return share_of_counts(payment_counts(wide), "jenis_pembayaran")


def preference_counts(wide: DataFrame) -> DataFrame:
    return count_by(wide, "preferensi", "preferensi")


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add the competition rank (1, 2, 2, 4) of ``n``, largest first.

    Only the distinct values of ``n`` are put in order, and there are far fewer
    of them than groups: a group's rank is one more than the number of groups
    with a larger ``n``.
    """
    larger = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("n").agg(F.count(F.lit(1)).alias("_groups")).select(
        "n", (F.coalesce(F.sum("_groups").over(larger), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, "n").select(*counts.columns, "rank")


def preference_rank(wide: DataFrame) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of how often each preference is named."""
    return rank_counts(preference_counts(wide))


def cost_bin_counts(wide: DataFrame, size: int = COST_BIN_SIZE) -> DataFrame:
    """Wide rows per fixed-width cost bin; NULL costs form the NULL bin."""
    return (wide.groupBy(bin_measure("total_biaya", size).alias("cost_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def column_cardinality(df: DataFrame, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-NULL values per column, one ``(column_name, n)`` row per column.

    The approximate form builds one HyperLogLog sketch per column in a single
    pass (``hll_sketch_agg`` with ``2^lg_config_k`` buckets; relative standard
    error about ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default 14).  Each
    sketch is a single binary buffer, so tasks merge a few kilobytes per
    column whatever the data size.  It sees the values' hashes, as it would leave out
    empty text.  The exact form unpivots every value into
    ``(column, value)`` pairs and de-duplicates them with a map-side partial
    aggregate, so the shuffle carries only distinct pairs instead of expanding
    the table once per distinct aggregate.
    """
    columns = df.columns
    if not exact:
        est = df.agg(*[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), lg_config_k)), F.lit(0))
            .cast("double").alias(c)
            for c in columns
        ])
        return est.unpivot([], columns, "column_name", "n_distinct_approx")
    return exact_distinct_counts([(df, columns)])


def value_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every non-NULL value of the columns as ``(column_name, value)`` text pairs."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("p")).select("p.column_name", "p.value")
    return pairs.filter(F.col("value").isNotNull())


def exact_distinct_counts(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Exact distinct non-NULL values per column over several frames, in one aggregate.

    Each column must come from exactly one frame.  All value pairs meet in one
    de-duplicating aggregate (partial, map-side), so the shuffle carries only
    distinct pairs; columns without any value report 0.
    """
    pairs = None
    names = []
    for df, columns in parts:
        names += columns
        p = value_pairs(df, columns)
        pairs = p if pairs is None else pairs.unionByName(p)
    counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    spark = parts[0][0].sparkSession
    listed = spark.createDataFrame([(c,) for c in names], "column_name string")
    return (listed.join(counted, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


@dataclass(frozen=True)
class ReportFilters:
    """The dashboard's filter state; ``None`` means "all"."""

    activities: list[str] | None = None          # drop-down, applies to every report
    payments: list[str] | None = None            # drop-down, applies to the payment report only
    selected_activities: list[str] | None = None  # picked in the rating-sum report
    selected_payments: list[str] | None = None    # picked in the payment report


def report_suite(extract: DataFrame, filters: ReportFilters = ReportFilters()) -> dict[str, DataFrame]:
    """All six reports under one filter state, honouring each control's scope.

    The activity drop-down filters every report; the payment drop-down only
    the payment report; an activity picked in the rating-sum report filters
    every other report; a payment picked in the payment report filters every
    other report.
    """
    base = filter_members(extract, "nama_aktivitas", filters.activities)

    def picked(df: DataFrame, skip_activity: bool = False, skip_payment: bool = False) -> DataFrame:
        if not skip_activity:
            df = filter_members(df, "nama_aktivitas", filters.selected_activities)
        if not skip_payment:
            df = filter_members(df, "jenis_pembayaran", filters.selected_payments)
        return df

    payments = filter_members(picked(base, skip_payment=True), "jenis_pembayaran", filters.payments)
    return {
        "payment_share": payment_share(payments),
        "monthly_avg_cost": monthly_avg_cost(picked(base)),
        "rating_sum_by_activity": rating_sum_by_activity(picked(base, skip_activity=True)),
        "rating_avg_by_activity": rating_avg_by_activity(picked(base)),
        "headline_totals": headline_totals(picked(base)),
        "preference_rank": preference_rank(picked(base)),
    }


def select_members(extract: DataFrame, col: str, members: Iterable[str]) -> DataFrame:
    """A selection made in one report, as a one-column DataFrame for ``cross_filter``."""
    spark = extract.sparkSession
    return spark.createDataFrame([(m,) for m in members], f"{col} string")

