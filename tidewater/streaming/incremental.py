"""Wide-table report aggregates maintained incrementally from the fact streams.

The batch reports factorize over reservation ids (see
``tidewater.operators.wide_aggregates``): each side is reduced to per
``(id, keys)`` partial counts and sums, and a report group's value is the sum
over ids of products of those partials.  The streaming form keeps exactly
those partials and updates them per micro-batch:

1. the batch's rows (all three facts, one union stream) become per-side
   ``(id, keys)`` deltas, appended to a partial log bucketed by id as the
   batch's own partition;
2. the log rows of the ids the batch touches (a literal filter for small
   batches, a co-partitioned semi join otherwise) give those ids' partials
   before the batch; adding the deltas gives them after it;
3. the report changes by (contribution after − contribution before) of the
   touched ids only, added to the previous result version, and written as
   the batch's own result version.

No stream-stream join state is kept, nothing is multiplied out for a hot id,
and each batch costs in proportion to the ids it touches.  A replayed batch
reads the log without its own partition and the result version before it,
so it rewrites the same outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidewater.operators.loads import restrict_to_batch
from tidewater.operators.wide_aggregates import ID, SIDES, Key, Measure
from tidewater.sources import stored

SIDE = "_side"
ROWS = "rows"
VERSION = "version"


@dataclass(frozen=True)
class IncrementalReport:
    """Where one incremental report keeps its partial log and result versions."""

    keys: list[Key]
    measures: list[Measure]
    key_types: dict[str, T.DataType]  # Spark type of each key column
    log_path: str
    result_path: str

    def _value_columns(self) -> list[str]:
        cols = ["_n"]
        for m in self.measures:
            cols += [f"_{m.name}_sum", f"_{m.name}_count"]
        return cols

    def shape(self, side: str, rows: DataFrame) -> DataFrame:
        """One side's enriched rows as per-row deltas in the common union shape."""
        cols = [F.lit(side).alias(SIDE), F.col(ID)]
        for k in self.keys:
            value = k.expr if k.side == side else F.lit(None)
            cols.append(value.cast(self.key_types[k.name]).alias(k.name))
        cols.append(F.lit(1).cast("long").alias("_n"))
        for m in self.measures:
            own = m.side == side
            cols.append((m.expr if own else F.lit(None)).cast("long").alias(f"_{m.name}_sum"))
            counted = F.when(m.expr.isNotNull(), 1).otherwise(0) if own else F.lit(0)
            cols.append(counted.cast("long").alias(f"_{m.name}_count"))
        return rows.filter(F.col(ID).isNotNull()).select(*cols)

    def log_schema(self) -> T.StructType:
        fields = [T.StructField(SIDE, T.StringType()), T.StructField(ID, T.StringType())]
        fields += [T.StructField(k.name, self.key_types[k.name]) for k in self.keys]
        fields += [T.StructField(c, T.LongType()) for c in self._value_columns()]
        return T.StructType(fields)

    def log(self) -> stored.StoredTable:
        """The per-batch partial deltas, bucketed by reservation id."""
        return stored.StoredTable(self.log_path, self.log_schema(), bucket_key=ID)

    def _partials(self, rows: DataFrame) -> DataFrame:
        keys = [k.name for k in self.keys]
        aggs = [F.sum("_n").alias("_n")]
        for m in self.measures:
            aggs += [F.sum(f"_{m.name}_sum").alias(f"_{m.name}_sum"),
                     F.sum(f"_{m.name}_count").alias(f"_{m.name}_count")]
        return rows.groupBy(SIDE, ID, *keys).agg(*aggs)

    def _contribution(self, partials: DataFrame) -> DataFrame:
        """Report values of the wide rows these per-id partials make up."""
        sides = {}
        for side in SIDES:
            own_keys = [k.name for k in self.keys if k.side == side]
            cols = [F.col(ID), *own_keys, F.col("_n").alias(f"_n_{side}")]
            for m in self.measures:
                if m.side == side:
                    cols += [F.col(f"_{m.name}_sum"), F.col(f"_{m.name}_count")]
            sides[side] = partials.filter(F.col(SIDE) == side).select(*cols)
        res, act, rev = SIDES
        joined = sides[res].join(sides[act], ID).join(sides[rev], ID)

        def others(side: str) -> Column:
            w = F.lit(1).cast("long")
            for s in SIDES:
                if s != side:
                    w = w * F.col(f"_n_{s}")
            return w

        out = [F.sum(F.col(f"_n_{res}") * F.col(f"_n_{act}") * F.col(f"_n_{rev}")).alias(ROWS)]
        for m in self.measures:
            out += [F.sum(F.coalesce(F.col(f"_{m.name}_sum"), F.lit(0)) * others(m.side))
                    .alias(f"{m.name}_sum"),
                    F.sum(F.col(f"_{m.name}_count") * others(m.side)).alias(f"{m.name}_count")]
        return joined.groupBy(*[k.name for k in self.keys]).agg(*out)

    def _result_columns(self) -> list[str]:
        cols = [ROWS]
        for m in self.measures:
            cols += [f"{m.name}_sum", f"{m.name}_count"]
        return cols

    def previous_result(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The latest result version before ``batch_id`` (empty before the first)."""
        schema = self.result_schema()
        try:
            versions = spark.read.schema(schema).parquet(self.result_path)
        except AnalysisException:  # no version written yet
            return spark.createDataFrame([], schema).drop(VERSION)
        earlier = versions.filter(F.col(VERSION) < batch_id)
        latest = earlier.agg(F.max(VERSION).alias("_latest"))
        return (earlier.join(latest, F.col(VERSION) == F.col("_latest"), "left_semi")
                .drop(VERSION))

    def result_schema(self) -> T.StructType:
        fields = [T.StructField(k.name, self.key_types[k.name]) for k in self.keys]
        fields += [T.StructField(c, T.LongType()) for c in self._result_columns()]
        fields.append(T.StructField(VERSION, T.LongType()))
        return T.StructType(fields)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = f"batch-{batch_id:012d}"
        log = self.log()
        delta = self._partials(batch)
        log.write_load(delta, load_id)
        delta = log.read_load(spark, load_id)
        before = self._partials(restrict_to_batch(log.read(spark, exclude_load=load_id), delta,
                                                  key=ID))
        # The touched ids' partials feed two contributions; keep them in the
        # batch's work folder so the log is read once per batch.
        before_path = f"{self.log_path}_before/{VERSION}={batch_id}"
        before.write.mode("overwrite").parquet(before_path)
        before = spark.read.parquet(before_path)
        after = self._partials(before.unionByName(delta))
        keys = [k.name for k in self.keys]
        parts = [self.previous_result(spark, batch_id).withColumn("_sign", F.lit(1)),
                 self._contribution(after).withColumn("_sign", F.lit(1)),
                 self._contribution(before).withColumn("_sign", F.lit(-1))]
        stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
        summed = stacked.groupBy(*keys).agg(*[
            F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("_sign")).cast("long").alias(c)
            for c in self._result_columns()])
        fixed = [F.col(ROWS)]
        for m in self.measures:
            count = F.col(f"{m.name}_count")
            fixed += [F.when(count > 0, F.col(f"{m.name}_sum")).alias(f"{m.name}_sum"), count]
        result = summed.filter(F.col(ROWS) > 0).select(*keys, *fixed)
        result.write.mode("overwrite").parquet(f"{self.result_path}/{VERSION}={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest result version."""
        return self.previous_result(spark, 1 << 62)


def run_incremental(report: IncrementalReport, sides: dict[str, DataFrame], checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``report`` from enriched side streams keyed by side name."""
    report.log().ensure(sides[SIDES[0]].sparkSession)
    stream = None
    for side in SIDES:
        shaped = report.shape(side, sides[side])
        stream = shaped if stream is None else stream.unionByName(shaped)
    writer = (stream.writeStream.foreachBatch(report.apply_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
