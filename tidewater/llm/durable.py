"""Cut lineage through files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_root


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the session's checkpoint folder and read it from there.

    The folder is ``spark.checkpoint.dir``; where a session has none, one is
    set under the library's work folder.
    """
    spark: SparkSession = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None and not context.getConf().get("spark.checkpoint.dir"):
        context.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return df.checkpoint()
