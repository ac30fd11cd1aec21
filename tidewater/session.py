"""Where jobs keep stored tables, exports and streaming checkpoints.

A cluster names one shared folder for checkpoints in ``spark.checkpoint.dir``;
jobs that need a writable place (stored target tables, CSV exports, stream
checkpoints) put it under that folder.  ``tidewater.work.dir`` overrides it,
and without either setting the session's warehouse folder is used.  Nothing
here ever writes to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "tidewater.work.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value is None:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder this library writes its tables and checkpoints under."""
    explicit = _conf(spark, WORK_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/tidewater"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/tidewater"


_made_here: set[str] = set()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, named after the job."""
    folder = f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
    _made_here.add(folder)
    return folder


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder inside a run folder that this very process made; anything else is refused."""
    if ".." in folder or not any(folder.startswith(f"{made}/") for made in _made_here):
        raise ValueError(f"not made by this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def job_dir(spark: SparkSession, label: str, data_dir: str) -> str:
    """The one folder of a job that replaces its earlier result for the same data folder."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tables/{label}-{source}"
