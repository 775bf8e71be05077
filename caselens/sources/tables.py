"""Reading the Parquet tables a job works on, and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The table of parsed application records and the raw extract tables.
APPLICATIONS = "applications"
APPLICATION_LINES = "application_lines"
RUN_REQUESTS = "run_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; later projections and filters prune the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write reports or cut lineage put their files under it. A local
    session that names none gets a fresh local folder, set as its checkpoint
    folder so the rest of the run uses it consistently; a cluster session that
    names none is an error, since a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder on shared storage: jobs write reports, "
            "checkpoints and streaming state there, and every executor must reach it"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caselens-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for ``job`` under the shared folder.

    The same job name gives the same folder, so a rerun replaces its output;
    ``fresh=True`` gives a new folder for this run only.
    """
    base = os.path.join(shared_dir(spark), "caselens", job)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and were written to their end, in order of their paths.

    Spark marks a folder with ``_SUCCESS`` once all of its files are in place, so
    a write that stopped part-way is never taken. The list is empty if nothing has
    been written yet; any other failure of the file system is raised.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def newest_complete(spark: SparkSession, pattern: str) -> str | None:
    """The last of :func:`complete_folders`, or None."""
    return next(reversed(complete_folders(spark, pattern)), None)


def set_aside_earlier(spark: SparkSession, folder: str, version: str) -> None:
    """Leave ``version=<version>`` as the one version that a plain read of ``folder`` gives.

    Older versions written to their end move to ``<folder>/_earlier``, since Spark
    skips names that start with an underscore. A stop part-way leaves some of
    them in place until the next write; nothing is deleted.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = folder.rstrip("/")
    older = [f for f in complete_folders(spark, f"{root}/version=*") if f.rsplit("version=", 1)[1] < version]
    if older:
        files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path(f"{root}/_earlier"))
        for found in older:
            files.rename(path(found), path(f"{root}/_earlier/{found.rsplit('/', 1)[1]}"))
