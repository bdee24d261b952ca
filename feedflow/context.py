"""Where jobs keep their scratch state: checkpoints, staged folders, written tables.

Jobs never use a machine-local temporary folder on a cluster. They use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode (tests, laptops) does a job create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the master is local, a fresh private folder is made,
    registered as the session's checkpoint directory and returned. On a cluster a missing
    setting is an error, because executors cannot share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    master = spark.conf.get("spark.master", "")
    if not root:
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="feedflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints into spark.checkpoint.dir itself.
        context = None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job.

    The path is only named here; writers create it. Every run gets its own folder, so a new
    checkpoint is never paired with an old output folder.
    """
    return f"{work_root(spark)}/feedflow/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Path by which a stream reads one Parquet table, stored as one file or as a folder.

    A file stream takes a folder or a pattern, never a single file, so the last letter is
    given as a pattern that only it matches."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of the tables folder, spread over the cluster's cores."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def spread(df):
    """Spread a scan that has fewer input partitions than the cluster has cores.

    A small table stored as a single row group is read by one task, which would then do all
    the per-row text work alone; a round-robin repartition spreads it. Large inputs already
    have many more splits than cores and are returned untouched (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Remote (Spark Connect) sessions expose no partition counts; leave the scan as is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def checkpointed(df):
    """Reliably checkpoint a DataFrame to the shared checkpoint folder and return it.

    Used to cut long lineages (iterative jobs) and to reuse a result without recomputing it;
    a lost executor then recomputes nothing before the checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
