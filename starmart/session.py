"""Session-level helpers: shared storage locations and size-checked broadcasts.

The library never changes the caller's session settings.  It reads the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the directory set with
``SparkContext.setCheckpointDir``) for lineage cuts and for the output of jobs
run from table folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Setting read for the root of job outputs when a caller wants them elsewhere
# than under the checkpoint folder.
OUTPUT_DIR_CONF = "spark.starmart.output.dir"

# Largest row count of a side that joins may broadcast, unless the caller sets
# ``spark.starmart.broadcast.maxRows``.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Files that a task of a partitioned write may keep open.
OPEN_FILES = 100


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.starmart.output.dir`` or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/starmart"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder name for one run of job ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def unsorted_writes(spark: SparkSession) -> SparkSession:
    """A session like the caller's, in which partitioned writes don't sort their rows first.

    That sort takes memory which grows with a task's rows.  Here a task keeps
    the files of up to ``OPEN_FILES`` partitions open instead, and sorts only
    the rows that are left if it has more.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    return own


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.starmart.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side's measured row count is within the limit.

    ``n_rows`` is a count already known to the caller; otherwise the side is
    counted here (one job over a small, usually materialised table).  Above the
    limit the side is returned unchanged and Spark plans a shuffled join, which
    adaptive execution may still turn into a broadcast at run time.
    """
    spark = df.sparkSession
    if n_rows is None:
        n_rows = df.count()
    if n_rows <= broadcast_limit(spark):
        return F.broadcast(df)
    return df
