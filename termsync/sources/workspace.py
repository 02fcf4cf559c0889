"""Locate the shared folder that jobs use for checkpoints and written tables.

On a cluster every executor must see what a job writes, so jobs never fall back to a
machine-local temporary folder: they use the folder the session names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import contextlib
import contextvars
import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


LOCAL_DIR_ENV = "TERMSYNC_LOCAL_DIR"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A missing setting is an error.  Only sessions with a ``local`` master, where all
    executors share one machine, may name the folder by the environment variable
    ``TERMSYNC_LOCAL_DIR`` instead.
    """
    path = None
    context = None
    try:
        context = spark.sparkContext
        path = context.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    local_dir = os.environ.get(LOCAL_DIR_ENV)
    if not path and local_dir and context is not None and context.master.split("[")[0] == "local":
        context.setCheckpointDir(local_dir)
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "termsync needs a shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can read and write"
        )
    return str(path).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/termsync/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


_made_here: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("termsync_made_here", default=None)


@contextlib.contextmanager
def intermediate_folders():
    """Collect the folders :func:`materialize` creates inside the block."""
    made: list[str] = []
    token = _made_here.set(made)
    try:
        yield made
    finally:
        _made_here.reset(token)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders this process created (never call it with a path from input)."""
    context = spark.sparkContext
    jvm = context._jvm
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared folder and read it
    back, cutting its lineage.

    Compared with ``DataFrame.checkpoint`` this is one job instead of two (no second
    pass to write the checkpoint), the data is compressed and columnar, and later
    reads only load the columns they use.  The folder is on shared storage, so the
    result survives the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    made = _made_here.get()
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
