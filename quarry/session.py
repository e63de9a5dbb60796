"""Session-level helpers: where jobs keep their stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and cut lineages all live below it, so
    they survive the loss of any executor. On a cluster the setting is read,
    never invented: a session without it is a configuration error. A
    local-mode session without it gets a fresh scratch folder on the
    SparkContext, which every later call then reads back.
    """
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not base and context.master.startswith("local"):
        # A single-machine session has no other machine to share with.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = context.getCheckpointDir()
    if not base:
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a shared folder before running jobs that store tables"
        )
    if context.getCheckpointDir() is None:
        # Iterative learners checkpoint their RDDs here.
        context.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs below the shared folder."""
    from quarry import __version__

    return "/".join([shared_dir(spark), "quarry", __version__, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder (one per call)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def files_state(spark: SparkSession, path: str) -> str:
    """The size, number and latest change of the files of a table, on any file system.

    Stores kept for an input are named by this, so that results of an older
    state of the input are never taken for those of the present one.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return ""
    summary = fs.getContentSummary(jvm_path)
    changed = max((f.getModificationTime() for f in fs.listStatus(jvm_path)), default=0)
    return f"{summary.getLength()}:{summary.getFileCount()}:{changed}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as tables written by Spark are."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path)) and bool(fs.getFileStatus(jvm_path).isDirectory())


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n of folders ``<prefix><n>`` in ``path`` that a Spark job has written to its end."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(jvm_path) if f.isDirectory()]
    return [int(n[len(prefix):]) for n in names if n.startswith(prefix) and path_exists(spark, f"{path}/{n}/_SUCCESS")]
