"""File-system helpers that work on any Hadoop file system (HDFS, S3, local).

Jobs that write folders use the shared folder named by the session setting
``spark.checkpoint.dir``; a cluster sets it to storage that every executor
sees.  Only a local session without that setting gets a scratch folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder written by Spark holds its _SUCCESS marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder; on HDFS this is an atomic metadata operation."""
    p_src, fs = _hadoop_path(spark, src)
    p_dst, _ = _hadoop_path(spark, dst)
    parent = p_dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p_src, p_dst):
        raise OSError(f"could not move {src} to {dst}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a few lines of metadata) without running a Spark job."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text_file``."""
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and materialized intermediates.

    Read from the session setting ``spark.checkpoint.dir``, else from the
    checkpoint folder the application registered on its SparkContext.  A local
    session with neither gets a new scratch folder, registered as its
    checkpoint folder; a cluster session with neither is an error, since a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/staylens/{job}-{uuid.uuid4().hex[:12]}"
