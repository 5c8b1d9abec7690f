"""Shared scratch space for stateful jobs.

Scratch copies, validated results and job-owned tables live under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors, so results survive a lost executor. Each run takes its own
subfolder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (a single machine, as in tests) gets
    a fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    root = sc.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            # DataFrame.checkpoint() writes to the context's folder: make it the named one.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="paymart-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run of one job."""
    return f"{checkpoint_root(spark)}/paymart/{purpose}-{uuid.uuid4().hex}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never an input path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]
