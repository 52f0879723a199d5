"""Where jobs keep what they write: the shared folder the session names.

Tables, checkpoints and stream progress live under `spark.checkpoint.dir`,
the folder every executor of the cluster can reach. A session that names none
gets the folder `jobs-storage` inside its SQL warehouse, which is shared as
well; the choice never depends on the kind of master.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream progress."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "jobs-storage")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))


def input_tag(spark: SparkSession, *paths: str) -> str:
    """A short stable tag of the inputs, to keep state of different inputs apart.

    Paths are qualified by the file system that holds them, so the tag does not
    depend on the folder a job is started from.
    """
    full = []
    for path in paths:
        p, fs = _fs(spark, path)
        full.append(fs.makeQualified(p).toString())
    return hashlib.sha1("|".join(full).encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of one job over one set of inputs; stable across restarts."""
    return os.path.join(shared_root(spark), "jobs", f"{job}-{input_tag(spark, *inputs)}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a commit record)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()
