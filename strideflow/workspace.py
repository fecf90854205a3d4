"""Where jobs keep models, stream sinks and checkpoints.

Everything a job writes goes below the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a cluster).
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions lacking it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so models, sinks and checkpoints survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strideflow-"))
    return sc.getCheckpointDir()


def dataset_tag(data_dir: str) -> str:
    """A short stable tag for a data folder, used to key saved models."""
    return hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12] \
        if "://" not in data_dir else hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "strideflow", *parts])


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return work_path(spark, kind, f"{name}-{uuid.uuid4().hex[:12]}")


def record_current(spark: SparkSession, name: str, path: str) -> None:
    """Note ``path`` as the current one of its name; earlier notes stay."""
    (spark.createDataFrame([(time.time_ns(), path)], "noted_at long, path string").coalesce(1)
     .write.mode("append").parquet(work_path(spark, "current", name)))


def current_path(spark: SparkSession, name: str) -> str | None:
    """The path last recorded under a name, if any."""
    notes = work_path(spark, "current", name)
    if not path_exists(spark, notes):
        return None
    last = spark.read.schema("noted_at long, path string").parquet(notes).orderBy("noted_at", ascending=False).first()
    return last["path"] if last else None


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder that the caller has just written; False if the target is taken."""
    fs, hpath = _hadoop_path(spark, source)
    other = _hadoop_path(spark, target)[1]
    return not fs.exists(other) and bool(fs.rename(hpath, other))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def refuse_existing(spark: SparkSession, path: str | None) -> None:
    """Fail if something is already at the path that a job is to write."""
    if path and path_exists(spark, path):
        raise FileExistsError(f"there is already something at {path}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
