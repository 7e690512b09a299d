"""Session-level helpers: working folders for checkpoints, sinks and models.

Jobs that cut lineage, checkpoint a stream or write intermediate tables do so
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
when that setting is absent do they use a folder of the session's warehouse,
which the driver and all executors can reach too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one in the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system (local, HDFS, object store) whether it exists."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jvm_path)) if fs.exists(jvm_path) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which readers see at once or not at all."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(jvm_path, False).close()


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
