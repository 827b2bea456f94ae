"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    Adaptive query execution is on so shuffle partition counts and skewed joins are re-planned
    at run time; the web UI is off. On a cluster pass ``master=None`` and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or one set with
    ``setCheckpointDir``). Only a local session without that setting gets a fresh temporary
    folder, which is then registered as its checkpoint folder; a cluster session without it is
    an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir(folder) checkpoints into folder/<uuid>; the shared folder is its parent
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="staylens-")
    sc.setCheckpointDir(folder)
    return folder


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever store holds it. Callers pass only folders that they made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def data_fingerprint(spark: SparkSession, path: str, *params: str) -> str:
    """Short hash identifying input files by path, size and modification time, and parameters.

    Artifacts derived from an input (clean tables, fitted models) are stored under this key so
    that a later job on the same input reuses them and a changed input never does. Spark lists the
    files, so this holds for any store it can read; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", F.col("modificationTime").cast("double").alias("time")).collect())
    digest = hashlib.sha1("\n".join(params).encode())
    for f in sorted(files):
        digest.update(f"{f.path}:{f.length}:{f.time}".encode())
    return digest.hexdigest()[:16]
