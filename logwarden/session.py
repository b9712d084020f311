"""Session settings the library is designed around.

Users on a cluster normally already have a session; :func:`configure` only
adds the settings the operators rely on, and :func:`work_root` resolves the
shared folder used for streaming checkpoints and materialised stages.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that make results independent of the machine and keep plans lean.
RECOMMENDED_CONF = {
    # Calendar arithmetic (days, hours) is defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions and turn joins into broadcasts once a side is known
    # to be small from real shuffle statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # RocksDB keeps large streaming state (join buffers, open windows)
    # off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "logwarden",
            shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_CONF`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised stages.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session (``local[...]`` master) without that setting gets a fresh
    temporary folder of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and materialised stages")
    root = tempfile.mkdtemp(prefix="logwarden-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run.

    The folder is deleted when the session's process ends.
    """
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    fs, folder = _fs_status(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed by Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly distributed) file system."""
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stage(df, name: str):
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Used where several branches of a plan read the same derived rows: each
    branch then scans the (small, columnar) stage instead of recomputing it
    from the raw input, and the lineage is cut at the stage, so a lost
    executor never forces a rerun of the raw scan.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
