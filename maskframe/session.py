"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "maskframe") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, Arrow on, no UI.

    ``master=None`` leaves the master to ``spark-submit`` (the usual case on a cluster).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state on disk, so it may outgrow executor memory.
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, because checkpoints and job state must live on
    storage every executor sees. In local mode an unset value is replaced by a fresh
    temporary folder, which this module remembers for as long as the application runs.
    """
    application = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(application)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS[application] = tempfile.mkdtemp(prefix="maskframe-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Arrow UDFs run in worker processes that may not share the driver's ``sys.path``; the
    package is zipped once and distributed with ``addPyFile``, as on any cluster.
    """
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="maskframe-pkg-")
    archive = os.path.join(out_dir, "maskframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(token)


def python_tasks(spark: SparkSession) -> int:
    """The larger of the shuffle partitions and the cluster's cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread_for_python(df, keys):
    """Hash-repartition rows by ``keys`` before a CPU-heavy Arrow stage.

    Adaptive execution coalesces small shuffles into few tasks, which is right for cheap JVM
    work but starves a stage that spends milliseconds of Python per row. An explicit
    partition count (the larger of the shuffle partitions and the cluster's cores) is kept
    as is; moving a row costs far less than processing it.
    """
    from pyspark.sql import functions as F

    # Partitioning by a hash expression (not the bare keys) keeps the optimizer from treating
    # this as redundant with an upstream aggregate on the same keys and removing it.
    return df.repartition(python_tasks(df.sparkSession), F.xxhash64(*keys))
