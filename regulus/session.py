"""Session settings and the shared work folder.

Jobs that write tables, documents or checkpoints do so under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage every executor can
reach). It is read from the session, never invented by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, also registered with the context."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A local-mode session has one machine, so a folder of its own is shared by all tasks.
        import tempfile

        folder = tempfile.mkdtemp(prefix="regulus-")
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/regulus/{purpose}/{uuid.uuid4().hex}"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for (adaptive execution, UTC, no web UI)."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.scheduler.mode": "FAIR",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("regulus")
    for key, value in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class session_conf:
    """Set a runtime SQL setting for the actions run inside the block, then restore it."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.before = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.before is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.before)
        return False


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``regulus`` package importable in Python workers (like ``--py-files``).

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``)
    reference functions of this package. When the package is not installed
    on the cluster, it is zipped once per application into the shared
    folder and added to the context.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    # Hadoop's file systems reach every shared folder that Spark itself can use.
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{shared_folder(spark)}/regulus/packages/{app}/regulus.zip")
    filesystem = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = filesystem.create(path, True)
    out.write(bytearray(packed.getvalue()))
    out.close()
    sc.addPyFile(filesystem.makeQualified(path).toString())
    _SHIPPED.add(app)
