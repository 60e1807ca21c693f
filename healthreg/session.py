"""Session helpers: a tuned builder and the shared folder jobs keep state in."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from measured sizes
# (broadcasting only sides that really are small) and splits skewed partitions,
# which matters because one hospital holds a large share of all assignments.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # large scan splits and post-shuffle partitions of about 256 MiB keep task
    # counts manageable on very large inputs; AQE merges smaller ones
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "healthreg", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables, manifests and default outputs there,
    because on a cluster it is the one location every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return qualified(spark, base).rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme. A path without one belongs to Spark's default
    file system, which Python code in tasks cannot know."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).makeQualified(p).toString()


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Default folder for a job's outputs and bookkeeping over input ``root``.

    The folder name includes a digest of the input location so that runs over
    different inputs never see each other's progress records.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/healthreg/{job}/{digest}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks on executors.

    Jobs that run Python inside tasks (opening ZIP archives) call this. It
    zips the package once per session into the shared checkpoint folder
    (named by a digest of its contents, so changed code ships as a new file)
    and registers it with ``addPyFile``. With the package already installed
    on the cluster or passed with ``--py-files`` this is harmless.
    """
    from healthreg.sources.zipmembers import open_destination

    sc = spark.sparkContext
    if getattr(sc, "_healthreg_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in sorted(os.walk(package_dir)):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/healthreg/pyfiles/healthreg-{digest}.zip"
    filesystem, path = open_destination(target)
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path) as out:
            out.write(data)
    sc.addPyFile(target)
    sc._healthreg_shipped = True
