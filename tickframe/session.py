"""Session settings the jobs rely on, and the shared folder for their outputs."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Timestamps are parsed and shown in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by spark.checkpoint.dir.

    Only when a local session names none is a fresh local folder made and
    recorded as the checkpoint folder; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tickframe-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers, once per Spark application.

    Jobs that run Python on executors (Arrow decoders, per-group solves) need
    it there; a cluster normally ships it with --py-files, and this covers
    sessions started without that.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tickframe-pkg-")
    archive = shutil.make_archive(
        os.path.join(folder, "tickframe"), "zip", root_dir=os.path.dirname(package), base_dir="tickframe"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
