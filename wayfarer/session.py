"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, Arrow batches for the Python stages.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "gzip",
}


def build_session(master: str | None = None, app_name: str = "wayfarer", **conf) -> SparkSession:
    """A session with :data:`DEFAULTS` plus ``conf`` (dots written as ``__``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers.

    The package folder is zipped into ``spark.checkpoint.dir`` (a location
    every node can read) and added with ``addPyFile``; done once per session.
    """
    import os
    import shutil
    import tempfile
    import uuid

    sc = spark.sparkContext
    if getattr(sc, "_wayfarer_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    tmp = tempfile.mkdtemp(prefix="wayfarer-pkg-")
    archive = shutil.make_archive(os.path.join(tmp, "wayfarer"), "zip", os.path.dirname(pkg_dir), "wayfarer")
    base = spark.conf.get("spark.checkpoint.dir", None)
    target = archive
    if base and base.startswith("/"):
        dest = os.path.join(base, "wayfarer-pkg", uuid.uuid4().hex)
        os.makedirs(dest, exist_ok=True)
        target = shutil.copy(archive, os.path.join(dest, "wayfarer.zip"))
    sc.addPyFile(target)
    sc._wayfarer_shipped = True
