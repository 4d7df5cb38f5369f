"""Writing tables: gzip Parquet with lower-case names, CSV reports, scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every top-level column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | str | None = None,
    dynamic_partitions: bool = False,
    compression: str = "gzip",
) -> None:
    """Writes gzip Parquet with lower-case column names.

    Overwrites go through Spark's commit protocol, so a rerun replaces the
    output as a whole and a failed run leaves no partial files behind. With
    ``dynamic_partitions`` only the partitions present in ``df`` are replaced.
    A ``rebalance`` hint merges small files before partitioned writes.
    """
    out = lowercase_columns(df)
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    cols = [c.lower() for c in cols]
    if cols:
        out = out.hint("rebalance", *cols)
    writer = out.write.mode(mode).option("compression", compression)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None) -> None:
    """Writes the CSV file ``path`` with a header; a file that is already there is an error.

    The result of a report is small and already aggregated, so one task writes
    it. Spark names its part files itself, so the part is written to a folder
    beside ``path`` and then renamed.
    """
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    parts = f"{path}-{uuid.uuid4().hex}"
    df.withColumnsRenamed(header_names or {}).coalesce(1).write.option("header", True).csv(parts)
    part = files.globStatus(hadoop_path(f"{parts}/part-*"))[0].getPath()
    if not files.rename(part, target):
        raise OSError(f"{part.toString()} could not be renamed to {path}")
    files.delete(hadoop_path(parts), True)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's intermediate tables under ``spark.checkpoint.dir``.

    The checkpoint folder is the shared location the cluster names for
    lineage cuts; a job writes its intermediate tables there so that they
    survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return f"{base.rstrip('/')}/wayfarer/{job}/{uuid.uuid4().hex}"


def finished_parts(spark: SparkSession, path: str, key: str) -> list[str]:
    """The values of the ``key=value`` folders below ``path`` that were written to their end, in order of their text."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{key}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getName().split("=", 1)[1] for mark in found or [])


def cut_lineage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a scratch table and reads it back, cutting its lineage."""
    path = scratch_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
