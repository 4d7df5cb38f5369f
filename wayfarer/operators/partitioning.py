"""Partition helpers for the Python stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

SPREAD_BYTES = 16 << 20  # estimated size of a task's share of a large table


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition, so that all cores share work that is long for each row.

    The number of a scan's partitions doesn't show how its rows are dealt out: files
    are split by size, but one task reads a whole row group, and the other splits of a
    file with one large row group are empty. There are as many partitions as cores, and
    more for large tables, up to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    cores = min_partitions or spark.sparkContext.defaultParallelism
    # a size that Spark doesn't know counts as very large
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(max(cores, min(size // SPREAD_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))))
