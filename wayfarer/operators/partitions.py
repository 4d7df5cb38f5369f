"""Snapshot partitions: pick one, pick the latest, report the greatest value.

A snapshot table is stored partitioned by its load date (``dt=YYYY-MM-DD``
folders); filtering on the partition column with a literal lets Spark prune
the scan to that folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_partitioned_by(df: DataFrame, column: str) -> bool:
    """True when the files behind ``df`` sit in ``column=value`` folders."""
    files = df.inputFiles()
    return bool(files) and all(f"/{column}=" in f for f in files)


def _literal(df: DataFrame, column: str, value):
    if not isinstance(value, (_dt.date, _dt.datetime)):
        value = str(value)
    return F.lit(value).cast(df.schema[column].dataType)


def filter_partition(df: DataFrame, column: str, value, require_partitioned: bool = True) -> DataFrame:
    """Rows of the partition ``column = value``; the literal filter prunes the scan.

    With ``require_partitioned`` a source not partitioned by ``column`` is an
    error. A value matching no partition gives an empty result.
    """
    if require_partitioned and not is_partitioned_by(df, column):
        raise ValueError(f"source is not partitioned by {column}")
    return df.filter(F.col(column) == _literal(df, column, value))


def greatest_value(df: DataFrame, column: str):
    """The greatest value of ``column`` (one small aggregate job)."""
    return df.agg(F.max(column)).first()[0]


def max_partition(df: DataFrame, column: str) -> DataFrame:
    """One row, ``max_value``: the greatest partition value as text."""
    return df.agg(F.max(column).cast("string").alias("max_value"))


def latest_partition(df: DataFrame, column: str, require_partitioned: bool = True) -> DataFrame:
    """Rows of the greatest partition.

    The greatest value is found first and fed back as a literal, so the main
    scan reads only that partition.
    """
    if require_partitioned and not is_partitioned_by(df, column):
        raise ValueError(f"source is not partitioned by {column}")
    top = greatest_value(df.select(column), column)
    if top is None:
        return df.limit(0)
    return df.filter(F.col(column) == F.lit(top))
