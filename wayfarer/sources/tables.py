"""Reading tables: named Parquet tables, raw map dumps and snapshot partitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Path of a named table under a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


# Declared schemas of the raw map dumps: strings are still UTF-8 bytes.
_RAW_TAGS = T.ArrayType(
    T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
)
_RAW_SHARED = [
    T.StructField("id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("user_sid", T.BinaryType()),
    T.StructField("tags", _RAW_TAGS),
]
RAW_NODE_SCHEMA = T.StructType(
    _RAW_SHARED + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)
RAW_WAY_SCHEMA = T.StructType(
    _RAW_SHARED
    + [
        T.StructField(
            "nodes",
            T.ArrayType(T.StructType([T.StructField("index", T.IntegerType()), T.StructField("nodeId", T.LongType())])),
        )
    ]
)
RAW_RELATION_SCHEMA = T.StructType(
    _RAW_SHARED
    + [
        T.StructField(
            "members",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("role", T.BinaryType()),
                        T.StructField("type", T.BinaryType()),
                    ]
                )
            ),
        )
    ]
)
RAW_SCHEMAS = {"node": RAW_NODE_SCHEMA, "way": RAW_WAY_SCHEMA, "relation": RAW_RELATION_SCHEMA}


def _same_types(actual: T.DataType, declared: T.DataType) -> bool:
    """Type equality that ignores nullability and field-name case."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType) or len(actual.fields) != len(declared.fields):
            return False
        return all(
            a.name.lower() == d.name.lower() and _same_types(a.dataType, d.dataType)
            for a, d in zip(actual.fields, declared.fields)
        )
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_types(actual.elementType, declared.elementType)
    if isinstance(declared, T.MapType):
        return (
            isinstance(actual, T.MapType)
            and _same_types(actual.keyType, declared.keyType)
            and _same_types(actual.valueType, declared.valueType)
        )
    return type(actual) is type(declared)


def read_osm_raw(spark: SparkSession, path: str, element: str) -> DataFrame:
    """Reads a raw map dump (``node``, ``way`` or ``relation``) with its declared schema.

    The file's own schema must match the declaration column for column; a
    different type anywhere is an error raised before any row is read.
    """
    declared = RAW_SCHEMAS[element]
    found = spark.read.parquet(path).schema
    by_name = {f.name.lower(): f for f in found.fields}
    for field in declared.fields:
        other = by_name.get(field.name.lower())
        if other is None or not _same_types(other.dataType, field.dataType):
            raise TypeError(
                f"raw {element} dump {path}: column {field.name} should be {field.dataType.simpleString()}, "
                f"found {other.dataType.simpleString() if other else 'nothing'}"
            )
    return spark.read.schema(declared).parquet(path)
