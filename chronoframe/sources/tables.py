"""Declared schemas of the logged-signal tables and how to read them.

Every table is plain Parquet, one dataset per name under a root folder. Reads
always go through the declared schema, so no inference job runs and a column of
the wrong type fails instead of silently changing meaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronoframe.sinks.versioned import path_exists

_SAMPLE_KEYS = [
    T.StructField("system", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("seq", T.LongType()),
]
_LOGGED = T.StructField("logged_at", T.TimestampType())

VECTOR_TYPE = T.StructType([T.StructField("elements", T.ArrayType(T.DoubleType()))])

#: Value type of each sample table.
SAMPLE_VALUE_TYPES: dict[str, T.DataType] = {
    "scalar_samples": T.DoubleType(),
    "integer_samples": T.LongType(),
    "state_samples": T.StringType(),
    "vector_samples": VECTOR_TYPE,
}


def _samples(value_type: T.DataType) -> T.StructType:
    return T.StructType(_SAMPLE_KEYS + [T.StructField("value", value_type), _LOGGED])


SCHEMAS: dict[str, T.StructType] = {
    **{name: _samples(vt) for name, vt in SAMPLE_VALUE_TYPES.items()},
    "entity_records": T.StructType(
        [
            T.StructField("system", T.StringType()),
            T.StructField("device", T.StringType()),
            T.StructField("property", T.StringType()),
            T.StructField("ts_ns", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField("cycle", T.StringType()),
            T.StructField("reading", T.DoubleType()),
            T.StructField("status", T.LongType()),
            T.StructField("message", T.StringType()),
            _LOGGED,
        ]
    ),
    "run_log": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("start_ns", T.LongType()),
            T.StructField("end_ns", T.LongType()),
        ]
    ),
    "phase_log": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("phase", T.StringType()),
            T.StructField("start_ns", T.LongType()),
            T.StructField("end_ns", T.LongType()),
        ]
    ),
    "signal_catalog": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("system", T.StringType()),
        ]
    ),
    "signal_groups": T.StructType(
        [
            T.StructField("group_name", T.StringType()),
            T.StructField("variables", T.ArrayType(T.StringType())),
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    p = os.path.join(root, f"{name}.parquet")
    if path_exists(spark, p):
        return p
    return os.path.join(root, name)


def _loose(t: T.DataType) -> T.DataType:
    """A type with all nullability flags set, for comparing stored and declared schemas."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_loose(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_loose(t.keyType), _loose(t.valueType), True)
    return t


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every stored file carries exactly the
    declared columns and types. Only Parquet footers are read."""
    want = {f.name: _loose(f.dataType) for f in schema.fields}
    for file in spark.read.schema(schema).parquet(path).inputFiles():
        got = {f.name: _loose(f.dataType) for f in spark.read.parquet(file).schema.fields}
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        wrong = sorted(n for n in want if n in got and got[n] != want[n])
        if missing or extra or wrong:
            raise SchemaMismatch(
                f"{file}: missing {missing}, unexpected {extra}, wrong type {wrong}"
            )


def read_table(spark: SparkSession, root: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``strict=True`` the stored schema is checked first and a mismatch raises.
    """
    path = table_path(spark, root, name)
    schema = SCHEMAS[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
