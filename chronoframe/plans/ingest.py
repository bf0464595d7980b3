"""Ingestion of raw logged files into clean, day-partitioned tables.

Each job reads its table with the declared schema (a stored schema that differs
fails the job before any data is read), sets rows that break basic rules aside
in a quarantine output with the reason, removes re-deliveries (rows sharing a
``seq``) and writes the clean rows partitioned by the UTC day of ``ts_ns``.

Outputs are versioned (:mod:`chronoframe.sinks.versioned`): a rerun commits a new
version that replaces the previous one for readers, so reruns never duplicate
rows and no existing file is touched.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import ns_to_date
from chronoframe.functions.values import elements_nan_to_null, nan_to_null
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.plans import params as P
from chronoframe.sinks.versioned import read_current, write_version
from chronoframe.sources.tables import read_table

CLEAN = "clean"
QUARANTINE = "quarantine"


def rejection_reason(required: Sequence[str], t0: int, t1: int) -> Column:
    """Why a row is rejected, or null for a good row: a required column is null,
    or ``ts_ns`` lies outside ``[t0, t1)``."""
    reason = None
    for c in required:
        r = F.when(F.col(c).isNull(), F.lit(f"{c} is null"))
        reason = r if reason is None else F.coalesce(reason, r)
    span = F.when(
        (F.col("ts_ns") < F.lit(t0)) | (F.col("ts_ns") >= F.lit(t1)),
        F.lit("ts_ns outside the logging span"),
    )
    return F.coalesce(reason, span) if reason is not None else span


def _ingest(
    spark: SparkSession,
    root: str,
    out: str,
    table: str,
    required: Sequence[str],
    clean_columns: Sequence[Column],
    t0: int,
    t1: int,
) -> DataFrame:
    raw = read_table(spark, root, table, strict=True)
    staged = raw.withColumn("reason", rejection_reason(required, t0, t1))
    bad = staged.where(F.col("reason").isNotNull())
    write_version(bad, os.path.join(out, QUARANTINE))
    good = distinct_samples(staged.where(F.col("reason").isNull()).drop("reason"))
    clean = good.select(*clean_columns, ns_to_date("ts_ns").alias("day"))
    write_version(clean, os.path.join(out, CLEAN), partition_by=["day"])
    return read_current(spark, os.path.join(out, CLEAN))


def ingest_samples(
    spark: SparkSession, root: str, out: str, *, t0: int = P.SPAN_T0, t1: int = P.SPAN_T1
) -> DataFrame:
    """Clean scalar samples: one row per ``seq`` of the good rows, NaN as null,
    re-logged samples all kept, plus the UTC ``day``. Returns the clean table."""
    cols = [F.col(c) for c in ("system", "variable", "ts_ns", "seq")] + [
        nan_to_null("value").alias("value"),
        F.col("logged_at"),
    ]
    out_df = _ingest(spark, root, out, "scalar_samples", ("system", "variable", "ts_ns", "seq"), cols, t0, t1)
    return out_df.select("system", "variable", "ts_ns", "seq", "value", "logged_at", "day")


def ingest_entity_records(
    spark: SparkSession, root: str, out: str, *, t0: int = P.SPAN_T0, t1: int = P.SPAN_T1
) -> DataFrame:
    """Clean entity records: one row per ``seq`` of the records with all keys
    present and a valid time; readings with NaN become null, text is unchanged."""
    keys = ("system", "device", "property", "ts_ns", "seq")
    cols = [F.col(c) for c in keys] + [
        F.col("cycle"),
        nan_to_null("reading").alias("reading"),
        F.col("status"),
        F.col("message"),
        F.col("logged_at"),
    ]
    out_df = _ingest(spark, root, out, "entity_records", keys, cols, t0, t1)
    return out_df.select(*keys, "cycle", "reading", "status", "message", "logged_at", "day")


def usual_lengths(vectors: DataFrame) -> DataFrame:
    """Most frequent non-null vector length per (system, variable), ties going to
    the larger length. Aggregated per (variable, length) first, so the result is
    small whatever the number of samples."""
    counts = (
        vectors.where(F.col("n_elements").isNotNull())
        .groupBy("system", "variable", "n_elements")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy("system", "variable").agg(
        F.max_by("n_elements", F.struct("_n", "n_elements")).alias("_usual")
    )


def ingest_vector_samples(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean vector samples as plain arrays (NaN elements as null), with their
    length and a flag for lengths that depart from the variable's usual one."""
    raw = read_table(spark, root, "vector_samples", strict=True)
    rows = distinct_samples(raw).select(
        "system",
        "variable",
        "ts_ns",
        "seq",
        elements_nan_to_null("value.elements").alias("elements"),
        "logged_at",
    )
    rows = rows.withColumn("n_elements", F.when(F.col("elements").isNotNull(), F.size("elements")))
    flagged = rows.join(usual_lengths(rows), ["system", "variable"], "left").select(
        "system",
        "variable",
        "ts_ns",
        "seq",
        "elements",
        "n_elements",
        F.when(F.col("n_elements").isNotNull(), F.col("n_elements") != F.col("_usual")).alias("ragged"),
        "logged_at",
        ns_to_date("ts_ns").alias("day"),
    )
    write_version(flagged, os.path.join(out, CLEAN), partition_by=["day"])
    return read_current(spark, os.path.join(out, CLEAN)).select(
        "system", "variable", "ts_ns", "seq", "elements", "n_elements", "ragged", "logged_at"
    )


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rows set aside by the last ingestion into ``out``, with the reason."""
    return read_current(spark, os.path.join(out, QUARANTINE))


SAMPLES_INGEST_SQL = """
SELECT DISTINCT system, variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       logged_at, (to_timestamp(ts_ns // 1000000000) AT TIME ZONE 'UTC')::DATE AS day
FROM scalar_samples
WHERE system IS NOT NULL AND variable IS NOT NULL AND ts_ns IS NOT NULL AND seq IS NOT NULL
  AND ts_ns >= 1772409600000000000 AND ts_ns < 1774828800000000000
"""

ENTITY_RECORDS_INGEST_SQL = """
SELECT DISTINCT system, device, property, ts_ns, seq, cycle,
       CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading, status, message, logged_at,
       (to_timestamp(ts_ns // 1000000000) AT TIME ZONE 'UTC')::DATE AS day
FROM entity_records
WHERE system IS NOT NULL AND device IS NOT NULL AND property IS NOT NULL AND ts_ns IS NOT NULL
  AND seq IS NOT NULL AND ts_ns >= 1772409600000000000 AND ts_ns < 1774828800000000000
"""

VECTOR_SAMPLES_INGEST_SQL = """
WITH v AS (SELECT DISTINCT system, variable, ts_ns, seq,
             list_transform(value.elements, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS elements,
             logged_at FROM vector_samples),
l AS (SELECT system, variable, len(elements) AS n, count(*) AS c FROM v WHERE elements IS NOT NULL GROUP BY ALL),
u AS (SELECT system, variable, arg_max(n, (c, n)) AS usual FROM l GROUP BY ALL)
SELECT v.system, v.variable, v.ts_ns, v.seq, v.elements, len(v.elements)::INTEGER AS n_elements,
       CASE WHEN v.elements IS NULL THEN NULL ELSE len(v.elements) <> u.usual END AS ragged, v.logged_at
FROM v LEFT JOIN u USING (system, variable)
"""
