"""Scans of logged samples and entity records by name pattern, keys and time.

Every filter here is a plain column predicate on a Parquet scan, so Catalyst
pushes the time range, equalities and prefix patterns into the reader and
prunes the columns nobody asks for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import to_ns
from chronoframe.functions.values import all_like, like_any, nan_to_null
from chronoframe.operators.align import WideColumn, selection, stack, typed
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.sources.tables import read_table

#: Sample table holding each value kind.
KIND_TABLES = {
    "double": "scalar_samples",
    "long": "integer_samples",
    "string": "state_samples",
    "vector": "vector_samples",
}


def _range(t0, t1, closed: bool):
    a, b = to_ns(t0), to_ns(t1)
    if not a < b:
        raise ValueError(f"time range must have t0 < t1, got {a} and {b}")
    ts = F.col("ts_ns")
    return (ts >= F.lit(a)) & ((ts <= F.lit(b)) if closed else (ts < F.lit(b)))


def scan_variables(
    samples: DataFrame,
    patterns: Sequence[str],
    t0,
    t1,
    *,
    system: Optional[str] = "MAIN",
    closed: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """Samples of ``system`` (all systems when None) whose variable matches any
    LIKE pattern, with ``t0 <= ts_ns <= t1`` (``< t1`` when ``closed=False``).

    Re-deliveries are dropped and NaN values become null.
    """
    if isinstance(patterns, str) or not patterns:
        raise ValueError("patterns must be a non-empty list of strings")
    cond = like_any("variable", patterns) & _range(t0, t1, closed)
    if system is not None:
        cond = cond & (F.col("system") == F.lit(system))
    rows = samples.where(cond)
    if dedupe:
        rows = distinct_samples(rows)
    cols = [c for c in rows.columns if c != "logged_at"]
    if "value" in rows.columns and dict(rows.dtypes)["value"] == "double":
        return rows.select(*[nan_to_null("value").alias("value") if c == "value" else c for c in cols])
    return rows.select(*cols)


def scan_entities(
    records: DataFrame,
    selectors: Sequence[Mapping[str, str]],
    t0,
    t1,
    *,
    closed: bool = True,
    exact: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Entity records matching any selector. A selector maps key columns to LIKE
    patterns that must all match (``exact=True`` compares for equality instead)."""
    if not selectors or isinstance(selectors, Mapping):
        raise ValueError("selectors must be a non-empty list of mappings")
    conds = []
    for sel in selectors:
        if not sel:
            raise ValueError("a selector needs at least one key")
        if exact:
            c = None
            for k, v in sel.items():
                e = F.col(k) == F.lit(v)
                c = e if c is None else c & e
            conds.append(c)
        else:
            conds.append(all_like(sel.items()))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    rows = records.where(cond & _range(t0, t1, closed))
    if dedupe:
        rows = distinct_samples(rows)
    return rows.drop("logged_at")


def typed_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All samples of one value kind in the typed long layout, NaN as null."""
    value = {"double": nan_to_null("value"), "vector": F.col("value.elements")}.get(kind, F.col("value"))
    return typed(read_table(spark, root, KIND_TABLES[kind]), kind, value)


def typed_samples(
    spark: SparkSession,
    root: str,
    columns: Sequence[WideColumn],
    *,
    t0: Optional[int] = None,
    t1: Optional[int] = None,
    closed: bool = False,
) -> DataFrame:
    """Samples of the given columns' variables from the table of each value kind,
    stacked into the typed long layout (NaN as null), optionally time-bounded."""
    frames = []
    for kind in KIND_TABLES:
        cols = [c for c in columns if c.kind == kind]
        if not cols:
            continue
        df = typed_table(spark, root, kind).where(selection(cols))
        if t0 is not None or t1 is not None:
            lo = F.col("ts_ns") >= F.lit(t0) if t0 is not None else F.lit(True)
            hi = (
                (F.col("ts_ns") <= F.lit(t1)) if closed else (F.col("ts_ns") < F.lit(t1))
            ) if t1 is not None else F.lit(True)
            df = df.where(lo & hi)
        frames.append(df)
    return stack(frames)
