"""Fixed-step resampling of long samples.

Buckets are anchored at a given instant, numbered from 0 and stamped at their
centre, all in integer nanoseconds. Empty buckets give no row. The aggregates are
ordinary Spark aggregates. Removing re-deliveries shuffles the samples once, dealt by all
their columns, so that a busy variable or a long bucket never lands in one task; after
that only one small row per (key, bucket) and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoframe.functions.time import bucket_centre, bucket_of, parse_step
from chronoframe.functions.values import nan_to_null
from chronoframe.operators.dedupe import distinct_samples


def in_range(ts: Union[str, Column], t0: int, t1: int, *, closed: bool = False) -> Column:
    """``t0 <= ts < t1``, or ``t0 <= ts <= t1`` with ``closed=True``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(t0)) & ((c <= F.lit(t1)) if closed else (c < F.lit(t1)))


def with_bucket(
    df: DataFrame, anchor: Union[int, str], step, *, time_col: str = "ts_ns"
) -> DataFrame:
    """Add ``bucket`` (floor of the offset from ``anchor`` in steps)."""
    step_ns = parse_step(step)
    anchor_c = anchor if isinstance(anchor, int) else F.col(anchor)
    return df.withColumn("bucket", bucket_of(time_col, anchor_c, step_ns))


def resample_mean(
    samples: DataFrame,
    t0: int,
    t1: int,
    step,
    *,
    keys: Sequence[str] = ("system", "variable"),
    value: str = "value",
    mean_col: str = "mean_value",
    count_col: str = "n_values",
    anchor: Optional[int] = None,
    dedupe: bool = True,
    rows_col: Optional[str] = None,
) -> DataFrame:
    """Mean and count of non-null values per key per bucket over ``[t0, t1)``.

    NaN counts as missing; Infinity is a value. Repeated ``seq`` counts once;
    re-logged samples at one instant all count. Strings are rejected. With
    ``rows_col`` the number of samples, null values included, is added too.
    """
    vt = samples.schema[value].dataType
    if not isinstance(vt, T.NumericType):
        raise TypeError(f"only numeric values can be resampled, not {vt.simpleString()}")
    step_ns = parse_step(step)
    anchor = t0 if anchor is None else anchor
    keys = list(keys)
    rows = samples.where(in_range("ts_ns", t0, t1)).select(
        *keys, "ts_ns", "seq", nan_to_null(F.col(value).cast("double")).alias("_v")
    )
    if dedupe:
        rows = distinct_samples(rows)
    rows = rows.withColumn("bucket", bucket_of("ts_ns", anchor, step_ns))
    aggs = [F.avg("_v").alias(mean_col), F.count("_v").alias(count_col)]
    if rows_col:
        aggs.append(F.count(F.lit(1)).alias(rows_col))
    out = rows.groupBy(*keys, "bucket").agg(*aggs)
    return out.select(
        *keys,
        "bucket",
        bucket_centre("bucket", anchor, step_ns).alias("ts_ns"),
        mean_col,
        count_col,
        *([rows_col] if rows_col else []),
    )


def _vector_rows(samples: DataFrame, t0: int, t1: int, keys: list[str], dedupe: bool) -> DataFrame:
    rows = samples.where(in_range("ts_ns", t0, t1)).select(
        *keys, "ts_ns", "seq", F.col("value.elements").alias("_e")
    )
    rows = rows.where(F.col("_e").isNotNull())
    if dedupe:
        rows = distinct_samples(rows)
    return rows


def resample_vector_first(
    samples: DataFrame,
    t0: int,
    t1: int,
    step,
    *,
    keys: Sequence[str] = ("system", "variable"),
    dedupe: bool = True,
) -> DataFrame:
    """The earliest vector (smallest ``(ts_ns, seq)``) per key per bucket, unchanged."""
    step_ns = parse_step(step)
    keys = list(keys)
    rows = _vector_rows(samples, t0, t1, keys, dedupe).withColumn(
        "bucket", bucket_of("ts_ns", t0, step_ns)
    )
    out = rows.groupBy(*keys, "bucket").agg(
        F.min_by("_e", F.struct("ts_ns", "seq")).alias("elements")
    )
    return out.select(
        *keys, "bucket", bucket_centre("bucket", t0, step_ns).alias("ts_ns"), "elements"
    )


def mean_vectors(rows: DataFrame, group: Sequence[str], elements: str = "_e") -> DataFrame:
    """Element-wise mean of the arrays in each group, tolerating ragged lengths.

    The result is as long as the longest array; position ``i`` averages the
    non-null, non-NaN ``i``-th elements of the arrays that have one (null if none).
    ``n_vectors`` counts the arrays, empty ones included.

    Arrays are exploded to (group, position) and averaged there, so the
    aggregation is partial and distributed; only one mean per position is
    gathered back per group, which is bounded by the vector length.
    """
    group = list(group)
    exploded = rows.select(*group, F.posexplode_outer(elements).alias("_pos", "_x"))
    per_pos = exploded.groupBy(*group, "_pos").agg(
        F.avg(nan_to_null("_x")).alias("_m"), F.count(F.lit(1)).alias("_n")
    )
    nested = per_pos.groupBy(*group).agg(
        F.array_sort(
            F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_m")))
        ).alias("_pm"),
        F.sum(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.col("_n"))).alias(
            "n_vectors"
        ),
    )
    return nested.select(
        *group, F.transform("_pm", lambda s: s["_m"]).alias("elements"), "n_vectors"
    )


def resample_vector_mean(
    samples: DataFrame,
    t0: int,
    t1: int,
    step,
    *,
    keys: Sequence[str] = ("system", "variable"),
    dedupe: bool = True,
) -> DataFrame:
    """Element-wise mean vector per key per bucket (see :func:`mean_vectors`)."""
    step_ns = parse_step(step)
    keys = list(keys)
    rows = _vector_rows(samples, t0, t1, keys, dedupe).withColumn(
        "bucket", bucket_of("ts_ns", t0, step_ns)
    )
    out = mean_vectors(rows, [*keys, "bucket"])
    return out.select(
        *keys,
        "bucket",
        bucket_centre("bucket", t0, step_ns).alias("ts_ns"),
        "elements",
        "n_vectors",
    )
