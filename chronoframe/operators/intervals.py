"""Interval joins: tagging instants with the run or phase interval they fall in.

Spark has no range join strategy: a bare ``ts BETWEEN start AND end`` condition
becomes a nested-loop join. Here every interval is exploded into the fixed time
blocks it overlaps, every point gets its block, and the two sides meet on an
equality of block numbers, after which the exact bounds are applied. The
exploded interval table is small (intervals times blocks per interval), so Spark
broadcasts it when its size allows and otherwise runs a sort-merge join on the
block, where adaptive execution splits a hot block.

An open interval (null end) reaches every later point. Points after the block of
the newest interval start are folded into that block, so open intervals need no
artificial end.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_HOUR, floor_div

DEFAULT_INTERVAL_BLOCK_NS = 6 * NS_PER_HOUR


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    point_time: str = "ts_ns",
    start: str = "start_ns",
    end: str = "end_ns",
    closed_end: bool = False,
    block_ns: int = DEFAULT_INTERVAL_BLOCK_NS,
    how: str = "inner",
    newest: Optional[int] = None,
) -> DataFrame:
    """Join each point to every interval containing it.

    Bounds are ``[start, end)`` by default and ``[start, end]`` with
    ``closed_end=True``; a null ``end`` is unbounded above. ``how`` is ``'inner'``
    (points outside every interval are dropped) or ``'left'`` (kept with null
    interval columns). Interval columns must not clash with point columns. ``newest``
    is an instant at or after every interval start; without it a small job finds one.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    clash = (set(points.columns) & set(intervals.columns)) - set()
    if clash:
        raise ValueError(f"point and interval columns clash: {sorted(clash)}")
    ivl = intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    # Newest block in which any interval starts: the last block worth keying on.
    # Any bound at or above it gives the same result (points and open intervals
    # are both capped at it), so it is taken over every start, without the end
    # check: the bound then needs the start column only, and Spark prunes
    # whatever computes the ends (for validity intervals, a whole carry).
    if newest is not None:
        last_block = newest // block_ns
    else:
        last_block = intervals.agg(F.max(floor_div(start, block_ns)).alias("b")).first()["b"]
    if last_block is None:
        empty = points.join(intervals, F.lit(False), how)
        return empty
    first_b = floor_div(start, block_ns)
    last_b = F.least(
        F.coalesce(floor_div(end, block_ns), F.lit(last_block)), F.lit(last_block)
    )
    exploded = ivl.withColumn("_iblk", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))))
    pts = points.withColumn("_pblk", F.least(floor_div(point_time, block_ns), F.lit(last_block)))
    t = F.col(point_time)
    upper = (t <= F.col(end)) if closed_end else (t < F.col(end))
    cond = (F.col("_pblk") == F.col("_iblk")) & (t >= F.col(start)) & (F.col(end).isNull() | upper)
    joined = pts.join(exploded, cond, how)
    return joined.drop("_pblk", "_iblk")


def next_mark(points: DataFrame, marks: DataFrame, *, number: str, point_time: str = "ts_ns") -> DataFrame:
    """Add column ``number``: which of the ``marks`` is the first at or after each point.

    ``marks`` is a small table of instants ``_at`` numbered ``_no`` from 1 in order of
    time. Null after the last mark."""
    w = Window.orderBy("_no")
    after = marks.select(
        (F.col("_at") + 1).alias("_from"), (F.lead("_at").over(w) + 1).alias("_to"), F.lead("_no").over(w).alias(number), F.lit(True).alias("_past")
    )
    placed = interval_join(points, after, point_time=point_time, start="_from", end="_to", how="left")
    return placed.withColumn(number, F.when(F.col("_past").isNull(), 1).otherwise(F.col(number))).drop("_from", "_to", "_past")


def run_of_points(
    points: DataFrame,
    runs: DataFrame,
    *,
    columns: Sequence[str] = ("run_id",),
    point_time: str = "ts_ns",
    how: str = "inner",
    block_ns: int = DEFAULT_INTERVAL_BLOCK_NS,
) -> DataFrame:
    """Tag points with the interval of ``runs`` (``run_id, start_ns, end_ns``)
    holding them, keeping only the given interval columns."""
    ivl = runs.select(*columns, F.col("start_ns").alias("_is"), F.col("end_ns").alias("_ie"))
    out = interval_join(points, ivl, point_time=point_time, start="_is", end="_ie", how=how, block_ns=block_ns)
    return out.drop("_is", "_ie")
