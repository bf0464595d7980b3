"""Carrying values along a timeline: forward fill, backward fill, interpolation.

A timeline often has no partition key (a facility-wide frame) and one key can
hold a large share of all rows, so a plain window over the whole timeline would
run in one task. Instead the timeline is cut into fixed time *blocks*:

1. each row gets ``block = floor(ts / block_ns)``;
2. each (key, block) is reduced to its last known value per column, an
   aggregate that is combined map-side, so only one row per block and task is
   shuffled;
3. that small per-block table is carried across blocks with a window;
4. it is joined to the rows on (key, block), and one ordinary window per
   (key, block) carries values inside the block, falling back to the value
   carried in from earlier blocks.

The rows go through one shuffle and one sort, and the block size never changes
the result, only how the work is cut. Backward filling uses the same machinery
in descending order, which keeps every window frame ``UNBOUNDED PRECEDING ..
CURRENT ROW`` (an ``UNBOUNDED FOLLOWING`` frame is quadratic).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_HOUR, floor_div
from chronoframe.functions.values import lerp, lerp_arrays

#: Default block length: one hour of timeline per window partition.
DEFAULT_BLOCK_NS = NS_PER_HOUR

BLOCK = "_blk"


@dataclass(frozen=True)
class Carry:
    """Fill ``out`` from ``src``: the nearest non-null value of ``src`` at or
    before each row (``reverse=False``) or at or after it (``reverse=True``).
    With ``strict=True`` the row itself is excluded."""

    src: str
    out: str
    reverse: bool = False
    strict: bool = False


def carry(
    frame: DataFrame,
    specs: Sequence[Carry],
    *,
    order: Sequence[str] = ("ts_ns",),
    partition_by: Sequence[str] = (),
    time_col: str = "ts_ns",
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Apply every :class:`Carry` in one blocked pass (see the module docstring).

    ``order`` must be a total order within each key for the result to be
    deterministic, e.g. ``(ts_ns,)`` on a frame with one row per instant or
    ``(ts_ns, seq)`` on raw samples. Columns ``out`` are added or replaced.
    """
    specs = list(specs)
    if not specs:
        return frame
    if block_ns <= 0:
        raise ValueError("block_ns must be positive")
    keys = list(partition_by)
    order = list(order)
    f = frame if BLOCK in frame.columns else frame.withColumn(BLOCK, floor_div(time_col, block_ns))

    def win(reverse: bool, strict: bool):
        o = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
        return (
            Window.partitionBy(*keys, BLOCK)
            .orderBy(*o)
            .rowsBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
        )

    # Last known value of each block in the direction of travel, straight from
    # the rows: a partial aggregate before the shuffle, never a second pass over
    # windowed rows.
    order_key = F.struct(*[F.col(c) for c in order])
    sum_names = [f"_block{i}" for i in range(len(specs))]
    summary_aggs = []
    for s, sn in zip(specs, sum_names):
        pick = F.min_by if s.reverse else F.max_by
        summary_aggs.append(pick(F.col(s.src), F.when(F.col(s.src).isNotNull(), order_key)).alias(sn))
    summary = f.groupBy(*keys, BLOCK).agg(*summary_aggs)

    carried_names = [f"_carried{i}" for i in range(len(specs))]
    carried_cols = []
    for s, sn, cn in zip(specs, sum_names, carried_names):
        w = (
            Window.partitionBy(*keys)
            .orderBy(F.col(BLOCK).desc() if s.reverse else F.col(BLOCK).asc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried_cols.append(F.last(F.col(sn), ignorenulls=True).over(w).alias(cn))
    carried = summary.select(*keys, BLOCK, *carried_cols)

    # The join is on (key, block), the window's partitioning, so a shuffled join
    # leaves the rows partitioned for the window and a broadcast one adds nothing.
    joined = f.join(carried, on=[*keys, BLOCK], how="left")
    outs = {
        s.out: F.coalesce(F.last(F.col(s.src), ignorenulls=True).over(win(s.reverse, s.strict)), F.col(cn))
        for s, cn in zip(specs, carried_names)
    }
    keep = [c for c in f.columns if c not in outs]
    return joined.select(*keep, *[v.alias(k) for k, v in outs.items()])


def forward_fill(frame: DataFrame, columns: Sequence[str], **kw) -> DataFrame:
    """Replace each column by its latest non-null value at or before the row.
    Leading gaps stay null."""
    return _drop_block(carry(frame, [Carry(c, c) for c in columns], **kw), frame)


def backward_fill(frame: DataFrame, columns: Sequence[str], **kw) -> DataFrame:
    """Replace each column by its earliest non-null value at or after the row;
    trailing gaps then take the latest value before them."""
    tmp = [(c, f"_bf_{i}") for i, c in enumerate(columns)]
    specs = [Carry(c, t, reverse=True) for c, t in tmp] + [Carry(c, f"{t}_ff") for c, t in tmp]
    out = carry(frame, specs, **kw)
    repl = {c: F.coalesce(F.col(t), F.col(f"{t}_ff")) for c, t in tmp}
    return out.select(*[repl.get(c, F.col(c)).alias(c) for c in frame.columns])


def _drop_block(out: DataFrame, original: DataFrame) -> DataFrame:
    cols = [c for c in original.columns]
    return out.select(*cols)


def _known(value: str, time_col: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(F.col(time_col).alias("t"), F.col(value).alias("y")))


def interpolate(
    frame: DataFrame,
    columns: Sequence[str],
    *,
    vector_columns: Sequence[str] = (),
    time_col: str = "ts_ns",
    order: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Linear interpolation in time of the null cells of each column.

    Known cells are kept. A null between known points ``(t0, y0)`` and
    ``(t1, y1)`` becomes ``y0 + (y1 - y0) * (t - t0) / (t1 - t0)``; before the first
    or after the last known point it stays null. Array columns in
    ``vector_columns`` are blended element by element and stay null when the two
    neighbours differ in length.
    """
    allcols = list(columns) + list(vector_columns)
    order = list(order) if order else [time_col]
    staged = frame.select("*", *[_known(c, time_col).alias(f"_k_{i}") for i, c in enumerate(allcols)])
    specs = []
    for i in range(len(allcols)):
        specs.append(Carry(f"_k_{i}", f"_prev_{i}"))
        specs.append(Carry(f"_k_{i}", f"_next_{i}", reverse=True))
    carried = carry(
        staged, specs, order=order, partition_by=partition_by, time_col=time_col, block_ns=block_ns
    )
    t = F.col(time_col)
    outs = []
    for i, c in enumerate(allcols):
        p, n = F.col(f"_prev_{i}"), F.col(f"_next_{i}")
        if c in vector_columns:
            blend = lerp_arrays(p["y"], n["y"], p["t"], n["t"], t)
        else:
            blend = lerp(p["y"], n["y"], p["t"], n["t"], t)
        filled = F.when(
            F.col(c).isNotNull(), F.col(c)
        ).when(p.isNotNull() & n.isNotNull(), blend)
        outs.append(filled.alias(c))
    return carried.select(*[x for x in frame.columns if x not in allcols], *outs).select(*frame.columns)
