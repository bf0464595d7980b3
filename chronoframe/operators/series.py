"""Per-variable series operators: first/last rows, validity intervals, thinning
and gap filling of individual samples.

All of them work per (system, variable) in time order. One variable can hold a
large share of all rows, so none of them puts a whole variable into one window
partition: ordered work is cut into time blocks (see
:mod:`chronoframe.operators.fill`) or reduced per block first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_DAY, floor_div
from chronoframe.functions.values import lerp_arrays
from chronoframe.operators.fill import DEFAULT_BLOCK_NS, Carry, carry

_TWO_53 = 1 << 53


def head_tail(
    samples: DataFrame,
    n: int,
    *,
    keys: Sequence[str] = ("system", "variable"),
    order: Sequence[str] = ("ts_ns", "seq"),
    block_ns: int = NS_PER_DAY,
) -> DataFrame:
    """The ``n`` earliest (``which='first'``) and ``n`` latest (``which='last'``)
    rows per key, ranked from 1 at the respective end.

    Each end is ranked for itself and in two steps: the ``n`` candidates of every (key, block)
    first, where Spark drops all other rows before it shuffles them, then those few per key.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    keys = list(keys)
    blocked = samples.withColumn("_hb", floor_div(order[0], block_ns))

    def end(which: str, direction) -> DataFrame:
        def nearest(rows: DataFrame, group: list[str]) -> DataFrame:
            ordered = Window.partitionBy(*group).orderBy(*[direction(c) for c in order])
            return rows.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= n)

        found = nearest(nearest(blocked, [*keys, "_hb"]).drop("rank"), keys)
        return found.select(*samples.columns, F.lit(which).alias("which"), F.col("rank").cast("int").alias("rank"))

    return end("first", F.asc).unionByName(end("last", F.desc))


def validity_intervals(
    samples: DataFrame,
    *,
    keys: Sequence[str] = ("system", "variable"),
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Each sample holds from its ``ts_ns`` until the next sample of its key by
    ``(ts_ns, seq)``: adds ``start_ns`` and ``end_ns`` (null for the last)."""
    staged = samples.withColumn("_t", F.col("ts_ns"))
    out = carry(
        staged,
        [Carry("_t", "end_ns", reverse=True, strict=True)],
        order=("ts_ns", "seq"),
        partition_by=keys,
        block_ns=block_ns,
    )
    return out.withColumn("start_ns", F.col("ts_ns")).drop("_t", "_blk")


def keep_fraction(df: DataFrame, fraction: float, seed: int, *, key: str = "seq") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of ``key``: reproducible for a seed whatever the partitioning,
    and copies of a row (same key) are kept or dropped together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_TWO_53)).cast("double") / float(_TWO_53)
    return df.where(u < F.lit(fraction))


def interpolate_missing_vectors(
    samples: DataFrame,
    *,
    keys: Sequence[str] = ("system", "variable"),
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Fill each sample whose ``elements`` is null from its neighbours.

    ``samples`` has ``keys``, ``ts_ns``, ``seq`` and ``elements``. The neighbours
    are the nearest samples of the same key with non-null elements strictly
    before and strictly after the sample's instant (by ``(ts_ns, seq)``); the
    result blends them element by element (:func:`lerp_arrays`). Returns only the
    filled samples.
    """
    keys = list(keys)
    known = F.col("elements").isNotNull()
    per_t = samples.groupBy(*keys, "ts_ns").agg(
        F.max_by("elements", F.when(known, F.col("seq"))).alias("_last"),
        F.min_by("elements", F.when(known, F.col("seq"))).alias("_first"),
    )
    per_t = per_t.select(
        *keys,
        "ts_ns",
        F.when(F.col("_last").isNotNull(), F.struct(F.col("ts_ns").alias("t"), F.col("_last").alias("y"))).alias("_kl"),
        F.when(F.col("_first").isNotNull(), F.struct(F.col("ts_ns").alias("t"), F.col("_first").alias("y"))).alias("_kf"),
    )
    nb = carry(
        per_t,
        [Carry("_kl", "_prev", strict=True), Carry("_kf", "_next", reverse=True, strict=True)],
        order=("ts_ns",),
        partition_by=keys,
        block_ns=block_ns,
    ).select(*keys, "ts_ns", "_prev", "_next")
    holes = samples.where(~known).drop("elements")
    p, nx = F.col("_prev"), F.col("_next")
    return holes.join(nb, [*keys, "ts_ns"], "left").select(
        *[c for c in holes.columns],
        lerp_arrays(p["y"], nx["y"], p["t"], nx["t"], F.col("ts_ns")).alias("elements"),
    )
