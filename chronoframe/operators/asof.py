"""As-of lookups: which value of a variable was in force at an instant.

State variables are logged on change and hold until their next sample, while a
measurement is valid only at its own instant. The few state changes are filled
forward by themselves (:mod:`chronoframe.operators.fill`) and become intervals;
measurements are read once and meet the interval they fall in
(:mod:`chronoframe.operators.intervals`), so no side has to fit in one task.

Ties are ordered by ``(ts_ns, seq)``: of two state samples at one instant the one
with the higher ``seq`` is the later, and a state set at ``t`` applies at ``t``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.operators.align import VALUE_COLUMNS, WideColumn, selection, to_wide
from chronoframe.operators.fill import DEFAULT_BLOCK_NS, Carry, carry
from chronoframe.operators.intervals import interval_join


def latest_sample(
    samples: DataFrame,
    at: int,
    *,
    keys: Sequence[str] = ("system", "variable"),
    value: str = "value",
    non_null: bool = False,
    since: Optional[int] = None,
) -> DataFrame:
    """Per key, the sample with the largest ``(ts_ns, seq)`` among ``ts_ns <= at``.

    One aggregate; no look-back loop. ``since`` optionally bounds the look-back
    from below. With ``non_null=True`` only samples with a value count.
    Keys without such a sample give no row.
    """
    keys = list(keys)
    rows = samples.where(F.col("ts_ns") <= F.lit(at))
    if since is not None:
        rows = rows.where(F.col("ts_ns") >= F.lit(since))
    if non_null:
        rows = rows.where(F.col(value).isNotNull())
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct("ts_ns", "seq", value), F.struct("ts_ns", "seq")).alias("_s")
    )
    return picked.select(*keys, "_s.ts_ns", "_s.seq", F.col("_s")[value].alias(value))


def _known_value(df: DataFrame):
    present = [c for c in VALUE_COLUMNS.values() if c in df.columns]
    cond = F.col(present[0]).isNotNull()
    for c in present[1:]:
        cond = cond | F.col(c).isNotNull()
    return cond


def seed_samples(states: DataFrame, columns: Sequence[WideColumn], t0: int) -> DataFrame:
    """For each state column, its latest non-null sample strictly before ``t0``.

    The rows keep the typed long layout of ``states``, so adding them to the
    states in ``[t0, t1)`` gives every requested state its value at ``t0``.
    """
    before = states.where((F.col("ts_ns") < F.lit(t0)) & selection(columns) & _known_value(states))
    others = [c for c in before.columns if c not in ("system", "variable")]
    picked = before.groupBy("system", "variable").agg(
        F.max_by(F.struct(*others), F.struct("ts_ns", "seq")).alias("_s")
    )
    return picked.select("system", "variable", *[F.col("_s")[c].alias(c) for c in others])


def annotate_state(
    rows: DataFrame,
    states: DataFrame,
    state_columns: Sequence[WideColumn],
    *,
    t0: Optional[int] = None,
    t1: Optional[int] = None,
    event_col: Optional[str] = "is_event",
    include_state_instants: bool = True,
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Merge measurement rows with state samples and carry the states forward.

    ``rows`` has ``ts_ns`` and measurement columns, one row per instant (any number
    without ``include_state_instants``).
    ``states`` are typed long samples (see :func:`chronoframe.operators.align.typed`).
    The result has one row per distinct instant among ``rows`` and, with
    ``include_state_instants``, the state samples; measurement columns are null
    at state-only instants; each state column holds the latest non-null value at
    or before the instant by ``(ts_ns, seq)``; ``event_col`` is true iff a state
    sample lies at the instant.

    With ``t0`` the states are read from ``t0`` on and seeded with their value
    just before it, and rows before ``t0`` are dropped; ``t1`` bounds states above.
    """
    measure_cols = [c for c in rows.columns if c != "ts_ns"]
    st = states.where(selection(state_columns))
    if t1 is not None:
        st = st.where(F.col("ts_ns") < F.lit(t1))
    if t0 is not None:
        st = st.where(F.col("ts_ns") >= F.lit(t0)).unionByName(seed_samples(states, state_columns, t0))
    names = [c.name for c in state_columns]
    changes = to_wide(st, state_columns, on_duplicate="latest").withColumn("_t", F.col("ts_ns"))
    in_force = carry(
        changes, [*[Carry(n, n) for n in names], Carry("_t", "_until", reverse=True, strict=True)], block_ns=block_ns
    ).select(F.col("ts_ns").alias("_since"), "_until", *names)
    event = F.coalesce(F.col("_since") == F.col("ts_ns"), F.lit(False)).alias("_event")
    tagged = interval_join(rows, in_force, start="_since", end="_until", how="left", newest=t1).select("ts_ns", *measure_cols, *names, event)
    if include_state_instants:
        at_changes = in_force.select(F.col("_since").alias("ts_ns"), *names, F.lit(True).alias("_event"))
        both = tagged.unionByName(at_changes, allowMissingColumns=True)
        tagged = both.groupBy("ts_ns").agg(*[F.max(c).alias(c) for c in (*measure_cols, *names, "_event")])
    if t0 is not None:
        tagged = tagged.where(F.col("ts_ns") >= F.lit(t0))
    return tagged.select("ts_ns", *measure_cols, *names, *([F.col("_event").alias(event_col)] if event_col else []))


def state_at(
    instants: DataFrame,
    states: DataFrame,
    state_columns: Sequence[WideColumn],
    *,
    t0: Optional[int] = None,
    t1: Optional[int] = None,
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """The state in force at each distinct instant of ``instants.ts_ns``: one row
    per instant with one column per state (see :func:`annotate_state`)."""
    pts = instants.select("ts_ns").distinct()
    return annotate_state(
        pts, states, state_columns, t0=t0, t1=t1, event_col=None, include_state_instants=False, block_ns=block_ns
    )
