"""Long-to-wide alignment: one row per instant, one column per variable.

Samples of every value type are first stacked into one long frame with a typed
value column per type (nulls elsewhere), then folded into a wide frame with one
conditional aggregate per output column. That is a single shuffle on the time
column, whatever the number of variables and types, and it is the Spark form of
a full outer join on time of all the variables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = {
    "double": "value_double",
    "long": "value_long",
    "string": "value_string",
    "vector": "value_vector",
}


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all of frames by column name, padding missing columns with nulls."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def typed(samples: DataFrame, kind: str, value: Column | None = None) -> DataFrame:
    """Long samples with their value moved to the typed column for ``kind``."""
    if kind not in VALUE_COLUMNS:
        raise ValueError(f"unknown value kind {kind!r}")
    v = F.col("value") if value is None else value
    return samples.select("system", "variable", "ts_ns", "seq", v.alias(VALUE_COLUMNS[kind]))


@dataclass(frozen=True)
class WideColumn:
    """One output column of a wide frame: the samples of ``variable`` in ``system``
    (any system when None) read from the typed column of ``kind``."""

    name: str
    variable: str
    kind: str = "double"
    system: Optional[str] = "MAIN"

    def matches(self) -> Column:
        m = F.col("variable") == F.lit(self.variable)
        if self.system is not None:
            m = m & (F.col("system") == F.lit(self.system))
        return m

    @property
    def value_col(self) -> str:
        return VALUE_COLUMNS[self.kind]


def selection(columns: Sequence[WideColumn]) -> Column:
    """Filter keeping only the samples of the given columns."""
    out = columns[0].matches()
    for c in columns[1:]:
        out = out | c.matches()
    return out


def pick_lowest_seq(col: WideColumn) -> Column:
    """Value of the sample with the lowest ``seq`` at the instant (may be null)."""
    return F.min_by(F.col(col.value_col), F.when(col.matches(), F.col("seq")))


def pick_latest_known(col: WideColumn) -> Column:
    """Latest non-null value at the instant by ``seq``."""
    v = F.col(col.value_col)
    return F.max_by(v, F.when(col.matches() & v.isNotNull(), F.col("seq")))


def _duplicate_guard(columns: Sequence[WideColumn]) -> Column:
    """Aggregate that fails the task when any column has two distinct ``seq`` in
    its group, and is null otherwise."""
    guard = None
    for col in columns:
        s = F.when(col.matches(), F.col("seq"))
        g = F.when(
            F.min(s) != F.max(s),
            F.raise_error(
                F.concat(
                    F.lit(f"duplicate samples of {col.variable} at ts_ns "),
                    F.max(F.col("ts_ns")).cast("string"),
                )
            ),
        )
        guard = g if guard is None else F.coalesce(guard, g)
    return guard


def spread(samples: DataFrame, names: Mapping[tuple[str, str], str]) -> DataFrame:
    """One row per ``ts_ns`` and one column per (system, variable) in ``names``, holding the
    ``value`` of the lowest-``seq`` sample there.

    For thousands of columns of one type. A row is a map of the few signals logged at its instant
    until the last step lays it out, so neither the shuffles nor the aggregates grow with the number of columns,
    where :func:`to_wide` needs an aggregate for each."""
    numbers = samples.sparkSession.createDataFrame(
        [(system, variable, i) for i, (system, variable) in enumerate(names)], "system string, variable string, _column int"
    )
    cells = samples.join(F.broadcast(numbers), ["system", "variable"]).groupBy("ts_ns", "_column").agg(F.min_by("value", "seq").alias("value"))
    rows = cells.groupBy("ts_ns").agg(F.map_from_entries(F.collect_list(F.struct("_column", "value"))).alias("_cells"))
    quoted = [name.replace("`", "``") for name in names.values()]
    return rows.selectExpr("ts_ns", *[f"_cells[{i}] AS `{name}`" for i, name in enumerate(quoted)])


def to_wide(
    long: DataFrame,
    columns: Sequence[WideColumn],
    *,
    on_duplicate: str = "error",
    time_col: str = "ts_ns",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Fold long typed samples into one row per distinct ``time_col``.

    ``on_duplicate``: ``'first'`` keeps the lowest ``seq`` at an instant,
    ``'latest'`` the latest non-null value, ``'error'`` fails the job when a
    variable has two distinct ``seq`` at one instant. Re-deliveries (same ``seq``)
    are never duplicates. No filling happens here.
    """
    if not columns:
        raise ValueError("at least one column is required")
    if on_duplicate not in ("first", "latest", "error"):
        raise ValueError(f"on_duplicate must be 'first', 'latest' or 'error', not {on_duplicate!r}")
    pick = pick_latest_known if on_duplicate == "latest" else pick_lowest_seq
    aggs = [pick(c).alias(c.name) for c in columns]
    if on_duplicate == "error":
        # A filter on the guard is evaluated by every action, even a bare count.
        aggs.append(_duplicate_guard(columns).alias("_dup_guard"))
    wide = long.where(selection(columns)).groupBy(time_col).agg(*aggs, *extra_aggs)
    if on_duplicate == "error":
        wide = wide.where(F.col("_dup_guard").isNull()).drop("_dup_guard")
    return wide
