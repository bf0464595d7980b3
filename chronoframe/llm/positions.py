"""Gapless positions of rows in a sorted order, without any group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored


def numbered(rows: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add `position`, counted from 0 in `order` within each `group`, and `last`, the group's highest.

    Rows are sorted by range over all tasks, so that a group of any size spreads over as many
    tasks as it needs; windows only add up one count per group and task. Nulls come first and form
    one group. `rows` should be a stored table, as finding the ranges reads it twice.
    """
    keys = [*group, *order]
    line, task = F.monotonically_increasing_id(), F.shiftright("_line", 33)
    lined = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_line", line))
    whole = Window.partitionBy(*[f"_{g}" for g in group])
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = lined.groupBy(*[F.col(g).alias(f"_{g}") for g in group], task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_line").alias("_first"))
    shifts = counts.select(
        *[f"_{g}" for g in group], "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        (F.sum("_n").over(whole) - 1).alias("last"),
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group], task == F.col("_task"))
    return lined.join(shifts, same).select(*rows.columns, (F.col("_line") + F.col("_shift")).alias("position"), "last")
