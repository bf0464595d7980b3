"""Stored summaries of every scalar signal, made to be combined.

* ``store_history`` - a pyramid of means and extremes at three resolutions; ``range_summary``
  answers any range between two five-minute marks from few of its rows.
* ``store_run_distributions`` - a quantile sketch per run and signal; ``distributions`` combines
  those of any runs without reading their samples again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_DAY, NS_PER_HOUR, floor_div
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.operators.intervals import interval_join, run_of_points
from chronoframe.operators.levels import KEYS, bucketed, shares
from chronoframe.plans import params as P
from chronoframe.sinks.versioned import read_current, staged, write_version
from chronoframe.sources.tables import read_table

#: Resolutions of the pyramid, each a multiple of the one before.
STEPS = (P.FIVE_MINUTES, NS_PER_HOUR, NS_PER_DAY)

HISTORY_SCHEMA = (
    "system string, variable string, start_ns long, n_values long, min_value double, max_value double, mean_value double, step_ns long"
)


def merged_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Number, extremes and mean of the values behind several summaries."""
    weighted = F.sum(F.col("mean_value") * F.col("n_values")) / F.sum("n_values")
    return summaries.groupBy(*by).agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), weighted.alias("mean_value")
    )


def store_history(spark: SparkSession, root: str, dest: str, *, steps: Sequence[int] = STEPS) -> None:
    """Write number, extremes and mean of every scalar signal per interval of each of the ``steps``.

    Samples are read once, for the finest step; every coarser level adds up the one below. The levels are
    kept in folders of their own, so that a reader opens only those it needs, and replace
    an earlier history at ``dest`` once all of them are written."""
    samples = read_table(spark, root, "scalar_samples")
    partitions = shares(samples)
    finest = bucketed(samples, 0, steps[0]).groupBy(*KEYS, "bucket").agg(
        F.count("*").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value")
    )
    levels = [staged(finest.select(*KEYS, (F.col("bucket") * steps[0]).alias("start_ns"), "n_values", "min_value", "max_value", "mean_value"))]
    for step in steps[1:]:
        placed = levels[-1].withColumn("start_ns", floor_div("start_ns", step) * step).repartition(partitions, *KEYS, "start_ns")
        levels.append(merged_summaries(placed, [*KEYS, "start_ns"]))
    write_version(reduce(DataFrame.unionByName, [level.withColumn("step_ns", F.lit(step)) for level, step in zip(levels, steps)]), dest, partition_by=["step_ns"])


def read_history(spark: SparkSession, dest: str) -> DataFrame:
    """All levels of the stored history."""
    rows = read_current(spark, dest, spark.createDataFrame([], HISTORY_SCHEMA).schema)
    return rows.select("step_ns", *KEYS, "start_ns", "n_values", "min_value", "max_value", "mean_value")


def range_summary(history: DataFrame, t0: int, t1: int, *, steps: Sequence[int] = STEPS) -> DataFrame:
    """Number, extremes and mean of every signal's values in ``[t0, t1)``, from stored rows alone.

    Both bounds must be multiples of the finest step. The coarsest level covers the inside of the range and
    each finer one only what is left at its ends, so a signal's rows number about 60, plus one per day."""
    if t0 % steps[0] or t1 % steps[0] or t0 >= t1:
        raise ValueError(f"a range must begin and end at multiples of {steps[0]} ns")
    wanted, inside = F.lit(False), None
    for step in reversed(steps):
        first, last = -(-t0 // step) * step, t1 // step * step
        if first >= last:
            continue
        start = F.col("start_ns")
        new = (start >= first) & (start < last)
        if inside is not None:
            new &= (start < inside[0]) | (start >= inside[1])
        wanted |= (F.col("step_ns") == step) & new
        inside = (first, last)
    return merged_summaries(history.where(wanted), KEYS)


HISTORY_PYRAMID_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, value FROM scalar_samples WHERE isfinite(value))
SELECT step AS step_ns, system, variable, ts_ns // step * step AS start_ns, count(*) AS n_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM s, (SELECT unnest([300000000000, 3600000000000, 86400000000000]) AS step) GROUP BY ALL
"""

#: Size of the quantile sketches: ranks are right to about a fifth of a percent.
SKETCH_SIZE = 2000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

DISTRIBUTION_SCHEMA = "runs array<long>, system string, variable string, n_values long, min_value double, max_value double, sketch binary"


def run_spans(runs: DataFrame) -> DataFrame:
    """The stretches of time in which the same runs are in force, with the ids of these runs.

    Mostly a stretch is a run. A run without an end overlaps all later ones, and its samples must still count once."""
    bounds = runs.select(F.explode(F.array("start_ns", "end_ns")).alias("_at")).where("_at is not null").distinct()
    in_force = interval_join(bounds, runs, point_time="_at").groupBy("_at").agg(F.sort_array(F.collect_list("run_id")).alias("runs"))
    until = bounds.select("_at", F.lead("_at").over(Window.orderBy("_at")).alias("end_ns"))  # two rows per run
    return in_force.join(until, "_at").select("runs", F.col("_at").alias("start_ns"), "end_ns")


def store_run_distributions(spark: SparkSession, root: str, dest: str, *, runs: Optional[Sequence[int]] = None) -> None:
    """Write number, extremes and a mergeable quantile sketch of every scalar signal's values in each run.

    NaN is left out and infinity counts. Sketches are filled before the shuffle, so a busy signal
    sends no more than one per task."""
    log = read_table(spark, root, "run_log")
    if runs is not None:
        log = log.where(F.col("run_id").isin(list(runs)))
    samples = read_table(spark, root, "scalar_samples").where(F.col("value").isNotNull() & ~F.isnan("value")).select(*KEYS, "ts_ns", "seq", "value")
    within = run_of_points(distinct_samples(samples), run_spans(log), columns=("runs",))
    summaries = within.groupBy("runs", *KEYS).agg(
        F.count("*").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )
    write_version(summaries, dest)


def read_run_distributions(spark: SparkSession, dest: str) -> DataFrame:
    """The stored summaries, one per signal and set of `runs` in force together (mostly a single run)."""
    return read_current(spark, dest, spark.createDataFrame([], DISTRIBUTION_SCHEMA).schema)


def distributions(summaries: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Number, extremes and quantiles of the values behind the given summaries, combined per ``by``."""
    whole = summaries.groupBy(*by).agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    # a single quantile list per sketch keeps the quantiles of a row in order
    found = whole.withColumn("q", F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES.values()))))
    return found.select(*by, "n_values", "min_value", *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)], "max_value")


def runs_and_usual(summaries: DataFrame) -> DataFrame:
    """Distribution of every signal in each run, beside that over all runs (``run_id`` null)."""
    usual = distributions(summaries)
    per_run = summaries.withColumn("run_id", F.explode("runs"))
    return distributions(per_run, ["run_id", *KEYS]).unionByName(usual.select(F.lit(None).cast("long").alias("run_id"), *usual.columns))
