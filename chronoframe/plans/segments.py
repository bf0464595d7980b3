"""An archive of every scalar signal that keeps straight lines instead of samples.

* ``archive_segments`` - archive the completed runs that the archive lacks, each signal as straight segments.
* ``read_segments`` - the archived segments.
* ``restored_values`` - the value of each signal at any archived instant, within the error allowed.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.values import lerp
from chronoframe.operators.dedupe import first_per_timestamp
from chronoframe.operators.fill import Carry, carry
from chronoframe.operators.intervals import run_of_points
from chronoframe.operators.levels import KEYS, finite_samples
from chronoframe.operators.lines import straight_segments
from chronoframe.plans.archive import missing_runs
from chronoframe.plans.runs import time_span
from chronoframe.sinks.archive import DATA, committed_runs, write_generation
from chronoframe.sources.tables import read_table

SEGMENTS = "run_id long, system string, variable string, start_ns long, end_ns long, n_samples long, start_value double, end_value double"
NAMES = [field.split()[0] for field in SEGMENTS.split(", ")]


def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of samples that arrive in order of run, signal and time, however many batches they fill."""
    samples = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("run_id", *KEYS, "error", "ts_ns", "value")]))
    found = (
        (*key[:3], *segment)
        for key, group in groupby(samples, lambda row: row[:4])
        for segment in straight_segments((row[4:] for row in group), key[3])
    )
    while rows := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], NAMES)


def run_segments(samples: DataFrame, runs: DataFrame, tolerance: float) -> DataFrame:
    """Straight segments of every signal in each run, within ``tolerance`` times the signal's range there.

    A segment begins where the one before ends, so a signal's run is passed in order by one task; the samples
    stream through it and only the outline of the open segment is held."""
    logged = run_of_points(first_per_timestamp(finite_samples(samples)), runs).select("run_id", *KEYS, "ts_ns", "value")
    keys = ["run_id", *KEYS]
    ranges = logged.groupBy(*keys).agg((tolerance * (F.max("value") - F.min("value"))).alias("error"))
    ordered = logged.join(ranges, keys).repartition(*keys).sortWithinPartitions(*keys, "ts_ns")
    return ordered.mapInArrow(segments_of, SEGMENTS)


def archive_segments(
    spark: SparkSession, root: str, archive: str, *, tolerance: float = 0.01, clock: Callable[[], int] = time.time_ns
) -> DataFrame:
    """Archive every completed run that the archive lacks and return the runs written.

    Each run is committed once its segments are written, so a stopped write leaves nothing visible and
    a rerun writes only what is missing."""
    todo = missing_runs(spark, root, archive).select("run_id", "start_ns", "end_ns").cache()
    try:
        if not todo.isEmpty():
            t0, t1 = time_span(todo)
            samples = read_table(spark, root, "scalar_samples").where((F.col("ts_ns") >= t0) & (F.col("ts_ns") < t1))
            write_generation(run_segments(samples, todo, tolerance), archive, todo, clock(), ["run_id"])
        return todo.select("run_id")
    finally:
        todo.unpersist()


def read_segments(spark: SparkSession, archive: str) -> DataFrame:
    """The segments of all archived runs."""
    rows = spark.read.schema(f"{SEGMENTS}, created_ns long").parquet(os.path.join(archive, DATA))
    return rows.join(committed_runs(spark, archive), ["run_id", "created_ns"], "left_semi").select(*NAMES)


def restored_values(segments: DataFrame, instants: DataFrame) -> DataFrame:
    """Value of each signal at the given instants (``system``, ``variable``, ``ts_ns``), from its segment there.

    Null between two segments, where the signal has no sample."""
    line = F.struct("start_ns", "end_ns", "start_value", "end_value")
    starts = segments.select(*KEYS, F.col("start_ns").alias("ts_ns"), F.lit(0).alias("_asked"), line.alias("_line"))
    asked = instants.select(*KEYS, "ts_ns", F.lit(1).alias("_asked"), F.lit(None).cast(starts.schema["_line"].dataType).alias("_line"))
    placed = carry(starts.unionByName(asked), [Carry("_line", "_on")], order=("ts_ns", "_asked"), partition_by=KEYS).where("_asked = 1")
    on = F.col("_on")
    between = F.coalesce(lerp(on["start_value"], on["end_value"], on["start_ns"], on["end_ns"], F.col("ts_ns")), on["start_value"])
    return placed.select(*KEYS, "ts_ns", F.when(F.col("ts_ns") <= on["end_ns"], between).alias("value"))
