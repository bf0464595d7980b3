"""Keeping the run archive current from streamed samples.

Samples of the archived variables are landed as they arrive (one committed
folder per micro-batch). The logging clock ``M`` is the largest ``logged_at``
landed so far. A run becomes *due* when it is archivable (closed, at least two
phases) and ``end_ns + hold <= M``; it is then archived from the samples logged
no later than ``end_ns + hold``, exactly once - the archive's commit log is the
record of what is done, so a restart re-derives the due runs and skips the
archived ones.

Runs due together are archived in one pass, each from its own cut-off.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronoframe.functions.time import NS_PER_HOUR
from chronoframe.operators.align import selection
from chronoframe.plans.archive import ARCHIVE_MEASUREMENT, ARCHIVE_STATES, archivable_runs, archive_frame_as_known
from chronoframe.sinks import archive as A
from chronoframe.sinks.versioned import append_batch_once, query_id, read_batches

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("system", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value_double", T.DoubleType()),
        T.StructField("value_string", T.StringType()),
        T.StructField("logged_ns", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

#: The tables a stream is made of. Each has a logging clock of its own.
SOURCES = ("scalar", "state")

CLOCK_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("logged_ns", T.LongType())])

ARCHIVED_COLUMNS = [ARCHIVE_MEASUREMENT, *ARCHIVE_STATES]


def archive_due_runs(
    spark: SparkSession,
    root: str,
    archive: str,
    landed: DataFrame,
    *,
    clock_ns: Optional[int] = None,
    hold_ns: int = 72 * NS_PER_HOUR,
    clock: Callable[[], int] = time.time_ns,
) -> int:
    """Archive every due run not yet archived from the landed samples, the
    logging clock being ``clock_ns`` (by default the latest landed ``logged_at``);
    returns the number of runs written."""
    m = clock_ns
    if m is None:
        m = landed.agg(F.max("logged_ns")).first()[0]
    if m is None:
        return 0
    done = A.committed_runs(spark, archive).select("run_id")
    due = (
        archivable_runs(spark, root)
        .where(F.col("end_ns") + F.lit(hold_ns) <= F.lit(m))
        .join(done, "run_id", "left_anti")
        .select("run_id", "start_ns", "end_ns")
    )
    if due.isEmpty():
        return 0
    n_due = due.count()
    A.write_generation(archive_frame_as_known(landed, due, hold_ns), archive, due, clock())
    return n_due


def _clocks(landing: str) -> str:
    return os.path.join(landing, "_clock")


def _samples(landing: str) -> str:
    return os.path.join(landing, "samples")


def archive_landed(
    spark: SparkSession, root: str, archive: str, landing: str, *, ended: bool = False, hold_ns: int = 72 * NS_PER_HOUR
) -> int:
    """Archive the runs that are due by what has landed; returns their number.

    Runs follow the slowest source. With ``ended`` all sources are known to be
    complete, and the newest clock counts."""
    clocks = read_batches(spark, _clocks(landing), CLOCK_SCHEMA).groupBy("source").agg(F.max("logged_ns").alias("t")).collect()
    seen = {r["source"]: r["t"] for r in clocks if r["t"] is not None}
    if not seen or (not ended and len(seen) < len(SOURCES)):
        return 0
    now = max(seen.values()) if ended else min(seen.values())
    landed = read_batches(spark, _samples(landing), LANDED_SCHEMA)
    return archive_due_runs(spark, root, archive, landed, clock_ns=now, hold_ns=hold_ns)


def start_archive_stream(
    spark: SparkSession,
    root: str,
    samples: DataFrame,
    archive: str,
    landing: str,
    checkpoint: str,
    *,
    hold_ns: int = 72 * NS_PER_HOUR,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start archiving runs from ``samples``, a streaming frame in the landed
    layout (see :func:`chronoframe.plans.archive.logged_samples`); run and phase logs are read from ``root``.

    Every sample moves the logging clock of its source; only the archived variables
    are landed. A run is due once the clocks of all sources have passed its cut-off, so
    a source that lags behind delays runs but never leaves its samples out of them.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            query = query_id(spark, checkpoint)
            append_batch_once(batch.groupBy("source").agg(F.max("logged_ns").alias("logged_ns")), _clocks(landing), epoch, query)
            append_batch_once(batch.where(selection(ARCHIVED_COLUMNS)), _samples(landing), epoch, query)
        finally:
            batch.unpersist()
        archive_landed(spark, root, archive, landing, hold_ns=hold_ns)

    writer = samples.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
