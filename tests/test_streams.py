"""Streaming jobs that stop, lag or meet late rows: nothing may be lost or repeated.
All samples are made up for the tests."""

import datetime as dt

import pytest

from chronoframe.functions.time import NS_PER_HOUR
from chronoframe.plans import params as P
from chronoframe.plans.archive import logged_samples
from chronoframe.sinks import versioned
from chronoframe.sources.tables import SCHEMAS
from chronoframe.streaming.archive import archive_landed, start_archive_stream
from chronoframe.streaming.resample import read_bucket_means, start_bucket_means

START = dt.datetime(2026, 3, 2)
NOW = {"availableNow": True}


def sample(variable, hour, seq, value, logged_hour):
    return (P.MAIN, variable, P.SPAN_T0 + int(hour * NS_PER_HOUR), seq, value, START + dt.timedelta(hours=logged_hour))


def land(spark, folder, rows, table="scalar_samples"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, table="scalar_samples"):
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def test_bucket_means_count_late_samples_as_dropped_however_late(spark, scratch):
    source, sink = f"{scratch}/in", f"{scratch}/out"
    run = lambda: start_bucket_means(
        stream(spark, source), sink, f"{scratch}/check", system=P.MAIN, variable="a", anchor=P.SPAN_T0, step_ns=NS_PER_HOUR, trigger=NOW
    ).awaitTermination()
    means = lambda: sorted(tuple(r) for r in read_bucket_means(spark, sink).collect())
    # an hour's bucket that starts at 0 takes samples logged before 2
    land(spark, source, [sample("a", 0.5, 1, 2.0, 1), sample("a", 0.5, 1, 2.0, 1), sample("b", 0.5, 9, 5.0, 1)])
    run()
    assert means() == [(0, P.SPAN_T0, 2.0, 1, 0)]
    land(spark, source, [sample("a", 9, 2, float("nan"), 9), sample("a", 9.5, 3, None, 500)])
    run()
    land(spark, source, [sample("a", 0.6, 4, 4.0, 1.9), sample("a", 0.7, 5, 9.0, 2), sample("a", 0.8, 6, 9.0, 900), sample("a", 0.5, 1, 2.0, 1)])
    run()
    assert means() == [(0, P.SPAN_T0, 3.0, 2, 2), (9, P.SPAN_T0 + 9 * NS_PER_HOUR, None, 1, 1)]


def test_archive_waits_for_the_slowest_source(spark, scratch, sf0001):
    scalar, states, archive, landing = (f"{scratch}/{n}" for n in ("scalar", "states", "archive", "landing"))
    land(spark, scalar, [sample(P.RING_CURRENT, 30, 1, 1.0, 30), sample("other", 30, 3, 1.0, 24 * 40)])
    land(spark, states, [sample(P.PHASE_MARKER, 29, 2, "LOAD", 30)], "state_samples")
    samples = logged_samples(stream(spark, scalar), stream(spark, states, "state_samples"))
    start_archive_stream(spark, sf0001, samples, archive, landing, f"{scratch}/check", trigger=NOW).awaitTermination()
    assert not versioned.path_exists(spark, archive)
    assert archive_landed(spark, sf0001, archive, landing, ended=True) > 0
