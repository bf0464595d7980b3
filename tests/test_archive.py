"""The run archive, its extension and the ingestion jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chronoframe.plans import archive as AR
from chronoframe.plans import ingest as IN
from chronoframe.sinks import archive as store
from chronoframe.sources.tables import SCHEMAS, SchemaMismatch
from compare import assert_frames_match, duck_query, spark_frame

T0 = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
BASE = 1772409600000000000 + 86_400_000_000_000  # 2026-03-03 00:00 UTC in ns


def write_tables(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def small_facility(spark, root, *, optics=()):
    """Two closed runs with two phases each and an open run; a ring current
    sample and state changes inside them."""
    write_tables(
        spark,
        root,
        run_log=[(1, BASE + 0, BASE + 100), (2, BASE + 100, BASE + 200), (3, BASE + 200, None)],
        phase_log=[(1, "A", BASE, BASE + 50), (1, "B", BASE + 50, BASE + 100), (2, "A", BASE + 100, BASE + 200),
                   (3, "A", BASE + 200, None)],
        scalar_samples=[
            ("MAIN", "RING.CURRENT:MEAS", BASE + 1, 1, 1.0, T0),
            ("MAIN", "RING.CURRENT:MEAS", BASE + 60, 2, 2.0, T0),
            ("MAIN", "OPS:ENERGY_SET", BASE - 5, 3, 0.45, T0),
        ],
        state_samples=[
            ("MAIN", "OPS:PHASE", BASE, 4, "A", T0),
            ("MAIN", "OPS:PHASE", BASE + 50, 5, "B", T0),
            ("MAIN", "OPS:MODE", BASE + 60, 6, "ON", T0),
            *[("MAIN", "OPS:OPTICS", BASE + t, 10 + i, v, T0) for i, (t, v) in enumerate(optics)],
        ],
    )


def test_archive_rows_and_rerun(spark, scratch):
    root, archive = os.path.join(scratch, "t"), os.path.join(scratch, "a")
    small_facility(spark, root)
    assert sorted(r[0] for r in AR.missing_runs(spark, root, archive).collect()) == [1]
    written = AR.archive_runs(spark, root, archive, clock=lambda: 111)
    assert [r[0] for r in written.collect()] == [1]
    got = [tuple(r) for r in AR.read_archive(spark, root, archive).orderBy("ts_ns").collect()]
    assert got == [
        (1, "A", BASE, None, 0.45, None, True, 111),
        (1, "A", BASE + 1, 1.0, 0.45, None, False, 111),
        (1, "B", BASE + 50, None, 0.45, None, True, 111),
        (1, "B", BASE + 60, 2.0, 0.45, "ON", True, 111),
    ]
    # A second call finds nothing missing and writes nothing.
    assert AR.archive_runs(spark, root, archive, clock=lambda: 222).count() == 0
    assert {r[0] for r in AR.read_archive(spark, root, archive).select("created_ns").collect()} == {111}
    assert AR.missing_runs(spark, root, archive).count() == 0


def test_archive_columns_come_from_the_commit_log(spark, scratch):
    root, archive = os.path.join(scratch, "t"), os.path.join(scratch, "a")
    small_facility(spark, root, optics=[(60, "X")])
    AR.archive_runs(spark, root, archive, clock=lambda: 111)
    AR.extend_archive(spark, root, archive, clock=lambda: 222)
    current = store.committed_runs(spark, archive)
    listed = {r["columns"] for r in current.collect()}
    assert len(listed) == 1 and '"optics"' in listed.pop()
    data = os.path.join(archive, store.DATA)
    from_log = store._data_schema(spark, data, current)
    # A commit log that records no columns: the schema is merged from the files.
    unlisted = current.withColumn("columns", F.lit(None).cast("string"))
    from_files = store._data_schema(spark, data, unlisted)
    assert from_log.fieldNames()[:2] == ["run_id", "phase"]
    assert sorted(from_log.fieldNames()) == sorted(from_files.fieldNames())
    assert "optics" in from_log.fieldNames()


def test_uncommitted_write_counts_as_missing(spark, scratch):
    root, archive = os.path.join(scratch, "t"), os.path.join(scratch, "a")
    small_facility(spark, root)
    runs = AR.missing_runs(spark, root, archive).select("run_id", "start_ns", "end_ns")
    frame = AR.archive_frame(spark, root, runs).withColumn("created_ns", F.lit(5).cast("long"))
    # Rows written without a commit, as by a job that stopped half-way.
    frame.write.mode("append").partitionBy("run_id", "phase").parquet(os.path.join(archive, store.DATA))
    assert AR.read_archive(spark, root, archive).count() == 0
    assert AR.missing_runs(spark, root, archive).count() == 1
    AR.archive_runs(spark, root, archive, clock=lambda: 9)
    assert {r[0] for r in AR.read_archive(spark, root, archive).select("created_ns").collect()} == {9}


def test_extend_merges_by_instant(spark, scratch):
    root, archive = os.path.join(scratch, "t"), os.path.join(scratch, "a")
    small_facility(spark, root, optics=[(1, "x1"), (30, "x2"), (150, "later run")])
    AR.archive_runs(spark, root, archive, clock=lambda: 1)
    AR.extend_archive(spark, root, archive, clock=lambda: 2)
    got = [tuple(r) for r in AR.read_archive(spark, root, archive).orderBy("ts_ns").collect()]
    assert got == [
        (1, "A", BASE, None, 0.45, None, True, 2, None),
        (1, "A", BASE + 1, 1.0, 0.45, None, False, 2, "x1"),
        (1, "A", BASE + 30, None, 0.45, None, False, 2, "x2"),
        (1, "B", BASE + 50, None, 0.45, None, True, 2, None),
        (1, "B", BASE + 60, 2.0, 0.45, "ON", True, 2, None),
    ]
    again = spark_frame(AR.read_archive(spark, root, archive).drop("created_ns"))
    AR.extend_archive(spark, root, archive, clock=lambda: 3)
    assert_frames_match(spark_frame(AR.read_archive(spark, root, archive).drop("created_ns")), again)
    # Old generations stay on disk but are not read.
    assert AR.read_archive(spark, root, archive, run_ids=[1, 2, 3]).count() == 5


def test_read_archive_of_absent_archive(spark, scratch):
    root = os.path.join(scratch, "t")
    small_facility(spark, root)
    assert AR.read_archive(spark, root, os.path.join(scratch, "nothing")).count() == 0


def test_archive_matches_reference_sql(spark, sf001, scratch):
    archive = os.path.join(scratch, "a")
    AR.archive_runs(spark, sf001, archive)
    got = spark_frame(AR.read_archive(spark, sf001, archive).drop("created_ns"))
    assert_frames_match(got, duck_query(sf001, AR.ARCHIVE_ROWS_SQL))


@pytest.mark.parametrize(
    "job,sql",
    [
        (IN.ingest_samples, IN.SAMPLES_INGEST_SQL),
        (IN.ingest_entity_records, IN.ENTITY_RECORDS_INGEST_SQL),
        (IN.ingest_vector_samples, IN.VECTOR_SAMPLES_INGEST_SQL),
    ],
)
def test_ingest_matches_reference_sql_and_reruns(spark, data_root, scratch, job, sql):
    root = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "out")
    first = spark_frame(job(spark, root, out))
    assert_frames_match(first, duck_query(root, sql))
    assert_frames_match(spark_frame(job(spark, root, out)), first)


def test_ingest_quarantines_with_reason(spark, scratch):
    root, out = os.path.join(scratch, "t"), os.path.join(scratch, "o")
    write_tables(
        spark,
        root,
        scalar_samples=[
            ("MAIN", "X", BASE, 1, float("nan"), T0),
            ("MAIN", "X", BASE, 1, float("nan"), T0),
            (None, "X", BASE, 2, 1.0, T0),
            ("MAIN", "X", 5, 3, 1.0, T0),
            ("MAIN", "X", BASE, None, 1.0, T0),
        ],
    )
    clean = IN.ingest_samples(spark, root, out).collect()
    assert [(r["seq"], r["value"], str(r["day"])) for r in clean] == [(1, None, "2026-03-03")]
    reasons = sorted(r["reason"] for r in IN.quarantine(spark, out).collect())
    assert reasons == ["seq is null", "system is null", "ts_ns outside the logging span"]


def test_ingest_refuses_a_schema_mismatch(spark, scratch):
    root = os.path.join(scratch, "t")
    spark.createDataFrame([("MAIN", "X", "late")], "system string, variable string, ts_ns string").write.parquet(
        os.path.join(root, "scalar_samples.parquet")
    )
    with pytest.raises(SchemaMismatch):
        IN.ingest_samples(spark, root, os.path.join(scratch, "o"))


def test_refresh_rewrites_only_runs_with_late_samples(spark, sf0001, scratch):
    root, archive = sf0001, os.path.join(scratch, "a")
    AR.archive_runs(spark, root, archive, hold_ns=3_600_000_000_000, clock=lambda: 1)
    report = AR.refresh_archive(spark, root, archive, clock=lambda: 2)
    assert_frames_match(spark_frame(report), duck_query(root, AR.REFRESH_ARCHIVE_SQL))
    rewritten = {r.run_id for r in report.where("rewritten").collect()}
    rows = AR.read_archive(spark, root, archive)
    assert {(r.run_id in rewritten, r.created_ns) for r in rows.select("run_id", "created_ns").distinct().collect()} <= {(True, 2), (False, 1)}
    assert_frames_match(spark_frame(rows.drop("created_ns")), duck_query(root, AR.ARCHIVE_ROWS_SQL)[rows.drop("created_ns").columns])
    assert AR.refresh_archive(spark, root, archive, clock=lambda: 3).where("rewritten").count() == 0


def test_chosen_signals_are_archived_with_vectors(spark, sf0001, scratch):
    root, archive = sf0001, os.path.join(scratch, "a")
    AR.archive_selected(spark, root, archive)
    rows = AR.read_selected(spark, archive).drop("created_ns")
    want = duck_query(root, AR.SELECTED_SIGNALS_SQL)
    assert_frames_match(spark_frame(rows), want)
    assert AR.archive_selected(spark, root, archive).count() == 0
    some = sorted(set(want["run_id"]))[:2]
    AR.archive_selected(spark, root, archive + "b", runs=some, patterns=["%:PROFILE__"])
    chosen = want[want["run_id"].isin(some) & want["variable"].str.match(r".*:PROFILE_.$")]
    assert_frames_match(spark_frame(AR.read_selected(spark, archive + "b").drop("created_ns")), chosen)
    AR.archive_selected(spark, root, archive + "c", patterns=["no such signal"])
    assert AR.read_selected(spark, archive + "c").count() == 0
