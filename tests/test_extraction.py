"""Extractions whose result no SQL states: thinning, entity frames and caller-supplied steps."""

import statistics

from pyspark.sql import functions as F

from chronoframe.plans import extraction
from chronoframe.plans import params as P
from chronoframe.sources.tables import SCHEMAS


def test_decimation_keeps_a_tenth_unchanged_and_the_same_each_time(spark, sf001):
    samples = extraction.read_table(spark, sf001, "scalar_samples").drop("logged_at").distinct()
    kept = extraction.decimate(spark, sf001)
    share = kept.count() / samples.count()
    assert 0.09 < share < 0.11
    assert kept.exceptAll(samples).isEmpty()
    assert kept.exceptAll(extraction.decimate(spark, sf001)).isEmpty()


def test_entity_frame_has_a_column_per_name_with_the_first_reading(spark, sf0001):
    frame = extraction.entity_wide_frame(spark, sf0001, selectors=[{"device": "%.VAC%"}])
    records = extraction.read_table(spark, sf0001, "entity_records").where(F.col("ts_ns").between(P.WEEK_T0, P.WEEK_T1 - 1)).where("device like '%.VAC%'")
    want = {}
    for r in records.orderBy(F.desc("seq")).collect():
        want.setdefault(r.ts_ns, {})[f"{r.device}:{r.property}"] = None if r.reading != r.reading else r.reading
    names = {n for row in want.values() for n in row}
    assert names and set(frame.columns) == {"ts_ns", *names}
    assert {r.ts_ns: {n: r[n] for n in names} for r in frame.collect()} == {t: {n: row.get(n) for n in names} for t, row in want.items()}


def test_entity_frame_takes_thousands_of_names(spark, scratch):
    # readings made up for the test: 2000 devices, each logged twice at its second instant
    at = lambda i, k: P.WEEK_T0 + (i % 50 + 50 * k) * 1000
    rows = [("MAIN", f"S01.VAC{i:06d}", "Status`x", at(i, min(k, 1)), 3 * i + k, None, float(i + k), None, None, None) for i in range(2000) for k in range(3)]
    spark.createDataFrame(rows, SCHEMAS["entity_records"]).write.parquet(f"{scratch}/entity_records")
    frame = extraction.entity_wide_frame(spark, scratch)
    assert frame.columns == ["ts_ns", *[f"S01.VAC{i:06d}:Status`x" for i in range(2000)]]
    got = {r[0]: r[1:] for r in frame.collect()}
    assert got == {at(j, k): tuple(float(i + k) if i % 50 == j else None for i in range(2000)) for j in range(50) for k in range(2)}


def test_supplied_steps_run_on_the_cluster_then_per_variable(spark, sf0001):
    rows = extraction.user_transform_chain(spark, sf0001).where(F.col("variable") == P.RING_CURRENT).collect()
    means = [r.mean_value for r in rows]
    assert len(rows) > 2 and all(r.n_values > 0 for r in rows)
    middle, spread = statistics.fmean(means), statistics.pstdev(means)
    assert all(abs(r.zscore - (r.mean_value - middle) / spread) < 1e-6 for r in rows)
    plain = extraction.user_transform_chain(spark, sf0001, spark_steps=(), pandas_steps=())
    assert "zscore" not in plain.columns and plain.count() >= len(rows)
