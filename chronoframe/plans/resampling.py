"""Resampling jobs: fixed-step means of scalar, vector and entity signals.

* ``resample_scalar`` - five-minute mean of every scalar variable over the week.
* ``resample_vector_first`` / ``resample_vector_mean`` - one vector per hour.
* ``group_resampled_extract`` - hourly means of the members of saved groups.
* ``entity_resample`` - hourly mean reading per device and property.
* ``resampled_extract`` - five-minute means of chosen signals, one column each.
* ``resample_interpolate_grid`` - the same, with gaps interpolated in time.
* ``run_resampled_frames`` - 5-second means anchored at each run start, with phase.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import bucket_centre, bucket_of
from chronoframe.functions.values import nan_to_null
from chronoframe.operators.align import WideColumn
from chronoframe.operators.asof import annotate_state
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.operators.fill import interpolate
from chronoframe.operators.intervals import run_of_points
from chronoframe.operators.resample import (
    resample_mean,
    resample_vector_first as _vector_first,
    resample_vector_mean as _vector_mean,
)
from chronoframe.plans import params as P
from chronoframe.plans.runs import select_runs, time_span
from chronoframe.sources.catalog import group_members as _group_members
from chronoframe.sources.scans import typed_samples
from chronoframe.sources.tables import read_table


def resample_scalar(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.FIVE_MINUTES
) -> DataFrame:
    """Mean and count of every scalar variable per bucket, stamped at the centre."""
    return resample_mean(read_table(spark, root, "scalar_samples"), t0, t1, step)


RESAMPLE_SCALAR_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM scalar_samples WHERE ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000)
SELECT system, variable, (ts_ns - 1772841600000000000) // 300000000000 AS bucket,
       1772841600000000000 + bucket * 300000000000 + 150000000000 AS ts_ns,
       avg(v) AS mean_value, count(v) AS n_values
FROM s GROUP BY system, variable, bucket
"""


def resample_vector_first(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.ONE_HOUR
) -> DataFrame:
    """The earliest vector of every vector variable per bucket."""
    return _vector_first(read_table(spark, root, "vector_samples"), t0, t1, step)


RESAMPLE_VECTOR_FIRST_SQL = """
WITH v AS (SELECT DISTINCT system, variable, ts_ns, seq, value.elements AS e FROM vector_samples
           WHERE ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000
             AND value IS NOT NULL AND value.elements IS NOT NULL)
SELECT system, variable, (ts_ns - 1772841600000000000) // 3600000000000 AS bucket,
       1772841600000000000 + bucket * 3600000000000 + 1800000000000 AS ts_ns,
       arg_min(e, (ts_ns, seq)) AS elements
FROM v GROUP BY system, variable, bucket
"""


def resample_vector_mean(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.ONE_HOUR
) -> DataFrame:
    """Element-wise mean vector of every vector variable per bucket."""
    return _vector_mean(read_table(spark, root, "vector_samples"), t0, t1, step)


RESAMPLE_VECTOR_MEAN_SQL = """
WITH v AS (SELECT DISTINCT system, variable, ts_ns, seq, value.elements AS e FROM vector_samples
           WHERE ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000
             AND value IS NOT NULL AND value.elements IS NOT NULL),
b AS (SELECT *, (ts_ns - 1772841600000000000) // 3600000000000 AS bucket FROM v),
n AS (SELECT system, variable, bucket, count(*) AS n_vectors FROM b GROUP BY ALL),
x AS (SELECT system, variable, bucket, unnest(range(len(e))) AS pos, unnest(e) AS el FROM b),
m AS (SELECT system, variable, bucket, pos, avg(CASE WHEN isnan(el) THEN NULL ELSE el END) AS mv
      FROM x GROUP BY ALL),
l AS (SELECT system, variable, bucket, list(mv ORDER BY pos) AS elements FROM m GROUP BY ALL)
SELECT n.system, n.variable, n.bucket, 1772841600000000000 + n.bucket * 3600000000000 + 1800000000000 AS ts_ns,
       coalesce(l.elements, []::DOUBLE[]) AS elements, n.n_vectors
FROM n LEFT JOIN l USING (system, variable, bucket)
"""


def group_resampled_extract(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.ONE_HOUR
) -> DataFrame:
    """Bucket means of every scalar member of every saved group, in long form.

    Members are matched exactly by variable name in any system. The member list
    is small next to the samples, so the semi-join is broadcast by size.
    """
    members = (
        _group_members(read_table(spark, root, "signal_groups"))
        .where(F.col("variable").isNotNull())
        .select("group_name", "variable")
        .distinct()
    )
    samples = read_table(spark, root, "scalar_samples").join(
        members.select("variable").distinct(), "variable", "left_semi"
    )
    means = resample_mean(samples, t0, t1, step)
    return members.join(means, "variable").select(
        "group_name", "system", "variable", "bucket", "ts_ns", "mean_value", "n_values"
    )


GROUP_RESAMPLED_EXTRACT_SQL = """
WITH g AS (SELECT DISTINCT group_name, unnest(variables) AS variable FROM signal_groups),
s AS (SELECT DISTINCT system, variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
      FROM scalar_samples WHERE ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
m AS (SELECT system, variable, (ts_ns - 1772841600000000000) // 3600000000000 AS bucket,
             avg(v) AS mean_value, count(v) AS n_values FROM s GROUP BY ALL)
SELECT g.group_name, m.system, m.variable, m.bucket,
       1772841600000000000 + m.bucket * 3600000000000 + 1800000000000 AS ts_ns, m.mean_value, m.n_values
FROM g JOIN m ON g.variable = m.variable
"""


def entity_resample(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.ONE_HOUR
) -> DataFrame:
    """Mean reading and record count per device property per bucket."""
    records = read_table(spark, root, "entity_records").withColumnRenamed("reading", "value")
    out = resample_mean(
        records,
        t0,
        t1,
        step,
        keys=("system", "device", "property"),
        mean_col="mean_reading",
        count_col="_n",
        rows_col="n_records",
    )
    return out.select("system", "device", "property", "bucket", "ts_ns", "mean_reading", "n_records")


ENTITY_RESAMPLE_SQL = """
WITH s AS (SELECT DISTINCT system, device, property, ts_ns, seq,
                  CASE WHEN isnan(reading) THEN NULL ELSE reading END AS v
           FROM entity_records WHERE ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000)
SELECT system, device, property, (ts_ns - 1772841600000000000) // 3600000000000 AS bucket,
       1772841600000000000 + bucket * 3600000000000 + 1800000000000 AS ts_ns,
       avg(v) AS mean_reading, count(*) AS n_records
FROM s GROUP BY system, device, property, bucket
"""


TWO_SIGNALS = (
    WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def _bucket_means_wide(
    spark: SparkSession, root: str, columns: Sequence[WideColumn], t0: int, t1: int, step: int
) -> DataFrame:
    """One row per bucket where any column's variable has a sample; each column the
    mean of its variable's non-null values there. One aggregation, no pivot job."""
    cond = None
    for c in columns:
        m = (F.col("variable") == c.variable) & (F.col("system") == c.system)
        cond = m if cond is None else cond | m
    rows = read_table(spark, root, "scalar_samples").where(
        cond & (F.col("ts_ns") >= t0) & (F.col("ts_ns") < t1)
    )
    rows = distinct_samples(rows.select("system", "variable", "ts_ns", "seq", nan_to_null("value").alias("value")))
    rows = rows.withColumn("bucket", bucket_of("ts_ns", t0, step))
    aggs = [
        F.avg(F.when((F.col("variable") == c.variable) & (F.col("system") == c.system), F.col("value"))).alias(c.name)
        for c in columns
    ]
    out = rows.groupBy("bucket").agg(*aggs)
    return out.select(bucket_centre("bucket", t0, step).alias("ts_ns"), "bucket", *[c.name for c in columns])


def resampled_extract(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.FIVE_MINUTES
) -> DataFrame:
    """Bucket means of the ring current and energy set point, one column each."""
    return _bucket_means_wide(spark, root, TWO_SIGNALS, t0, t1, step)


RESAMPLED_EXTRACT_SQL = """
WITH s AS (SELECT DISTINCT variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM scalar_samples WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')
             AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000)
SELECT 1772841600000000000 + bucket * 300000000000 + 150000000000 AS ts_ns, bucket,
       avg(v) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS ring_current,
       avg(v) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS energy_set
FROM (SELECT *, (ts_ns - 1772841600000000000) // 300000000000 AS bucket FROM s) GROUP BY bucket
"""


def resample_interpolate_grid(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, step: int = P.FIVE_MINUTES
) -> DataFrame:
    """:func:`resampled_extract` with each column's gaps interpolated linearly in
    time between the nearest known bucket centres; no rows are added."""
    grid = _bucket_means_wide(spark, root, TWO_SIGNALS, t0, t1, step)
    return interpolate(grid, [c.name for c in TWO_SIGNALS])


RESAMPLE_INTERPOLATE_GRID_SQL = """
WITH s AS (SELECT DISTINCT variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM scalar_samples WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')
             AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
g AS (SELECT 1772841600000000000 + bucket * 300000000000 + 150000000000 AS ts_ns, bucket,
             avg(v) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS rc,
             avg(v) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS es
      FROM (SELECT *, (ts_ns - 1772841600000000000) // 300000000000 AS bucket FROM s) GROUP BY bucket),
n AS (SELECT *,
        max(CASE WHEN rc IS NOT NULL THEN ts_ns END) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS rt0,
        min(CASE WHEN rc IS NOT NULL THEN ts_ns END) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rt1,
        max(CASE WHEN es IS NOT NULL THEN ts_ns END) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS et0,
        min(CASE WHEN es IS NOT NULL THEN ts_ns END) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS et1
      FROM g)
SELECT n.ts_ns, n.bucket,
  CASE WHEN n.rc IS NOT NULL THEN n.rc
       WHEN n.rt0 IS NOT NULL AND n.rt1 IS NOT NULL THEN
         a.rc + (b.rc - a.rc) * ((n.ts_ns - n.rt0)::DOUBLE / (n.rt1 - n.rt0)::DOUBLE) END AS ring_current,
  CASE WHEN n.es IS NOT NULL THEN n.es
       WHEN n.et0 IS NOT NULL AND n.et1 IS NOT NULL THEN
         c.es + (d.es - c.es) * ((n.ts_ns - n.et0)::DOUBLE / (n.et1 - n.et0)::DOUBLE) END AS energy_set
FROM n LEFT JOIN g a ON a.ts_ns = n.rt0 LEFT JOIN g b ON b.ts_ns = n.rt1
       LEFT JOIN g c ON c.ts_ns = n.et0 LEFT JOIN g d ON d.ts_ns = n.et1
"""


RUN_RING = (WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),)
RUN_PHASE = (WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),)


def run_resampled_frames(
    spark: SparkSession,
    root: str,
    *,
    which: Union[None, str, int, Sequence[int]] = None,
    measurements: Sequence[WideColumn] = RUN_RING,
    states: Sequence[WideColumn] = RUN_PHASE,
    step: int = P.FIVE_SECONDS,
) -> DataFrame:
    """Per completed run, bucket means of the numeric measurements anchored at the run
    start, merged with the state changes of the run and tagged with the states in force.

    Buckets restart at every run; a centre may lie past the run end. States are
    carried over the whole timeline, so they reach back before the run start. ``which``
    selects runs as in :func:`chronoframe.plans.runs.select_runs`; measurements are then read only over
    the time they span.
    """
    runs = select_runs(read_table(spark, root, "run_log").where(F.col("end_ns").isNotNull()), which)
    t0, t1 = (None, None) if which is None else time_span(runs)
    values = [F.when(c.matches(), F.col(c.value_col)).alias(c.name) for c in measurements]
    samples = distinct_samples(typed_samples(spark, root, measurements, t0=t0, t1=t1).select("ts_ns", "seq", *values))
    tagged = run_of_points(samples, runs, columns=("run_id", "start_ns"))
    names = [c.name for c in measurements]
    means = (
        tagged.withColumn("bucket", bucket_of("ts_ns", "start_ns", step))
        .groupBy("run_id", "start_ns", "bucket")
        .agg(*[F.avg(n).alias(n) for n in names])
        .select("run_id", bucket_centre("bucket", "start_ns", step).alias("ts_ns"), *names)
    )
    changes = typed_samples(spark, root, states)
    # States in force at every bucket centre and every state sample, whole timeline.
    instants = annotate_state(means.select("ts_ns").distinct(), changes, states)
    change_rows = run_of_points(changes.select("ts_ns").distinct(), runs)
    # (run_id, ts_ns) is unique on both sides, so a full outer join gives every
    # bucket centre and state change of a run once.
    return (
        means.join(change_rows.select("run_id", "ts_ns"), ["run_id", "ts_ns"], "full")
        .join(instants, "ts_ns", "left")
        .select("run_id", "ts_ns", *names, *[c.name for c in states], F.coalesce("is_event", F.lit(False)).alias("is_event"))
    )


RUN_RESAMPLED_FRAMES_SQL = """
WITH r AS (SELECT * FROM run_log WHERE end_ns IS NOT NULL),
ring AS (SELECT DISTINCT ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM scalar_samples
         WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS'),
m AS (SELECT r.run_id, r.start_ns + ((ring.ts_ns - r.start_ns) // 5000000000) * 5000000000 + 2500000000 AS ts_ns,
             avg(v) AS ring_current
      FROM ring JOIN r ON ring.ts_ns >= r.start_ns AND ring.ts_ns < r.end_ns GROUP BY ALL),
ph AS (SELECT DISTINCT ts_ns, seq, value FROM state_samples WHERE system = 'MAIN' AND variable = 'OPS:PHASE'),
pr AS (SELECT DISTINCT r.run_id, ph.ts_ns FROM ph JOIN r ON ph.ts_ns >= r.start_ns AND ph.ts_ns < r.end_ns),
k AS (SELECT run_id, ts_ns FROM m UNION SELECT run_id, ts_ns FROM pr)
SELECT k.run_id, k.ts_ns, m.ring_current,
  (SELECT max_by(value, (ts_ns, seq)) FROM ph WHERE ph.ts_ns <= k.ts_ns AND value IS NOT NULL) AS phase,
  EXISTS (SELECT 1 FROM ph WHERE ph.ts_ns = k.ts_ns) AS is_event
FROM k LEFT JOIN m USING (run_id, ts_ns)
"""
