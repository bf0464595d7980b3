"""Run and phase jobs: bounds, phases, markers, and data inside runs and phases.

A *run* is a numbered operating period from the run log; *phases* tile each run
with labelled intervals. Bounds are ``[start, end)``; the newest run and phase
are open (null end).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional, Union

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import hours_between, ns_to_timestamp
from chronoframe.functions.values import nan_to_null
from chronoframe.operators import dedupe as D
from chronoframe.operators.align import WideColumn, to_wide
from chronoframe.operators.asof import annotate_state
from chronoframe.operators.intervals import interval_join, run_of_points
from chronoframe.operators.resample import mean_vectors
from chronoframe.operators.series import validity_intervals
from chronoframe.plans import params as P
from chronoframe.sources.scans import typed_samples
from chronoframe.sources.tables import read_table

# --- run and phase tables ---------------------------------------------------------


def select_runs(runs: DataFrame, which: Union[None, str, int, Sequence[int]] = None) -> DataFrame:
    """Runs by id (an int or a list of ints), ``'last'`` (the newest run with an
    end) or all runs (None). Any other argument raises."""
    if which is None:
        return runs
    if isinstance(which, str):
        if which != "last":
            raise ValueError(f"unknown run selector {which!r}")
        return runs.where(F.col("end_ns").isNotNull()).orderBy(F.desc("start_ns")).limit(1)
    if isinstance(which, bool):
        raise TypeError("a boolean does not select runs")
    if isinstance(which, int):
        return runs.where(F.col("run_id") == which)
    if isinstance(which, (list, tuple)) and all(isinstance(x, int) and not isinstance(x, bool) for x in which):
        return runs.where(F.col("run_id").isin(list(which)))
    raise TypeError(f"runs are selected by id, list of ids or 'last', not {which!r}")


def time_span(runs: DataFrame) -> tuple[Optional[int], Optional[int]]:
    """First start and last end of some runs, (None, None) without any; the end is
    None if one of them is open."""
    end = F.when(F.count_if(F.col("end_ns").isNull()) == 0, F.max("end_ns"))
    return tuple(runs.agg(F.min("start_ns"), end).first())


def run_bounds(spark: SparkSession, root: str, *, which=None) -> DataFrame:
    """Start, end and duration of the selected runs, with UTC timestamps."""
    runs = select_runs(read_table(spark, root, "run_log"), which)
    return runs.select(
        "run_id",
        "start_ns",
        "end_ns",
        ns_to_timestamp("start_ns").alias("start_ts"),
        ns_to_timestamp("end_ns").alias("end_ts"),
        (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"),
    )


RUN_BOUNDS_SQL = """
SELECT run_id, start_ns, end_ns, make_timestamp(start_ns // 1000) AS start_ts,
       make_timestamp(end_ns // 1000) AS end_ts, end_ns - start_ns AS duration_ns
FROM run_log
"""


def run_phases(spark: SparkSession, root: str) -> DataFrame:
    """Every phase with its bounds, duration and 1-based position in its run.
    The window is partitioned by run, and a run holds only a handful of phases."""
    phases = read_table(spark, root, "phase_log")
    w = Window.partitionBy("run_id").orderBy("start_ns")
    return phases.select(
        "run_id",
        F.row_number().over(w).cast("int").alias("ordinal"),
        "phase",
        "start_ns",
        "end_ns",
        (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"),
    )


RUN_PHASES_SQL = """
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY start_ns))::INTEGER AS ordinal, phase,
       start_ns, end_ns, end_ns - start_ns AS duration_ns
FROM phase_log
"""


def run_phases_nested(spark: SparkSession, root: str) -> DataFrame:
    """Each run with the ordered list of its phases nested in one row."""
    runs = read_table(spark, root, "run_log")
    phases = read_table(spark, root, "phase_log")
    nested = phases.groupBy("run_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "start_ns",
                    "phase",
                    "end_ns",
                    (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"),
                )
            )
        ).alias("_p")
    )
    return runs.join(nested, "run_id", "left").select(
        "run_id",
        "start_ns",
        "end_ns",
        (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"),
        F.transform(
            F.coalesce("_p", F.array()),
            lambda s: F.struct(
                s["phase"].alias("phase"),
                s["start_ns"].alias("start_ns"),
                s["end_ns"].alias("end_ns"),
                s["duration_ns"].alias("duration_ns"),
            ),
        ).alias("phases"),
    )


RUN_PHASES_NESTED_SQL = """
SELECT r.run_id, r.start_ns, r.end_ns, r.end_ns - r.start_ns AS duration_ns,
  coalesce((SELECT list({'phase': p.phase, 'start_ns': p.start_ns, 'end_ns': p.end_ns,
                         'duration_ns': p.end_ns - p.start_ns} ORDER BY p.start_ns)
            FROM phase_log p WHERE p.run_id = r.run_id), []) AS phases
FROM run_log r
"""


def last_completed_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest run that has ended, with its length in hours."""
    runs = select_runs(read_table(spark, root, "run_log"), "last")
    return runs.select("run_id", "start_ns", "end_ns", hours_between("start_ns", "end_ns").alias("duration_h"))


LAST_COMPLETED_RUN_SQL = """
SELECT run_id, start_ns, end_ns, (end_ns - start_ns)::DOUBLE / 3600000000000.0 AS duration_h
FROM run_log WHERE end_ns IS NOT NULL ORDER BY start_ns DESC LIMIT 1
"""


def phase_counts(phases: DataFrame) -> DataFrame:
    return phases.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_phases"))


def eligible(runs: DataFrame, phases: DataFrame, *, closed_only: bool = False) -> DataFrame:
    """Runs with more than one phase row, with ``n_phases``; with ``closed_only``
    only runs that have ended."""
    r = runs.where(F.col("end_ns").isNotNull()) if closed_only else runs
    return r.join(phase_counts(phases).where(F.col("n_phases") > 1), "run_id")


def eligible_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs with more than one phase, which qualify for archiving once closed."""
    return eligible(read_table(spark, root, "run_log"), read_table(spark, root, "phase_log")).select(
        "run_id", "n_phases"
    )


ELIGIBLE_RUNS_SQL = """
SELECT r.run_id, count(*) AS n_phases FROM run_log r JOIN phase_log p USING (run_id)
GROUP BY r.run_id HAVING count(*) > 1
"""


def phase_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time each run spent in each phase label, repeated occurrences summed."""
    phases = read_table(spark, root, "phase_log")
    return phases.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        (F.sum(F.col("end_ns") - F.col("start_ns")).cast("double") / float(P.NS_PER_HOUR)).alias("total_h"),
    )


PHASE_DURATIONS_SQL = """
SELECT run_id, phase, count(*) AS n_occurrences,
       sum(end_ns - start_ns)::DOUBLE / 3600000000000.0 AS total_h
FROM phase_log GROUP BY run_id, phase
"""

# --- run markers ------------------------------------------------------------------


def run_markers(spark: SparkSession, root: str) -> DataFrame:
    """Run-marker samples: one marker per (instant, run id), the lowest ``seq``."""
    m = read_table(spark, root, "integer_samples").where(
        (F.col("system") == P.MAIN) & (F.col("variable") == P.RUN_MARKER) & F.col("value").isNotNull()
    )
    return m.groupBy("ts_ns", "value").agg(F.min("seq").alias("seq"))


def _marker_intervals(markers: DataFrame) -> DataFrame:
    iv = validity_intervals(markers.withColumn("_k", F.lit(0)), keys=("_k",))
    return iv.select(
        F.col("seq").alias("marker_seq"),
        F.col("value").alias("run_id"),
        "start_ns",
        "end_ns",
        hours_between("start_ns", "end_ns").alias("duration_h"),
    )


def runs_from_markers(spark: SparkSession, root: str) -> DataFrame:
    """Each run marker opens a run that ends at the next marker; the newest is open.
    A run id announced twice gives two rows."""
    return _marker_intervals(run_markers(spark, root))


RUNS_FROM_MARKERS_SQL = """
WITH m AS (SELECT ts_ns, value, min(seq) AS seq FROM integer_samples
           WHERE system = 'MAIN' AND variable = 'OPS:RUN_ID' AND value IS NOT NULL GROUP BY ts_ns, value)
SELECT seq AS marker_seq, value AS run_id, ts_ns AS start_ns,
       lead(ts_ns) OVER (ORDER BY ts_ns, seq) AS end_ns,
       (lead(ts_ns) OVER (ORDER BY ts_ns, seq) - ts_ns)::DOUBLE / 3600000000000.0 AS duration_h
FROM m
"""


def lookback_level(age, d: int):
    """Smallest ``k >= 0`` with ``d * 3**k >= age`` as a column (age >= 0)."""
    ks = []
    k = 0
    while d * 3**k < (1 << 63):
        ks.append(F.when(F.lit(d * 3**k) >= age, F.lit(k)))
        k += 1
    return F.least(*ks) if len(ks) > 1 else ks[0]


def recent_runs_lookback(
    spark: SparkSession, root: str, *, now: int = P.SPAN_T1, d: int = P.NS_PER_DAY
) -> DataFrame:
    """Runs from the markers of the last ``d``, widening the look-back by a factor
    of three until it holds at least two markers (or every marker).

    Each marker's smallest window level is computed in one pass; only the
    histogram of levels (a few rows) reaches the driver to pick the window.
    """
    markers = run_markers(spark, root).where(F.col("ts_ns") <= now)
    leveled = markers.withColumn("_lvl", lookback_level(F.lit(now) - F.col("ts_ns"), d))
    hist = sorted(tuple(r) for r in leveled.groupBy("_lvl").count().collect())
    if not hist:
        k = 0
    else:
        total = 0
        k = hist[-1][0]
        for lvl, n in hist:
            total += n
            if total >= 2:
                k = lvl
                break
    inside = leveled.where(F.col("_lvl") <= k).drop("_lvl")
    return _marker_intervals(inside).withColumn("window_k", F.lit(k).cast("int"))


RECENT_RUNS_LOOKBACK_SQL = """
WITH m AS (SELECT ts_ns, value, min(seq) AS seq FROM integer_samples
           WHERE system = 'MAIN' AND variable = 'OPS:RUN_ID' AND value IS NOT NULL
             AND ts_ns <= 1774828800000000000 GROUP BY ts_ns, value),
ks AS (SELECT range AS k FROM range(0, 11)),
c AS (SELECT k, (SELECT count(*) FROM m WHERE m.ts_ns >= 1774828800000000000 - 86400000000000 * (3::HUGEINT ** k)) AS n
      FROM ks),
w AS (SELECT coalesce(min(k) FILTER (WHERE n >= 2), max(k) FILTER (WHERE n = (SELECT count(*) FROM m))) AS k FROM c),
sel AS (SELECT m.* FROM m, w WHERE m.ts_ns >= 1774828800000000000 - 86400000000000 * (3::HUGEINT ** w.k))
SELECT seq AS marker_seq, value AS run_id, ts_ns AS start_ns,
       lead(ts_ns) OVER (ORDER BY ts_ns, seq) AS end_ns,
       (lead(ts_ns) OVER (ORDER BY ts_ns, seq) - ts_ns)::DOUBLE / 3600000000000.0 AS duration_h,
       (SELECT k FROM w)::INTEGER AS window_k
FROM sel
"""

# --- data inside runs and phases --------------------------------------------------


def _scalar_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_samples(read_table(spark, root, "scalar_samples")).select(
        "seq", "system", "variable", "ts_ns", nan_to_null("value").alias("value")
    )


def samples_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Every scalar sample inside a run, tagged with that run (interval join)."""
    return run_of_points(_scalar_rows(spark, root), read_table(spark, root, "run_log"))


SAMPLES_BY_RUN_SQL = """
SELECT s.seq, s.system, s.variable, s.ts_ns, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value, r.run_id
FROM (SELECT DISTINCT seq, system, variable, ts_ns, value FROM scalar_samples) s
JOIN run_log r ON s.ts_ns >= r.start_ns AND (r.end_ns IS NULL OR s.ts_ns < r.end_ns)
"""


def _phase_intervals(phases: DataFrame) -> DataFrame:
    return phases.select(
        F.col("run_id"),
        F.col("phase"),
        F.col("start_ns").alias("phase_start_ns"),
        F.col("end_ns").alias("_pe"),
    )


def samples_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Every scalar sample inside a phase, tagged with run, phase and phase start."""
    ivl = _phase_intervals(read_table(spark, root, "phase_log"))
    out = interval_join(_scalar_rows(spark, root), ivl, start="phase_start_ns", end="_pe")
    return out.select("seq", "system", "variable", "ts_ns", "value", "run_id", "phase", "phase_start_ns")


SAMPLES_BY_PHASE_SQL = """
SELECT s.seq, s.system, s.variable, s.ts_ns, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value,
       p.run_id, p.phase, p.start_ns AS phase_start_ns
FROM (SELECT DISTINCT seq, system, variable, ts_ns, value FROM scalar_samples) s
JOIN phase_log p ON s.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR s.ts_ns < p.end_ns)
"""


def _ring_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ring-current samples (``ts_ns``, ``seq``, ``value``), NaN as null."""
    ring = read_table(spark, root, "scalar_samples").where(
        (F.col("system") == P.MAIN) & (F.col("variable") == P.RING_CURRENT)
    )
    return D.distinct_samples(ring.select("ts_ns", "seq", nan_to_null("value").alias("value")))


def phase_signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, minimum and maximum of the ring current inside every phase;
    phases without samples appear with a zero count."""
    phases = read_table(spark, root, "phase_log")
    ivl = _phase_intervals(phases).select(
        F.col("run_id").alias("_r"), F.col("phase_start_ns").alias("_s"), "_pe"
    )
    vals = _ring_values(spark, root).where(F.col("value").isNotNull())
    inside = interval_join(vals, ivl, start="_s", end="_pe")
    stats = inside.groupBy("_r", "_s").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return phases.join(
        stats, (phases.run_id == stats._r) & (phases.start_ns == stats._s), "left"
    ).select(
        "run_id",
        "start_ns",
        "phase",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "mean_value",
        "min_value",
        "max_value",
    )


PHASE_SIGNAL_STATS_SQL = """
WITH v AS (SELECT DISTINCT ts_ns, seq, value FROM scalar_samples
           WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' AND value IS NOT NULL AND NOT isnan(value))
SELECT p.run_id, p.start_ns, p.phase, count(v.value) AS n_values, avg(v.value) AS mean_value,
       min(v.value) AS min_value, max(v.value) AS max_value
FROM phase_log p LEFT JOIN v ON v.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR v.ts_ns < p.end_ns)
GROUP BY p.run_id, p.start_ns, p.phase
"""


def _deliver_phases(spark: SparkSession, root: str, label: str = "DELIVER") -> DataFrame:
    return read_table(spark, root, "phase_log").where(F.col("phase") == label)


def run_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: length, phase count, hours delivering and mean ring current while delivering."""
    runs = read_table(spark, root, "run_log")
    phases = read_table(spark, root, "phase_log")
    deliver = _deliver_phases(spark, root)
    hours = deliver.groupBy("run_id").agg(
        F.sum(F.col("end_ns") - F.col("start_ns")).alias("_dns")
    )
    ivl = deliver.select(F.col("run_id").alias("_r"), F.col("start_ns").alias("_s"), F.col("end_ns").alias("_e"))
    vals = _ring_values(spark, root).where(F.col("value").isNotNull())
    means = interval_join(vals, ivl, start="_s", end="_e").groupBy("_r").agg(F.avg("value").alias("deliver_mean"))
    return (
        runs.join(phase_counts(phases), "run_id", "left")
        .join(hours, "run_id", "left")
        .join(means.withColumnRenamed("_r", "run_id"), "run_id", "left")
        .select(
            "run_id",
            hours_between("start_ns", "end_ns").alias("duration_h"),
            F.coalesce("n_phases", F.lit(0)).alias("n_phases"),
            (F.coalesce("_dns", F.lit(0)).cast("double") / float(P.NS_PER_HOUR)).alias("deliver_h"),
            "deliver_mean",
        )
    )


RUN_DELIVERY_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT ts_ns, seq, value FROM scalar_samples
           WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' AND value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT * FROM phase_log WHERE phase = 'DELIVER')
SELECT r.run_id, (r.end_ns - r.start_ns)::DOUBLE / 3600000000000.0 AS duration_h,
  (SELECT count(*) FROM phase_log p WHERE p.run_id = r.run_id) AS n_phases,
  coalesce((SELECT sum(end_ns - start_ns) FROM d WHERE d.run_id = r.run_id), 0)::DOUBLE / 3600000000000.0 AS deliver_h,
  (SELECT avg(v.value) FROM v JOIN d ON v.ts_ns >= d.start_ns AND (d.end_ns IS NULL OR v.ts_ns < d.end_ns)
   WHERE d.run_id = r.run_id) AS deliver_mean
FROM run_log r
"""


def vector_phase_profile(spark: SparkSession, root: str, *, label: str = "DELIVER") -> DataFrame:
    """Mean profile of every vector variable over each phase with the label."""
    ivl = _deliver_phases(spark, root, label).select(
        "run_id", F.col("start_ns").alias("phase_start_ns"), F.col("end_ns").alias("_pe")
    )
    vecs = D.distinct_samples(
        read_table(spark, root, "vector_samples").where(F.col("value.elements").isNotNull())
    ).select("system", "variable", "ts_ns", "seq", F.col("value.elements").alias("_e"))
    inside = interval_join(vecs, ivl, start="phase_start_ns", end="_pe")
    out = mean_vectors(inside, ["run_id", "phase_start_ns", "system", "variable"])
    return out.select("run_id", "phase_start_ns", "system", "variable", "elements", "n_vectors")


VECTOR_PHASE_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT system, variable, ts_ns, seq, value.elements AS e FROM vector_samples
           WHERE value IS NOT NULL AND value.elements IS NOT NULL),
b AS (SELECT p.run_id, p.start_ns AS phase_start_ns, v.* FROM v JOIN phase_log p
      ON p.phase = 'DELIVER' AND v.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR v.ts_ns < p.end_ns)),
n AS (SELECT run_id, phase_start_ns, system, variable, count(*) AS n_vectors FROM b GROUP BY ALL),
x AS (SELECT run_id, phase_start_ns, system, variable, unnest(range(len(e))) AS pos, unnest(e) AS el FROM b),
m AS (SELECT run_id, phase_start_ns, system, variable, pos,
             avg(CASE WHEN isnan(el) THEN NULL ELSE el END) AS mv FROM x GROUP BY ALL),
l AS (SELECT run_id, phase_start_ns, system, variable, list(mv ORDER BY pos) AS elements FROM m GROUP BY ALL)
SELECT n.run_id, n.phase_start_ns, n.system, n.variable, coalesce(l.elements, []::DOUBLE[]) AS elements, n.n_vectors
FROM n LEFT JOIN l USING (run_id, phase_start_ns, system, variable)
"""


def phase_span_extract(
    spark: SparkSession, root: str, *, first_label: str = "ACCEL", last_label: str = "SAFE"
) -> DataFrame:
    """Ring current per run from the start of its first ``first_label`` phase to
    the end of its last ``last_label`` phase, both ends included."""
    phases = read_table(spark, root, "phase_log")
    spans = phases.groupBy("run_id").agg(
        F.min(F.when(F.col("phase") == first_label, F.col("start_ns"))).alias("span_start_ns"),
        F.max_by(F.col("end_ns"), F.when(F.col("phase") == last_label, F.col("start_ns"))).alias("span_end_ns"),
        F.max(F.when(F.col("phase") == last_label, F.lit(1))).alias("_has_last"),
    )
    spans = spans.where(
        F.col("span_start_ns").isNotNull()
        & F.col("_has_last").isNotNull()
        & (F.col("span_end_ns").isNull() | (F.col("span_start_ns") <= F.col("span_end_ns")))
    ).drop("_has_last")
    ring = D.first_per_timestamp(_ring_values(spark, root), keys=("ts_ns",))
    inside = interval_join(ring, spans, start="span_start_ns", end="span_end_ns", closed_end=True)
    return inside.select(
        "run_id", "ts_ns", F.col("value").alias("ring_current"), "span_start_ns", "span_end_ns"
    )


PHASE_SPAN_EXTRACT_SQL = """
WITH s AS (SELECT run_id, min(start_ns) FILTER (WHERE phase = 'ACCEL') AS span_start_ns,
                  arg_max(end_ns, start_ns) FILTER (WHERE phase = 'SAFE') AS span_end_ns,
                  count(*) FILTER (WHERE phase = 'SAFE') AS n_safe
           FROM phase_log GROUP BY run_id),
sp AS (SELECT * FROM s WHERE span_start_ns IS NOT NULL AND n_safe > 0
         AND (span_end_ns IS NULL OR span_start_ns <= span_end_ns)),
r AS (SELECT ts_ns, arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS v FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' GROUP BY ts_ns)
SELECT sp.run_id, r.ts_ns, r.v AS ring_current, sp.span_start_ns, sp.span_end_ns
FROM r JOIN sp ON r.ts_ns >= sp.span_start_ns AND (sp.span_end_ns IS NULL OR r.ts_ns <= sp.span_end_ns)
"""


RAW_PAIR = (
    WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def run_raw_extract(
    spark: SparkSession,
    root: str,
    *,
    which: Union[None, str, int, Sequence[int]] = None,
    signals: Sequence[WideColumn] = RAW_PAIR,
) -> DataFrame:
    """Per completed run, the unfilled alignment of ``signals`` (of any value type)
    inside the run. ``which`` selects runs as in :func:`select_runs`; only the time they
    span is read."""
    runs = select_runs(read_table(spark, root, "run_log").where(F.col("end_ns").isNotNull()), which)
    t0, t1 = (None, None) if which is None else time_span(runs)
    wide = to_wide(typed_samples(spark, root, signals, t0=t0, t1=t1), signals, on_duplicate="first")
    return run_of_points(wide, runs).select("run_id", "ts_ns", *[c.name for c in signals])


RUN_RAW_EXTRACT_SQL = """
WITH r AS (SELECT variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM scalar_samples
           WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')),
w AS (SELECT ts_ns, arg_min(value, seq) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS ring_current,
             arg_min(value, seq) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS energy_set
      FROM r GROUP BY ts_ns)
SELECT run_log.run_id, w.ts_ns, w.ring_current, w.energy_set
FROM w JOIN run_log ON run_log.end_ns IS NOT NULL AND w.ts_ns >= run_log.start_ns AND w.ts_ns < run_log.end_ns
"""


RUN_STATE = (
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def run_frame_extract(
    spark: SparkSession,
    root: str,
    *,
    which: Union[None, str, int, Sequence[int]] = None,
    measurements: Sequence[WideColumn] = RAW_PAIR[:1],
    states: Sequence[WideColumn] = RUN_STATE,
    open_end: Optional[int] = P.SPAN_T1,
) -> DataFrame:
    """Per run, every instant with a sample of a measurement or state inside the run,
    with the states carried over the whole timeline (so they reach back before the run
    start) and the run id from the run log. ``which`` selects runs as in
    :func:`select_runs`; measurements are then read only over the time they span. A run
    without an end lasts until ``open_end``."""
    runs = select_runs(read_table(spark, root, "run_log"), which)
    if open_end is not None:
        runs = runs.withColumn("end_ns", F.coalesce("end_ns", F.lit(open_end)))
    t0, t1 = (None, None) if which is None else time_span(runs)
    measured = to_wide(typed_samples(spark, root, measurements, t0=t0, t1=t1), measurements, on_duplicate="first")
    frame = annotate_state(measured, typed_samples(spark, root, states, t1=t1), states, t0=t0, t1=t1)
    return run_of_points(frame, runs).select("run_id", "ts_ns", *[c.name for c in (*measurements, *states)], "is_event")


RUN_FRAME_EXTRACT_SQL = """
WITH ring AS (SELECT ts_ns, arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS v FROM scalar_samples
              WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' GROUP BY ts_ns),
st AS (SELECT 'phase' AS k, ts_ns, seq, value AS sv, NULL::DOUBLE AS dv FROM state_samples
         WHERE system = 'MAIN' AND variable = 'OPS:PHASE'
       UNION ALL
       SELECT 'energy', ts_ns, seq, NULL, CASE WHEN isnan(value) THEN NULL ELSE value END FROM scalar_samples
         WHERE system = 'MAIN' AND variable = 'OPS:ENERGY_SET'),
t AS (SELECT ts_ns FROM ring UNION SELECT ts_ns FROM st),
r AS (SELECT run_id, start_ns, coalesce(end_ns, 1774828800000000000) AS end_ns FROM run_log)
SELECT r.run_id, t.ts_ns, ring.v AS ring_current,
  (SELECT max_by(sv, (ts_ns, seq)) FROM st WHERE k = 'phase' AND sv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS phase,
  (SELECT max_by(dv, (ts_ns, seq)) FROM st WHERE k = 'energy' AND dv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS energy_set,
  EXISTS (SELECT 1 FROM st WHERE st.ts_ns = t.ts_ns) AS is_event
FROM t JOIN r ON t.ts_ns >= r.start_ns AND t.ts_ns < r.end_ns LEFT JOIN ring ON ring.ts_ns = t.ts_ns
"""
