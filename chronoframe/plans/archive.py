"""Archiving runs to Parquet, extending the archive and reading it back.

* ``archive_runs`` - archive every eligible run not yet archived.
* ``missing_runs`` - eligible runs the archive does not hold completely.
* ``extend_archive`` - add a variable to every archived run.
* ``refresh_archive`` - rewrite the archived runs that samples logged later have changed.
* ``archive_selected`` - archive signals chosen by name pattern, vectors included.
* ``read_archive`` - current rows of archived runs.

An archived row is one instant of a run at which the ring current or a state
variable (energy set point, phase, mode) has a sample: the measurement at that
instant, the states in force (carried from any earlier time) and an event flag.
See :mod:`chronoframe.sinks.archive` for the storage layout.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import Optional, Union

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import timestamp_to_ns
from chronoframe.functions.values import like_any, nan_to_null
from chronoframe.operators.align import WideColumn, pick_latest_known, pick_lowest_seq, selection, stack, to_wide
from chronoframe.operators.asof import annotate_state, state_at
from chronoframe.operators.fill import Carry, carry
from chronoframe.operators.intervals import next_mark, run_of_points
from chronoframe.plans import params as P
from chronoframe.plans.runs import eligible, select_runs, time_span
from chronoframe.sinks import archive as A
from chronoframe.sinks.versioned import shared_dir
from chronoframe.sources.scans import typed_samples
from chronoframe.sources.tables import read_table

ARCHIVE_STATES = (
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
    WideColumn("mode", P.MODE, "string", P.MAIN),
)
ARCHIVE_MEASUREMENT = WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN)
ARCHIVE_COLUMNS = ("run_id", "phase", "ts_ns", "ring_current", "energy_set", "mode", "is_event")


def archive_frame(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """Archive rows of the given closed runs (``run_id, start_ns, end_ns``).

    Only the time span of the runs is read, plus one seed per state from before
    it, so archiving a few new runs does not reprocess the whole history.
    """
    t0, t1 = time_span(runs)
    if t0 is None:
        return spark.createDataFrame([], A.BASE_SCHEMA).drop("created_ns").select(*ARCHIVE_COLUMNS)
    ring = typed_samples(spark, root, [ARCHIVE_MEASUREMENT], t0=t0, t1=t1)
    states = typed_samples(spark, root, ARCHIVE_STATES, t1=t1)
    measured = to_wide(ring, [ARCHIVE_MEASUREMENT], on_duplicate="first")
    frame = annotate_state(measured, states, ARCHIVE_STATES, t0=t0, t1=t1)
    return run_of_points(frame, runs).select(*ARCHIVE_COLUMNS)


def logged_samples(scalar: DataFrame, states: DataFrame) -> DataFrame:
    """Scalar and string samples, batch or streaming, in one typed long frame with
    the time each was logged (``logged_ns``) and the table it came from. NaN is null."""
    common = ["system", "variable", "ts_ns", "seq"]
    number, label = nan_to_null("value").alias("value_double"), F.col("value").alias("value_string")
    no_number, no_label = F.lit(None).cast("double").alias("value_double"), F.lit(None).cast("string").alias("value_string")
    logged = timestamp_to_ns("logged_at").alias("logged_ns")
    return scalar.select(*common, number, no_label, logged, F.lit("scalar").alias("source")).unionByName(
        states.select(*common, no_number, label, logged, F.lit("state").alias("source"))
    )


def archive_frame_as_known(samples: DataFrame, runs: DataFrame, hold_ns: int) -> DataFrame:
    """Archive rows of closed runs, each from the samples logged no later than
    ``hold_ns`` after the end of that run.

    ``samples`` come from :func:`logged_samples`. All runs are built in one pass. A state
    set before a run counts for it if it was logged in time for that run; since cut-offs
    rise from run to run, it also counts for all later ones, until a newer state does.
    """
    # one row per run: small enough for a single window partition
    by_time = Window.orderBy("start_ns", "run_id")
    numbered = runs.select("run_id", "start_ns", "end_ns", (F.col("end_ns") + hold_ns).alias("_cut"), F.row_number().over(by_time).alias("_no"))
    inside = run_of_points(samples.where(selection([ARCHIVE_MEASUREMENT, *ARCHIVE_STATES])), numbered, columns=("run_id", "_cut"))
    names = [c.name for c in ARCHIVE_STATES]
    rows = inside.where(F.col("logged_ns") <= F.col("_cut")).groupBy("run_id", "ts_ns").agg(
        pick_lowest_seq(ARCHIVE_MEASUREMENT).alias(ARCHIVE_MEASUREMENT.name),
        *[pick_latest_known(c).alias(c.name) for c in ARCHIVE_STATES],
        F.max(selection(ARCHIVE_STATES)).alias("is_event"),
    )
    filled = carry(rows, [Carry(n, n) for n in names], partition_by=["run_id"])

    states = samples.where(selection(ARCHIVE_STATES) & F.coalesce("value_string", F.col("value_double").cast("string")).isNotNull())
    begun = next_mark(states, numbered.select((F.col("start_ns") - 1).alias("_at"), "_no"), number="_begun")
    cut = next_mark(begun, numbered.select(F.col("_cut").alias("_at"), "_no"), number="_known", point_time="logged_ns")
    first = cut.withColumn("_no", F.greatest("_begun", "_known")).where(F.col("_begun").isNotNull() & F.col("_known").isNotNull())
    newest = first.groupBy("system", "variable", "_no").agg(F.max(F.struct("ts_ns", "seq", "value_double", "value_string")).alias("_s"))
    # at most one row per run in each of these partitions
    runs_of = Window.partitionBy("system", "variable").orderBy("_no")
    until = F.coalesce(F.lead("_no").over(runs_of) - 1, F.lit(runs.count()))
    held = newest.select("system", "variable", "_no", F.max("_s").over(runs_of).alias("_s"), until.alias("_until"))
    seeds = held.select("system", "variable", "_s.*", F.explode(F.sequence("_no", "_until")).alias("_no")).groupBy("_no").agg(
        *[pick_latest_known(c).alias(f"_seed_{c.name}") for c in ARCHIVE_STATES]
    )
    seeded = filled.join(numbered.select("run_id", "_no").join(seeds, "_no"), "run_id", "left")
    return seeded.withColumns({n: F.coalesce(n, f"_seed_{n}") for n in names}).select(*ARCHIVE_COLUMNS)


def archivable_runs(spark: SparkSession, root: str) -> DataFrame:
    """Closed runs with at least two phases, with bounds and phase count."""
    return eligible(read_table(spark, root, "run_log"), read_table(spark, root, "phase_log"), closed_only=True)


def missing_runs(spark: SparkSession, root: str, archive: str) -> DataFrame:
    """Archivable runs without a completed archive write. A run whose write did not
    complete is missing; with an empty or absent archive every archivable run is."""
    done = A.committed_runs(spark, archive).select("run_id")
    return archivable_runs(spark, root).join(done, "run_id", "left_anti").select(
        "run_id", "start_ns", "end_ns", "n_phases"
    )


MISSING_RUNS_EMPTY_ARCHIVE_SQL = """
SELECT r.run_id, r.start_ns, r.end_ns, count(*) AS n_phases
FROM run_log r JOIN phase_log p USING (run_id)
WHERE r.end_ns IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def archive_runs(
    spark: SparkSession,
    root: str,
    archive: str,
    *,
    hold_ns: Optional[int] = None,
    clock: Callable[[], int] = time.time_ns,
) -> DataFrame:
    """Archive every archivable run that the archive lacks, in one distributed
    write, and return the runs written. Rerunning writes only what is missing.

    With ``hold_ns`` a run is archived as it was known that long after its end."""
    todo = missing_runs(spark, root, archive).select("run_id", "start_ns", "end_ns").cache()
    try:
        if todo.isEmpty():
            return todo
        if hold_ns is None:
            frame = archive_frame(spark, root, todo)
        else:
            samples = logged_samples(read_table(spark, root, "scalar_samples"), read_table(spark, root, "state_samples"))
            frame = archive_frame_as_known(samples, todo, hold_ns)
        A.write_generation(frame, archive, todo, clock())
        return todo.select("run_id")
    finally:
        todo.unpersist()


ARCHIVE_ROWS_SQL = """
WITH runs AS (SELECT r.run_id, r.start_ns, r.end_ns FROM run_log r JOIN phase_log p USING (run_id)
              WHERE r.end_ns IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
ring AS (SELECT ts_ns, arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS v FROM scalar_samples
         WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' GROUP BY ts_ns),
st AS (SELECT variable AS k, ts_ns, seq, value AS sv, NULL::DOUBLE AS dv FROM state_samples
         WHERE system = 'MAIN' AND variable IN ('OPS:PHASE', 'OPS:MODE')
       UNION ALL
       SELECT variable, ts_ns, seq, NULL, CASE WHEN isnan(value) THEN NULL ELSE value END FROM scalar_samples
         WHERE system = 'MAIN' AND variable = 'OPS:ENERGY_SET'),
t AS (SELECT ts_ns FROM ring UNION SELECT ts_ns FROM st)
SELECT runs.run_id,
  (SELECT max_by(sv, (ts_ns, seq)) FROM st WHERE k = 'OPS:PHASE' AND sv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS phase,
  t.ts_ns, ring.v AS ring_current,
  (SELECT max_by(dv, (ts_ns, seq)) FROM st WHERE k = 'OPS:ENERGY_SET' AND dv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS energy_set,
  (SELECT max_by(sv, (ts_ns, seq)) FROM st WHERE k = 'OPS:MODE' AND sv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS mode,
  EXISTS (SELECT 1 FROM st WHERE st.ts_ns = t.ts_ns) AS is_event
FROM t JOIN runs ON t.ts_ns >= runs.start_ns AND t.ts_ns < runs.end_ns LEFT JOIN ring ON ring.ts_ns = t.ts_ns
"""

NEW_VARIABLE = WideColumn("optics", P.OPTICS, "string", P.MAIN)


def extend_archive(
    spark: SparkSession,
    root: str,
    archive: str,
    *,
    column: WideColumn = NEW_VARIABLE,
    clock: Callable[[], int] = time.time_ns,
) -> DataFrame:
    """Add ``column``'s variable to every archived run and commit each run anew.

    Samples inside a run are merged by instant: archived rows keep all their
    values and gain the new column where a sample lies at their instant; new
    instants get the states in force, a null measurement and no event flag. The
    merged runs are written as a new generation; until it is committed the old
    one stays current, so a failed extension changes nothing. Returns the runs
    rewritten.
    """
    current = A.read_archive(spark, archive)
    archived = A.committed_runs(spark, archive).select("run_id")
    runs = read_table(spark, root, "run_log").join(archived, "run_id", "left_semi").select(
        "run_id", "start_ns", "end_ns"
    ).cache()
    try:
        if runs.isEmpty():
            return runs.select("run_id")
        t0, t1 = time_span(runs)
        new_long = typed_samples(spark, root, [column], t0=t0, t1=t1)
        new = run_of_points(to_wide(new_long, [column], on_duplicate="first"), runs).select(
            "run_id", "ts_ns", F.col(column.name).alias("_new")
        )
        old = current.drop("created_ns")
        if column.name not in old.columns:
            old = old.withColumn(column.name, F.lit(None).cast(new.schema["_new"].dataType))
        merged = old.join(new, ["run_id", "ts_ns"], "full")
        fresh = merged.where(F.col("is_event").isNull()).select("ts_ns").distinct()
        states = typed_samples(spark, root, ARCHIVE_STATES, t1=t1)
        in_force = state_at(fresh, states, ARCHIVE_STATES).select(
            "ts_ns", *[F.col(c.name).alias(f"_f_{c.name}") for c in ARCHIVE_STATES]
        )
        merged = merged.join(in_force, "ts_ns", "left")
        is_new = F.col("is_event").isNull()
        out = merged.select(
            "run_id",
            F.when(is_new, F.col("_f_phase")).otherwise(F.col("phase")).alias("phase"),
            "ts_ns",
            "ring_current",
            F.when(is_new, F.col("_f_energy_set")).otherwise(F.col("energy_set")).alias("energy_set"),
            F.when(is_new, F.col("_f_mode")).otherwise(F.col("mode")).alias("mode"),
            F.coalesce("is_event", F.lit(False)).alias("is_event"),
            F.coalesce(F.col(column.name), F.col("_new")).alias(column.name),
        )
        A.write_generation(out, archive, runs, clock())
        return runs.select("run_id")
    finally:
        runs.unpersist()


def refresh_archive(
    spark: SparkSession, root: str, archive: str, *, clock: Callable[[], int] = time.time_ns
) -> DataFrame:
    """Bring archived runs up to date with all samples and rewrite those that differ.

    Returns one row per archived run: its rows now, those added, those changed and
    whether it was rewritten. A changed run is written whole and replaces the old one
    only once the write is complete. An archive extended by further variables is refused,
    since its runs cannot be rebuilt from the standard signals alone.
    """
    old = A.read_archive(spark, archive)
    further = set(old.columns) - set(A.BASE_SCHEMA.fieldNames())
    if further:
        raise ValueError(f"the archive also holds {sorted(further)}")
    runs = archivable_runs(spark, root).join(A.committed_runs(spark, archive), "run_id", "left_semi").select("run_id", "start_ns", "end_ns")
    values = [c for c in ARCHIVE_COLUMNS if c not in ("run_id", "ts_ns")]
    pack = lambda frame, name: frame.select("run_id", "ts_ns", F.struct(*values).alias(name))
    both = pack(archive_frame(spark, root, runs), "_new").join(pack(old, "_old"), ["run_id", "ts_ns"], "left")
    added = F.col("_old").isNull()
    counts = both.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.count_if(added).alias("n_added"),
        F.count_if(~added & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("n_changed"),
    )
    report = runs.join(counts, "run_id", "left").na.fill(0, ["n_rows", "n_added", "n_changed"])
    # fixed before the archive changes under it; one row per run
    shared_dir(spark)
    report = report.withColumn("rewritten", F.col("n_added") + F.col("n_changed") > 0).checkpoint()
    changed = report.where("rewritten").select("run_id", "start_ns", "end_ns")
    if not changed.isEmpty():
        A.write_generation(archive_frame(spark, root, changed), archive, changed, clock())
    return report.drop("start_ns", "end_ns")


REFRESH_ARCHIVE_SQL = """
WITH runs AS (SELECT r.run_id, r.start_ns, r.end_ns FROM run_log r JOIN phase_log p USING (run_id)
              WHERE r.end_ns IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT DISTINCT variable AS k, ts_ns, seq, value AS sv, NULL::DOUBLE AS dv, epoch_us(logged_at) * 1000 AS at FROM state_samples
        WHERE system = 'MAIN' AND variable IN ('OPS:PHASE', 'OPS:MODE')
      UNION ALL
      SELECT DISTINCT variable, ts_ns, seq, NULL, CASE WHEN isnan(value) THEN NULL ELSE value END, epoch_us(logged_at) * 1000
        FROM scalar_samples WHERE system = 'MAIN' AND variable IN ('OPS:ENERGY_SET', 'RING.CURRENT:MEAS')),
cuts AS (SELECT *, false AS late, end_ns + 3600000000000 AS cut FROM runs UNION ALL SELECT *, true, 9223372036854775807 FROM runs),
v AS (SELECT run_id, start_ns, late, s.* FROM cuts JOIN s ON s.ts_ns < end_ns AND s.at <= cut),
t AS (SELECT run_id, late, ts_ns, arg_min({'v': dv}, seq) FILTER (k = 'RING.CURRENT:MEAS').v AS ring,
             bool_or(k <> 'RING.CURRENT:MEAS') AS event FROM v WHERE ts_ns >= start_ns GROUP BY ALL),
f AS (SELECT t.*,
  (SELECT max_by(sv, (ts_ns, seq)) FROM v WHERE v.run_id = t.run_id AND v.late = t.late AND k = 'OPS:PHASE' AND sv IS NOT NULL AND v.ts_ns <= t.ts_ns) AS phase,
  (SELECT max_by(sv, (ts_ns, seq)) FROM v WHERE v.run_id = t.run_id AND v.late = t.late AND k = 'OPS:MODE' AND sv IS NOT NULL AND v.ts_ns <= t.ts_ns) AS mode,
  (SELECT max_by(dv, (ts_ns, seq)) FROM v WHERE v.run_id = t.run_id AND v.late = t.late AND k = 'OPS:ENERGY_SET' AND dv IS NOT NULL AND v.ts_ns <= t.ts_ns) AS energy
  FROM t),
c AS (SELECT a.run_id, count(*) AS n_rows, count(*) FILTER (b.ts_ns IS NULL) AS n_added,
             count(*) FILTER (b.ts_ns IS NOT NULL AND (a.ring IS DISTINCT FROM b.ring OR a.phase IS DISTINCT FROM b.phase
               OR a.mode IS DISTINCT FROM b.mode OR a.energy IS DISTINCT FROM b.energy OR a.event <> b.event)) AS n_changed
      FROM f a LEFT JOIN f b ON b.run_id = a.run_id AND b.ts_ns = a.ts_ns AND NOT b.late WHERE a.late GROUP BY a.run_id)
SELECT run_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_added, 0) AS n_added, coalesce(n_changed, 0) AS n_changed,
       coalesce(n_added + n_changed > 0, false) AS rewritten
FROM runs LEFT JOIN c USING (run_id)
"""


SELECTED_SIGNALS = ("RING.%", "%:SIGMA_H", "%:TRIP_COUNT", "%:PROFILE__")
SELECTED_STATES = (
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
    WideColumn("mode", P.MODE, "string", P.MAIN),
    WideColumn("optics", P.OPTICS, "string", P.MAIN),
)


def selected_frame(
    spark: SparkSession, root: str, runs: DataFrame, patterns: Sequence[str], states: Sequence[WideColumn], system: str = P.MAIN
) -> DataFrame:
    """One row per run, signal and instant with a sample of a signal that matches a
    pattern: its number, whole number or vector, and the states in force."""
    t0, t1 = time_span(runs)
    if t0 is None:
        t0 = t1 = 0
    values = {"number": ("scalar_samples", nan_to_null("value")), "whole": ("integer_samples", F.col("value")),
              "elements": ("vector_samples", F.col("value.elements"))}
    wanted = (F.col("system") == system) & like_any("variable", patterns) & (F.col("ts_ns") >= t0) & (F.col("ts_ns") < t1)
    parts = [
        read_table(spark, root, name).where(wanted).select("variable", "ts_ns", value.alias(column), F.col("seq").alias(f"_{column}"))
        for column, (name, value) in values.items()
    ]
    samples = stack(parts).groupBy("variable", "ts_ns").agg(*[F.min_by(c, f"_{c}").alias(c) for c in values])
    tagged = annotate_state(
        run_of_points(samples, runs), typed_samples(spark, root, states, t1=t1), states, event_col=None, include_state_instants=False
    )
    return tagged.select("run_id", "variable", "ts_ns", *values, *[c.name for c in states])


def archive_selected(
    spark: SparkSession,
    root: str,
    archive: str,
    *,
    runs: Union[None, str, int, Sequence[int]] = None,
    patterns: Sequence[str] = SELECTED_SIGNALS,
    states: Sequence[WideColumn] = SELECTED_STATES,
    clock: Callable[[], int] = time.time_ns,
) -> DataFrame:
    """Archive chosen signals of all or chosen completed runs that the archive lacks.

    ``patterns`` are LIKE patterns of variable names, ``states`` the state columns to
    tag each sample with; one of them must be named ``phase``, by which the archive is
    partitioned. Use one archive folder per choice. Returns the runs written."""
    done = A.committed_runs(spark, archive).select("run_id")
    todo = select_runs(archivable_runs(spark, root), runs).join(done, "run_id", "left_anti").select("run_id", "start_ns", "end_ns")
    if not todo.isEmpty():
        A.write_generation(selected_frame(spark, root, todo, patterns, states), archive, todo, clock())
    return todo.select("run_id")


def read_selected(spark: SparkSession, archive: str) -> DataFrame:
    """All current rows of an archive of chosen signals, the partition columns in their places."""
    rows = A.read_archive(spark, archive)
    first = [c for c in ("run_id", "variable", "ts_ns", "number", "whole", "elements", "phase") if c in rows.columns]
    return rows.select(*first, *[c for c in rows.columns if c not in (*first, "created_ns")], "created_ns")


SELECTED_SIGNALS_SQL = """
WITH runs AS (SELECT r.run_id, r.start_ns, r.end_ns FROM run_log r JOIN phase_log p USING (run_id)
              WHERE r.end_ns IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT system, variable, ts_ns, arg_min({'v': CASE WHEN NOT isnan(value) THEN value END}, seq).v AS number,
             NULL::BIGINT AS whole, NULL::DOUBLE[] AS elements FROM scalar_samples GROUP BY ALL
      UNION ALL SELECT system, variable, ts_ns, NULL, arg_min({'v': value}, seq).v, NULL FROM integer_samples GROUP BY ALL
      UNION ALL SELECT system, variable, ts_ns, NULL, NULL, arg_min({'v': value.elements}, seq).v FROM vector_samples GROUP BY ALL),
m AS (SELECT run_id, variable, ts_ns, any_value(number) AS number, any_value(whole) AS whole, any_value(elements) AS elements
      FROM runs JOIN s ON ts_ns >= start_ns AND ts_ns < end_ns
      WHERE system = 'MAIN' AND (variable LIKE 'RING.%' OR variable LIKE '%:SIGMA_H' OR variable LIKE '%:TRIP_COUNT' OR variable LIKE '%:PROFILE__')
      GROUP BY ALL),
st AS (SELECT * FROM state_samples WHERE system = 'MAIN' AND value IS NOT NULL)
SELECT m.*,
  (SELECT max_by(value, (ts_ns, seq)) FROM st WHERE variable = 'OPS:PHASE' AND st.ts_ns <= m.ts_ns) AS phase,
  (SELECT max_by(value, (ts_ns, seq)) FROM st WHERE variable = 'OPS:MODE' AND st.ts_ns <= m.ts_ns) AS mode,
  (SELECT max_by(value, (ts_ns, seq)) FROM st WHERE variable = 'OPS:OPTICS' AND st.ts_ns <= m.ts_ns) AS optics
FROM m
"""


def read_archive(
    spark: SparkSession, root: str, archive: str, *, run_ids: Optional[Sequence[int]] = None
) -> DataFrame:
    """Current archived rows of the requested runs (every run of the run log by
    default); runs never archived give no rows."""
    wanted = run_ids if run_ids is not None else read_table(spark, root, "run_log").select("run_id")
    return A.read_archive(spark, archive, wanted)
