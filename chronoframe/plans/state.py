"""Jobs that tag data with the facility state in force.

* ``state_tagged_means`` - six-hour means of temperature signals tagged with run and phase.
* ``state_annotated_extract`` - 5-second ring-current means with phase, mode and energy.
* ``last_value_at`` - latest value of every state variable at an instant.
* ``seed_state`` - the state of chosen variables at the start of a range.
* ``state_at_phase_starts`` - facility state at the start of every phase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoframe.functions.values import like_any
from chronoframe.operators.align import WideColumn
from chronoframe.operators.asof import annotate_state, latest_sample, state_at
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.operators.resample import resample_mean
from chronoframe.plans import params as P
from chronoframe.sources.scans import KIND_TABLES, typed_samples
from chronoframe.sources.tables import read_table

RUN_AND_PHASE = (
    WideColumn("run_id", P.RUN_MARKER, "long", P.MAIN),
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
)


def state_tagged_means(
    spark: SparkSession,
    root: str,
    *,
    pattern: str = "S__.TEMP%:T_MEAS",
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
    step: int = P.SIX_HOURS,
) -> DataFrame:
    """Bucket means of every signal matching ``pattern`` (any system), tagged with
    the run id and phase in force at each bucket centre."""
    samples = read_table(spark, root, "scalar_samples").where(F.col("variable").like(pattern))
    means = resample_mean(samples, t0, t1, step)
    # the centre of the last bucket may lie after t1
    last_centre = t0 + (t1 - 1 - t0) // step * step + step // 2
    until = max(t1, last_centre + 1)
    states = typed_samples(spark, root, RUN_AND_PHASE, t1=until)
    tags = state_at(means.select("ts_ns"), states, RUN_AND_PHASE, t0=t0, t1=until)
    return means.join(tags, "ts_ns", "left").select(
        "system", "variable", "bucket", "ts_ns", "mean_value", "n_values", "run_id", "phase"
    )


STATE_TAGGED_MEANS_SQL = """
WITH s AS (
  SELECT DISTINCT system, variable, ts_ns, seq, value FROM scalar_samples
  WHERE variable LIKE 'S__.TEMP%:T_MEAS' AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000
), m AS (
  SELECT system, variable, (ts_ns - 1772841600000000000) // 21600000000000 AS bucket,
         avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mean_value,
         count(CASE WHEN isnan(value) THEN NULL ELSE value END) AS n_values
  FROM s GROUP BY ALL
), c AS (
  SELECT *, 1772841600000000000 + bucket * 21600000000000 + 10800000000000 AS ts_ns FROM m
), r AS (
  SELECT DISTINCT ts_ns, seq, value FROM integer_samples
  WHERE system = 'MAIN' AND variable = 'OPS:RUN_ID' AND value IS NOT NULL
), p AS (
  SELECT DISTINCT ts_ns, seq, value FROM state_samples
  WHERE system = 'MAIN' AND variable = 'OPS:PHASE' AND value IS NOT NULL
)
SELECT c.system, c.variable, c.bucket, c.ts_ns, c.mean_value, c.n_values,
  (SELECT max_by(value, (ts_ns, seq)) FROM r WHERE r.ts_ns <= c.ts_ns) AS run_id,
  (SELECT max_by(value, (ts_ns, seq)) FROM p WHERE p.ts_ns <= c.ts_ns) AS phase
FROM c
"""


FACILITY_STATE = (
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
    WideColumn("mode", P.MODE, "string", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def state_annotated_extract(
    spark: SparkSession,
    root: str,
    *,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
    step: int = P.FIVE_SECONDS,
) -> DataFrame:
    """Resampled ring current tagged with phase, mode and energy set point: one
    row per bucket centre or state change, with an event flag for the latter."""
    ring = read_table(spark, root, "scalar_samples").where(
        (F.col("system") == P.MAIN) & (F.col("variable") == P.RING_CURRENT)
    )
    means = resample_mean(ring, t0, t1, step).select("ts_ns", F.col("mean_value").alias("ring_current"))
    states = typed_samples(spark, root, FACILITY_STATE, t1=t1)
    out = annotate_state(means, states, FACILITY_STATE, t0=t0, t1=t1)
    return out.select("ts_ns", "ring_current", "phase", "mode", "energy_set", "is_event")


STATE_ANNOTATED_EXTRACT_SQL = """
WITH ring AS (SELECT DISTINCT ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM scalar_samples
              WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS'
                AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
m AS (SELECT 1772841600000000000 + ((ts_ns - 1772841600000000000) // 5000000000) * 5000000000 + 2500000000 AS ts_ns,
             avg(v) AS ring_current FROM ring GROUP BY 1),
st AS (SELECT variable AS k, ts_ns, seq, value AS sv, NULL::DOUBLE AS dv FROM state_samples
         WHERE system = 'MAIN' AND variable IN ('OPS:PHASE', 'OPS:MODE') AND ts_ns < 1773446400000000000
       UNION ALL
       SELECT variable, ts_ns, seq, NULL, CASE WHEN isnan(value) THEN NULL ELSE value END FROM scalar_samples
         WHERE system = 'MAIN' AND variable = 'OPS:ENERGY_SET' AND ts_ns < 1773446400000000000),
t AS (SELECT ts_ns FROM m UNION SELECT ts_ns FROM st WHERE ts_ns >= 1772841600000000000)
SELECT t.ts_ns, m.ring_current,
  (SELECT max_by(sv, (ts_ns, seq)) FROM st WHERE k = 'OPS:PHASE' AND sv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS phase,
  (SELECT max_by(sv, (ts_ns, seq)) FROM st WHERE k = 'OPS:MODE' AND sv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS mode,
  (SELECT max_by(dv, (ts_ns, seq)) FROM st WHERE k = 'OPS:ENERGY_SET' AND dv IS NOT NULL AND st.ts_ns <= t.ts_ns) AS energy_set,
  EXISTS (SELECT 1 FROM st WHERE st.ts_ns = t.ts_ns) AS is_event
FROM t LEFT JOIN m USING (ts_ns)
"""


def last_value_at(
    spark: SparkSession, root: str, *, at: int = P.WEEK_T1, kind: str = "string", patterns: Sequence[str] = ("%",)
) -> DataFrame:
    """Latest logged sample of every variable at or before ``at``, value as stored.

    ``kind`` names the value type to look up (string states by default), ``patterns``
    the variables by LIKE."""
    samples = read_table(spark, root, KIND_TABLES[kind]).where(like_any("variable", patterns))
    columns = ("system", "variable", "ts_ns", "seq", "value")
    return latest_sample(distinct_samples(samples.select(*columns)), at).select("system", "variable", "ts_ns", "value")


LAST_VALUE_AT_SQL = """
SELECT system, variable, max(ts_ns) AS ts_ns, max_by(value, (ts_ns, seq)) AS value
FROM (SELECT DISTINCT system, variable, ts_ns, seq, value FROM state_samples
      WHERE ts_ns <= 1773446400000000000)
GROUP BY system, variable
"""


def seed_state(
    spark: SparkSession,
    root: str,
    *,
    t0: int = P.WEEK_T0,
    variables: Sequence[str] = (P.PHASE_MARKER, P.MODE, P.OPTICS, "OPS:NOT_LOGGED"),
    system: str = P.MAIN,
) -> DataFrame:
    """The latest non-null value at or before ``t0`` of each requested state
    variable; a variable with none still gets a row, with nulls."""
    wanted = spark.createDataFrame([(v,) for v in variables], "variable string")
    states = read_table(spark, root, "state_samples").where(
        (F.col("system") == system) & F.col("variable").isin(list(variables))
    )
    found = latest_sample(states, t0, non_null=True).select("variable", "ts_ns", "value")
    return wanted.join(found, "variable", "left").select("variable", "ts_ns", "value")


SEED_STATE_SQL = """
WITH w(variable) AS (VALUES ('OPS:PHASE'), ('OPS:MODE'), ('OPS:OPTICS'), ('OPS:NOT_LOGGED')),
s AS (SELECT variable, max(ts_ns) AS ts_ns, max_by(value, (ts_ns, seq)) AS value
      FROM state_samples WHERE system = 'MAIN' AND ts_ns <= 1772841600000000000 AND value IS NOT NULL
      GROUP BY variable)
SELECT w.variable, s.ts_ns, s.value FROM w LEFT JOIN s USING (variable)
"""


PHASE_START_STATE = (
    WideColumn("mode", P.MODE, "string", P.MAIN),
    WideColumn("optics", P.OPTICS, "string", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def state_at_phase_starts(spark: SparkSession, root: str) -> DataFrame:
    """Mode, optics and energy set point in force at the start of every phase."""
    phases = read_table(spark, root, "phase_log")
    states = typed_samples(spark, root, PHASE_START_STATE)
    tags = state_at(phases.select(F.col("start_ns").alias("ts_ns")), states, PHASE_START_STATE)
    return phases.join(tags.withColumnRenamed("ts_ns", "start_ns"), "start_ns", "left").select(
        "run_id", "start_ns", "phase", "mode", "optics", "energy_set"
    )


STATE_AT_PHASE_STARTS_SQL = """
WITH m AS (SELECT DISTINCT variable, ts_ns, seq, value FROM state_samples
           WHERE system = 'MAIN' AND variable IN ('OPS:MODE', 'OPS:OPTICS') AND value IS NOT NULL),
e AS (SELECT DISTINCT ts_ns, seq, value FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'OPS:ENERGY_SET' AND value IS NOT NULL AND NOT isnan(value))
SELECT p.run_id, p.start_ns, p.phase,
  (SELECT max_by(value, (ts_ns, seq)) FROM m WHERE variable = 'OPS:MODE' AND m.ts_ns <= p.start_ns) AS mode,
  (SELECT max_by(value, (ts_ns, seq)) FROM m WHERE variable = 'OPS:OPTICS' AND m.ts_ns <= p.start_ns) AS optics,
  (SELECT max_by(value, (ts_ns, seq)) FROM e WHERE e.ts_ns <= p.start_ns) AS energy_set
FROM phase_log p
"""
