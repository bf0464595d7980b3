"""Series jobs over the facility's frames and individual variables.

* ``forward_fill`` / ``backward_fill`` / ``interpolate_scalar`` - gap filling of aligned frames.
* ``interpolate_vector`` - missing vectors blended from their neighbours.
* ``dedupe_timestamps`` / ``duplicate_timestamps`` - one sample per instant, and the clashes.
* ``head_tail_samples`` - first and last samples of every variable.
* ``distinct_values`` - values taken by every string state.
* ``state_intervals`` - validity interval of every state sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.values import nan_to_null
from chronoframe.operators import dedupe as D
from chronoframe.operators.align import WideColumn, to_wide
from chronoframe.operators.fill import DEFAULT_BLOCK_NS
from chronoframe.operators.fill import backward_fill as _bfill
from chronoframe.operators.fill import forward_fill as _ffill
from chronoframe.operators.fill import interpolate
from chronoframe.operators.series import head_tail, interpolate_missing_vectors, validity_intervals
from chronoframe.plans import params as P
from chronoframe.sources.scans import typed_samples
from chronoframe.sources.tables import read_table

FILL_FRAME = (
    WideColumn("phase", P.PHASE_MARKER, "string", P.MAIN),
    WideColumn("mode", P.MODE, "string", P.MAIN),
    WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
)


def _frame(spark, root, columns, t0, t1, closed=False) -> DataFrame:
    """Aligned frame of ``columns`` in the range: one row per instant with any
    sample, each cell the lowest-seq sample there."""
    long = typed_samples(spark, root, columns, t0=t0, t1=t1, closed=closed)
    return to_wide(long, columns, on_duplicate="first")


def forward_fill(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, block_ns: int = DEFAULT_BLOCK_NS
) -> DataFrame:
    """Phase, mode and ring current aligned over the range, each carried forward
    without limit; nothing is looked up before ``t0``."""
    frame = _frame(spark, root, FILL_FRAME, t0, t1)
    return _ffill(frame, ["phase", "mode", "ring_current"], block_ns=block_ns).select("ts_ns", "phase", "mode", "ring_current")


FORWARD_FILL_SQL = """
WITH s AS (SELECT variable, ts_ns, seq, value FROM state_samples
           WHERE system = 'MAIN' AND variable IN ('OPS:PHASE', 'OPS:MODE')
             AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
r AS (SELECT ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS'
        AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
t AS (SELECT ts_ns FROM s UNION SELECT ts_ns FROM r),
raw AS (SELECT t.ts_ns,
          (SELECT arg_min(value, seq) FROM s WHERE s.ts_ns = t.ts_ns AND variable = 'OPS:PHASE') AS phase,
          (SELECT arg_min(value, seq) FROM s WHERE s.ts_ns = t.ts_ns AND variable = 'OPS:MODE') AS mode,
          (SELECT arg_min(value, seq) FROM r WHERE r.ts_ns = t.ts_ns) AS ring_current
        FROM t)
SELECT ts_ns,
  last_value(phase IGNORE NULLS) OVER w AS phase,
  last_value(mode IGNORE NULLS) OVER w AS mode,
  last_value(ring_current IGNORE NULLS) OVER w AS ring_current
FROM raw WINDOW w AS (ORDER BY ts_ns ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


BFILL_FRAME = (
    WideColumn("run_id", P.RUN_MARKER, "long", P.MAIN),
    WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
)


def backward_fill(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, block_ns: int = DEFAULT_BLOCK_NS
) -> DataFrame:
    """Run marker and ring current aligned over the range; the run id filled
    backward then forward, the ring current left raw."""
    frame = _frame(spark, root, BFILL_FRAME, t0, t1)
    return _bfill(frame, ["run_id"], block_ns=block_ns).select("ts_ns", "run_id", "ring_current")


BACKWARD_FILL_SQL = """
WITH s AS (SELECT ts_ns, seq, value FROM integer_samples
           WHERE system = 'MAIN' AND variable = 'OPS:RUN_ID'
             AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
r AS (SELECT ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS'
        AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
t AS (SELECT ts_ns FROM s UNION SELECT ts_ns FROM r),
raw AS (SELECT t.ts_ns,
          (SELECT arg_min(value, seq) FROM s WHERE s.ts_ns = t.ts_ns) AS run_id,
          (SELECT arg_min(value, seq) FROM r WHERE r.ts_ns = t.ts_ns) AS ring_current
        FROM t)
SELECT ts_ns,
  coalesce(first_value(run_id IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           last_value(run_id IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS run_id,
  ring_current
FROM raw
"""


INTERP_FRAME = (
    WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
    WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
)


def interpolate_scalar(
    spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1, block_ns: int = DEFAULT_BLOCK_NS
) -> DataFrame:
    """Ring current and energy set point aligned over the range, gaps in each
    interpolated linearly in time without extrapolation."""
    frame = _frame(spark, root, INTERP_FRAME, t0, t1)
    return interpolate(frame, ["ring_current", "energy_set"], block_ns=block_ns).select("ts_ns", "ring_current", "energy_set")


INTERPOLATE_SCALAR_SQL = """
WITH r AS (SELECT variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM scalar_samples
           WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')
             AND ts_ns >= 1772841600000000000 AND ts_ns < 1773446400000000000),
raw AS (SELECT ts_ns,
          arg_min(value, seq) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS a,
          arg_min(value, seq) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS b
        FROM r GROUP BY ts_ns),
n AS (SELECT *,
  last_value(CASE WHEN a IS NOT NULL THEN {'t': ts_ns, 'y': a} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS pa,
  first_value(CASE WHEN a IS NOT NULL THEN {'t': ts_ns, 'y': a} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS na,
  last_value(CASE WHEN b IS NOT NULL THEN {'t': ts_ns, 'y': b} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS pb,
  first_value(CASE WHEN b IS NOT NULL THEN {'t': ts_ns, 'y': b} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb
  FROM raw)
SELECT ts_ns,
  CASE WHEN a IS NOT NULL THEN a WHEN pa IS NOT NULL AND na IS NOT NULL THEN
    pa.y + (na.y - pa.y) * ((ts_ns - pa.t)::DOUBLE / (na.t - pa.t)::DOUBLE) END AS ring_current,
  CASE WHEN b IS NOT NULL THEN b WHEN pb IS NOT NULL AND nb IS NOT NULL THEN
    pb.y + (nb.y - pb.y) * ((ts_ns - pb.t)::DOUBLE / (nb.t - pb.t)::DOUBLE) END AS energy_set
FROM n
"""


def interpolate_vector(spark: SparkSession, root: str, *, block_ns: int = DEFAULT_BLOCK_NS) -> DataFrame:
    """Every vector sample whose value is missing, filled element by element from
    the nearest earlier and later vectors of its variable."""
    samples = D.distinct_samples(read_table(spark, root, "vector_samples")).select(
        "system", "variable", "ts_ns", "seq", F.col("value.elements").alias("elements")
    )
    return interpolate_missing_vectors(samples, block_ns=block_ns).select("seq", "system", "variable", "ts_ns", "elements")


INTERPOLATE_VECTOR_SQL = """
WITH v AS (SELECT DISTINCT system, variable, ts_ns, seq, value.elements AS e FROM vector_samples),
h AS (SELECT * FROM v WHERE e IS NULL),
j AS (SELECT h.seq, h.system, h.variable, h.ts_ns,
        (SELECT arg_max({'t': k.ts_ns, 'y': k.e}, (k.ts_ns, k.seq)) FROM v k
          WHERE k.system = h.system AND k.variable = h.variable AND k.e IS NOT NULL AND k.ts_ns < h.ts_ns) AS p,
        (SELECT arg_min({'t': k.ts_ns, 'y': k.e}, (k.ts_ns, k.seq)) FROM v k
          WHERE k.system = h.system AND k.variable = h.variable AND k.e IS NOT NULL AND k.ts_ns > h.ts_ns) AS n
      FROM h)
SELECT seq, system, variable, ts_ns,
  CASE WHEN p IS NOT NULL AND n IS NOT NULL AND len(p.y) = len(n.y) THEN
    list_transform(range(len(p.y)), lambda i: CASE WHEN p.y[i + 1] IS NULL OR n.y[i + 1] IS NULL
        OR isnan(p.y[i + 1]) OR isnan(n.y[i + 1]) THEN NULL
      ELSE p.y[i + 1] + (n.y[i + 1] - p.y[i + 1]) * ((ts_ns - p.t)::DOUBLE / (n.t - p.t)::DOUBLE) END)
  END AS elements
FROM j
"""


def dedupe_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """One scalar sample per (system, variable, instant): the lowest ``seq``."""
    samples = read_table(spark, root, "scalar_samples").select(
        "system", "variable", "ts_ns", "seq", nan_to_null("value").alias("value")
    )
    return D.first_per_timestamp(samples)


DEDUPE_TIMESTAMPS_SQL = """
SELECT system, variable, ts_ns, min(seq) AS seq,
       arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS value
FROM scalar_samples GROUP BY system, variable, ts_ns
"""


def duplicate_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Instants at which a scalar variable was logged under several ``seq``."""
    samples = read_table(spark, root, "scalar_samples").select(
        "system", "variable", "ts_ns", "seq", nan_to_null("value").alias("value")
    )
    return D.duplicate_timestamps(samples).select(
        "system", "variable", "ts_ns", "n_seq", "n_values", "min_seq", "max_seq"
    )


DUPLICATE_TIMESTAMPS_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM scalar_samples)
SELECT system, variable, ts_ns, count(*) AS n_seq, count(DISTINCT v) AS n_values,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM s GROUP BY ALL HAVING count(*) >= 2
"""


def head_tail_samples(spark: SparkSession, root: str, *, n: int = 3) -> DataFrame:
    """The ``n`` earliest and latest scalar samples of every variable."""
    columns = ["system", "variable", "ts_ns", "seq", nan_to_null("value").alias("value")]
    samples = D.distinct_samples(read_table(spark, root, "scalar_samples").select(*columns))
    return head_tail(samples, n).select("system", "variable", "which", "rank", "ts_ns", "seq", "value")


HEAD_TAIL_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM scalar_samples),
r AS (SELECT *, row_number() OVER (PARTITION BY system, variable ORDER BY ts_ns, seq) AS ra,
             row_number() OVER (PARTITION BY system, variable ORDER BY ts_ns DESC, seq DESC) AS rd FROM s)
SELECT system, variable, 'first' AS which, ra::INTEGER AS rank, ts_ns, seq, value FROM r WHERE ra <= 3
UNION ALL
SELECT system, variable, 'last', rd::INTEGER, ts_ns, seq, value FROM r WHERE rd <= 3
"""


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null value of every string state, compared exactly, with
    the number of samples that carried it."""
    states = D.distinct_samples(read_table(spark, root, "state_samples").where(F.col("value").isNotNull()))
    return states.groupBy("system", "variable", "value").agg(F.count(F.lit(1)).alias("n_samples"))


DISTINCT_VALUES_SQL = """
SELECT system, variable, value, count(DISTINCT seq) AS n_samples FROM state_samples
WHERE value IS NOT NULL GROUP BY ALL
"""


def state_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every string state sample: until the next sample of
    the same variable, open for the last."""
    states = D.distinct_samples(read_table(spark, root, "state_samples")).drop("logged_at")
    return validity_intervals(states).select("seq", "system", "variable", "value", "start_ns", "end_ns")


STATE_INTERVALS_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, value FROM state_samples)
SELECT seq, system, variable, value, ts_ns AS start_ns,
       lead(ts_ns) OVER (PARTITION BY system, variable ORDER BY ts_ns, seq) AS end_ns
FROM s
"""
