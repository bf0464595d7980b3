"""Data-quality and operating-time jobs over the logged samples.

* ``signal_gaps`` - logging outages: pauses between consecutive sample instants
  of a variable far longer than its mean sampling interval.
* ``late_arrival_profile`` - per variable and day, how long samples took to be
  stored and how many came later than an allowance; sizes streaming holds.
* ``run_state_time`` - per closed run, the time every string state spent at each
  value, and how often the value was set during the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_DAY, NS_PER_HOUR, floor_div, timestamp_to_ns
from chronoframe.operators import dedupe as D
from chronoframe.operators.fill import Carry, carry
from chronoframe.operators.intervals import interval_join
from chronoframe.operators.series import validity_intervals
from chronoframe.sources.tables import SAMPLE_VALUE_TYPES, read_table

KEYS = ("system", "variable")


def signal_gaps(spark: SparkSession, root: str, *, table: str = "scalar_samples", factor: int = 10) -> DataFrame:
    """Pauses between consecutive distinct sample instants of a variable longer
    than ``factor`` times its mean sampling interval.

    The mean interval of a variable is ``(last - first) / (n_instants - 1)`` over
    its distinct instants; variables with one instant have none. The previous
    instant is found by a blocked carry, so a variable holding most of the rows
    is still cut into time blocks. The threshold test is done in exact integer
    arithmetic: ``gap * (n - 1) > factor * (last - first)``.
    """
    if factor <= 0:
        raise ValueError("factor must be positive")
    instants = D.distinct_samples(read_table(spark, root, table).select(*KEYS, "ts_ns"))
    stats = instants.groupBy(*KEYS).agg(
        F.count("ts_ns").alias("n_instants"), F.min("ts_ns").alias("_first"), F.max("ts_ns").alias("_last")
    ).where(F.col("n_instants") >= 2)
    staged = instants.withColumn("_t", F.col("ts_ns"))
    previous = carry(staged, [Carry("_t", "gap_start_ns", strict=True)], partition_by=KEYS)
    gaps = previous.where(F.col("gap_start_ns").isNotNull()).select(
        *KEYS, "gap_start_ns", F.col("ts_ns").alias("gap_end_ns"), (F.col("ts_ns") - F.col("gap_start_ns")).alias("gap_ns")
    )
    wide = "decimal(38,0)"
    span = F.col("_last") - F.col("_first")
    longer = F.col("gap_ns").cast(wide) * (F.col("n_instants") - 1).cast(wide) > F.lit(factor).cast(wide) * span.cast(wide)
    return gaps.join(stats, list(KEYS)).where(longer).select(
        *KEYS,
        "gap_start_ns",
        "gap_end_ns",
        "gap_ns",
        (span / (F.col("n_instants") - 1)).alias("mean_interval_ns"),
        "n_instants",
    )


SIGNAL_GAPS_SQL = """
WITH i AS (SELECT DISTINCT system, variable, ts_ns FROM scalar_samples),
s AS (SELECT system, variable, count(*) AS n, min(ts_ns) AS a, max(ts_ns) AS b FROM i GROUP BY ALL HAVING count(*) >= 2),
g AS (SELECT system, variable, lag(ts_ns) OVER (PARTITION BY system, variable ORDER BY ts_ns) AS gap_start_ns,
             ts_ns AS gap_end_ns FROM i)
SELECT g.system, g.variable, gap_start_ns, gap_end_ns, gap_end_ns - gap_start_ns AS gap_ns,
       (b - a) / (n - 1) AS mean_interval_ns, n AS n_instants
FROM g JOIN s USING (system, variable)
WHERE gap_start_ns IS NOT NULL
  AND (gap_end_ns - gap_start_ns)::HUGEINT * (n - 1) > 10::HUGEINT * (b - a)
"""


def late_arrival_profile(spark: SparkSession, root: str, *, allowance_ns: int = NS_PER_HOUR) -> DataFrame:
    """Per sample table, variable and UTC day of the sample time: samples logged,
    delays of storage (``logged_at - ts_ns``) and samples stored more than
    ``allowance_ns`` after their instant.

    Each sample counts once (re-deliveries are exact copies). One aggregate per
    table; partial aggregation runs before the shuffle, so a busy variable-day
    costs no single task more than its share.
    """
    parts = []
    for name in SAMPLE_VALUE_TYPES:
        rows = D.distinct_samples(read_table(spark, root, name).select(*KEYS, "ts_ns", "seq", "logged_at"))
        parts.append(rows.select(F.lit(name).alias("source"), *KEYS, "ts_ns", "logged_at"))
    samples = parts[0]
    for p in parts[1:]:
        samples = samples.unionByName(p)
    delay = timestamp_to_ns("logged_at") - F.col("ts_ns")
    staged = samples.select(
        "source", *KEYS, (floor_div("ts_ns", NS_PER_DAY) * F.lit(NS_PER_DAY)).alias("day_start_ns"), delay.alias("_d")
    )
    return staged.groupBy("source", *KEYS, "day_start_ns").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("_d") > F.lit(allowance_ns), 1)).alias("n_late"),
        F.min("_d").alias("min_delay_ns"),
        F.max("_d").alias("max_delay_ns"),
        F.avg("_d").alias("mean_delay_ns"),
    )


def _late_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS source, system, variable, ts_ns, logged_at FROM "
        f"(SELECT DISTINCT system, variable, ts_ns, seq, logged_at FROM {table})"
    )


LATE_ARRIVAL_PROFILE_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(_late_sql(t) for t in SAMPLE_VALUE_TYPES)
    + """),
d AS (SELECT source, system, variable, (ts_ns // 86400000000000) * 86400000000000 AS day_start_ns,
             epoch_us(logged_at) * 1000 - ts_ns AS delay FROM s)
SELECT source, system, variable, day_start_ns, count(*) AS n_samples,
       count(CASE WHEN delay > 3600000000000 THEN 1 END) AS n_late,
       min(delay) AS min_delay_ns, max(delay) AS max_delay_ns, avg(delay) AS mean_delay_ns
FROM d GROUP BY ALL
"""
)


def run_state_time(spark: SparkSession, root: str) -> DataFrame:
    """Per closed run, string state variable and value: the time the value was in
    force inside the run, and how many samples set it during the run.

    Each state sample holds until the next sample of its variable (by ``ts_ns``,
    then ``seq``). Two interval joins cover a run: samples taken inside it (points
    against the small run table) and the sample already in force when it began
    (run starts against the validity intervals, which tile each variable's
    timeline, so exploding them over time blocks adds at most one block row per
    variable and block). Every piece is clipped to the run.
    """
    runs = read_table(spark, root, "run_log").where(F.col("end_ns").isNotNull()).select(
        "run_id", F.col("start_ns").alias("run_start"), F.col("end_ns").alias("run_end")
    )
    states = D.distinct_samples(read_table(spark, root, "state_samples").drop("logged_at"))
    valid = validity_intervals(states).select(*KEYS, "value", "start_ns", "end_ns")

    inside = interval_join(valid, runs, point_time="start_ns", start="run_start", end="run_end").select(
        "run_id", *KEYS, "value", "start_ns", "end_ns", "run_end", F.lit(1).alias("_set")
    )
    starts = runs.select("run_id", F.col("run_start").alias("_at"), "run_end")
    before = interval_join(starts, valid, point_time="_at").where(F.col("start_ns") < F.col("_at")).select(
        "run_id", *KEYS, "value", F.col("_at").alias("start_ns"), "end_ns", "run_end", F.lit(0).alias("_set")
    )
    clipped_end = F.least(F.coalesce(F.col("end_ns"), F.col("run_end")), F.col("run_end"))
    pieces = inside.unionByName(before).select(
        "run_id", *KEYS, "value", (clipped_end - F.col("start_ns")).alias("_held"), "_set"
    )
    return pieces.groupBy("run_id", *KEYS, "value").agg(
        F.sum("_held").alias("time_ns"), F.sum("_set").cast("long").alias("n_set")
    )


RUN_STATE_TIME_SQL = """
WITH r AS (SELECT run_id, start_ns AS rs, end_ns AS re FROM run_log WHERE end_ns IS NOT NULL),
s AS (SELECT DISTINCT system, variable, ts_ns, seq, value FROM state_samples),
v AS (SELECT system, variable, value, ts_ns AS vs,
             lead(ts_ns) OVER (PARTITION BY system, variable ORDER BY ts_ns, seq) AS ve FROM s),
p AS (
  SELECT run_id, system, variable, value, least(coalesce(ve, re), re) - vs AS held, 1 AS is_set
  FROM v JOIN r ON vs >= rs AND vs < re
  UNION ALL
  SELECT run_id, system, variable, value, least(coalesce(ve, re), re) - rs, 0
  FROM v JOIN r ON vs < rs AND (ve IS NULL OR ve > rs)
)
SELECT run_id, system, variable, value, sum(held)::BIGINT AS time_ns, sum(is_set)::BIGINT AS n_set
FROM p GROUP BY ALL
"""
