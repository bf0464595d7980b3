"""Sequences of events: what devices did, in which order, and what it led to.

* ``state_pattern_matches`` - where device states follow a given pattern within a time limit.
* ``delivery_post_mortem`` - the faults and trips in the hour before each delivery ended.
* ``converter_tracking`` - how closely the current of every magnet converter follows its reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_DAY, NS_PER_HOUR, NS_PER_SECOND
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.operators.fill import Carry, carry
from chronoframe.operators.intervals import interval_join, run_of_points
from chronoframe.operators.levels import KEYS, finite_samples
from chronoframe.sinks.versioned import staged
from chronoframe.sources.tables import read_table


def plain_label(value: str) -> Column:
    """A state label without surrounding white space, in lower case."""
    return F.lower(F.btrim(value, F.lit(" \t\r\n")))


def state_changes(samples: DataFrame) -> DataFrame:
    """The first sample of every unbroken series of equal labels: `system`, `variable`, `ts_ns`, `seq`, `label`."""
    labelled = distinct_samples(samples.where(F.col("value").isNotNull()).select(*KEYS, "ts_ns", "seq", plain_label("value").alias("label")))
    seen = carry(labelled, [Carry("label", "_before", strict=True)], order=("ts_ns", "seq"), partition_by=KEYS)
    return seen.where(~F.col("label").eqNullSafe(F.col("_before"))).select(*KEYS, "ts_ns", "seq", "label")


def following_states(changes: DataFrame, pattern: Sequence[str], limit_ns: int) -> DataFrame:
    """Every state with the first label of `pattern` from which the others are met in order within `limit_ns`.

    Each label is met by the next later state that has it, whatever lies between. One blocked pass finds
    the next state of every label for all states at once; each step of the pattern is then a
    lookup by the sequence number of the state reached, so no device's history has to fit in one task."""
    pattern = [p.strip(" \t\r\n").lower() for p in pattern]
    if len(pattern) < 2:
        raise ValueError("a pattern needs at least two labels")
    here = F.struct("ts_ns", "seq")
    labels = list(dict.fromkeys(pattern[1:]))
    marked = changes.select("*", *[F.when(F.col("label") == label, here).alias(f"_is{i}") for i, label in enumerate(labels)])
    nexts = [Carry(f"_is{i}", f"_next{i}", reverse=True, strict=True) for i in range(len(labels))]
    linked = staged(carry(marked, nexts, order=("ts_ns", "seq"), partition_by=KEYS).select(*changes.columns, *[c.out for c in nexts]))
    step = lambda label: F.col(f"_next{labels.index(label)}")
    found = linked.where(F.col("label") == pattern[0]).select(*KEYS, F.col("ts_ns").alias("start_ns"), F.col("seq").alias("start_seq"), step(pattern[1]).alias("_at"))
    for label, following in zip(pattern[1:], pattern[2:]):
        reached = linked.where(F.col("label") == label).select(F.col("seq").alias("_seq"), step(following).alias("_then"))
        found = found.join(reached, F.col("_at.seq") == F.col("_seq")).select(*KEYS, "start_ns", "start_seq", F.col("_then").alias("_at"))
    matches = found.where(F.col("_at.ts_ns") - F.col("start_ns") <= limit_ns)
    return matches.select("start_seq", *KEYS, "start_ns", F.col("_at.seq").alias("end_seq"), F.col("_at.ts_ns").alias("end_ns"))


def state_pattern_matches(
    spark: SparkSession, root: str, *, pattern: Sequence[str] = ("FAULT", "ON", "FAULT"), limit_ns: int = NS_PER_DAY, suffix: str = ":MODE"
) -> DataFrame:
    """Where the states of a device follow ``pattern`` within ``limit_ns``; by default, faults that return soon."""
    modes = read_table(spark, root, "state_samples").where(F.col("variable").endswith(suffix))
    return following_states(state_changes(modes), pattern, limit_ns)


STATE_PATTERN_MATCHES_SQL = r"""
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, lower(trim(value, E' \t\r\n')) AS l FROM state_samples
           WHERE suffix(variable, ':MODE') AND value IS NOT NULL),
b AS (SELECT *, lag(l) OVER (PARTITION BY system, variable ORDER BY ts_ns, seq) AS p FROM s),
c AS (SELECT *, CASE WHEN l = 'on' THEN {'t': ts_ns, 's': seq} END AS o, CASE WHEN l = 'fault' THEN {'t': ts_ns, 's': seq} END AS f
      FROM b WHERE l IS DISTINCT FROM p),
m AS (SELECT *, (SELECT min(o) FROM c o WHERE o.system = c.system AND o.variable = c.variable AND o.o > {'t': c.ts_ns, 's': c.seq}) AS x FROM c WHERE l = 'fault'),
n AS (SELECT *, (SELECT min(f) FROM c o WHERE o.system = m.system AND o.variable = m.variable AND o.f > m.x) AS y FROM m)
SELECT seq AS start_seq, system, variable, ts_ns AS start_ns, y.s AS end_seq, y.t AS end_ns FROM n WHERE y.t - ts_ns <= 86400000000000
"""


def delivery_post_mortem(spark: SparkSession, root: str, *, phase: str = "DELIVER", before_ns: int = NS_PER_HOUR) -> DataFrame:
    """Device faults and trips in the last ``before_ns`` of every delivery that ended, and before it if it was shorter.

    A fault is the first report of one, a trip a rise of a device's trip counter. A delivery without either has one row."""
    modes = read_table(spark, root, "state_samples").where(F.col("variable").endswith(":MODE"))
    faults = state_changes(modes).where("label = 'fault'").select(F.lit("fault").alias("kind"), "seq", *KEYS, "ts_ns")
    trips = read_table(spark, root, "integer_samples").where(F.col("variable").endswith(":TRIP_COUNT") & F.col("value").isNotNull())
    counted = carry(distinct_samples(trips.select(*KEYS, "ts_ns", "seq", "value")), [Carry("value", "_before", strict=True)], order=("ts_ns", "seq"), partition_by=KEYS)
    events = faults.unionByName(counted.where(F.col("value") > F.col("_before")).select(F.lit("trip").alias("kind"), "seq", *KEYS, "ts_ns"))
    ended = read_table(spark, root, "phase_log").where((F.col("phase") == phase) & F.col("end_ns").isNotNull()).select("run_id", "start_ns", "end_ns")
    windows = ended.select(F.col("run_id").alias("_run"), F.col("start_ns").alias("_start"), (F.col("end_ns") - before_ns).alias("_from"), F.col("end_ns").alias("_to"))
    struck = interval_join(events, windows, start="_from", end="_to", closed_end=True)
    lead = (F.col("end_ns") - F.col("ts_ns")) / float(NS_PER_SECOND)
    return ended.join(struck, (F.col("run_id") == F.col("_run")) & (F.col("start_ns") == F.col("_start")), "left").select(
        "run_id", "start_ns", "end_ns", "kind", "seq", *KEYS, lead.alias("lead_s")
    )


DELIVERY_POST_MORTEM_SQL = r"""
WITH f AS (SELECT DISTINCT system, variable, ts_ns, seq, lower(trim(value, E' \t\r\n')) = 'fault' AS bad FROM state_samples
           WHERE suffix(variable, ':MODE') AND value IS NOT NULL),
t AS (SELECT DISTINCT system, variable, ts_ns, seq, value FROM integer_samples WHERE suffix(variable, ':TRIP_COUNT') AND value IS NOT NULL),
e AS (SELECT 'fault' AS kind, seq, system, variable, ts_ns FROM f
      QUALIFY bad AND (lag(bad) OVER (PARTITION BY system, variable ORDER BY ts_ns, seq)) IS NOT TRUE
      UNION ALL SELECT 'trip', seq, system, variable, ts_ns FROM t
      QUALIFY value > lag(value) OVER (PARTITION BY system, variable ORDER BY ts_ns, seq))
SELECT run_id, start_ns, end_ns, kind, seq, system, variable, (end_ns - ts_ns) / 1e9 AS lead_s
FROM phase_log LEFT JOIN e ON ts_ns BETWEEN end_ns - 3600000000000 AND end_ns
WHERE phase = 'DELIVER' AND end_ns IS NOT NULL
"""


def converter_tracking(spark: SparkSession, root: str, *, measured: str = ":I_MEAS", reference: str = ":I_REF") -> DataFrame:
    """Deviation of every converter's measured current from the reference in force, per run.

    Measurements and references of a converter form one timeline, along which a blocked carry
    brings each measurement its reference, also from before the run."""
    samples = distinct_samples(finite_samples(read_table(spark, root, "scalar_samples").where(F.col("variable").endswith(measured) | F.col("variable").endswith(reference))))
    is_measured = F.col("variable").endswith(measured)
    device = F.when(is_measured, F.expr(f"left(variable, length(variable) - {len(measured)})")).otherwise(F.expr(f"left(variable, length(variable) - {len(reference)})"))
    timeline = samples.select("system", device.alias("device"), "ts_ns", "seq", is_measured.cast("int").alias("_measured"), "value",
                              F.when(~is_measured, F.col("value")).alias("_set"))
    # a reference logged at the instant of a measurement is in force for it
    tracked = carry(timeline, [Carry("_set", "_now")], order=("ts_ns", "_measured", "seq"), partition_by=("system", "device"))
    deviations = tracked.where("_measured = 1 and _now is not null").select("system", "device", "ts_ns", (F.col("value") - F.col("_now")).alias("_off"))
    farthest = F.min(F.struct(-F.abs("_off"), "ts_ns"))
    return run_of_points(deviations, read_table(spark, root, "run_log")).groupBy("run_id", "system", "device").agg(
        F.count("*").alias("n_samples"), F.avg("_off").alias("mean_deviation"), F.max(F.abs("_off")).alias("max_deviation"), farthest["ts_ns"].alias("max_ns")
    )


CONVERTER_TRACKING_SQL = """
WITH s AS (SELECT DISTINCT system, variable, ts_ns, seq, value FROM scalar_samples WHERE isfinite(value)),
m AS (SELECT system, variable[:-8] AS device, ts_ns, seq, value FROM s WHERE suffix(variable, ':I_MEAS')),
r AS (SELECT system, variable[:-7] AS device, ts_ns, arg_max(value, seq) AS ref FROM s WHERE suffix(variable, ':I_REF') GROUP BY ALL),
d AS (SELECT m.system, m.device, m.ts_ns, value - ref AS d FROM m ASOF JOIN r ON m.system = r.system AND m.device = r.device AND m.ts_ns >= r.ts_ns)
SELECT run_id, system, device, count(*) AS n_samples, avg(d) AS mean_deviation, max(abs(d)) AS max_deviation, arg_min(ts_ns, (-abs(d), ts_ns)) AS max_ns
FROM d JOIN run_log ON ts_ns >= start_ns AND (end_ns IS NULL OR ts_ns < end_ns) GROUP BY ALL
"""
