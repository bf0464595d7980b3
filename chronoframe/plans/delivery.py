"""Jobs about delivery, the phases in which the facility serves its users.

* ``delivery_conditions`` - every signal's latest value as each run began to deliver.
* ``delivery_overlay`` - ring current of all runs on one axis of time since delivery began.
* ``profile_growth`` - how fast the measured profiles widen during delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_HOUR, bucket_of
from chronoframe.functions.values import elements_nan_to_null, nan_to_null
from chronoframe.operators.dedupe import distinct_samples
from chronoframe.operators.intervals import interval_join, next_mark
from chronoframe.plans import params as P
from chronoframe.sources.tables import read_table

KEYS = ("system", "variable")
DELIVER = "DELIVER"

VALUES = ("number", "whole", "label", "elements")


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "phase_log").where(F.col("phase") == DELIVER)


def _all_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples of all four tables, each value in the column of its kind, NaN as null."""
    kinds = [
        ("scalar", "number", nan_to_null("value")),
        ("integer", "whole", F.col("value")),
        ("state", "label", F.col("value")),
        ("vector", "elements", elements_nan_to_null("value.elements")),
    ]
    parts = [
        read_table(spark, root, f"{kind}_samples").select(F.lit(kind).alias("kind"), *KEYS, "ts_ns", "seq", value.alias(column))
        for kind, column, value in kinds
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def delivery_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The latest sample of every signal of any type at the start of each run's first
    delivery, and whether its value differs from the one at the delivery before.

    Starts of delivery cut time into slots. Each signal's last sample per slot is
    found by a partial aggregate, so only a row per signal and slot is shuffled; it
    then holds for all later deliveries up to the signal's next sampled slot.
    """
    starts = _deliveries(spark, root).groupBy("run_id").agg(F.min("start_ns").alias("_at"))
    # one row per run: small enough for a single window partition
    starts = starts.withColumn("_no", F.row_number().over(Window.orderBy("_at", "run_id")))
    placed = next_mark(_all_samples(spark, root), starts.select("_at", "_no"), number="_slot").where(F.col("_slot").isNotNull())
    signal = ["kind", *KEYS]
    last = placed.groupBy(*signal, "_slot").agg(
        F.max_by(F.struct("ts_ns", *VALUES), F.struct("ts_ns", "seq")).alias("_s")
    )
    # at most one row per run in each of these partitions
    slots = Window.partitionBy(*signal).orderBy("_slot")
    before, value = F.lag("_s").over(slots), F.struct(*[F.col(f"_s.{v}") for v in VALUES])
    changed = F.when(before.isNotNull(), ~value.eqNullSafe(F.struct(*[before[v].alias(v) for v in VALUES])))
    until = F.coalesce(F.lead("_slot").over(slots) - 1, F.lit(starts.count()))
    held = last.select("*", changed.alias("_new"), until.alias("_until")).withColumn("_run", F.explode(F.sequence("_slot", "_until")))
    return held.join(starts.select("run_id", F.col("_no").alias("_run")), "_run").select(
        "run_id", *signal, "_s.*", F.when(F.col("_run") == F.col("_slot"), F.col("_new")).otherwise(F.lit(False)).alias("changed")
    )


DELIVERY_CONDITIONS_SQL = """
WITH t AS (SELECT run_id, min(start_ns) AS t FROM phase_log WHERE phase = 'DELIVER' GROUP BY run_id),
s AS (
  SELECT 'scalar' AS kind, system, variable, ts_ns, seq, CASE WHEN NOT isnan(value) THEN value END AS number,
         NULL::BIGINT AS whole, NULL::VARCHAR AS label, NULL::DOUBLE[] AS elements FROM scalar_samples
  UNION ALL SELECT 'integer', system, variable, ts_ns, seq, NULL, value, NULL, NULL FROM integer_samples
  UNION ALL SELECT 'state', system, variable, ts_ns, seq, NULL, NULL, value, NULL FROM state_samples
  UNION ALL SELECT 'vector', system, variable, ts_ns, seq, NULL, NULL, NULL,
                   list_transform(value.elements, lambda x: CASE WHEN NOT isnan(x) THEN x END) FROM vector_samples),
v AS (SELECT *, lead(ts_ns) OVER (PARTITION BY kind, system, variable ORDER BY ts_ns, seq) AS until FROM (SELECT DISTINCT * FROM s)),
r AS (SELECT run_id, t, dense_rank() OVER (ORDER BY t, run_id) AS i, v.* EXCLUDE (seq, until)
      FROM t JOIN v ON v.ts_ns <= t.t AND (until IS NULL OR until > t.t))
SELECT a.run_id, a.kind, a.system, a.variable, a.ts_ns, a.number, a.whole, a.label, a.elements,
       CASE WHEN b.i IS NOT NULL THEN a.number IS DISTINCT FROM b.number OR a.whole IS DISTINCT FROM b.whole
            OR a.label IS DISTINCT FROM b.label OR a.elements IS DISTINCT FROM b.elements END AS changed
FROM r a LEFT JOIN r b ON b.i = a.i - 1 AND b.kind = a.kind AND b.system = a.system AND b.variable = a.variable
"""


def delivery_overlay(spark: SparkSession, root: str, *, step: int = P.FIVE_MINUTES) -> DataFrame:
    """Mean ring current of every run per bucket of time since its first delivery
    began, beside the median over all runs that have a value in that bucket."""
    first = _deliveries(spark, root).groupBy("run_id").agg(F.min_by(F.struct("start_ns", "end_ns"), "start_ns").alias("p"))
    spans = first.select("run_id", "p.start_ns", "p.end_ns")
    ring = read_table(spark, root, "scalar_samples").where(
        (F.col("system") == P.MAIN) & (F.col("variable") == P.RING_CURRENT) & (F.abs("value") < float("inf"))
    )
    inside = interval_join(distinct_samples(ring.select("ts_ns", "seq", "value")), spans)
    means = inside.groupBy("run_id", bucket_of("ts_ns", "start_ns", step).alias("bucket")).agg(F.avg("value").alias("mean_value"))
    # at most one row per run in each of these partitions
    runs = Window.partitionBy("bucket")
    return means.select(
        "run_id", "bucket", "mean_value", F.median("mean_value").over(runs).alias("typical_value"), F.count("*").over(runs).alias("n_runs")
    )


DELIVERY_OVERLAY_SQL = """
WITH d AS (SELECT run_id, min(start_ns) AS t0, arg_min({'e': end_ns}, start_ns).e AS t1 FROM phase_log WHERE phase = 'DELIVER' GROUP BY run_id),
s AS (SELECT DISTINCT ts_ns, seq, value FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' AND isfinite(value)),
m AS (SELECT run_id, (ts_ns - t0) // 300000000000 AS bucket, avg(value) AS mean_value
      FROM d JOIN s ON ts_ns >= t0 AND (t1 IS NULL OR ts_ns < t1) GROUP BY ALL),
b AS (SELECT bucket, median(mean_value) AS typical_value, count(*) AS n_runs FROM m GROUP BY bucket)
SELECT run_id, bucket, mean_value, typical_value, n_runs FROM m JOIN b USING (bucket)
"""


def profile_width(elements: Column) -> Column:
    """Standard deviation of the element number (from 0) weighted by the elements; null, NaN,
    infinite and negative elements weigh nothing. Null if nothing has a weight.

    Weights are taken relative to the largest, which keeps sums within the range of a double."""
    finite = F.transform(elements, lambda x: F.when((x > 0) & (x < float("inf")), x).otherwise(0.0))
    # each step works on a value held by a one-element array: an expression used inside a
    # function over elements would be computed anew for every element
    then = lambda value, step: F.transform(F.array(value), step)[0]
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    weights = then(finite, lambda f: then(F.array_max(f), lambda top: F.transform(f, lambda x: F.try_divide(x, top))))

    def spread(w: Column) -> Column:
        centre = F.try_divide(total(F.transform(w, lambda x, i: x * i)), total(w))
        return then(centre, lambda c: F.try_divide(total(F.transform(w, lambda x, i: x * (i - c) * (i - c))), total(w)))

    return F.sqrt(then(weights, spread))


def profile_growth(spark: SparkSession, root: str, *, suffixes: tuple[str, ...] = (":PROFILE_H", ":PROFILE_V")) -> DataFrame:
    """Mean width of every measured profile during each delivery phase, and its growth
    per hour as the slope of the least-squares line.

    Vectors are reduced to their width where they are read, so only numbers are shuffled."""
    named = reduce(lambda a, b: a | b, [F.col("variable").endswith(s) for s in suffixes])
    vectors = read_table(spark, root, "vector_samples").where(named)
    widths = vectors.select(*KEYS, "ts_ns", "seq", profile_width(F.col("value.elements")).alias("_width"))
    first = widths.groupBy(*KEYS, "ts_ns").agg(F.min_by("_width", "seq").alias("_width")).where(F.col("_width").isNotNull())
    inside = interval_join(first, _deliveries(spark, root).select("run_id", "start_ns", "end_ns").distinct())
    hours = (F.col("ts_ns") - F.col("start_ns")) / float(NS_PER_HOUR)
    return inside.groupBy("run_id", "start_ns", *KEYS).agg(
        F.count("*").alias("n_profiles"), F.avg("_width").alias("mean_width"),
        F.when(F.count("*") > 1, F.regr_slope("_width", hours)).alias("growth_per_h"),
    )


PROFILE_GROWTH_SQL = """
WITH v AS (SELECT system, variable, ts_ns, arg_min({'e': value.elements}, seq).e AS e FROM vector_samples
           WHERE suffix(variable, ':PROFILE_H') OR suffix(variable, ':PROFILE_V') GROUP BY ALL),
x AS (SELECT system, variable, ts_ns, unnest(e) AS w, generate_subscripts(e, 1) - 1 AS i FROM v),
y AS (SELECT * FROM x WHERE w > 0 AND isfinite(w)),
m AS (SELECT system, variable, ts_ns, sum(w * i) / sum(w) AS m FROM y GROUP BY ALL),
d AS (SELECT system, variable, ts_ns, sqrt(sum(w * (i - m) ** 2) / sum(w)) AS width FROM y JOIN m USING (system, variable, ts_ns) GROUP BY ALL)
SELECT run_id, start_ns, system, variable, count(*) AS n_profiles, avg(width) AS mean_width,
       CASE WHEN count(*) > 1 THEN regr_slope(width, (ts_ns - start_ns) / 3.6e12) END AS growth_per_h
FROM d JOIN (SELECT DISTINCT run_id, start_ns, end_ns FROM phase_log WHERE phase = 'DELIVER') ON ts_ns >= start_ns AND (end_ns IS NULL OR ts_ns < end_ns)
GROUP BY ALL
"""
