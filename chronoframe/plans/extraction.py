"""Extraction jobs: scans, alignment of many signals on one time axis, and the
simple per-row transforms applied to extracted samples.

* ``scan_variables`` / ``scan_entities`` / ``scan_entity_exact`` - selective reads.
* ``aligned_extract`` / ``group_aligned_extract`` - signals found by pattern or group, full outer join on time.
* ``pivot_wide`` - two scalar signals over the whole table, one column each.
* ``entity_wide_frame`` - entity readings pivoted to one column per device property.
* ``signal_ratio`` / ``vector_signal_ratio`` - ratios after interpolation in time.
* ``stack_frames``, ``localize_time``, ``unwrap_vectors``, ``combine_name``, ``decimate``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.functions.time import ns_to_timestamp
from chronoframe.functions.values import concat_strict, elementwise_ratio, nan_to_null
from chronoframe.operators import dedupe as D
from chronoframe.operators.align import VALUE_COLUMNS, WideColumn, selection, spread, stack, to_wide
from chronoframe.operators.fill import interpolate
from chronoframe.operators.pipe import pipe
from chronoframe.operators.resample import resample_mean
from chronoframe.operators.series import keep_fraction
from chronoframe.plans import params as P
from chronoframe.sources import scans as S
from chronoframe.sources.catalog import group_members, resolve_variables
from chronoframe.sources.tables import read_table


# --- selective scans ------------------------------------------------------------

#: Patterns of the standard variable scan: horizontal beam positions and the ring.
SCAN_PATTERNS = ("S__.BPM%:POS_H", "RING.%")


def scan_variables(
    spark: SparkSession,
    root: str,
    *,
    patterns: Sequence[str] = SCAN_PATTERNS,
    system: Optional[str] = P.MAIN,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Scalar samples of ``system`` whose names match any pattern, closed range."""
    return S.scan_variables(read_table(spark, root, "scalar_samples"), patterns, t0, t1, system=system)


SCAN_VARIABLES_SQL = r"""
SELECT DISTINCT system, variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM scalar_samples
WHERE system = 'MAIN' AND (variable LIKE 'S__.BPM%:POS_H' ESCAPE '\' OR variable LIKE 'RING.%' ESCAPE '\')
  AND ts_ns >= 1772841600000000000 AND ts_ns <= 1773446400000000000
"""

#: Selectors of the standard entity scan: power-supply acquisitions of sectors 0x, and vacuum devices.
ENTITY_SELECTORS = ({"device": "S0_.PS%", "property": "Acq%"}, {"device": "%.VAC%"})

ENTITY_COLUMNS = ("system", "device", "property", "ts_ns", "seq", "cycle", "reading", "status", "message")


def scan_entities(
    spark: SparkSession,
    root: str,
    *,
    selectors: Sequence[Mapping[str, str]] = ENTITY_SELECTORS,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Entity records matching any selector (keys ANDed), closed range."""
    return S.scan_entities(read_table(spark, root, "entity_records"), selectors, t0, t1).select(*ENTITY_COLUMNS)


SCAN_ENTITIES_SQL = r"""
SELECT DISTINCT system, device, property, ts_ns, seq, cycle, reading, status, message FROM entity_records
WHERE ((device LIKE 'S0_.PS%' ESCAPE '\' AND property LIKE 'Acq%' ESCAPE '\') OR device LIKE '%.VAC%' ESCAPE '\')
  AND ts_ns >= 1772841600000000000 AND ts_ns <= 1773446400000000000
"""


def busiest_device(records: DataFrame) -> DataFrame:
    """One-row frame naming the device with the most distinct records (ties: the
    smallest name). Kept lazy, so it can drive a semi-join without a collect."""
    counts = D.distinct_samples(records.select("device", "seq")).groupBy("device").count()
    return counts.orderBy(F.desc("count"), F.asc("device")).limit(1).select("device")


def scan_entity_exact(
    spark: SparkSession,
    root: str,
    *,
    prop: str = "Acquisition",
    device: Optional[str] = None,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Records of one entity whose keys equal the given values exactly. Without a
    ``device`` the busiest device is used."""
    records = read_table(spark, root, "entity_records")
    if device is not None:
        return S.scan_entities(records, [{"device": device, "property": prop}], t0, t1, exact=True).select(
            *ENTITY_COLUMNS
        )
    chosen = records.join(busiest_device(records), "device", "left_semi")
    return S.scan_entities(chosen, [{"property": prop}], t0, t1, exact=True).select(*ENTITY_COLUMNS)


SCAN_ENTITY_EXACT_SQL = """
WITH d AS (SELECT device FROM (SELECT device, count(DISTINCT seq) AS n FROM entity_records GROUP BY device)
           ORDER BY n DESC, device LIMIT 1)
SELECT DISTINCT system, device, property, ts_ns, seq, cycle, reading, status, message FROM entity_records
WHERE device = (SELECT device FROM d) AND property = 'Acquisition'
  AND ts_ns >= 1772841600000000000 AND ts_ns <= 1773446400000000000
"""


# --- alignment --------------------------------------------------------------------

#: Rows of each sample table that are looked at first for the value types of signals.
FIRST_LOOK = 1000


def logged_kinds(spark: SparkSession, root: str, variables: Sequence[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """(system, variable, kind) for every sample table that holds a sample of the variable.

    A first look stops after some rows of each table, which finds the signals that fill most of
    the history. They aren't searched for again, and the search for the others skips every row group whose
    dictionary lacks them, so a dense history is not read to the end."""
    found: set[tuple[str, str, str]] = set()
    for limit in (FIRST_LOOK, None):
        frames = []
        for kind, table in S.KIND_TABLES.items():
            left = [WideColumn(v, v, kind, s) for s, v in variables if (s, v, kind) not in found]
            if left:
                rows = read_table(spark, root, table).where(selection(left)).select("system", "variable")
                rows = rows if limit is None else rows.limit(limit)
                frames.append(rows.select("system", "variable", F.lit(kind).alias("kind")).distinct())
        if frames:
            found.update(tuple(r) for r in stack(frames).collect())
    return sorted(found)


def discover_columns(
    spark: SparkSession,
    root: str,
    variables: Sequence[tuple[str, str]],
    *,
    names: Optional[Mapping[str, str]] = None,
) -> list[WideColumn]:
    """Wide columns for (system, variable) pairs, with the value kind taken from
    the sample table that holds them. The whole table counts, so the columns of an
    extraction don't depend on its time range; a variable never logged has none.

    Only distinct (system, variable) pairs reach the driver, to fix the schema of
    the wide frame. Columns are named by ``names`` or by the variable, prefixed
    with the system when a name occurs in two systems, suffixed with the kind
    when one variable is logged with two value types.
    """
    if not variables:
        return []
    rows = logged_kinds(spark, root, variables)
    by_name: dict[str, set] = {}
    by_var: dict[tuple, int] = {}
    for s, v, _k in rows:
        by_name.setdefault(v, set()).add(s)
        by_var[(s, v)] = by_var.get((s, v), 0) + 1
    cols = []
    for s, v, k in rows:
        base = (names or {}).get(v, v)
        if len(by_name[v]) > 1:
            base = f"{s}:{base}"
        if by_var[(s, v)] > 1:
            base = f"{base}:{k}"
        cols.append(WideColumn(base, v, k, s))
    return cols


def align(
    spark: SparkSession,
    root: str,
    columns: Sequence[WideColumn],
    t0: int,
    t1: int,
    *,
    closed: bool = True,
    localize: bool = True,
) -> DataFrame:
    """Full outer join on time of the given columns: one row per instant where
    any of them has a sample, each cell the lowest-seq sample there, nothing
    filled; with ``localize`` a UTC ``ts`` column follows ``ts_ns``. Without columns
    the frame is empty."""
    if not columns:
        return spark.createDataFrame([], "ts_ns long, ts timestamp" if localize else "ts_ns long")
    long = S.typed_samples(spark, root, columns, t0=t0, t1=t1, closed=closed)
    wide = to_wide(long, columns, on_duplicate="first")
    lead = ["ts_ns"] + ([ns_to_timestamp("ts_ns").alias("ts")] if localize else [])
    return wide.select(*lead, *[F.col(f"`{c.name}`") for c in columns])


#: Patterns and output names of the standard aligned extraction.
ALIGN_PATTERNS = ("RING.%", "OPS:RUN%", "OPS:PH%")
ALIGN_NAMES = {P.RING_CURRENT: "ring_current", P.RUN_MARKER: "run_id", P.PHASE_MARKER: "phase"}


def aligned_extract(
    spark: SparkSession,
    root: str,
    *,
    patterns: Sequence[str] = ALIGN_PATTERNS,
    names: Mapping[str, str] = ALIGN_NAMES,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Signals of any value type found by pattern in the catalog, aligned on one
    time axis over a closed range."""
    resolved = [tuple(r) for r in resolve_variables(read_table(spark, root, "signal_catalog"), patterns).collect()]
    columns = discover_columns(spark, root, resolved, names=names)
    rank = {v: i for i, v in enumerate(names)}
    columns.sort(key=lambda c: (rank.get(c.variable, len(rank)), c.name))
    return align(spark, root, columns, t0, t1)


ALIGNED_EXTRACT_SQL = """
WITH r AS (SELECT ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM scalar_samples
           WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS'
             AND ts_ns BETWEEN 1772841600000000000 AND 1773446400000000000),
i AS (SELECT ts_ns, seq, value AS v FROM integer_samples WHERE system = 'MAIN' AND variable = 'OPS:RUN_ID'
        AND ts_ns BETWEEN 1772841600000000000 AND 1773446400000000000),
s AS (SELECT ts_ns, seq, value AS v FROM state_samples WHERE system = 'MAIN' AND variable = 'OPS:PHASE'
        AND ts_ns BETWEEN 1772841600000000000 AND 1773446400000000000),
t AS (SELECT ts_ns FROM r UNION SELECT ts_ns FROM i UNION SELECT ts_ns FROM s)
SELECT t.ts_ns, make_timestamp(t.ts_ns // 1000) AS ts,
  (SELECT arg_min(v, seq) FROM r WHERE r.ts_ns = t.ts_ns) AS ring_current,
  (SELECT arg_min(v, seq) FROM i WHERE i.ts_ns = t.ts_ns) AS run_id,
  (SELECT arg_min(v, seq) FROM s WHERE s.ts_ns = t.ts_ns) AS phase
FROM t
"""


#: Map column of :func:`group_aligned_extract` for each value kind.
ALIGNED_MAPS = {"double": "numbers", "long": "integers", "string": "states", "vector": "vectors"}


def group_aligned_extract(
    spark: SparkSession,
    root: str,
    *,
    groups: Optional[Sequence[str]] = None,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Every variable listed in the chosen saved groups (all by default) that the
    catalog knows, in any system and of any value type, aligned on one time axis over a
    closed range.

    One row per instant with any sample, and a map from ``system:variable`` to the value of the
    lowest-seq sample there for each value type. The columns are the same for groups
    of any size, and the groups are resolved by a join within the same plan."""
    members = group_members(read_table(spark, root, "signal_groups"), groups)
    known = read_table(spark, root, "signal_catalog").select("system", F.col("name").alias("variable")).distinct()
    wanted = known.join(members.select("variable").distinct(), "variable", "left_semi")
    long = stack([S.typed_table(spark, root, kind).withColumn("kind", F.lit(kind)) for kind in ALIGNED_MAPS])
    chosen = long.where(F.col("ts_ns").between(t0, t1)).join(wanted, ["system", "variable"], "left_semi")
    cells = chosen.groupBy("ts_ns", "kind", F.concat_ws(":", "system", "variable").alias("name")).agg(
        *[F.min_by(VALUE_COLUMNS[kind], "seq").alias(kind) for kind in ALIGNED_MAPS]
    )
    maps = [
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("name", kind))))).alias(name)
        for kind, name in ALIGNED_MAPS.items()
    ]
    return cells.groupBy("ts_ns").agg(*maps).select("ts_ns", ns_to_timestamp("ts_ns").alias("ts"), *ALIGNED_MAPS.values())


def pivot_wide(spark: SparkSession, root: str, *, on_duplicate: str = "first") -> DataFrame:
    """Ring current and energy set point over the whole table, one column each and
    one row per instant. ``on_duplicate='error'`` refuses instants at which a
    variable was logged twice; ``'first'`` keeps the lowest ``seq``."""
    columns = (
        WideColumn("ring_current", P.RING_CURRENT, "double", P.MAIN),
        WideColumn("energy_set", P.ENERGY_SET, "double", P.MAIN),
    )
    long = S.typed_samples(spark, root, columns)
    return to_wide(long, columns, on_duplicate=on_duplicate).select("ts_ns", "ring_current", "energy_set")


PIVOT_WIDE_SQL = """
SELECT ts_ns,
  arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS ring_current,
  arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS energy_set
FROM scalar_samples WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')
GROUP BY ts_ns
"""


def entity_wide_frame(
    spark: SparkSession,
    root: str,
    *,
    selectors: Sequence[Mapping[str, str]] = ENTITY_SELECTORS,
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Entity records chosen by key patterns, named ``device:property`` and
    pivoted so each name's reading is one column on a shared time axis (lowest
    ``seq`` at an instant, NaN as null)."""
    records = S.scan_entities(read_table(spark, root, "entity_records"), selectors, t0, t1)
    named = records.select(
        "system",
        concat_strict(["device", "property"]).alias("variable"),
        "ts_ns",
        "seq",
        nan_to_null("reading").alias("value"),
    )
    pairs = sorted(tuple(r) for r in named.select("system", "variable").distinct().collect())
    systems_of: dict[str, set] = {}
    for s, v in pairs:
        systems_of.setdefault(v, set()).add(s)
    if not pairs:
        return spark.createDataFrame([], "ts_ns bigint")
    return spread(named, {(s, v): v if len(systems_of[v]) == 1 else f"{s}:{v}" for s, v in pairs})


# --- ratios -----------------------------------------------------------------------


def signal_ratio(spark: SparkSession, root: str, *, t0: int = P.WEEK_T0, t1: int = P.WEEK_T1) -> DataFrame:
    """Ring current over energy set point after interpolating both onto the union
    of their instants (closed range); undefined rows are dropped."""
    columns = (
        WideColumn("num", P.RING_CURRENT, "double", P.MAIN),
        WideColumn("den", P.ENERGY_SET, "double", P.MAIN),
    )
    frame = to_wide(S.typed_samples(spark, root, columns, t0=t0, t1=t1, closed=True), columns, on_duplicate="first")
    filled = interpolate(frame, ["num", "den"])
    return filled.where(F.col("num").isNotNull() & F.col("den").isNotNull() & (F.col("den") != 0)).select(
        "ts_ns", (F.col("num") / F.col("den")).alias("ratio")
    )


SIGNAL_RATIO_SQL = """
WITH r AS (SELECT variable, ts_ns, seq, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM scalar_samples
           WHERE system = 'MAIN' AND variable IN ('RING.CURRENT:MEAS', 'OPS:ENERGY_SET')
             AND ts_ns >= 1772841600000000000 AND ts_ns <= 1773446400000000000),
raw AS (SELECT ts_ns,
          arg_min(value, seq) FILTER (WHERE variable = 'RING.CURRENT:MEAS') AS a,
          arg_min(value, seq) FILTER (WHERE variable = 'OPS:ENERGY_SET') AS b
        FROM r GROUP BY ts_ns),
n AS (SELECT *,
  last_value(CASE WHEN a IS NOT NULL THEN {'t': ts_ns, 'y': a} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS pa,
  first_value(CASE WHEN a IS NOT NULL THEN {'t': ts_ns, 'y': a} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS na,
  last_value(CASE WHEN b IS NOT NULL THEN {'t': ts_ns, 'y': b} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS UNBOUNDED PRECEDING) AS pb,
  first_value(CASE WHEN b IS NOT NULL THEN {'t': ts_ns, 'y': b} END IGNORE NULLS) OVER (ORDER BY ts_ns ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb
  FROM raw),
f AS (SELECT ts_ns,
  CASE WHEN a IS NOT NULL THEN a WHEN pa IS NOT NULL AND na IS NOT NULL THEN
    pa.y + (na.y - pa.y) * ((ts_ns - pa.t)::DOUBLE / (na.t - pa.t)::DOUBLE) END AS x,
  CASE WHEN b IS NOT NULL THEN b WHEN pb IS NOT NULL AND nb IS NOT NULL THEN
    pb.y + (nb.y - pb.y) * ((ts_ns - pb.t)::DOUBLE / (nb.t - pb.t)::DOUBLE) END AS y
  FROM n)
SELECT ts_ns, x / y AS ratio FROM f WHERE x IS NOT NULL AND y IS NOT NULL AND y <> 0
"""


def vector_signal_ratio(spark: SparkSession, root: str, *, suffix: str = ":PROFILE_H") -> DataFrame:
    """Each horizontal profile divided element by element by the ring current at
    its instant, the current interpolated in time where it has no sample."""
    profiles = D.distinct_samples(
        read_table(spark, root, "vector_samples").where(
            F.col("variable").endswith(suffix) & F.col("value.elements").isNotNull()
        )
    ).select("seq", "system", "variable", "ts_ns", F.col("value.elements").alias("elements"))
    current_col = WideColumn("current", P.RING_CURRENT, "double", P.MAIN)
    ring = S.typed_samples(spark, root, [current_col])
    frame = to_wide(ring, [current_col], on_duplicate="first")
    instants = profiles.select("ts_ns").distinct().join(frame, "ts_ns", "left_anti").withColumn(
        "current", F.lit(None).cast("double")
    )
    current = interpolate(frame.unionByName(instants), ["current"])
    return profiles.join(current, "ts_ns", "left").select(
        "seq", "system", "variable", "ts_ns", "current", elementwise_ratio("elements", "current").alias("ratio")
    )


VECTOR_SIGNAL_RATIO_SQL = """
WITH p AS (SELECT DISTINCT seq, system, variable, ts_ns, value.elements AS e FROM vector_samples
           WHERE suffix(variable, ':PROFILE_H') AND value.elements IS NOT NULL),
r AS (SELECT ts_ns, arg_min(CASE WHEN isnan(value) THEN NULL ELSE value END, seq) AS v FROM scalar_samples
      WHERE system = 'MAIN' AND variable = 'RING.CURRENT:MEAS' GROUP BY ts_ns),
c AS (SELECT p.*, r.v,
        (SELECT arg_max({'t': k.ts_ns, 'y': k.v}, k.ts_ns) FROM r k WHERE k.v IS NOT NULL AND k.ts_ns < p.ts_ns) AS a,
        (SELECT arg_min({'t': k.ts_ns, 'y': k.v}, k.ts_ns) FROM r k WHERE k.v IS NOT NULL AND k.ts_ns > p.ts_ns) AS b
      FROM p LEFT JOIN r ON r.ts_ns = p.ts_ns),
d AS (SELECT seq, system, variable, ts_ns, e,
        CASE WHEN v IS NOT NULL THEN v WHEN a IS NOT NULL AND b IS NOT NULL THEN
          a.y + (b.y - a.y) * ((ts_ns - a.t)::DOUBLE / (b.t - a.t)::DOUBLE) END AS current FROM c)
SELECT seq, system, variable, ts_ns, current,
  CASE WHEN current IS NOT NULL AND current <> 0 THEN
    list_transform(e, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN NULL ELSE x / current END) END AS ratio
FROM d
"""


# --- per-row transforms -----------------------------------------------------------


def stack_frames(spark: SparkSession, root: str, *, prefix: str = "OPS:") -> DataFrame:
    """All facility samples of the three scalar value types in one frame, one
    typed value column each; repeated rows are kept and NaN stays NaN."""
    cond = F.col("variable").startswith(prefix)
    parts = [
        read_table(spark, root, "scalar_samples").where(cond).select(
            "system", "variable", "ts_ns", "seq", F.col("value").alias("value_double")
        ),
        read_table(spark, root, "integer_samples").where(cond).select(
            "system", "variable", "ts_ns", "seq", F.col("value").alias("value_long")
        ),
        read_table(spark, root, "state_samples").where(cond).select(
            "system", "variable", "ts_ns", "seq", F.col("value").alias("value_string")
        ),
    ]
    return stack(parts).select("system", "variable", "ts_ns", "seq", "value_double", "value_long", "value_string")


STACK_FRAMES_SQL = """
SELECT system, variable, ts_ns, seq, value AS value_double, NULL::BIGINT AS value_long, NULL::VARCHAR AS value_string
FROM scalar_samples WHERE starts_with(variable, 'OPS:')
UNION ALL
SELECT system, variable, ts_ns, seq, NULL, value, NULL FROM integer_samples WHERE starts_with(variable, 'OPS:')
UNION ALL
SELECT system, variable, ts_ns, seq, NULL, NULL, value FROM state_samples WHERE starts_with(variable, 'OPS:')
"""


def localize_time(spark: SparkSession, root: str) -> DataFrame:
    """A UTC timestamp (floored to the microsecond) beside every sample's exact ns."""
    samples = D.distinct_samples(read_table(spark, root, "scalar_samples").select("seq", "ts_ns"))
    return samples.select("seq", "ts_ns", ns_to_timestamp("ts_ns").alias("ts"))


LOCALIZE_TIME_SQL = """
SELECT DISTINCT seq, ts_ns, make_timestamp(ts_ns // 1000) AS ts FROM scalar_samples
"""


def unwrap_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector sample with its struct replaced by the plain array."""
    samples = D.distinct_samples(read_table(spark, root, "vector_samples"))
    return samples.select("seq", "system", "variable", "ts_ns", F.col("value.elements").alias("elements"))


UNWRAP_VECTORS_SQL = """
SELECT DISTINCT seq, system, variable, ts_ns, value.elements AS elements FROM vector_samples
"""


def combine_name(spark: SparkSession, root: str) -> DataFrame:
    """One name per entity record: device, property and cycle joined by colons,
    null when any part is missing."""
    records = D.distinct_samples(read_table(spark, root, "entity_records").select("seq", "device", "property", "cycle"))
    return records.select("seq", concat_strict(["device", "property", "cycle"]).alias("name"))


COMBINE_NAME_SQL = """
SELECT DISTINCT seq, device || ':' || property || ':' || cycle AS name FROM entity_records
"""


def decimate(spark: SparkSession, root: str, *, fraction: float = 0.1, seed: int = 20260302) -> DataFrame:
    """A seeded random ``fraction`` of the scalar samples, each row kept
    independently; rows are returned unchanged. Selection happens before the
    re-delivery removal, so only the kept rows are shuffled."""
    samples = read_table(spark, root, "scalar_samples").drop("logged_at")
    return D.distinct_samples(keep_fraction(samples, fraction, seed))


# --- caller-supplied steps --------------------------------------------------------


def keep_measured_buckets(df: DataFrame) -> DataFrame:
    """Spark step: drop buckets whose samples were all missing."""
    return df.where(F.col("n_values") > 0)


def standardise_per_variable(pdf):
    """Pandas step: z-score of each bucket mean within its variable, in time order
    (null when the variable's means do not vary)."""
    pdf = pdf.sort_values("ts_ns")
    m = pdf["mean_value"].replace([float("inf"), float("-inf")], float("nan"))
    sd = m.std(ddof=0)
    pdf["zscore"] = (m - m.mean()) / sd if sd and sd == sd else float("nan")
    return pdf


def user_transform_chain(
    spark: SparkSession,
    root: str,
    *,
    spark_steps=(keep_measured_buckets,),
    pandas_steps=(standardise_per_variable,),
    t0: int = P.WEEK_T0,
    t1: int = P.WEEK_T1,
) -> DataFrame:
    """Five-minute means of every scalar variable with caller-supplied steps
    applied: first the Spark steps, then the pandas steps once per variable. The
    default steps drop empty buckets and add each bucket's z-score within its
    variable."""
    base = resample_mean(read_table(spark, root, "scalar_samples"), t0, t1, P.FIVE_MINUTES)
    schema = base.schema.add("zscore", "double") if pandas_steps else None
    return pipe(base, spark_steps, pandas_steps, group_by=("system", "variable"), schema=schema)
