"""Hand-built edge cases of the operators, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chronoframe.functions.time import floor_div, parse_step, time_range, to_ns
from chronoframe.functions.values import concat_strict
from chronoframe.operators.align import WideColumn, stack, to_wide, typed
from chronoframe.operators.asof import annotate_state, latest_sample
from chronoframe.operators.dedupe import first_per_timestamp
from chronoframe.operators.fill import backward_fill, forward_fill, interpolate
from chronoframe.operators.intervals import interval_join, run_of_points
from chronoframe.operators.resample import resample_mean, resample_vector_first, resample_vector_mean
from chronoframe.operators.series import (
    head_tail,
    interpolate_missing_vectors,
    keep_fraction,
    validity_intervals,
)
from chronoframe.sources.catalog import group_members, group_union_members, search_catalog
from chronoframe.sources.scans import scan_entities, scan_variables

SAMPLES = "system string, variable string, ts_ns bigint, seq bigint, value double"
STATES = "system string, variable string, ts_ns bigint, seq bigint, value string"
VECTORS = "system string, variable string, ts_ns bigint, seq bigint, value struct<elements: array<double>>"


def _order(r):
    return tuple((x is None, 0 if x is None else x) for x in r)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_order)


def test_time_arguments():
    assert to_ns(5) == 5
    assert to_ns("2026-03-07") == 1772841600000000000
    assert to_ns("2026-03-07T00:00:00+01:00") == 1772841600000000000 - 3_600_000_000_000
    assert parse_step("5min") == 300_000_000_000
    with pytest.raises(ValueError):
        parse_step("soon")
    with pytest.raises(ValueError):
        time_range(10, 10)
    with pytest.raises(TypeError):
        to_ns(True)


def test_floor_div_negative(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (-10,), (-11,)], "x bigint")
    assert rows(df.select("x", floor_div("x", 10).alias("q"))) == [(-11, -2), (-10, -1), (-1, -1), (0, 0), (9, 0), (10, 1)]


def test_scan_closed_range(spark):
    s = spark.createDataFrame(
        [("MAIN", "A:X", t, t, 1.0) for t in (9, 10, 20, 21)] + [("MAIN", "A:X", 10, 10, 1.0)], SAMPLES
    )
    assert rows(scan_variables(s, ["A%"], 10, 20), "ts_ns") == [(10,), (20,)]
    late = spark.createDataFrame([("MAIN", "A:X", 1700000000000000001, 1, 1.0)], SAMPLES)
    assert scan_variables(late, ["A%"], 1, 1700000000000000000).count() == 0


def test_scan_patterns_are_case_sensitive_and_escape(spark):
    s = spark.createDataFrame(
        [("MAIN", "S03.BPM1:POS_H", 1, 1, 1.0), ("MAIN", "S03.bpm1:POS_H", 1, 2, 1.0), ("MAIN", "S0X_Y", 1, 3, 1.0),
         ("MAIN", "S0XZY", 1, 4, 1.0), ("AUX", "S03.BPM1:POS_H", 1, 5, float("nan"))],
        SAMPLES,
    )
    assert rows(scan_variables(s, ["S__.BPM%:POS_H"], 0, 2), "seq") == [(1,)]
    assert rows(scan_variables(s, ["S0X\\_Y"], 0, 2), "seq") == [(3,)]
    nan = scan_variables(s, ["S03.BPM%"], 0, 2, system=None).where("seq = 5").first()
    assert nan["value"] is None


def test_scan_entities_selectors(spark):
    schema = "system string, device string, property string, ts_ns bigint, seq bigint, logged_at timestamp"
    recs = spark.createDataFrame(
        [("M", "S01.PS1", "Acquisition", 1, 1, None), ("M", "S01.PS1", "Setting", 1, 2, None),
         ("M", "S04.VAC3", "Setting", 1, 3, None), ("M", "S11.PS1", "Acquisition", 1, 4, None)],
        schema,
    )
    sel = [{"device": "S0_.PS%", "property": "Acq%"}, {"device": "%.VAC%"}]
    assert rows(scan_entities(recs, sel, 0, 5), "seq") == [(1,), (3,)]
    exact = scan_entities(recs, [{"device": "S01.PS1", "property": "Setting"}], 0, 5, exact=True)
    assert rows(exact, "seq") == [(2,)]


def test_search_catalog_distinct(spark):
    cat = spark.createDataFrame(
        [("A1", "u", "d", "S"), ("A2", "u", "d", "S"), ("B1", None, None, "S"), ("A1", "u", "d", "S")],
        "name string, unit string, description string, system string",
    )
    assert rows(search_catalog(cat, ["A%", "%1"]), "name") == [("A1",), ("A2",), ("B1",)]
    assert search_catalog(cat, ["Z%"]).count() == 0


def test_groups(spark):
    groups = spark.createDataFrame(
        [("g1", ["a", "b", "a"], {"k": "v"}), ("g2", [], None), ("g3", ["b", "zz"], {})],
        "group_name string, variables array<string>, properties map<string,string>",
    )
    members = rows(group_members(groups), "group_name", "variable")
    assert members == [("g1", "a"), ("g1", "b"), ("g2", None), ("g3", "b"), ("g3", "zz")]
    cat = spark.createDataFrame([("a", None, None, "S")], "name string, unit string, description string, system string")
    assert rows(group_union_members(groups, cat)) == [("a", 1, True), ("b", 2, False), ("zz", 1, False)]


def test_combine_name_null_part(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert rows(df.select(concat_strict(["x", "y"]).alias("n"))) == [("a:b",), (None,)]


def test_align_full_outer(spark):
    x = spark.createDataFrame([("M", "x", 1, 1, 1.0), ("M", "x", 2, 2, 2.0)], SAMPLES)
    y = spark.createDataFrame([("M", "y", 2, 3, "a"), ("M", "y", 3, 4, "b")], STATES)
    cols = [WideColumn("x", "x", "double", "M"), WideColumn("y", "y", "string", "M")]
    wide = to_wide(stack([typed(x, "double"), typed(y, "string")]), cols, on_duplicate="first")
    assert rows(wide, "ts_ns", "x", "y") == [(1, 1.0, None), (2, 2.0, "a"), (3, None, "b")]


def test_pivot_duplicates(spark):
    x = spark.createDataFrame([("M", "x", 1, 2, 1.0), ("M", "x", 1, 1, 9.0), ("M", "x", 1, 1, 9.0)], SAMPLES)
    cols = [WideColumn("x", "x", "double", "M")]
    assert rows(to_wide(typed(x, "double"), cols, on_duplicate="first"), "ts_ns", "x") == [(1, 9.0)]
    with pytest.raises(PySparkException):
        to_wide(typed(x, "double"), cols, on_duplicate="error").count()
    # Re-deliveries share a seq and are no duplicate.
    y = spark.createDataFrame([("M", "x", 1, 1, 9.0), ("M", "x", 1, 1, 9.0)], SAMPLES)
    assert to_wide(typed(y, "double"), cols, on_duplicate="error").count() == 1


def test_dedupe_first_seq(spark):
    x = spark.createDataFrame([("M", "x", 1, 5, 1.0), ("M", "x", 1, 3, 2.0), ("M", "x", 2, 4, 3.0)], SAMPLES)
    assert rows(first_per_timestamp(x), "ts_ns", "seq", "value") == [(1, 3, 2.0), (2, 4, 3.0)]


def test_interval_join_boundaries(spark):
    runs = spark.createDataFrame([(1, 0, 10), (2, 10, 20), (3, 20, None)], "run_id bigint, start_ns bigint, end_ns bigint")
    pts = spark.createDataFrame([(-1,), (0,), (10,), (19,), (20,), (10**15,)], "ts_ns bigint")
    got = rows(run_of_points(pts, runs, block_ns=7), "ts_ns", "run_id")
    assert got == [(0, 1), (10, 2), (19, 2), (20, 3), (10**15, 3)]


def test_phase_span_inclusive(spark):
    ph = spark.createDataFrame(
        [(1, "A", 0, 5), (1, "B", 5, 8), (1, "A", 8, 9), (1, "B", 9, 12)],
        "run_id bigint, phase string, start_ns bigint, end_ns bigint",
    )
    spans = ph.groupBy("run_id").agg(
        F.min(F.when(F.col("phase") == "A", F.col("start_ns"))).alias("s"),
        F.max_by("end_ns", F.when(F.col("phase") == "B", F.col("start_ns"))).alias("e"),
    )
    pts = spark.createDataFrame([(t,) for t in (0, 6, 12, 13)], "ts_ns bigint")
    got = rows(interval_join(pts, spans, start="s", end="e", closed_end=True), "ts_ns")
    assert got == [(0,), (6,), (12,)]


def test_last_value_at(spark):
    s = spark.createDataFrame([("M", "v", 5, 1, "a")], STATES)
    assert latest_sample(s, 4).count() == 0
    assert rows(latest_sample(s, 5), "value") == [("a",)]


STATE_COL = [WideColumn("state", "st", "string", "M")]


def test_annotate_state_merges_instants(spark):
    states = typed(spark.createDataFrame([("M", "st", 0, 1, "a"), ("M", "st", 20, 2, "b")], STATES), "string")
    meas = spark.createDataFrame([(15, 1.0), (20, 2.0)], "ts_ns bigint, x double")
    out = annotate_state(meas, states, STATE_COL, t0=10, t1=30)
    assert rows(out, "ts_ns", "state", "x", "is_event") == [(15, "a", 1.0, False), (20, "b", 2.0, True)]


def test_annotate_state_seeds_before_range(spark):
    states = typed(spark.createDataFrame([("M", "st", 0, 1, "a")], STATES), "string")
    meas = spark.createDataFrame([(15, 1.0)], "ts_ns bigint, x double")
    out = annotate_state(meas, states, STATE_COL, t0=10, t1=30)
    assert rows(out, "ts_ns", "state", "x", "is_event") == [(15, "a", 1.0, False)]


def test_resample_anchored_centres(spark):
    s = spark.createDataFrame([("M", "x", t, t, v) for t, v in [(103, 1.0), (112, 3.0), (113, 5.0), (135, 7.0)]], SAMPLES)
    out = resample_mean(s, 103, 140, 10)
    assert rows(out, "bucket", "ts_ns", "mean_value") == [(0, 108, 2.0), (1, 118, 5.0), (3, 138, 7.0)]
    strings = spark.createDataFrame([("M", "x", 1, 1, "a")], STATES)
    with pytest.raises(TypeError):
        resample_mean(strings, 0, 10, 5)


def test_resample_vectors(spark):
    v = spark.createDataFrame(
        [("M", "p", 1, 1, ([1.0, 2.0, 3.0],)), ("M", "p", 2, 2, ([3.0, 6.0, 9.0],)), ("M", "q", 1, 3, ([1.0, 2.0],)),
         ("M", "q", 2, 4, ([3.0],)), ("M", "q", 3, 5, ([],)), ("M", "q", 4, 6, None)],
        VECTORS,
    )
    first = dict((r["variable"], r["elements"]) for r in resample_vector_first(v, 0, 10, 10).collect())
    assert first["p"] == [1.0, 2.0, 3.0]
    mean = {r["variable"]: (r["elements"], r["n_vectors"]) for r in resample_vector_mean(v, 0, 10, 10).collect()}
    assert mean["p"] == ([2.0, 4.0, 6.0], 2)
    assert mean["q"] == ([2.0, 2.0], 3)


FRAME = "ts_ns bigint, a bigint"


def test_forward_and_backward_fill(spark):
    f = spark.createDataFrame([(1, None), (2, 1), (3, None), (4, 2), (5, None)], FRAME)
    for block in (1, 2, 10**9):
        assert [r["a"] for r in forward_fill(f, ["a"], block_ns=block).orderBy("ts_ns").collect()] == [None, 1, 1, 2, 2]
        assert [r["a"] for r in backward_fill(f, ["a"], block_ns=block).orderBy("ts_ns").collect()] == [1, 1, 2, 2, 2]


def test_fill_across_blocks_without_known_values(spark):
    # Blocks 2 to 5 (of 10 ns) hold rows but no known value, and blocks 6 to 8
    # hold no rows at all; values still travel across them in both directions.
    f = spark.createDataFrame([(5, 7), (25, None), (31, None), (55, None), (95, 9), (99, None)], FRAME)
    got = [r["a"] for r in forward_fill(f, ["a"], block_ns=10).orderBy("ts_ns").collect()]
    assert got == [7, 7, 7, 7, 9, 9]
    got = [r["a"] for r in backward_fill(f, ["a"], block_ns=10).orderBy("ts_ns").collect()]
    assert got == [7, 9, 9, 9, 9, 9]


def test_interpolate_scalar(spark):
    f = spark.createDataFrame([(0, None), (10, 1.0), (15, None), (30, 5.0), (40, None)], "ts_ns bigint, a double")
    for block in (3, 10**9):
        got = [r["a"] for r in interpolate(f, ["a"], block_ns=block).orderBy("ts_ns").collect()]
        assert got == [None, 1.0, 2.0, 5.0, None]
    empty = spark.createDataFrame([(0, None), (1, None)], "ts_ns bigint, a double")
    assert [r["a"] for r in interpolate(empty, ["a"]).collect()] == [None, None]


def test_interpolate_vectors(spark):
    s = spark.createDataFrame(
        [("M", "p", 0, 1, [0.0, 10.0]), ("M", "p", 5, 2, None), ("M", "p", 10, 3, [10.0, 30.0]),
         ("M", "p", 12, 4, None), ("M", "p", 14, 5, [1.0]), ("M", "p", 20, 6, None)],
        "system string, variable string, ts_ns bigint, seq bigint, elements array<double>",
    )
    got = {r["ts_ns"]: r["elements"] for r in interpolate_missing_vectors(s, block_ns=4).collect()}
    assert got == {5: [5.0, 20.0], 12: None, 20: None}


def test_validity_intervals(spark):
    s = spark.createDataFrame(
        [("M", "v", 0, 1, "a"), ("M", "v", 5, 2, "a"), ("M", "v", 5, 3, "b"), ("M", "v", 9, 4, None), ("M", "w", 1, 5, "x")],
        STATES,
    )
    got = rows(validity_intervals(s, block_ns=3), "seq", "start_ns", "end_ns")
    assert got == [(1, 0, 5), (2, 5, 5), (3, 5, 9), (4, 9, None), (5, 1, None)]


def test_head_tail(spark):
    s = spark.createDataFrame([("M", "x", t, t, float(t)) for t in range(10)] + [("M", "y", 1, 99, 1.0)], SAMPLES)
    out = head_tail(s, 3, block_ns=2)
    got = rows(out, "variable", "which", "rank", "ts_ns")
    assert ("x", "first", 1, 0) in got and ("x", "last", 1, 9) in got and ("x", "last", 3, 7) in got
    assert ("y", "first", 1, 1) in got and ("y", "last", 1, 1) in got
    assert len(got) == 8


def test_keep_fraction_is_seeded(spark):
    df = spark.range(20000).withColumnRenamed("id", "seq")
    a = keep_fraction(df, 0.1, 7)
    n = a.count()
    assert abs(n - 2000) <= 5 * (20000 * 0.1 * 0.9) ** 0.5 + 1
    assert rows(a) == rows(keep_fraction(df.repartition(5), 0.1, 7))
    assert rows(a) != rows(keep_fraction(df, 0.1, 8))
