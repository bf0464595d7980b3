"""Extractions and state tags at the edges of their ranges."""

from pyspark.sql import functions as F

from chronoframe.functions.time import NS_PER_HOUR
from chronoframe.operators.align import WideColumn
from chronoframe.plans import extraction, resampling, runs, series, state
from chronoframe.plans import params as P


def test_alignment_without_a_match_is_empty(spark, sf0001):
    out = extraction.aligned_extract(spark, sf0001, patterns=["no such signal"])
    assert out.columns == ["ts_ns", "ts"] and out.isEmpty()


def test_columns_do_not_depend_on_the_range(spark, sf0001):
    whole = extraction.aligned_extract(spark, sf0001)
    short = extraction.aligned_extract(spark, sf0001, t0=P.WEEK_T0, t1=P.WEEK_T0 + 1)
    assert whole.columns == short.columns == ["ts_ns", "ts", "ring_current", "run_id", "phase"]


def test_last_bucket_sees_the_state_at_its_centre(spark, sf001):
    """A partial last bucket has its centre after the end of the range."""
    phases = extraction.read_table(spark, sf001, "state_samples").where((F.col("variable") == P.PHASE_MARKER) & F.col("value").isNotNull())
    step = 6 * NS_PER_HOUR
    for change in (r.ts_ns for r in phases.where(F.col("ts_ns") > P.WEEK_T0).orderBy("ts_ns").limit(3).collect()):
        t0 = change - step // 2 + NS_PER_HOUR
        rows = state.state_tagged_means(spark, sf001, t0=t0, t1=t0 + NS_PER_HOUR, step=step).select("ts_ns", "phase").distinct().collect()
        for row in rows:
            want = phases.where(F.col("ts_ns") <= row.ts_ns).orderBy(F.desc("ts_ns"), F.desc("seq")).first().value
            assert row.phase == want


def test_groups_are_aligned_into_maps(spark, sf0001):
    out = extraction.group_aligned_extract(spark, sf0001)
    assert out.columns == ["ts_ns", "ts", "numbers", "integers", "states", "vectors"]
    members = {v for r in extraction.read_table(spark, sf0001, "signal_groups").collect() for v in r.variables}
    known = {(r.system, r.name) for r in extraction.read_table(spark, sf0001, "signal_catalog").collect() if r.name in members}
    want = {}
    for table, column in (("scalar_samples", "numbers"), ("state_samples", "states")):
        for r in extraction.read_table(spark, sf0001, table).where(F.col("ts_ns").between(P.WEEK_T0, P.WEEK_T1)).orderBy(F.desc("seq")).collect():
            if (r.system, r.variable) in known:
                value = None if r.value != r.value else r.value
                want.setdefault((r.ts_ns, column), {})[f"{r.system}:{r.variable}"] = value
    rows = out.collect()
    assert want and len({r.ts_ns for r in rows}) == len(rows)
    assert {(r.ts_ns, c): r[c] for r in rows for c in ("numbers", "states") if r[c]} == want
    assert extraction.group_aligned_extract(spark, sf0001, groups=[]).isEmpty()


def test_chosen_runs_and_signals_give_the_same_rows_as_all_runs(spark, sf0001):
    for job in (runs.run_raw_extract, runs.run_frame_extract):
        everything = job(spark, sf0001)
        ids = sorted(r.run_id for r in everything.select("run_id").distinct().collect())[-2:]
        some = job(spark, sf0001, which=ids)
        key = lambda r: (r.run_id, r.ts_ns)
        assert sorted(some.collect(), key=key) == sorted(everything.where(F.col("run_id").isin(ids)).collect(), key=key)


def test_run_frame_takes_vectors_and_any_state(spark, sf0001):
    vector = extraction.read_table(spark, sf0001, "vector_samples").where("value.elements is not null").first()
    profile = WideColumn("profile", vector.variable, "vector", vector.system)
    mode = WideColumn("mode", P.MODE, "string", P.MAIN)
    frame = runs.run_frame_extract(spark, sf0001, measurements=[profile], states=[mode])
    assert frame.columns == ["run_id", "ts_ns", "profile", "mode", "is_event"]
    assert frame.where("profile is not null and mode is not null").count() > 0


def test_fill_jobs_do_not_depend_on_the_block_length(spark, sf0001):
    for job in (series.forward_fill, series.backward_fill, series.interpolate_scalar):
        hourly, short = (job(spark, sf0001, t1=P.WEEK_T0 + 24 * NS_PER_HOUR, **k) for k in ({}, {"block_ns": NS_PER_HOUR // 6}))
        assert hourly.count() > 0 and hourly.exceptAll(short).isEmpty() and short.exceptAll(hourly).isEmpty()


def test_resampled_frames_take_chosen_runs_and_signals(spark, sf0001):
    everything = resampling.run_resampled_frames(spark, sf0001)
    ids = sorted(r.run_id for r in everything.select("run_id").distinct().collect())[-2:]
    some = resampling.run_resampled_frames(spark, sf0001, which=ids)
    want = everything.where(F.col("run_id").isin(ids))
    assert some.count() == want.count() > 0 and some.exceptAll(want).isEmpty()

    measured = [*resampling.RUN_RING, WideColumn("energy", P.ENERGY_SET)]
    states = [*resampling.RUN_PHASE, WideColumn("mode", P.MODE, "string")]
    wide = resampling.run_resampled_frames(spark, sf0001, which=ids, measurements=measured, states=states)
    assert wide.columns == ["run_id", "ts_ns", "ring_current", "energy", "phase", "mode", "is_event"]
    ring = lambda df: df.where("ring_current is not null").select("run_id", "ts_ns", "ring_current", "phase")
    assert ring(wide).exceptAll(ring(some)).isEmpty() and ring(some).exceptAll(ring(wide)).isEmpty()
    assert wide.where("energy is not null and mode is not null").count() > 0


def test_last_value_of_signals_of_every_type(spark, sf0001):
    for kind, table in (("double", "scalar_samples"), ("long", "integer_samples"), ("vector", "vector_samples")):
        got = {(r.system, r.variable): (r.ts_ns, repr(r.value)) for r in state.last_value_at(spark, sf0001, kind=kind).collect()}
        want = {}
        for r in extraction.read_table(spark, sf0001, table).where(F.col("ts_ns") <= P.WEEK_T1).orderBy("ts_ns", "seq").collect():
            want[r.system, r.variable] = (r.ts_ns, repr(r.value))
        assert got == want and want
    assert {r.variable for r in state.last_value_at(spark, sf0001, kind="double", patterns=["RING.%"]).collect()} == {P.RING_CURRENT}


def test_value_types_are_found_in_the_whole_history(spark, sf0001, monkeypatch):
    wanted = [tuple(r) for r in extraction.read_table(spark, sf0001, "signal_catalog").select("system", "name").distinct().orderBy("name", "system").collect()][::20]
    wanted.append((P.MAIN, P.RING_CURRENT))
    want = {
        (r.system, r.variable, kind)
        for kind, table in extraction.S.KIND_TABLES.items()
        for r in extraction.read_table(spark, sf0001, table).select("system", "variable").distinct().collect()
        if (r.system, r.variable) in wanted
    }
    for rows in (1, 1000):
        monkeypatch.setattr(extraction, "FIRST_LOOK", rows)
        assert extraction.logged_kinds(spark, sf0001, wanted) == sorted(want)
