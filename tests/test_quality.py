"""Data-quality and time-in-state jobs on small hand-built tables, checked
against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from chronoframe.plans import quality as Q
from chronoframe.sources.tables import SCHEMAS

H = 3_600_000_000_000
BASE = 1772409600000000000 + 86_400_000_000_000  # 2026-03-03 00:00 UTC in ns


def at(ns: int) -> dt.datetime:
    """Logging time ``ns`` nanoseconds after BASE (microsecond precision)."""
    return dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=ns // 1000)


def write_tables(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def empty_samples():
    return {t: [] for t in ("scalar_samples", "integer_samples", "state_samples", "vector_samples")}


def test_signal_gaps(spark, scratch):
    # Instants of A: 0, 1h, 2h, 3h, 24h (one long pause), with a re-delivery
    # and a re-logged sample at 1h; B has a single instant and no mean interval.
    a = [0, H, 2 * H, 3 * H, 24 * H]
    rows = [("MAIN", "A", BASE + t, i, 1.0, at(t)) for i, t in enumerate(a)]
    rows += [("MAIN", "A", BASE + H, 1, 1.0, at(H)), ("MAIN", "A", BASE + H, 99, None, at(H))]
    rows += [("MAIN", "B", BASE, 50, 2.0, at(0))]
    # C: instants 0, 1h, 2h, 6h; mean 2h, so its 4h pause is exactly twice the mean.
    rows += [("MAIN", "C", BASE + t, 60 + i, 3.0, at(t)) for i, t in enumerate([0, H, 2 * H, 6 * H])]
    tables = empty_samples()
    tables["scalar_samples"] = rows
    write_tables(spark, scratch, **tables)
    # Mean interval of A 24h / 4 = 6h; only the 21h pause exceeds 3 times it.
    got = [r.asDict() for r in Q.signal_gaps(spark, scratch, factor=3).collect()]
    assert got == [
        {"system": "MAIN", "variable": "A", "gap_start_ns": BASE + 3 * H, "gap_end_ns": BASE + 24 * H,
         "gap_ns": 21 * H, "mean_interval_ns": 6.0 * H, "n_instants": 5}
    ]
    assert Q.signal_gaps(spark, scratch, factor=4).count() == 0
    # A pause of exactly the threshold is not reported.
    twice = sorted((r["variable"], r["gap_ns"]) for r in Q.signal_gaps(spark, scratch, factor=2).collect())
    assert twice == [("A", 21 * H)]
    once = sorted((r["variable"], r["gap_ns"]) for r in Q.signal_gaps(spark, scratch, factor=1).collect())
    assert once == [("A", 21 * H), ("C", 4 * H)]


def test_late_arrival_profile(spark, scratch):
    tables = empty_samples()
    tables["scalar_samples"] = [
        ("MAIN", "A", BASE + 10, 1, 1.0, at(10 + 1000)),          # 1 us late
        ("MAIN", "A", BASE + 10, 1, 1.0, at(10 + 1000)),          # re-delivery, counts once
        ("MAIN", "A", BASE + 20, 2, 1.0, at(20 + 2 * H)),         # two hours late
        ("MAIN", "A", BASE + 25 * H, 3, 1.0, at(25 * H)),         # next day, on time
    ]
    tables["state_samples"] = [("MAIN", "S", BASE, 4, "ON", at(3 * H))]
    write_tables(spark, scratch, **tables)
    got = {
        (r["source"], r["variable"], r["day_start_ns"]): (r["n_samples"], r["n_late"], r["min_delay_ns"], r["max_delay_ns"])
        for r in Q.late_arrival_profile(spark, scratch, allowance_ns=H).collect()
    }
    day = BASE - BASE % (24 * H)
    assert got == {
        ("scalar_samples", "A", day): (2, 1, 1000 - 10, 2 * H - 20),
        ("scalar_samples", "A", day + 24 * H): (1, 0, 0, 0),
        ("state_samples", "S", day): (1, 1, 3 * H, 3 * H),
    }


def test_run_state_time(spark, scratch):
    tables = empty_samples()
    tables["state_samples"] = [
        ("MAIN", "MODE", BASE - 5 * H, 1, "OFF", at(0)),        # in force when run 1 starts
        ("MAIN", "MODE", BASE + 2 * H, 2, "ON", at(0)),
        ("MAIN", "MODE", BASE + 2 * H, 2, "ON", at(0)),         # re-delivery
        ("MAIN", "MODE", BASE + 7 * H, 3, None, at(0)),         # a null state holds too
        ("MAIN", "MODE", BASE + 9 * H, 4, "ON", at(0)),         # last sample, open
        ("MAIN", "MODE", BASE + 9 * H, 5, "OFF", at(0)),        # re-logged at the same instant
    ]
    write_tables(
        spark,
        scratch,
        run_log=[(1, BASE, BASE + 8 * H), (2, BASE + 8 * H, BASE + 20 * H), (3, BASE + 20 * H, None)],
        **tables,
    )
    got = {
        (r["run_id"], r["value"]): (r["time_ns"], r["n_set"])
        for r in Q.run_state_time(spark, scratch).collect()
    }
    assert got == {
        (1, "OFF"): (2 * H, 0),
        (1, "ON"): (5 * H, 1),
        (1, None): (1 * H, 1),
        (2, None): (1 * H, 0),
        (2, "ON"): (0, 1),
        (2, "OFF"): (11 * H, 1),
    }
