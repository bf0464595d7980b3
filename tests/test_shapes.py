"""Jobs on the shape, history and distribution of signals against plain versions, on the regular tables
and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from chronoframe.operators.segments import steady_stretches
from chronoframe.operators.stretches import nearest_stretches, window_sums
from chronoframe.plans import history, segments
from chronoframe.sources.tables import read_table
from compare import assert_frames_match, duck_query, spark_frame

STEP, ANCHOR = 300_000_000_000, 1772409600000000000
RING = ("MAIN", "RING.CURRENT:MEAS")
USABLE = "SELECT DISTINCT system, variable, ts_ns, seq, value FROM scalar_samples WHERE isfinite(value)"
FIRST = f"SELECT system, variable, ts_ns, min(seq) AS seq, arg_min(value, seq) AS value FROM ({USABLE}) GROUP BY ALL"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def levels(root):
    """Bucket numbers and mean levels per signal."""
    sql = f"SELECT system, variable, floor((ts_ns - {ANCHOR}) / {STEP}) AS b, avg(value) AS v FROM ({USABLE}) GROUP BY ALL ORDER BY b"
    out = defaultdict(list)
    for system, variable, bucket, level in duck_query(root, sql).itertuples(index=False):
        out[system, variable].append((int(bucket), level))
    return {k: tuple(map(np.array, zip(*v))) for k, v in out.items()}


def cut_cost(levels, cuts, price):
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(levels, cuts[1:]))


def least_cost(levels, price):
    """Cost of the best cut by trying every start of the last stretch."""
    total, squares = (np.append(0, np.cumsum(x)) for x in (levels, levels**2))
    best = np.zeros(len(levels) + 1)
    for end in range(1, len(best)):
        start = np.arange(end)
        best[end] = (best[:end] + squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start)).min() + price
    return best[-1]


@pytest.mark.parametrize("seed", range(5))
def test_steady_stretches_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    for size in (1, 2, 40, 150):
        series = rng.integers(0, 3, size).repeat(3) + rng.normal(size=3 * size) * seed / 3
        for price in (0.05, 1.0, 20.0):
            assert cut_cost(series, steady_stretches(series, price), price) == pytest.approx(least_cost(series, price))


def plain_delay(target, signal):
    """Best delay by pairing the buckets of both signals one delay at a time."""
    known, found = dict(zip(*target)), []
    for k in range(-72, 73):
        pairs = [(known[b - k], v) for b, v in zip(*signal) if b - k in known]
        x, y = np.array(pairs).T if pairs else np.empty((2, 0))
        if len(x) >= 30 and all(np.ptp(v) > 1e-9 * np.abs(v).max() for v in (x, y)):
            found.append((k, np.corrcoef(x, y)[0, 1], len(x)))
    most = max((abs(r) for _, r, _ in found), default=0) - 1e-9
    return min((f for f in found if abs(f[1]) >= most), key=lambda f: (abs(f[0]), -f[0]), default=(None, None, None))


def plain_nearest(series, width):
    windows = np.lib.stride_tricks.sliding_window_view(series, width)
    distance = np.sqrt(((windows[:, None] - windows) ** 2).mean(-1))
    i = np.arange(len(windows))
    distance[abs(i[:, None] - i) < width] = np.inf
    return distance


@pytest.mark.parametrize("size,width", [(10, 6), (60, 7), (150, 12)])
def test_nearest_stretches_whole_and_in_parts(size, width):
    series = np.random.default_rng(size).integers(0, 4, size).astype(float) + 1e6
    assert np.allclose(window_sums(series, width), np.lib.stride_tricks.sliding_window_view(series, width).sum(-1))
    want = plain_nearest(series, width)
    shares = [nearest_stretches(series, width, part, 3) for part in range(3)]
    for distance, where in [nearest_stretches(series, width), (np.min([d for d, _ in shares], 0), None)]:
        assert np.allclose(distance, want.min(1))
        if where is not None and np.isfinite(distance).all():
            assert np.allclose(want[np.arange(len(want)), where], distance)


def plain_points(at, value):
    """The kept rows, chosen among all samples of each span."""
    length = at[-1] - at[0]
    spans = defaultdict(list)
    for i in range(1, len(at) - 1):
        spans[int(1000 * (int(at[i]) - int(at[0])) // int(length))].append(i)
    rows, kept = [spans[s] for s in sorted(spans)], [0]
    x = (at - at[0]).astype(float)
    for here, after in zip(rows, rows[1:] + [[len(at) - 1]]):
        cx, cy, (ax, ay) = x[after].mean(), value[after].mean(), (x[kept[-1]], value[kept[-1]])
        areas = abs((cx - ax) * (value[here] - ay) - (x[here] - ax) * (cy - ay)) / 2
        kept.append(here[int(np.argmax(areas >= areas.max() - 1e-12 * float(length) * abs(value).max()))])
    return kept + [len(at) - 1] if len(at) > 1 else kept


def line_fits(times, values, error):
    """Whether some line passes all samples within `error`: no pair asks for a steeper rise than another allows."""
    i, j = np.triu_indices(len(times), 1)
    rise, time = values[j] - values[i], (times[j] - times[i]).astype(float)
    return len(times) < 3 or ((rise - 2 * error) / time).max() <= ((rise + 2 * error) / time).min()


def check_segments(times, values, error, found):
    first = 0
    for start, end, number, left, right in found:
        span = slice(first, first + number)
        assert (times[first], times[first + number - 1]) == (start, end)
        line = left + (right - left) * (times[span] - start) / max(end - start, 1)
        assert np.abs(line - values[span]).max() <= error * (1 + 1e-6) + 1e-12 * np.abs(values).max()
        if first + number < len(times):
            longer = slice(first, first + number + 1)
            assert not line_fits(times[longer], values[longer], error * (1 - 1e-6) - 1e-12)
        first += number
    assert first == len(times)


def test_segment_archive_restores_all_values(spark, root, tmp_path):
    archive = str(tmp_path / "segments")
    written = segments.archive_segments(spark, root, archive).count()
    assert segments.archive_segments(spark, root, archive).count() == 0 < written
    assert any(name.startswith("run_id=") for name in os.listdir(os.path.join(archive, "data")))
    want = defaultdict(list)
    runs = "SELECT run_id, r.start_ns, r.end_ns FROM run_log r JOIN phase_log p USING (run_id) WHERE r.end_ns IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    for row in duck_query(root, f"SELECT * FROM ({FIRST}) JOIN ({runs}) ON ts_ns >= start_ns AND ts_ns < end_ns ORDER BY ts_ns").itertuples(index=False):
        want[row.run_id, row.system, row.variable].append((row.ts_ns, row.value))
    kept, found = segments.read_segments(spark, archive), defaultdict(list)
    for row in kept.orderBy("start_ns").collect():
        found[tuple(row[:3])].append(tuple(row[3:]))
    assert set(found) == set(want)
    for key, rows in want.items():
        times, values = np.array([t for t, _ in rows], np.int64), np.array([v for _, v in rows], float)
        check_segments(times, values, 0.01 * np.ptp(values), found[key])
    run, system, variable = max(want, key=lambda k: len(want[k]))
    asked = spark.createDataFrame([(system, variable, t) for t, _ in want[run, system, variable]], "system string, variable string, ts_ns long")
    restored = segments.restored_values(kept.where(F.col("run_id") == run), asked).orderBy("ts_ns").collect()
    values = np.array([v for _, v in want[run, system, variable]])
    assert np.abs(np.array([r["value"] for r in restored]) - values).max() <= 0.0101 * np.ptp(values)


def test_history_and_ranges(spark, root, tmp_path):
    history.store_history(spark, root, str(tmp_path / "history"))
    stored = history.read_history(spark, str(tmp_path / "history"))
    assert_frames_match(spark_frame(stored), duck_query(root, history.HISTORY_PYRAMID_SQL), key=["step_ns", "system", "variable", "start_ns"])
    for t0, t1 in [(ANCHOR + 7 * STEP, ANCHOR + 3000 * STEP), (ANCHOR + STEP, ANCHOR + 2 * STEP), (ANCHOR + 13 * STEP, ANCHOR + 40 * STEP)]:
        want = f"""SELECT system, variable, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
                   FROM ({USABLE}) WHERE ts_ns >= {t0} AND ts_ns < {t1} GROUP BY ALL"""
        assert_frames_match(spark_frame(history.range_summary(stored, t0, t1)), duck_query(root, want))
    with pytest.raises(ValueError):
        history.range_summary(stored, ANCHOR + 1, ANCHOR + STEP)


def test_run_distributions(spark, root, tmp_path):
    history.store_run_distributions(spark, root, str(tmp_path / "runs"))
    summaries = history.read_run_distributions(spark, str(tmp_path / "runs"))
    within = """SELECT DISTINCT run_id, system, variable, seq, value FROM scalar_samples JOIN run_log ON ts_ns >= start_ns AND (end_ns IS NULL OR ts_ns < end_ns)
                WHERE value IS NOT NULL AND NOT isnan(value)"""
    sql = f"""SELECT run_id, system, variable, list(value ORDER BY value) AS v FROM ({within}) GROUP BY ALL UNION ALL
              SELECT NULL, system, variable, list(value ORDER BY value) FROM (SELECT DISTINCT system, variable, seq, value FROM ({within})) GROUP BY ALL"""
    want = {tuple(row[:3]): row[3] for row in duck_query(root, sql).itertuples(index=False, name=None)}
    found = history.runs_and_usual(summaries).collect()
    assert len(found) == len(want)
    for row in found:
        values = want[tuple(row[:3])]
        last = len(values) - 1
        assert (row["n_values"], row["min_value"], row["max_value"]) == (last + 1, values[0], values[-1])
        quantiles = row[5:10]
        assert list(quantiles) == sorted(quantiles)
        for q, got in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            assert values[math.floor((q - 0.01) * last)] <= got <= values[math.ceil((q + 0.01) * last)]
