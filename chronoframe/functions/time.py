"""Column expressions for nanosecond instants held as ``long``.

Spark's ``TimestampType`` keeps microseconds only, so instants stay ``long``
nanoseconds since the epoch and every piece of arithmetic on them is integral.
Dividing with ``/`` would go through a double and corrupt the low digits.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

NS_PER_US = 1_000
NS_PER_SECOND = 1_000_000_000
NS_PER_HOUR = 3_600 * NS_PER_SECOND
NS_PER_DAY = 24 * NS_PER_HOUR


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: ColumnOrName, n: int) -> Column:
    """``floor(x / n)`` for a long column and a positive integer, exact for negatives."""
    if n <= 0:
        raise ValueError(f"divisor must be positive, got {n}")
    x = _col(x)
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def bucket_of(ts: ColumnOrName, anchor: Union[int, ColumnOrName], step_ns: int) -> Column:
    """Bucket number of ``ts`` in fixed buckets of ``step_ns`` starting at ``anchor``."""
    a = F.lit(anchor) if isinstance(anchor, int) else _col(anchor)
    return floor_div(_col(ts) - a, step_ns)


def bucket_centre(bucket: ColumnOrName, anchor: Union[int, ColumnOrName], step_ns: int) -> Column:
    """Instant at the centre of a bucket: ``anchor + bucket*step + step div 2``."""
    a = F.lit(anchor) if isinstance(anchor, int) else _col(anchor)
    return a + _col(bucket) * F.lit(step_ns) + F.lit(step_ns // 2)


def bucket_start(bucket: ColumnOrName, anchor: Union[int, ColumnOrName], step_ns: int) -> Column:
    a = F.lit(anchor) if isinstance(anchor, int) else _col(anchor)
    return a + _col(bucket) * F.lit(step_ns)


def ns_to_timestamp(ts: ColumnOrName) -> Column:
    """UTC timestamp of a nanosecond instant, floored to the microsecond."""
    return F.timestamp_micros(floor_div(ts, NS_PER_US))


def timestamp_to_ns(ts: ColumnOrName) -> Column:
    """Nanoseconds of a timestamp column (microsecond precision)."""
    return F.unix_micros(_col(ts)) * F.lit(NS_PER_US)


def ns_to_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a nanosecond instant, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(ts, NS_PER_DAY).cast("int"))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``(end - start) / 3.6e12`` from the exact integer difference; null if either is null."""
    return (_col(end) - _col(start)).cast("double") / F.lit(float(NS_PER_HOUR))


def to_ns(t) -> int:
    """Normalise a time argument to integer nanoseconds since the epoch, UTC.

    Accepts ints (already nanoseconds), strings, ``datetime`` and ``pd.Timestamp``.
    Naive values are taken as UTC.
    """
    if isinstance(t, bool):
        raise TypeError("a boolean is not a time")
    if isinstance(t, int):
        return t
    if isinstance(t, (str, _dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(t)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value)
    raise TypeError(f"unsupported time argument: {t!r}")


def time_range(t0, t1) -> tuple[int, int]:
    """Both bounds as nanoseconds, checking that the range is not inverted."""
    a, b = to_ns(t0), to_ns(t1)
    if not a < b:
        raise ValueError(f"time range must have t0 < t1, got {a} and {b}")
    return a, b


def parse_step(step) -> int:
    """A positive duration in nanoseconds from an int or a pandas frequency string."""
    if isinstance(step, bool):
        raise TypeError("a boolean is not a duration")
    if isinstance(step, int):
        ns = step
    elif isinstance(step, (str, _dt.timedelta, pd.Timedelta)):
        try:
            ns = int(pd.Timedelta(step).value)
        except ValueError as exc:
            raise ValueError(f"cannot parse step {step!r}") from exc
    else:
        raise TypeError(f"unsupported step: {step!r}")
    if ns <= 0:
        raise ValueError(f"step must be positive, got {step!r}")
    return ns
