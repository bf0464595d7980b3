"""Column expressions for sample values, name patterns and vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoframe.functions.time import ColumnOrName, _col


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null; Infinity and every other value stay."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def elements_nan_to_null(arr: ColumnOrName) -> Column:
    """Each NaN element of an array becomes null; order and length are kept."""
    return F.transform(_col(arr), lambda x: F.when(~F.isnan(x), x))


def like_any(c: ColumnOrName, patterns: Sequence[str]) -> Column:
    """True when ``c`` matches at least one SQL LIKE pattern (case-sensitive,
    ``%`` any text, ``_`` one character, backslash escapes)."""
    patterns = list(patterns)
    if not patterns:
        raise ValueError("at least one pattern is required")
    c = _col(c)
    out = c.like(patterns[0])
    for p in patterns[1:]:
        out = out | c.like(p)
    return out


def all_like(pairs: Iterable[tuple[str, str]]) -> Column:
    """AND of ``col LIKE pattern`` over (column, pattern) pairs."""
    pairs = list(pairs)
    if not pairs:
        raise ValueError("a selector needs at least one key")
    out = F.col(pairs[0][0]).like(pairs[0][1])
    for name, pat in pairs[1:]:
        out = out & F.col(name).like(pat)
    return out


def concat_strict(parts: Sequence[ColumnOrName], sep: str = ":") -> Column:
    """Join string columns with ``sep``; null as soon as any part is null.

    ``concat_ws`` would skip null parts and give a shorter name instead.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def elementwise_ratio(arr: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Each element divided by a scalar; null where the divisor is null or 0,
    and null at NaN or null elements."""
    d = _col(divisor)
    return F.when(
        d.isNotNull() & (d != 0),
        F.transform(_col(arr), lambda x: F.when(~F.isnan(x), x / d)),
    )


def lerp(y0: Column, y1: Column, t0: Column, t1: Column, t: Column) -> Column:
    """``y0 + (y1 - y0) * (t - t0) / (t1 - t0)``, times as longs (differences
    are taken in integers before the conversion to double)."""
    frac = F.try_divide((t - t0).cast("double"), (t1 - t0).cast("double"))
    return y0 + (y1 - y0) * frac


def lerp_arrays(a: Column, b: Column, t0: Column, t1: Column, t: Column) -> Column:
    """Element-wise :func:`lerp` of two arrays; null if either is null or the
    lengths differ, null at positions where either element is null or NaN."""
    frac = F.try_divide((t - t0).cast("double"), (t1 - t0).cast("double"))
    blended = F.zip_with(
        a,
        b,
        lambda x, y: F.when(
            x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y), x + (y - x) * frac
        ),
    )
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)), blended)
