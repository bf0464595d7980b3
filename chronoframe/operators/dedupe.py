"""Removing re-deliveries and choosing one sample per timestamp.

Two kinds of repeat occur in logged data. A *re-delivery* is an exact copy of a
row and carries the same ``seq``; it must count once. A *re-logged* sample has
the same variable and ``ts_ns`` but its own ``seq`` and possibly another value;
which one wins depends on the operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_samples(df: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a ``seq`` are exact copies, so removing duplicate rows is the
    same as keeping one row per ``seq``. Written as ``distinct()``: a hash
    aggregate with no buffer, de-duplicated map-side before the shuffle, where
    ``dropDuplicates(['seq'])`` would keep a ``first()`` buffer per column and
    fall back to a sort-based aggregate. Select the needed columns first.
    """
    return df.distinct()


def first_per_timestamp(
    df: DataFrame,
    keys: Sequence[str] = ("system", "variable", "ts_ns"),
    order: str = "seq",
) -> DataFrame:
    """Keep the row with the lowest ``order`` value for each key.

    Written as an aggregate with one ``min_by`` per column: repeats collapse before the
    shuffle, and with numbers only Spark hashes the rows, where a struct of the columns
    or a ``row_number`` window would make it sort them. Rows that share a key and
    ``order`` must be copies.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if order not in others:
        raise ValueError(f"order column {order!r} must be a non-key column")
    return df.groupBy(*keys).agg(*[F.min_by(c, order).alias(c) for c in others]).select(*df.columns)


def duplicate_timestamps(samples: DataFrame, value: str = "value") -> DataFrame:
    """(system, variable, ts_ns) logged under at least two distinct ``seq``.

    ``value`` must already have NaN turned into null. Reports the number of
    distinct sequence numbers and distinct non-null values and the seq range.
    """
    per_seq = distinct_samples(samples.select("system", "variable", "ts_ns", "seq", value))
    return (
        per_seq.groupBy("system", "variable", "ts_ns")
        .agg(
            F.count("seq").alias("n_seq"),
            F.count_distinct(F.col(value)).alias("n_values"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        .where(F.col("n_seq") >= 2)
    )
