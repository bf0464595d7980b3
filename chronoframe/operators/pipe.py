"""Caller-supplied processing steps applied to an extraction before it is returned.

Steps come in two kinds and run in this order: DataFrame-to-DataFrame functions,
which stay on Spark's optimizer like any other transformation, then
pandas-to-pandas functions, which run on the executors per group (or per Arrow
batch when no group is given) through ``applyInPandas`` / ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Optional, Union

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SparkStep = Callable[[DataFrame], DataFrame]
PandasStep = Callable[[pd.DataFrame], pd.DataFrame]


def pipe(
    df: DataFrame,
    spark_steps: Sequence[SparkStep] = (),
    pandas_steps: Sequence[PandasStep] = (),
    *,
    group_by: Optional[Sequence[str]] = None,
    schema: Optional[Union[T.StructType, str]] = None,
) -> DataFrame:
    """Apply ``spark_steps`` in order, then ``pandas_steps`` in order.

    Pandas steps see one group at a time when ``group_by`` is given (every row
    of a group in one call, so groups must be bounded in size), otherwise one
    Arrow batch at a time. ``schema`` is the schema after the pandas steps; by
    default it is unchanged.
    """
    for step in spark_steps:
        df = df.transform(step)
    if not pandas_steps:
        return df
    out_schema = schema if schema is not None else df.schema
    steps = list(pandas_steps)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        for step in steps:
            pdf = step(pdf)
        return pdf

    if group_by:
        return df.groupBy(*group_by).applyInPandas(run, out_schema)

    def run_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield run(pdf)

    return df.mapInPandas(run_batches, out_schema)
