"""Shards along a Hilbert curve: files that can be skipped by any of several columns.

Each column is cut into cells of about equally many documents, and the cells of all columns
together name a place on a Hilbert curve. Neighbours on the curve lie close in every column, so
a run of documents cut from it covers a narrow range of each, and a reader that filters by any of
them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoframe.llm.positions import numbered
from chronoframe.llm.shared import stored


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points whose coordinates are below 2 ** bits.

    Skilling's method: undo the rotations of the curve from the coarsest bit down, Gray-encode,
    and interleave the bits of all coordinates."""
    x = [np.array(c, np.int64) for c in cells]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            place = place << 1 | (c ^ flip) >> bit & 1
    return place


def as_number(column: str, kind: T.DataType, skip: int) -> Column:
    """A number in the order of the column: of texts the six bytes that follow the `skip` characters which all share."""
    if not isinstance(kind, T.StringType):
        return F.col(column).cast("double")
    digits = F.substring(F.hex(F.substring(column, skip + 1, 6)), 1, 12)
    return F.conv(F.rpad(digits, 12, "0"), 16, 10).cast("double")


def curve_place(docs: DataFrame, dimensions: Sequence[str], bits: int = 8) -> Column:
    """Place of each document on the curve through `dimensions` (numbers or texts).

    A value's cell is the share of all documents that lie below it, from quantiles found in two passes over
    these columns alone. So few values spread over the whole curve, too. Null lies in a cell of its own, before all others."""
    kinds = {d: docs.schema[d].dataType for d in dimensions}
    texts = [d for d in dimensions if isinstance(kinds[d], T.StringType)]
    ends = docs.agg(F.lit(0), *[f(d) for d in texts for f in (F.min, F.max)]).first()[1:]
    skips = {d: len(commonprefix([ends[2 * i] or "", ends[2 * i + 1] or ""])) for i, d in enumerate(texts)}
    numbers = [as_number(d, kinds[d], skips.get(d, 0)) for d in dimensions]
    marks = [i / (2**bits - 1) for i in range(1, 2**bits - 1)]
    edges = [np.array(found or []) for found in docs.agg(*[F.percentile_approx(n, marks) for n in numbers]).first()]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, 1 + np.searchsorted(edge, c.to_numpy(float, na_value=0.0))) for c, edge in zip(columns, edges)]
        return pd.Series(hilbert_index(cells, bits))

    return place(*numbers)


def curve_shards(docs: DataFrame, dimensions: Sequence[str], shards: int = 16) -> DataFrame:
    """Cut the documents along the curve into `shards` runs whose numbers of rows differ by one at most.

    Returns one row per row of `docs`: `doc_id`, `size` (bytes of the text plus 1), `text_crc32`, `shard` and
    `slot`, the place within the shard, gapless from 0. Documents at one place of the curve are ordered by the
    checksum of their text, so that copies lie together. A null text counts as empty; an empty table gives no rows.
    """
    content = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
                           curve_place(docs, dimensions).alias("place"))
    placed = numbered(stored(measured), ["place", "text_crc32", "doc_id"])
    cut = placed.withColumn("shard", F.expr(f"cast(position * {shards} div (last + 1) as int)"))
    first = F.expr(f"(shard * (last + 1) + {shards - 1}) div {shards}")
    return cut.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write each document into the folder of its shard, files in the order of the curve.

    A shard is spread over as many tasks as its size asks for, each of which writes one stretch of the curve."""
    placed = stored(docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id"))
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
