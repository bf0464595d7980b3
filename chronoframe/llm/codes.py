"""Vectors compressed to one byte per part, with codebooks learned in exact integers.

Vectors are cut into parts, and each part is replaced by the nearest of a few codebook entries. The
entries start as the parts of the first vectors and move to the mean of what they stand for. Few parts change
their entry from one assignment to the next, and bounds tell which: a part keeps the distance to its
second-nearest entry and a stamp of the round it was measured in. The history of the codebooks tells how far
every entry has moved since that round as the crow flies, which is less than the sum of its steps. Only
where the own entry isn't nearer than the bound less this move are all distances computed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored

#: Components count in steps of 1/256 up to this many; beyond it squared distances could leave 64 bits.
LARGEST = 2**24
POINTS = "vec_id long, label string, components array<long>, codes array<long>, bounds array<double>, stamps array<long>"
NAMES = ["vec_id", "label", "components", "codes", "bounds", "stamps"]


def points(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components, in whole steps of 1/256 (rounded down), without codes."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * 256, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    empty = [F.expr(f"cast(null as {kind})").alias(name) for name, kind in [("codes", "array<long>"), ("bounds", "array<double>"), ("stamps", "array<long>")]]
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("string"), steps.alias("components"), *empty)


def assign(parts: np.ndarray, history: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
    """Bring `codes`, `bounds` and `stamps` up to date with the newest codebooks; returns squared distances.

    Shapes: parts (rows, parts, width); history (codebooks so far, parts, entries, width); the others (rows, parts).
    Equally near entries go to the lowest index."""
    now, place = history[-1], np.arange(parts.shape[1])
    moves = np.sqrt(((history - now) ** 2).sum(-1).astype(float))
    order = np.argsort(moves, -1)
    own = ((parts - now[place, codes]) ** 2).sum(-1)
    farthest = order[stamps, place, -1]
    other = np.where(farthest == codes, order[stamps, place, -2] if now.shape[1] > 1 else farthest, farthest)
    safe = np.sqrt(own.astype(float)) < (bounds - moves[stamps, place, other]) * (1 - 1e-9)
    for p in place:
        rows = np.flatnonzero(~safe[:, p])
        squares = ((parts[rows, None, p] - now[p]) ** 2).sum(-1)
        nearest, line = squares.argmin(-1), np.arange(len(rows))
        own[rows, p], codes[rows, p] = squares[line, nearest], nearest
        squares[line, nearest] = np.iinfo(np.int64).max
        bounds[rows, p], stamps[rows, p] = np.sqrt(squares.min(-1).astype(float)), len(history) - 1
    return own


def encoded(batch: pa.RecordBatch, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parts, codes, bounds, stamps and squared distances of a batch of points."""
    n, (_, count, _, width) = batch.num_rows, history.shape
    read = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
    parts = read("components").reshape(n, count, width)
    if len(history) > 1:
        codes, bounds, stamps = (np.array(read(name)).reshape(n, count) for name in ("codes", "bounds", "stamps"))
    else:
        codes, bounds, stamps = np.zeros((n, count), np.int64), np.full((n, count), -np.inf), np.zeros((n, count), np.int64)
    return parts, codes, bounds, stamps, assign(parts, history, codes, bounds, stamps)


def lists(values: np.ndarray) -> pa.Array:
    n, count = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * count + 1, count, dtype=np.int32), values.ravel())


def assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """Points with codes for the newest codebooks."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, bounds, stamps, _ = encoded(batch, history)
            yield pa.RecordBatch.from_arrays([*map(batch.column, NAMES[:3]), lists(codes), lists(bounds), lists(stamps)], NAMES)

    return stored(rows.mapInArrow(encode, POINTS))


def means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without parts stay.

    Each task adds up its own points first, so what travels is one codebook per task."""
    count, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count * entries, width + 1), np.int64)
        for batch in batches:
            codes, components = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("codes", "components"))
            slot = codes.reshape(-1, count) + entries * np.arange(count)
            np.add.at(total, (slot.ravel(),), np.insert(components.reshape(-1, width), width, 1, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "amount"])

    sums = rows.select("codes", "components").mapInArrow(add, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount"))
    total = np.zeros(count * entries * (width + 1), np.int64)
    for place, amount in sums.collect():
        total[place] = amount
    total = total.reshape(count, entries, width + 1)
    members = total[..., -1:]
    return np.where(members > 0, total[..., :-1] // np.maximum(members, 1), codebooks)


def compressed_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (parts, entries, width) that they refer to.

    `vectors` has `vec_id`, `embedding` and `label`; all vectors have one length, a multiple of `parts`. The
    codebooks start as the parts of the vectors with the smallest ids and move `rounds` times. Vectors that
    are null or hold null, NaN or infinite components are left out. Returns one row per vector left:
    `vec_id`, `label`, `codes` (one number below `entries` per part) and `error`, the sum of squared distances
    in steps of 1/256. Repeated rows count each time; without any usable vector there are no rows and no codebooks.
    """
    rows = stored(points(vectors))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).select("components").collect()
    result = "vec_id long, label string, codes array<long>, error long"
    if not first:
        return rows.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    start = np.array([r[0] for r in first], np.int64)
    history = start.reshape(len(start), parts, -1).transpose(1, 0, 2)[None]
    for _ in range(rounds):
        rows = assigned(rows, history)
        history = np.concatenate([history, means(rows, history[-1])[None]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, _, _, squares = encoded(batch, history)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), lists(codes), pa.array(squares.sum(-1))], ["vec_id", "label", "codes", "error"])

    return rows.mapInArrow(finish, result), history[-1]
