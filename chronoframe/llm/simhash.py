"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints are linked when they differ in at most `bits` of 64 bits. Random
fingerprints all lie about 32 bits from any vantage point, so a tree over whole
fingerprints would send most of them down both branches. The trees here look at a third of
the bits each: two linked fingerprints differ by at most `bits // 3` in one of the thirds,
and a Hamming distance over some of the bits is still a metric. Within that third the
triangle inequality allows them to be that far apart at any vantage point, so a fingerprint
goes down both branches only if it lies that close to the boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.components import lowest_reachable
from chronoframe.llm.shared import stored
from chronoframe.llm.words import Texts, slices

#: Fingerprints that a leaf of a tree holds, about.
LEAF = 1500
#: Fingerprints that one task compares with each other, or with as many others. Many different but close
#: fingerprints stay together in one leaf however deep the tree; such a leaf is cut into blocks of this size.
BLOCK = 10_000
_THIRDS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> bytes:
    """Bit i is set if it is set in more than half of the XXH64 hashes of the shingles."""
    words = text.split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle, len(words))
    pairs = zip(starts[: len(starts) - span + 1].tolist(), ends[span - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in pairs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """`doc_id` and the fingerprint of each text as a signed long, A-Z taken as lower case.

    A text with fewer words than a shingle is one shingle; a text without words, or null,
    has the fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column("text")).lowered()
                prints = b"".join(fingerprint(texts[i], shingle) for i in range(len(texts)))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "print": pa.array(np.frombuffer(prints, ">i8").astype(np.int64))})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, print long")


def leaves(prints: np.ndarray, bits: int, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that each fingerprint belongs to: index of the fingerprint, and leaf."""
    near = bits // len(_THIRDS)
    rng = np.random.default_rng(seed)
    rows, codes = [], []
    for third, (shift, width) in enumerate(_THIRDS):
        mask = np.uint64(((1 << width) - 1) << shift)
        row, code = np.arange(len(prints)), np.full(len(prints), third, np.int64)
        for vantage in rng.integers(0, 1 << 63, depth, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, depth).astype(np.uint64):
            away = np.bitwise_count((prints[row] ^ vantage) & mask).astype(np.int64)
            radius = (width - 1) // 2
            # inside: up to the radius; outside: beyond it, and whatever may be linked to that
            inside, outside = away <= radius, away > radius - near
            row, code = np.append(row[inside], row[outside]), np.append(code[inside] * 2, code[outside] * 2 + 1)
        rows.append(row)
        codes.append(code)
    return np.concatenate(rows), np.concatenate(codes)


def close(some: np.ndarray, others: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(some[:, None] ^ others[None, :]) <= bits


def stars(prints: np.ndarray, bits: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of connected fingerprints to one of its members.

    Compares in blocks, so memory stays in proportion to the number of fingerprints, and
    returns at most one link for each of them."""
    linked = np.zeros(len(prints), bool)
    for i in range(0, len(prints), block):
        found = close(prints[i : i + block], prints[i:], bits)
        np.fill_diagonal(found, False)
        linked[i : i + block] |= found.any(1)
        linked[i:] |= found.any(0)
    left = prints[linked]
    members, centres = [], []
    while len(left):
        centre, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = np.zeros(len(left), bool)
            for i in range(0, len(front), block):
                hit |= close(front[i : i + block], left, bits).any(0)
            front, left = left[hit], left[~hit]
            members.append(front)
            centres.append(np.full(len(front), centre))
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(members or empty), np.concatenate(centres or empty)


def tasks(routed: DataFrame) -> DataFrame:
    """`task` and `print` for leaves (`leaf`, `print`) of any size: every two fingerprints of a leaf
    meet in some task. A leaf of more than BLOCK fingerprints gets a task for each pair of its blocks."""
    crowded = routed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("print"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.xxhash64("leaf", F.least(block, other), F.greatest(block, other)))
    # a leaf is no task by itself, so that Spark spreads the pairs of one leaf
    alone = F.array(F.xxhash64("leaf"))
    return routed.join(crowded, "leaf", "left").select(F.explode(F.when(F.col("n").isNull(), alone).otherwise(pairs)).alias("task"), "print")


def links(prints: DataFrame, bits: int, n: int, seed: int = 5) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints within `bits` bits of each other."""
    # with balanced bits a branch keeps a half and the boundary of width `near`
    half = 0.5 + 0.085 * (bits // len(_THIRDS))
    depth = max(0, math.ceil(math.log(max(n, 1) / LEAF) / -math.log(half))) if half < 0.9 else 0

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            row, leaf = leaves(values, bits, depth, seed)
            for i in range(0, len(row), 1 << 18):
                yield pa.RecordBatch.from_pydict({"leaf": pa.array(leaf[i : i + (1 << 18)]), "print": pa.array(values[row[i : i + (1 << 18)]].view(np.int64))})

    def compare(task: pa.Table) -> pa.Table:
        a, b = stars(task.column("print").to_numpy().view(np.uint64), bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.select("print").mapInArrow(route, "leaf long, print long")
    return tasks(routed).groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents.

    Takes `doc_id` and `text`; other columns are ignored. Returns per document `doc_id`,
    `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest doc_id that can be reached over
    fingerprints differing in at most `bits` bits. Documents without words share the
    fingerprint zero and are linked like any others. A null doc_id is kept and never names a group
    that has other members.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("lowest")))
    groups = lowest_reachable(links(distinct, bits, distinct.count()))
    named = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "lowest", F.coalesce("root", "print").alias("root"))
    names = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = stored(named.join(names, "root").select("print", "component_id"))
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The documents, all columns unchanged, without those that are near duplicates of one with a
    smaller doc_id. Rows that share a doc_id are one document and stay or go together."""
    gone = near_duplicates(docs, shingle, bits).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
