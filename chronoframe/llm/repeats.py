"""Passages that occur more than once in a corpus, found by seed and extend.

Every window of `window` words has one anchor: its smallest hashed run of `seed` words.
Equal windows have equal anchors, so only texts that share an anchor need comparing.
The windows that one anchor serves lie side by side; the words they span are the anchor's
surroundings, its extension both ways. Anchors whose surroundings are equal repeat as a whole. Only
where an anchor is shared but the surroundings differ, which is at the ends of a repeated
passage, the windows are compared one by one, and only for one example of each surrounding.
No pairs of texts are ever listed, so a passage found in every document costs no more than
its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored
from chronoframe.llm.words import Spans, Texts, Words, covered, mixed, repeated, slices, totals

ALL_WINDOWS = -1


def leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value among `width` values from each place on."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


class Anchors:
    """The anchors of all windows of a batch of texts.

    `low` is the first word of the first of the `count` windows that an anchor serves,
    `anchor` its hash, `around` the hash of all words in those windows and `text` the number
    of its text. The two hashes are independent, so a wrong match needs a collision of 128 bits.
    """

    def __init__(self, words: Words, window: int, seed: int):
        self.spans = Spans(words.hashes())
        starts = np.flatnonzero(words.runs(window))
        if len(starts):
            at = np.arange(len(words.starts) - seed + 1)
            grams = self.spans(at, at + seed)
            place = leftmost_smallest(grams, window - seed + 1)[starts]
            new = np.append(True, (np.diff(place) != 0) | (np.diff(starts) != 1))
            first = np.flatnonzero(new)
            self.low = starts[first]
            high = starts[np.append(first[1:], len(starts)) - 1]
            self.count = high - self.low + 1
            self.anchor = grams[place[first]]
            self.around = mixed(self.spans(self.low, high + window) + (place[first] - self.low).astype(np.uint64))
        else:
            self.low = self.count = np.zeros(0, np.int64)
            self.anchor = self.around = np.zeros(0, np.uint64)
        self.text = np.searchsorted(words.first, self.low, "right") - 1

    def found(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Match anchors with lists of (anchor, around, ...) given for each text: the numbers
        of the anchors found, and for each the index of its entry in the flattened lists."""
        entries = lists.flatten()
        text_of = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        keys = joint(text_of, *(entries.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)))
        if not len(keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(keys)
        own = joint(self.text, self.anchor, self.around)
        at = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(keys) - 1)]
        hit = np.flatnonzero(keys[at] == own)
        return hit, at[hit]


def joint(text: np.ndarray, anchor: np.ndarray, around: np.ndarray) -> np.ndarray:
    return mixed(mixed(anchor) + around + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def anchor_rows(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """One row per text and distinct (anchor, around), with the number of its places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Anchors(Words(Texts(part.column("text"))), window, seed)
                keys = joint(found.text, found.anchor, found.around)
                _, before = repeated(keys)
                first = np.flatnonzero(~before)
                _, own, places = np.unique(keys, return_index=True, return_counts=True)
                count = np.zeros(len(keys), np.int64)
                count[own] = places
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key").take(pa.array(found.text[first])),
                    "anchor": signed(found.anchor[first]), "around": signed(found.around[first]), "places": pa.array(count[first]),
                })

    return texts.mapInArrow(run, "key long, anchor long, around long, places long")


def window_rows(asked: DataFrame, window: int, seed: int) -> DataFrame:
    """The single windows of the anchors listed in `asked`, numbered from the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Anchors(Words(Texts(part.column("text"))), window, seed)
                hit, at = found.found(part.column("asked"))
                hit = hit[np.unique(at, return_index=True)[1]]
                counts = found.count[hit]
                of = np.repeat(hit, counts)
                number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                low = found.low[of] + number
                yield pa.RecordBatch.from_pydict({
                    "anchor": signed(found.anchor[of]), "around": signed(found.around[of]),
                    "number": pa.array(number), "words": signed(found.spans(low, low + window)),
                })

    return asked.mapInArrow(run, "anchor long, around long, number long, words long")


def repeat_marks(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """For each text with repeats, `marks`: its anchors with a bit mask of the windows that
    occur elsewhere, or ALL_WINDOWS."""
    rows = stored(anchor_rows(texts, window, seed))
    shared = rows.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    rows = stored(rows.join(shared, "anchor", "left_semi"))
    kinds = stored(rows.groupBy("anchor", "around").agg(F.sum("places").alias("n"), F.min("key").alias("key")))

    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = (
        kinds.join(several, "anchor", "left_semi")
        .groupBy("key").agg(F.collect_list(F.struct("anchor", "around")).alias("asked"))
        .join(texts, "key").dropDuplicates(["key"]).select("text", "asked")
    )
    windows = stored(window_rows(asked, window, seed))
    again = windows.groupBy("anchor", "words").count().where("count > 1").select("anchor", "words")
    ends = (
        windows.join(again, ["anchor", "words"], "left_semi")
        .groupBy("anchor", "around").agg(F.expr("bit_or(shiftleft(1L, int(number)))").alias("mask"))
    )
    whole = kinds.where("n > 1").select("anchor", "around", F.lit(ALL_WINDOWS).cast("long").alias("mask"))
    single = kinds.where("n = 1").select("anchor", "around").join(ends, ["anchor", "around"])
    return (
        rows.join(whole.unionByName(single), ["anchor", "around"])
        .groupBy("key").agg(F.collect_list(F.struct("anchor", "around", "mask")).alias("marks"))
    )


def remove_repeats(docs: DataFrame, window: int = 35, seed: int = 8) -> DataFrame:
    """Remove each word that lies in a run of `window` words found anywhere else.

    Takes `doc_id` and `text` (words are cut at ASCII white space); other columns are
    ignored. Returns per document `doc_id`, `n_words`, `n_removed` and `kept_text`, the
    words left, joined by single spaces. All occurrences of a repeated passage go,
    the first one too; repeats within one document count. A null or short text has nothing
    removed. Rows with the same doc_id and text are copies of each other. `window - seed`
    must be below 63.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    marks = repeat_marks(texts.select("key", "text"), window, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column("text"))
                words = Words(texts)
                found = Anchors(words, window, seed)
                hit, at = found.found(part.column("marks"))
                mask = part.column("marks").flatten().field(2).to_numpy(zero_copy_only=False)[at]
                starts = [
                    found.low[own] + j
                    for j in range(window - seed + 1)
                    if len(own := hit[(found.count[hit] > j) & ((mask == ALL_WINDOWS) | ((mask >> j) & 1 == 1))])
                ]
                gone = covered(np.concatenate(starts or [np.zeros(0, np.int64)]), window, len(words.starts))
                removed = totals(gone, words.first)
                kept = [
                    b" ".join(compress(texts[i].split(), ~gone[words.first[i] : words.first[i + 1]]) if removed[i] else texts[i].split())
                    for i in range(len(texts))
                ]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(words.first)),
                    "n_removed": pa.array(removed), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    joined = texts.join(marks, "key", "left").select("doc_id", "text", "marks")
    return joined.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")
