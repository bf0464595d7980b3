"""Quality rules on compressibility: text that compresses far better or far worse than
prose of its length is repetitive or noise."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chronoframe.llm.words import SPACED, Spans, Texts, Words, covered, mixed, repeated, slices, totals

#: (bytes from, lowest, highest) allowed ratio of compressed to plain size. Short text
#: compresses less, because the format's own overhead and the first use of each word weigh more.
DOCUMENT_BANDS = ((0, 0.0, 2.0), (256, 0.35, 0.95), (1024, 0.30, 0.85), (4096, 0.27, 0.75), (16384, 0.24, 0.70), (65536, 0.20, 0.70))
#: A last chunk that is shorter than the first limit here says nothing, since of few bytes the overhead is most.
CHUNK_BANDS = ((0, 0.0, float("inf")), (2048, 0.25, 0.90))
CHUNK_BYTES = 4096
#: A document fails when more than this share of its chunks lies outside the bands.
CHUNK_SHARE = 0.3

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean"


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in
    three-word windows that the text holds more than once."""
    words = Words(texts)
    n_words = np.diff(words.first)
    numbers = words.text_numbers().astype(np.uint64)
    inside = SPACED[texts.data]

    whole = words.runs(3)
    at = np.flatnonzero(whole)
    windows = Spans(words.hashes())(at, at + 3)
    often, _ = repeated(mixed(windows + numbers[at]))
    in_repeats = covered(at[often], 3, len(words.starts))

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    text_of = np.searchsorted(texts.bounds, starts, "right") - 1
    following = np.append(starts[1:], len(texts.data))
    ends = following - (texts.data[following - 1] == 10) if len(starts) else following[:0]
    filled = totals(inside, np.append(starts, len(texts.data))) > 0 if len(starts) else np.zeros(0, bool)
    starts, ends, text_of = starts[filled], ends[filled], text_of[filled]
    _, before = repeated(mixed(Spans(texts.data.astype(np.uint64) + 1)(starts, ends) + text_of.astype(np.uint64)))
    return {
        "n_words": n_words,
        "word_chars": texts.count(inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(text_of[before], minlength=len(texts)),
        "n_repeat_words": totals(in_repeats, words.first),
    }


def outside(size: int, packed: int, bands: tuple) -> bool:
    """Whether a ratio leaves the band of its length."""
    low, high = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return not low <= packed / max(size, 1) <= high


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside their band, and the verdict."""
    packed = len(compressor.compress(text))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(outside(len(c), len(compressor.compress(c)), CHUNK_BANDS) for c in chunks) / max(len(chunks), 1)
    return packed / max(len(text), 1), bad, not outside(len(text), packed, DOCUMENT_BANDS) and bad <= CHUNK_SHARE


def judged(min_words: int, max_repeat_percent: int) -> Callable[[pa.RecordBatch], dict[str, np.ndarray]]:
    compressor = None

    def judge(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        nonlocal compressor
        compressor = compressor or zstandard.ZstdCompressor(level=3)
        texts = Texts(batch.column("text"))
        out = text_counts(texts)
        failed = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > max_repeat_percent * out["n_words"])
        ratio, bad, good = (np.array(x) for x in zip(*(compression(texts[i], compressor) for i in range(len(texts))), strict=True))
        return out | {"ratio": ratio, "bad_chunks": bad, "base_failed": failed, "kept": ~failed & good}

    return judge


def compression_report(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict of every document.

    Takes `doc_id` and `text`; other columns are ignored. A document fails the base rules
    with fewer than `min_words` words or with more than `max_repeat_percent` of its words in
    repeated three-word windows; of the rest, those within the compression bands are kept.
    A null text counts as empty and fails. Repeated rows are judged one by one; an empty
    table gives an empty result.
    """
    judge = judged(min_words, max_repeat_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | {k: pa.array(v) for k, v in judge(part).items()})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def keep_compressible(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """The documents that pass the same rules, with all their columns and unchanged."""
    judge = judged(min_words, max_repeat_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(judge(part)["kept"]))

    return docs.mapInArrow(run, docs.schema)
