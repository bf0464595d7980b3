"""Toxicity scores from boosted trees over a few dense features of each text.

The lexicon is learned: words, and beginnings of words, that toxic training documents use
far more often than others. One part of the sample gives the lexicon, another the trees and a third the
calibration, so that no part judges what it was chosen from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronoframe.llm.boosting import BoostedTrees, Isotonic
from chronoframe.llm.samples import labelled_texts
from chronoframe.llm.words import ALPHANUMERIC, Spans, Texts, Words, byte_values, mixed, slices, totals

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours u ur yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes"
#: Lengths in bytes of the beginnings of words in the lexicon; 0 stands for whole words.
BEGINNINGS = (0, 4, 6)
FEATURES = (
    "lexicon density of words, of short and of long beginnings", "lexicon words near the second person",
    "capitals", "exclamation and question marks", "punctuation", "digits and symbols within words", "drawn-out letters", "length",
)

_ARE = lambda characters: np.isin(np.arange(256), list(characters))
_CAPITAL, _LETTER = _ARE(range(65, 91)), _ARE([*range(65, 91), *range(97, 123), *range(128, 256)])
_SHOUT, _PUNCTUATION, _DISGUISE = _ARE(b"!?"), _ARE(b"!\"'(),-.:;?[]"), _ARE(b"0123456789@$*#")


def word_keys(texts: Texts, words: Words) -> list[np.ndarray]:
    """For each length of BEGINNINGS, the hash of that part of every word; zero if the word is shorter."""
    spans = Spans(byte_values(texts.data))
    keys = []
    for n in BEGINNINGS:
        long = words.ends - words.starts >= n
        ends = np.where(long, words.starts + n, words.ends) if n else words.ends
        keys.append(np.where(long, mixed(spans(words.starts, ends) + np.uint64(n)), np.uint64(0)))
    return keys


def within(keys: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Membership in a short sorted array."""
    return some[np.minimum(np.searchsorted(some, keys), len(some) - 1)] == keys if len(some) else np.zeros(len(keys), bool)


def beside(places: np.ndarray, others: np.ndarray, of: np.ndarray, reach: int) -> np.ndarray:
    """Whether one of the `others` (sorted) stands within `reach` words of each place, in the same text."""
    if not len(others):
        return np.zeros(len(places), bool)
    after = np.searchsorted(others, places)
    nearest = [others[np.clip(after - i, 0, len(others) - 1)] for i in (0, 1)]
    return np.any([(abs(n - places) <= reach) & (of[n] == of[places]) for n in nearest], axis=0)


class ToxicityModel:
    def __init__(self, texts: list[str], toxic: list[int], seed: int = 3):
        part = np.random.default_rng(seed).random(len(texts))
        y = np.array(toxic, float)
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        self.you = np.sort(word_keys(*lowered_words(Texts(pa.array([SECOND_PERSON]))))[0])
        self.lexicon = learned_lexicon(batch, y, part < 0.5)
        x = np.concatenate([self.features(Texts(part.column("text"))) for part in slices(batch)] or [np.zeros((0, 10))])
        fit = (part >= 0.5) & (part < 0.8)
        self.trees = BoostedTrees(x[fit], y[fit])
        self.calibrated = Isotonic(self.trees.margin(x[part >= 0.8]), y[part >= 0.8])

    def features(self, texts: Texts) -> np.ndarray:
        """FEATURES of each text; all are zero for an empty one."""
        lowered, words = lowered_words(texts)
        n_words, n_bytes = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(texts.bounds), 1)
        keys = word_keys(lowered, words)
        hits = [within(k, some) for k, some in zip(keys, self.lexicon, strict=True)]
        bad = np.flatnonzero(hits[0] | hits[1] | hits[2])
        near = np.zeros(len(words.starts), bool)
        near[bad] = beside(bad, np.flatnonzero(within(keys[0], self.you)), words.text_numbers(), 4)
        data = texts.data
        letter = _LETTER[data]
        between = np.zeros(len(data), bool)
        between[1:-1] = _DISGUISE[data[1:-1]] & letter[:-2] & letter[2:]
        drawn = np.zeros(len(data), bool)
        drawn[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]
        # neighbours in the text before or after don't count
        first, last = texts.bounds[:-1][np.diff(texts.bounds) > 0], texts.bounds[1:][np.diff(texts.bounds) > 0] - 1
        between[first] = between[last] = drawn[first] = drawn[np.minimum(first + 1, last)] = False
        shares = [_CAPITAL[data], _SHOUT[data], _PUNCTUATION[data], between, drawn]
        return np.stack([*(totals(h, words.first) / n_words for h in (*hits, near)), *(texts.count(s) / n_bytes for s in shares), np.log(n_words)], 1)

    def score(self, texts: Texts) -> np.ndarray:
        return np.clip(self.calibrated(self.trees.margin(self.features(texts))), 0, 1)


def lowered_words(texts: Texts) -> tuple[Texts, Words]:
    lowered = texts.lowered()
    return lowered, Words(lowered, ALPHANUMERIC)


def learned_lexicon(batch: pa.RecordBatch, y: np.ndarray, used: np.ndarray, odds: float = 12) -> list[np.ndarray]:
    """Keys found in several toxic documents and many times likelier there than elsewhere."""
    toxic, other = max((used & (y > 0)).sum(), 1), max((used & (y == 0)).sum(), 1)
    pairs: list[list[np.ndarray]] = [[] for _ in BEGINNINGS]
    done = 0
    for part in slices(batch):
        lowered, words = lowered_words(Texts(part.column("text")))
        of = words.text_numbers() + done
        done += part.num_rows
        for found, keys in zip(pairs, word_keys(lowered, words), strict=True):
            _, once = np.unique(mixed(keys + of.astype(np.uint64)), return_index=True)
            once = once[used[of[once]] & (keys[once] != 0)]
            found.append(np.stack([keys[once], y[of[once]].astype(np.uint64)]))
    lexicon = []
    for found in pairs:
        keys, label = np.concatenate(found or [np.zeros((2, 0), np.uint64)], axis=1)
        keys, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        bad = np.bincount(number, label, len(keys))
        lexicon.append(keys[(bad >= 2 + toxic / 200) & (bad / toxic > odds * (count - bad + 0.5) / other)])
    return lexicon


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """`doc_id` and `score`, the probability from 0 to 1 that a document is toxic.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `label` (1 toxic, 0 not); other
    columns are ignored. The model is fitted on at most `sample` labelled documents; every
    whole text is scored. A null text counts as empty and gets the score of a text without any
    signs. Without labels of both kinds all scores are equal.
    """
    model = ToxicityModel(*labelled_texts(docs, labels, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(model.score(Texts(part.column("text"))), pa.float64())})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
