"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is the TF-IDF vector of its lower-cased runs of one to three characters. The
weights are learned online by follow-the-regularised-leader with an elastic-net penalty,
which leaves most of them at zero, and a temperature fitted on texts kept apart makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chronoframe.llm.samples import labelled_texts
from chronoframe.llm.words import slices

#: N-grams share this many places by their hash.
PLACES = 1 << 15
ORDERS = (1, 2, 3)
#: Term frequencies add up to this for each text.
SCALE = 20.0
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order the place of the n-gram at every character, PLACES where none fits into its
    text, and the bounds of the texts. An empty text counts as one space."""
    coded = [(t.lower() or " ").encode("utf-32-le") for t in texts]
    bounds = np.append(0, np.cumsum([len(c) // 4 for c in coded]))
    points = np.frombuffer(b"".join(coded), np.uint32)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
    found, mix = [], np.zeros(len(points), np.uint32)
    for order in ORDERS:
        mix = mix * np.uint32(31)
        mix[: len(points) - order + 1] += (points[order - 1 :] + np.uint32(order)) * _FACTORS[order - 1]
        place = ((mix ^ (mix >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
        found.append(np.where(left >= order, place, PLACES))
    return found, bounds


class LanguageModel:
    def __init__(self, texts: list[str], langs: list[str], rounds: int = 3, seed: int = 9):
        self.langs = sorted(set(langs))
        self.weights, self.temperature = np.zeros((PLACES + 1, len(self.langs)), np.float32), 1.0
        if not texts:
            return
        y = np.searchsorted(self.langs, langs)
        vectors = [counts(t) for t in texts]
        seen = np.bincount(np.concatenate([places for places, _ in vectors]), minlength=PLACES + 1)
        self.rarity = np.log((1 + len(texts)) / (1 + seen)) + 0.2
        order = np.random.default_rng(seed).permutation(len(texts))
        apart = len(texts) // 5
        weights = self._fit([vectors[i] for i in order[apart:]], y[order[apart:]], rounds)
        margins = np.array([(share * self.rarity[places]) @ weights[places] for places, share in (vectors[i] for i in order[:apart])]).reshape(apart, len(self.langs))
        self.temperature = calibrated(margins, y[order[:apart]])
        self.weights = (weights * self.rarity[:, None]).astype(np.float32)
        self.weights[PLACES] = 0

    def _fit(self, vectors: list, y: np.ndarray, rounds: int, rate: float = 0.3, l1: float = 0.3, l2: float = 1.0) -> np.ndarray:
        z, n = np.zeros((2, PLACES + 1, len(self.langs)))
        solved = lambda z, n: np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))
        for _ in range(rounds):
            for (places, share), own in zip(vectors, y, strict=True):
                x = (share * self.rarity[places])[:, None]
                zs, ns = z[places], n[places]
                w = solved(zs, ns)
                p = softmax((x * w).sum(0))
                p[own] -= 1
                slope = x * p
                more = ns + slope**2
                z[places] = zs + slope - (np.sqrt(more) - np.sqrt(ns)) / rate * w
                n[places] = more
        return solved(z, n)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        texts = column.fill_null("").to_pylist()
        known = np.array([bool(self.langs) and _LETTER.search(t) is not None for t in texts])
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found, bounds = ngrams(texts)
        total = sum(np.add.reduceat(self.weights[places], bounds[:-1], 0, np.float64) for places in found)
        sizes = sum(np.maximum(np.diff(bounds) - order + 1, 0) for order in ORDERS)
        p = softmax(SCALE * total / sizes[:, None] / self.temperature)
        best = p.argmax(1)
        return [self.langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, p.max(1), 0)


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's n-grams and their scaled term frequencies."""
    places, count = np.unique(np.concatenate(ngrams([text])[0]), return_counts=True)
    inside = places < PLACES
    return places[inside], SCALE * count[inside] / count[inside].sum()


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def calibrated(margins: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest log loss."""
    grid = np.geomspace(0.05, 5, 60)
    return float(min(grid, key=lambda t: -np.log(softmax(margins / t)[np.arange(len(y)), y] + 1e-9).sum())) if len(y) else 1.0


def predicted_languages(docs: DataFrame, labels: DataFrame, sample: int = 5000, each: int = 100) -> DataFrame:
    """`doc_id`, `lang_pred` and `score`, the probability of that language.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `label`, a language; other
    columns are ignored. The model is fitted on at most `sample` labelled documents and
    `each` more of every language, so that rare ones are learned, too; every whole text is read. A text that is null or has no letter is "und" with score 0, and so are
    all texts if there are no labels.
    """
    model = LanguageModel(*labelled_texts(docs, labels, sample, each))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                langs, score = model.predict(part.column("text"))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(score, pa.float64())})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
