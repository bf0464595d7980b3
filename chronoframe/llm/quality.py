"""Quality scores from a small convolutional network over the bytes of a text.

One layer of filters, each a table of weights for the byte at every place of its width,
runs over the whole text. Its responses are max-pooled within chunks that overlap by half;
the largest and the mean over all chunks give one probability. Since a byte's contribution
is looked up, a filter costs a few table reads per byte and no multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronoframe.llm.boosting import logistic
from chronoframe.llm.samples import labelled_texts
from chronoframe.llm.words import Texts, slices

WIDTH, FILTERS = 5, 16
#: Bytes per block; a chunk is two neighbouring blocks.
BLOCK = 256
#: Blocks whose responses are held in memory at once.
STRETCH = 512


class QualityModel:
    def __init__(self, texts: list[str], good: list[int], rounds: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights, self.start = np.zeros(2 * FILTERS), 0.0
        y = np.array(good, float)
        if not len(y) or y.min() == y.max():
            return
        self.weights = rng.normal(0, 0.3, 2 * FILTERS)
        parameters = [self.table, self.bias, self.weights, np.array([np.log(y.mean() / (1 - y.mean()))])]
        slope, curve, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        data = Texts(pa.array(texts, pa.string()))
        for _ in range(rounds):
            for own in np.array_split(rng.permutation(len(y)), -(-len(y) // batch)):
                gradient = [np.zeros_like(p) for p in parameters]
                for i in own:
                    self._learn(np.frombuffer(data[i], np.uint8), y[i], parameters, gradient)
                step += 1
                for p, g, m, v in zip(parameters, gradient, slope, curve, strict=True):  # Adam
                    g /= len(own)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        self.start = float(parameters[3][0])

    def _learn(self, text: np.ndarray, y: float, parameters: list[np.ndarray], gradient: list[np.ndarray]) -> None:
        """Add the gradient of one text; it flows only to the places that won a maximum."""
        blocks = -(-len(text) // BLOCK)
        padded = np.zeros(blocks * BLOCK + WIDTH - 1, np.uint8)
        padded[: len(text)] = text
        response = self.responses(padded)
        response[len(text) :] = -np.inf
        place = response.reshape(blocks, BLOCK, FILTERS).argmax(1) + np.arange(blocks)[:, None] * BLOCK
        top = np.take_along_axis(response, place, 0)
        second = np.minimum(np.arange(blocks) + 1, blocks - 1)
        place = np.where(top[second] > top, place[second], place)
        chunks = np.take_along_axis(response, place, 0)
        largest = chunks.argmax(0)
        pooled = np.concatenate([np.maximum(chunks.max(0), 0), np.maximum(chunks, 0).mean(0)])
        error = logistic(pooled @ parameters[2] + parameters[3][0]) - y
        gradient[2] += error * pooled
        gradient[3] += error
        back = np.repeat(error * parameters[2][None, FILTERS:] / blocks, blocks, 0)
        back[largest, np.arange(FILTERS)] += error * parameters[2][:FILTERS]
        back *= chunks > 0
        gradient[1] += back.sum(0)
        for j in range(WIDTH):
            np.add.at(gradient[0][j], (padded[place + j], np.arange(FILTERS)), back)

    def responses(self, padded: np.ndarray) -> np.ndarray:
        n = len(padded) - WIDTH + 1
        out = self.table[0][padded[:n]] + self.bias
        for j in range(1, WIDTH):
            out += self.table[j][padded[j : j + n]]
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """One probability for each text, from all its bytes."""
        texts = Texts(column)
        blocks = np.maximum(-(-np.diff(texts.bounds) // BLOCK), 1)
        first = np.append(0, np.cumsum(blocks))
        top = np.empty((first[-1], FILTERS), np.float32)
        of = np.repeat(np.arange(len(texts)), blocks)
        begin = texts.bounds[of] + (np.arange(len(of)) - first[of]) * BLOCK
        end = np.minimum(begin + BLOCK, texts.bounds[of + 1])
        data = np.append(texts.data, np.zeros(BLOCK + WIDTH, np.uint8))
        offset, ahead = np.arange(BLOCK), np.arange(WIDTH - 1)
        for i in range(0, len(of), STRETCH):
            a, b, last = begin[i : i + STRETCH, None], end[i : i + STRETCH, None], texts.bounds[of[i : i + STRETCH] + 1][:, None]
            places = a + np.append(offset, BLOCK + ahead)
            padded = np.where(places < last, data[places], 0)
            response = self.table[0][padded[:, :BLOCK]]
            for j in range(1, WIDTH):
                response += self.table[j][padded[:, j : j + BLOCK]]
            # places beyond a text's end don't count, but an empty text keeps its padding
            response[(a + offset >= b) & (b > a)] = -np.inf
            top[i : i + STRETCH] = response.max(1)
        top = np.maximum(top + self.bias, 0)
        inner = np.ones(len(of), bool)
        inner[first[1:] - 1] = False
        chunks = top.copy()
        chunks[inner] = np.maximum(top[inner], top[1:][inner[:-1]])
        pooled = np.concatenate([np.maximum.reduceat(chunks, first[:-1], 0), np.add.reduceat(chunks, first[:-1], 0) / blocks[:, None]], 1)
        return logistic(pooled @ self.weights + self.start)


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> DataFrame:
    """`doc_id` and `score`, the probability from 0 to 1 that a document is good.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `label` (1 good, 0 bad); other
    columns are ignored. The network is trained on at most `sample` labelled documents; every
    whole text is scored. A null text counts as empty, and an empty text is scored as one zero
    byte. Without labels of both kinds all scores are equal.
    """
    model = QualityModel(*labelled_texts(docs, labels, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(model.score(part.column("text")), pa.float64())})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
