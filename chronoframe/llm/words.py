"""Words of whole texts as numpy arrays over the UTF-8 bytes of a batch of rows.

Python tasks receive Arrow batches. Working on the bytes of a whole batch at once keeps
the cost per word at a few array operations, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 21

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_powers = {_P: np.ones(1, np.uint64), _P_INVERSE: np.ones(1, np.uint64)}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values, true outside the given closed ranges."""
    inside = np.ones(256, bool)
    for low, high in ranges:
        inside[low : high + 1] = False
    return inside


#: Bytes of words cut at ASCII white space.
SPACED = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text; a row stays whole."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


class Texts:
    """UTF-8 bytes of several texts in one array; text i is data[bounds[i]:bounds[i + 1]].
    A null text is empty."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_string())
        _, bounds, data = column.buffers()
        if len(column):
            bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
        else:
            bounds = np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case and every other character unchanged."""
        out = object.__new__(Texts)
        out.data, out.bounds = _LOWER[self.data], self.bounds
        return out

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return totals(flags, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


class Words:
    """Byte positions of all words; those of text i are numbered first[i] to first[i + 1]."""

    def __init__(self, texts: Texts, inside: np.ndarray = SPACED):
        self.texts = texts
        word = np.zeros(len(texts.data) + 2, bool)
        word[1:-1] = inside[texts.data]
        starts = word[1:] & ~word[:-1]
        ends = word[:-1] & ~word[1:]
        # two texts may touch without white space between them
        touching = texts.bounds[word[texts.bounds] & word[texts.bounds + 1]]
        starts[touching] = ends[touching] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, texts.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return Spans(byte_values(self.texts.data))(self.starts, self.ends)

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), np.diff(self.first))

    def runs(self, n: int) -> np.ndarray:
        """Whether n consecutive words of one text start at each word."""
        return np.arange(len(self.starts)) + n <= np.repeat(self.first[1:], np.diff(self.first))


class Spans:
    """Position-independent hashes of any spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_P, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(_P_INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, to hash spans of bytes by."""
    return _BYTE_VALUES[data]


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64; kept for the next call."""
    if len(_powers[base]) < n:
        values = np.full(max(n, 1), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; an empty stretch sums to zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, before


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in a span of the given width that begins at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
