"""Find and remove benchmark items in training text with a generalised suffix automaton.

The automaton of all items accepts every run of words of every item. Streaming the words of
a document through it gives, at each word, the longest run ending there that some item also
holds; wherever that reaches the window length, a window of an item occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored
from chronoframe.llm.words import ALPHANUMERIC, Texts, Words, slices, totals

#: Characters of items in one automaton; a larger benchmark is scanned for in several passes.
PART_CHARS = 4_000_000
HITS, ITEMS = "benchmark hits", "benchmark items"
KEYS = ["benchmark text key", "benchmark text check"]
FOUND = f"`{KEYS[0]}` long, `{KEYS[1]}` long, `{HITS}` array<int>, `{ITEMS}` array<string>"


class SuffixAutomaton:
    """All runs of words of several sequences. Each state is a set of runs that occur at the same
    places; `longest` is the length of its longest run and `link` the state of the longest
    shorter suffix."""

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._exact(last, word)
        new = self._state({}, 0, self.longest[last] + 1)
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        self.link[new] = self._exact(at, word) if at >= 0 else 0
        return new

    def _exact(self, at: int, word: int) -> int:
        """The state after `word` whose longest run is that of `at` and the word; split off if need be."""
        target = self.step[at][word]
        if self.longest[target] == self.longest[at] + 1:
            return target
        copy = self._state(dict(self.step[target]), self.link[target], self.longest[at] + 1)
        self.link[target] = copy
        while at >= 0 and self.step[at].get(word) == target:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, step: dict[int, int], link: int, longest: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that a sequence holds."""
        state = length = 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            yield length


class Items:
    """The automaton of some benchmark items, and which items hold each window."""

    def __init__(self, rows: list[tuple[str, str]], window: int):
        words = Words(Texts(pa.array([text for _, text in rows], pa.string())).lowered(), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        self.automaton, self.windows = SuffixAutomaton(), defaultdict(set)
        for i, (item, _) in enumerate(rows):
            sequence = numbers[words.first[i] : words.first[i + 1]].tolist()
            self.automaton.add(sequence)
            size = min(window, len(sequence))
            for j in range(len(sequence) - size + 1 if size else 0):
                self.windows[tuple(sequence[j : j + size])].add(item)
        #: lengths of windows; all below the full length are whole short items
        self.sizes = sorted({len(x) for x in self.windows})

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a window of an item, and the items found in each text."""
        hit, items = np.zeros(len(words.starts), bool), defaultdict(set)
        if not self.sizes or not len(hit):
            return hit, items
        hashes = words.hashes()
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        # only unbroken stretches of known words within one text can hold a window
        text = words.text_numbers()
        edge = np.append(True, (known[1:] != known[:-1]) | (text[1:] != text[:-1]))
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(hit))
        for a, b in zip(*(x[known[begin] & (end - begin >= self.sizes[0])].tolist() for x in (begin, end)), strict=True):
            sequence = number[a:b].tolist()
            for i, length in enumerate(self.automaton.matches(sequence), 1):
                for size in self.sizes:
                    if size > length:
                        break
                    if found := self.windows.get(tuple(sequence[i - size : i])):
                        hit[a + i - size : a + i] = True
                        items[int(text[a])] |= found
        return hit, items


Finish = Callable[[pa.RecordBatch, Words, np.ndarray, list[list[str]]], pa.RecordBatch]


def scan(docs: DataFrame, items: DataFrame, window: int, finish: Finish, schema: str) -> DataFrame:
    """Stream every text through the automata of all items, then hand each batch to `finish`
    with its words, the words hit and the sorted items found per text.

    One automaton holds a benchmark of ordinary size. Of a larger one, each part is searched for by itself and
    only what it finds is stored; the texts meet all their findings at the end."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    part_items = lambda i: Items(items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == i).distinct().collect(), window)
    if parts == 1:
        return docs.mapInArrow(searcher(part_items(0), finish), schema)
    texts = docs.select(*text_keys(), "text")
    found = [stored(texts.mapInArrow(searcher(part_items(i), findings), FOUND).dropDuplicates(KEYS)) for i in range(parts)]
    merged = reduce(DataFrame.unionByName, found).groupBy(*KEYS).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in (HITS, ITEMS)))
    return docs.select("*", *text_keys()).join(merged, KEYS, "left").drop(*KEYS).mapInArrow(finisher(finish), schema)


def text_keys() -> list[Column]:
    """Two hashes that tell texts apart; the first also spreads copies of a text over tasks."""
    return [F.xxhash64("doc_id", "text").alias(KEYS[0]), F.xxhash64("text").alias(KEYS[1])]


def searcher(items: Items, finish: Finish) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(Texts(part.column("text")).lowered(), ALPHANUMERIC)
                hit, named = items.search(words)
                yield finish(part, words, hit, [sorted(named.get(i, ())) for i in range(part.num_rows)])

    return run


def findings(part: pa.RecordBatch, words: Words, hit: np.ndarray, names: list[list[str]]) -> pa.RecordBatch:
    """The texts in which anything was found, with the numbers of the words hit and the items."""
    some = np.flatnonzero(totals(hit, words.first))
    places = [np.flatnonzero(hit[words.first[i] : words.first[i + 1]]) for i in some]
    keys = {c: part.column(c).take(pa.array(some)) for c in KEYS}
    return pa.RecordBatch.from_pydict(keys | {HITS: pa.array(places, pa.list_(pa.int32())), ITEMS: pa.array([names[i] for i in some], pa.list_(pa.string()))})


def finisher(finish: Finish) -> Callable:
    """Hand over what was found before in texts that come with HITS and ITEMS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(Texts(part.column("text")).lowered(), ALPHANUMERIC)
                hit = np.zeros(len(words.starts), bool)
                for i, places in enumerate(part.column(HITS).to_pylist()):
                    hit[words.first[i] + np.array(places or [], np.int64)] = True
                names = [sorted(set(x or ())) for x in part.column(ITEMS).to_pylist()]
                yield finish(part.select([c for c in part.schema.names if c not in (HITS, ITEMS)]), words, hit, names)

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """How much of each document stands in a benchmark item.

    Takes `doc_id` and `text` of the documents and `item_id` and `text` of the items; other
    columns are ignored. Words are runs of letters, digits and characters beyond ASCII, with
    A-Z in lower case. A window is `window` consecutive words of an item; a shorter item is one window.
    Returns `doc_id`, `n_words`, `n_hit` (words in any window found) and `items`, the sorted
    ids of the items found. A null text has no words; an item without words is never found;
    an item with a null id has the empty name.
    """

    def finish(part: pa.RecordBatch, words: Words, hit: np.ndarray, names: list[list[str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(words.first)),
            "n_hit": pa.array(totals(hit, words.first)), "items": pa.array(names, pa.list_(pa.string())),
        })

    ids = docs.select("doc_id", "text")
    return scan(ids, items, window, finish, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>")


def remove_benchmark(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, long_run: int = 50) -> DataFrame:
    """Cut benchmark text out of the documents; all columns are kept.

    All runs of words found in items go from a document of whose words they are at least
    `min_percent` percent. From other documents only runs of `long_run` words or more go;
    shorter ones are likely chance. A document of which no word is left goes. All other texts stay
    exactly as they are.
    """

    def finish(part: pa.RecordBatch, words: Words, hit: np.ndarray, names: list[list[str]]) -> pa.RecordBatch:
        n_words, n_hit = np.diff(words.first), totals(hit, words.first)
        texts = part.column("text").to_pylist()
        for i in np.flatnonzero(n_hit):
            first, own = words.first[i], hit[words.first[i] : words.first[i + 1]]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2)
            plain, at, left = words.texts.bounds[i], 0, []
            whole = texts[i].encode()
            for a, b in edges:
                if 100 * n_hit[i] >= min_percent * n_words[i] or b - a >= long_run:
                    left.append(whole[at : words.starts[first + a] - plain])
                    at = words.ends[first + b - 1] - plain
            texts[i] = b"".join([*left, whole[at:]]).decode()
        column = part.schema.get_field_index("text")
        return part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type)).filter(pa.array((n_hit < n_words) | (n_hit == 0)))

    return scan(docs, items, window, finish, docs.schema)
