"""Benchmark text in documents against a plain search for every window."""

import random
import re

import pytest

from chronoframe.llm import benchmarks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def tables(seed=2):
    """Items and documents made up for the test, from few words so that runs often overlap."""
    rng = random.Random(seed)
    draw = lambda n: " ".join(rng.choices(["The", "of", "É", "é", "cat", "x9", "to-day"], k=n))
    items = [(str(i), draw(n)) for i, n in enumerate([13, 14, 20, 40, 12, 5, 3, 30, 30, 13])] + [("e", ""), ("n", None), (None, "only here"), ("3", draw(15))]
    docs = []
    for i in range(40):
        text = draw(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            text += rng.choice([", " + (rng.choice(items)[1] or "").upper(), " zebra " + draw(12)])
        docs.append((i, text, "kept"))
    return items, docs + [(90, None, None), (91, "", "x"), (92, "only  here", "x"), (92, "only  here", "x"), (None, "nothing at all", "x")]


@pytest.mark.parametrize("part_chars", [1 << 20, 150])
def test_overlap_matches_a_plain_search(spark, monkeypatch, part_chars):
    monkeypatch.setattr(benchmarks, "PART_CHARS", part_chars)
    items, docs = tables()
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(13, len(own))
        for j in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[j : j + n]), set()).add(item or "")
    want = []
    for number, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for j in range(len(own) - len(window) + 1):
                if tuple(own[j : j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= names
        want.append((number, len(own), len(hit), sorted(found)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    got = benchmarks.benchmark_overlap(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert any(w[2] for w in want) and any(not w[2] for w in want)


def test_removal_cuts_items_and_leaves_other_text(spark):
    item = " ".join(f"q{i}" for i in range(20))
    clean = "Some  other text,\n with its own Spacing. "
    docs = [(1, clean, "a"), (2, clean + item.upper() + "! and more", "b"), (3, item, "c"), (4, None, "d"), (5, "w " * 900 + item, "e")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, extra string")
    left = benchmarks.remove_benchmark(frame, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert left.schema == frame.schema
    assert sorted(map(tuple, left.collect())) == [(1, clean, "a"), (2, clean + "! and more", "b"), (4, None, "d"), (5, "w " * 900 + item, "e")]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert benchmarks.benchmark_overlap(docs, items).collect() == []
    assert benchmarks.benchmark_overlap(spark.createDataFrame([(1, "a b")], docs.schema), items).first().n_hit == 0
