"""Compression rules, repeated passages and near duplicates against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chronoframe.llm import compression, repeats, simhash
from chronoframe.llm.components import lowest_reachable

SCHEMA = "doc_id long, text string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 1) -> list[tuple]:
    """Texts made up for the test: shared passages, copies, periodic and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Élan", "ünder", "a", "x" * 40, *(f"w{i}" for i in range(300))]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passages = [prose(n) for n in (36, 35, 34, 50, 120)]
    texts = []
    for i in range(60):
        parts = [prose(rng.randrange(80)) for _ in range(3)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts[0] + rng.choice(passages) + parts[1] + (passages[3] if i % 4 == 0 else []) + parts[2]))
    texts += [texts[3], texts[3], texts[5] + " more", "again " * 90, "a b c " * 40, "a b c " * 15, " ".join(prose(6000))]
    texts += [None, "", " \n\t", "one", "one", "Ünï codé   sp", "line with words\n\nline with words\nother | #$\n", "퟿" * 50]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no number", "x"), (0, texts[0], "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def test_counts_match_a_plain_reading(docs):
    got = {r.doc_id: r for r in compression.compression_report(docs).collect()}
    for number, text, _ in corpus():
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = {k for k, n in Counter(windows).items() if n > 1}
        covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[number]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)


def test_filter_keeps_rows_whole(docs):
    kept = compression.keep_compressible(docs)
    good = {r.doc_id for r in compression.compression_report(docs).where("kept").collect()}
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == good
    assert 20 < len(good) < 70


def test_repeated_windows_match_brute_force(docs):
    rows = {(r[0], r[1]): WORD.findall(r[1] or "") for r in corpus()}
    places = Counter(tuple(w[i : i + 35]) for (number, text, _) in corpus() for w in [WORD.findall(text or "")] for i in range(len(w) - 34))
    want = Counter()
    for number, text, _ in corpus():
        words = rows[number, text]
        gone = {i + j for i in range(len(words) - 34) if places[tuple(words[i : i + 35])] > 1 for j in range(35)}
        want[number, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == want


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """The smallest key that each key reaches over links of at most 4 bits."""
    root = {k: k for k in prints}
    for _ in prints:
        new = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == root:
            break
        root = new
    return root


def test_near_duplicates_match_brute_force(docs):
    prints = {n: plain_fingerprint(t) for n, t, _ in corpus() if n is not None}
    want = groups(prints)
    for row in simhash.near_duplicates(docs).collect():
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", want[row.doc_id])
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, *want.values()}


@pytest.mark.parametrize("leaf,block", [(8, 10_000), (8, 5), (10_000, 100)])
def test_trees_lose_no_link(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)) for _ in base], np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips, (base ^ flips)[:100] ^ np.uint64(0b1111)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    found = {r.node: r.root for r in lowest_reachable(simhash.links(frame, 4, len(values))).collect()}
    together = defaultdict(set)
    for v in values.view(np.int64).tolist():
        together[found.get(v, v)].add(v)
    want = defaultdict(set)
    for v, root in groups(dict(enumerate(values.tolist()))).items():
        want[root].add(int(values.view(np.int64)[v]))
    assert sorted(map(sorted, together.values())) == sorted(map(sorted, want.values()))


def test_no_task_compares_a_whole_crowded_leaf(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    routed = spark.range(1000).select(F.floor(F.col("id") % 100 / 99).alias("leaf"), F.col("id").alias("print"))
    met = [set(r.prints) for r in simhash.tasks(routed).groupBy("task").agg(F.collect_list("print").alias("prints")).collect()]
    assert max(map(len, met)) < 200
    crowd = [i for i in range(1000) if i % 100 < 99]
    assert all(any({a, b} <= some for some in met) for a, b in zip(crowd, crowd[1:] + crowd[:1], strict=True))
    assert {i for i in range(1000) if i % 100 == 99} in met


def test_long_chains_become_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in lowest_reachable(chain).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("job", [compression.compression_report, compression.keep_compressible, repeats.remove_repeats, simhash.near_duplicates, simhash.one_of_each])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_kept_text_of_a_clean_document_is_its_words(spark):
    text = " ".join(f"w{i}" for i in range(100))
    row = repeats.remove_repeats(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert hashlib.sha256(row.kept_text.encode()).digest() == hashlib.sha256(text.encode()).digest()
