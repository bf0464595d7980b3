"""The reported columns of the corpus jobs against plain versions, over a small folder of tables."""

import random
import re
from hashlib import sha256

import pytest

from chronoframe.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [("b", "one two three four five"), ("a", " ".join(f"q{i}" for i in range(15))), ("none", None)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(own, phrase):
    return [i for i in range(len(own) - len(phrase) + 1) if own[i : i + len(phrase)] == phrase]


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test from licence phrases, benchmark items and odd pieces."""
    rng = random.Random(6)
    pieces = ["MIT License", "Apache\nLicense", "cc by", "CC-BY", "gnu general public license,", "gnu general", "plain É text", *(t for _, t in ITEMS if t), "w " * 60]
    return {0: None, 1: "", 2: " \n", **{i: " ".join(rng.choices(pieces, k=rng.randrange(1, 9))) for i in range(3, 60)}}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_reported_contamination(spark, texts, folder):
    want = {}
    for number, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, passage in ITEMS:
            whole = words(passage)
            size = min(13, len(whole))
            for j in range(len(whole) - size + 1 if size else 0):
                for i in places(own, whole[j : j + size]):
                    hit |= set(range(i, i + size))
                    found.add(item)
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        want[number] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want
    assert {w[-1] for w in want.values()} == {True, False}


def test_reported_licence_phrases(spark, texts, folder):
    want = {}
    for number, text in texts.items():
        own = words(text)
        found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in places(own, phrase.split())]
        first, last = (min(found)[0], max(found)[0]) if found else (None, None)
        want[number] = (len(own), len(found), first, last, ",".join(sorted({label for _, label in found})))
    rows = jobs.license_mentions(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
