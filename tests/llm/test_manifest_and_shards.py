"""Dataset manifest, curve shards and vector codes against plain versions on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoframe.llm import jobs
from chronoframe.llm.codes import assign, compressed_vectors
from chronoframe.llm.curve import curve_shards, hilbert_index, write_shards
from chronoframe.llm.merkle import verified_documents
from chronoframe.llm.positions import numbered

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def plain_leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, a lone one, a null one, null, empty and long texts."""
    out = [(i, "big", "en" if i % 3 else None, i % 50, f"text {i % 7} é") for i in range(300)]
    out += [(1000, "lone", "de", 5, "alone"), (1001, None, None, None, None), (1002, None, "de", 0, ""), (1003, "Zed", "de", 90_000, "long " * 18_000)]
    return out


def test_manifest_matches_plain_trees(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).withColumn("node", F.lit("clash")).withColumn("tree", F.lit(1))
    tampered = docs.withColumn("received", F.when(F.col("doc_id") % 100 == 7, F.lit("other")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in verified_documents(tampered, {"text": "received"}).collect()}
    trees = defaultdict(list)
    for row in sorted(rows):
        trees[row[1]].append(plain_leaf(row))
    roots = {source: plain_root(leaves) for source, leaves in trees.items()}
    root = plain_root([roots[s] for s in (None, "Zed", "big", "lone")])
    assert len(found) == len(rows)
    for row in rows:
        got = found[row[0]]
        assert (got["leaf"], got["subroot"], got["root"]) == (plain_leaf(row), roots[row[1]], root)
        assert got["verified"] == (row[0] % 100 != 7) == (got["folded_root"] == root)
    assert len(found[0]["path"]) == 4 and len(found[1000]["path"]) == 1


def test_manifest_of_one_and_of_no_document(spark):
    one = verified_documents(spark.createDataFrame([(1, "a", None, 1, "x")], DOCS)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["path"] == []
    assert verified_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_positions_are_gapless_within_groups(spark):
    """Every value twice, so that the order has ties, in a group that holds most rows."""
    frame = spark.range(500).select(F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.lit("a")).alias("g"), (F.col("id") * 37 % 250).alias("v"))
    found = defaultdict(list)
    for r in numbered(frame, ["v"], ["g"]).collect():
        found[r["g"]].append((r["position"], r["v"], r["last"]))
    for members in found.values():
        members.sort()
        assert [m[0] for m in members] == list(range(len(members))) and {m[2] for m in members} == {len(members) - 1}
        assert [m[1] for m in members] == sorted(m[1] for m in members)


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_steps_to_a_neighbour(dims, bits):
    cells = np.stack([c.ravel() for c in np.indices((2**bits,) * dims)])
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(2 ** (bits * dims)))
    walked = cells[:, np.argsort(place)]
    assert (np.abs(np.diff(walked)).sum(0) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows + rows[:3], DOCS).withColumn("position", F.lit("clash"))
    found = curve_shards(docs, ("source", "lang", "n_chars"), 7).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows) + 3 and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    assert {r["doc_id"]: r["size"] for r in found}[1001] == 1
    assert curve_shards(docs.limit(0), ("source", "n_chars"), 4).count() == 0
    assert len(curve_shards(docs.limit(2), ("source", "n_chars"), 4).collect()) == 2

    grid = spark.range(4096).select(F.col("id").alias("doc_id"), (F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"), F.lit("x").alias("text"))
    write_shards(grid, curve_shards(grid, ("a", "b"), 16), str(tmp_path / "shards"))
    spans = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(*[(F.max(c) - F.min(c)).alias(c) for c in "ab"]).collect()
    assert len(spans) == 16 and all(r["a"] < 24 and r["b"] < 24 for r in spans)


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    points = vectors.reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((points[:, :, None] - books) ** 2).sum(-1)
        codes = squares.argmin(-1)
        for p, e in np.ndindex(*books.shape[:2] if turn < rounds else (0, 0)):
            if (codes[:, p] == e).any():
                books[p, e] = points[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return codes, squares.min(-1).sum(-1), books


@pytest.mark.parametrize("number,entries,rounds", [(400, 12, 4), (5, 12, 2), (1, 3, 1)])
def test_codes_match_full_searches(spark, number, entries, rounds):
    """Few distinct values, so that distances tie and vectors repeat; a few unusable vectors."""
    vectors = np.random.default_rng(number).integers(-9, 9, (number, 8)) // 3
    data = [(i, [float(x) / 256 for x in v], i % 3) for i, v in enumerate(vectors)]
    odd = [(-1, None, 0), (-2, [None] * 8, 0), (-3, [float("nan")] * 8, 0), (-4, [float("-inf")] * 8, None)]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int").withColumn("codes", F.lit("clash"))
    found, books = compressed_vectors(frame, parts=4, entries=entries, rounds=rounds)
    codes, errors, want = plain_codes(vectors, 4, entries, rounds)
    assert (books == want).all()
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found.collect()} == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_no_usable_vector(spark):
    found, books = compressed_vectors(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0 and books.shape[1] == 0


def test_bounds_spare_most_distances():
    """Once the entries have settled, a stamp of an earlier round still vouches for clear cases."""
    points = np.concatenate([np.arange(50), 10_000 + np.arange(50)]).reshape(-1, 1, 1)
    history = np.array([[[[0], [10_000]]], [[[24], [10_024]]], [[[25], [10_025]]]])
    codes, stamps, bounds = np.zeros((100, 1), int), np.zeros((100, 1), int), np.full((100, 1), -np.inf)
    for i in range(3):
        own = assign(points, history[: i + 1], codes, bounds, stamps)
    assert (stamps == 0).all() and (codes[:, 0] == np.repeat([0, 1], 50)).all() and own[0, 0] == 25**2


def test_reported_codes_and_shards(spark, data_root):
    """The columns of the standard reports, on a small table of vectors and documents with nulls."""
    folder = f"{data_root}/odd"
    rows = [r for r in jobs.table(spark, folder, "embeddings").orderBy("vec_id").collect() if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, errors, books = plain_codes(np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64), 16, 64, 2)
    per_label = Counter()
    for row, error in zip(rows, errors):
        per_label[row.label] += int(error)
    want = {r.vec_id: (bytes(c.tolist()).hex(), e, per_label[r.label], digest(",".join(map(str, books.ravel())))) for r, c, e in zip(rows, codes, errors)}
    assert {r[0]: tuple(r[1:]) for r in jobs.vector_codes(spark, folder).collect()} == want

    texts = {r.doc_id: (r.text or "").encode() for r in jobs.table(spark, folder, "documents").collect()}
    found = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 1, crc32(t)) for i, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)} and {r.shard for r in found} == set(range(16))
