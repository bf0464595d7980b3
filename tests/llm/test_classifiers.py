"""Classifiers: accuracy on documents kept out of the fit, and odd texts."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chronoframe.llm import jobs, languages, quality, toxicity
from chronoframe.llm.words import Texts

ODD = [(1, None, 1), (2, "", 0), (3, "123 !?", 1), (4, "x" * 70_000, 0), (None, "some words", None), (5, "mot été", 1), (5, "mot été", 1)]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.document_toxicity, "toxic", 0.97), (jobs.document_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, tables, job, label, least):
    scored = job(spark, tables).where("held_out").join(jobs.table(spark, tables, "labels"), "doc_id")
    right, n = scored.selectExpr("avg(int(predicted = {}))".format(label), "count(*)").first()
    assert n > 500 and right >= least


def test_held_out_languages(spark, tables):
    scored = jobs.document_language(spark, tables).where("held_out").join(jobs.table(spark, tables, "documents"), "doc_id")
    assert scored.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


@pytest.mark.parametrize("job", [toxicity.toxicity_scores, quality.quality_scores, languages.predicted_languages])
@pytest.mark.parametrize("labelled", [True, False])
def test_odd_texts_get_a_score(spark, job, labelled):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in ODD], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y, t) for i, t, y in ODD if labelled], "doc_id long, label int, text string")
    labels = labels.withColumn("label", labels["label"].cast("string")) if job is languages.predicted_languages else labels
    rows = job(docs, labels).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    if job is languages.predicted_languages:
        assert [r.lang_pred for r in rows if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert job(docs.limit(0), labels).collect() == []


def test_scores_do_not_depend_on_neighbours(spark, tables):
    """Made-up texts that end and begin with an address, so that a neighbour's words could count."""
    texts = ["grumble grumble you", "grumble said nobody at all here", "", "a", "aa", "aab you", "you 1", "a1a", "1a"]
    model = toxicity.ToxicityModel(["grumble you", "fine day"] * 40, [1, 0] * 40)
    alone = np.concatenate([model.features(Texts(pa.array([t]))) for t in texts])
    assert (model.features(Texts(pa.array(texts))) == alone).all()
    assert alone[0, 3] > 0 and alone[1, 3] == 0


def test_rare_labels_and_long_texts_are_learned(spark):
    """Made-up words: one text in 5000 is of the second language, and all are longer than any usual document."""
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id = 77, 'b', 'a') as label", "if(id = 77, repeat('xyz ', 20000), repeat('lorem ', 3)) as text")
    texts, labels = languages.labelled_texts(docs, docs.drop("text"), rows=50, each=3)
    assert labels.count("b") == 1 and 50 <= len(labels) <= 54 and max(map(len, texts)) == 80_000


def test_only_letters_make_a_language(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ"), (2, "été")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, "fr")], "doc_id long, label string")
    assert {r.doc_id: r.lang_pred for r in languages.predicted_languages(docs, labels).collect()} == {1: "und", 2: "fr"}


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).columns == [*columns, "mix_epoch"]
