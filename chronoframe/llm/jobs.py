"""The corpus jobs over a folder of tables: each reads `documents` and the tables it needs
and returns one row per document."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm import benchmarks, codes, compression, curve, languages, licenses, mixing, privacy, quality, repeats, simhash, toxicity
from chronoframe.llm.samples import remainder
from chronoframe.llm.shared import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it compresses like prose."""
    return compression.compression_report(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur anywhere else."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where."""
    found = licenses.license_scan(table(spark, folder, "documents"))
    labels = lambda column: F.transform(column, lambda x: x["label"])
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["first"])).cast("long").alias("last_word"),
        joined(labels("phrases")).alias("base_labels"), joined(F.concat(labels("phrases"), labels("licenses"))).alias("labels"), "score",
    )


def text_length_domain() -> Column:
    """Documents by length: notes, articles and long reads need different shares of a mix."""
    return F.when(F.length("text") < 1000, "note").when(F.length("text") < 6000, "article").otherwise("long read")


#: Weights of the standard mix; languages and sources that aren't named weigh 1.
MIX = {"domain": {"note": 1, "article": 4, "long read": 3}, "language": {"en": 3}}


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the standard training mix, once for each epoch they appear in."""
    mix = mixing.mixed_sources(table(spark, folder, "documents"), text_length_domain(), MIX)
    return mix.select("doc_id", "source", "lang", text_length_domain().alias("domain"), "mix_epoch")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, bits=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = benchmarks.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def held_out_scores(spark: SparkSession, folder: str, label: str, score, threshold: float) -> DataFrame:
    """Scores of every document by a model that saw four of five labelled documents."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    return score(docs, labels).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; documents with `held_out` took no part in the fit."""
    return held_out_scores(spark, folder, "toxic", toxicity.toxicity_scores, 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; documents with `held_out` took no part in the fit."""
    return held_out_scores(spark, folder, "quality", quality.quality_scores, 0.3)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; documents with `held_out` took no part in the fit."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = languages.predicted_languages(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many e-mail and IP addresses, cards and phone numbers every document holds, and all spans found."""
    found = privacy.personal_data(table(spark, folder, "documents"))
    name = lambda x: F.element_at(F.array(*map(F.lit, privacy.KINDS)), x["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"].cast("string"), x["end"].cast("string"))), ",")
    number = [F.size(F.filter("spans", of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(privacy.KINDS[:4])]
    formats = F.filter("spans", lambda x: x["kind"] < 4)
    return found.select("doc_id", *number, F.sha2(listed(formats), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def of_kind(kind: int):
    return lambda x: x["kind"] == kind


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 codes of one byte, with its error and that of all vectors with its label."""
    found, codebooks = codes.compressed_vectors(table(spark, folder, "embeddings"))
    found = stored(found)
    per_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return found.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of equally many rows, each narrow in source, language and length."""
    found = curve.curve_shards(table(spark, folder, "documents"), ("source", "lang", "n_chars"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
