"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: str, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, each: int = 0, seed: int = 0) -> tuple[list[str], list]:
    """Whole texts and labels of at most `rows` documents drawn evenly from `labels` (`doc_id`, `label`),
    and of at most `each` more for every label, however rare it is.

    Null labels and texts are left out and a document counts once. Only the ids are sorted;
    the texts are then read for the ids drawn."""
    known = labels.select("doc_id", "label").where("label is not null").dropDuplicates(["doc_id"]).withColumn("_draw", F.xxhash64("doc_id", F.lit(seed)))
    order = ["_draw", "doc_id"]
    drawn = known.orderBy(*order).limit(rows)
    if each:
        # about twice as many as needed, so that no window has to sort all documents of a common label
        share = known.groupBy("label").agg((2.0 * each / F.count("*")).alias("_share"))
        some = known.join(share, "label").where(F.col("_draw") / 2.0**64 + 0.5 <= F.col("_share"))
        first = some.withColumn("_rank", F.row_number().over(Window.partitionBy("label").orderBy(*order))).where(F.col("_rank") <= each)
        drawn = drawn.unionByName(first.select(*drawn.columns)).distinct()
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    found = texts.join(F.broadcast(drawn.drop("_draw")), "doc_id").select("text", "label").toArrow().sort_by([("text", "ascending")])
    return found.column("text").to_pylist(), found.column("label").to_pylist()
