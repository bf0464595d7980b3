"""The run archive: a Parquet tree partitioned by run and phase.

Layout under the archive folder::

    data/run_id=<id>/phase=<label>/part-*.parquet   archived rows, with created_ns
    _commits/part-*.parquet                         (run_id, created_ns, columns), one per finished write

Each write of a run is a *generation* identified by its ``created_ns``. Its rows
are appended under ``data/``; only after the write has completed is a commit row
appended to ``_commits``. The current generation of a run is its newest commit,
and readers keep only the rows of current generations. Hence:

* a run whose write never completed counts as missing and its rows stay unseen;
* replacing a run (extending it with a new variable) writes a new generation,
  and the old one stays intact until the new one is committed;
* nothing is ever deleted.

A commit row also records the columns its generation wrote (the schema as
JSON), so a reader learns the archive's columns from the small commit log
instead of merging the footers of every data file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoframe.sinks.versioned import path_exists

DATA = "data"
COMMITS = "_commits"
PARTITIONS = ("run_id", "phase")

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("created_ns", T.LongType()),
        T.StructField("columns", T.StringType()),
    ]
)

#: Columns of an archived row before any extension.
BASE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("ring_current", T.DoubleType()),
        T.StructField("energy_set", T.DoubleType()),
        T.StructField("mode", T.StringType()),
        T.StructField("is_event", T.BooleanType()),
        T.StructField("created_ns", T.LongType()),
    ]
)


def committed_runs(spark: SparkSession, archive: str) -> DataFrame:
    """(run_id, created_ns, columns) of the current generation of every archived run."""
    path = os.path.join(archive, COMMITS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(path)
    return commits.groupBy("run_id").agg(
        F.max("created_ns").alias("created_ns"), F.max_by("columns", "created_ns").alias("columns")
    )


@contextmanager
def at_least_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Let Spark join small shuffle partitions only as long as ``tasks`` of them stay."""
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    number = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    before = {name: spark.conf.get(name, None) for name in (setting, number)}
    spark.conf.set(setting, "1b")
    spark.conf.set(number, tasks)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


#: Runs whose folders one write task may have to itself.
RUNS_PER_TASK = 4


def write_generation(
    frame: DataFrame, archive: str, runs: DataFrame, created_ns: int, partitions: Sequence[str] = PARTITIONS
) -> None:
    """Append ``frame`` (archive rows of the runs in ``runs``) as generation
    ``created_ns``, then commit every run of ``runs``, including runs without rows.

    Rows are rebalanced on the partition columns before the write: Spark sizes the tasks by
    the data, and splits a long or densely logged phase over several. Opening a folder
    costs more than writing few rows to it, so small phases are joined into one task only
    as long as every core has work and a task writes the folders of few runs.
    """
    rows = frame.withColumn("created_ns", F.lit(created_ns).cast("long"))
    spark = frame.sparkSession
    with at_least_tasks(spark, max(spark.sparkContext.defaultParallelism, runs.count() // RUNS_PER_TASK)):
        (
            rows.hint("rebalance", *partitions)
            .write.mode("append")
            .partitionBy(*partitions)
            # Tasks move their files into place themselves instead of one serial
            # job-commit pass over every partition folder. A generation only becomes
            # visible through its commit row below, so a half-moved write is harmless.
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .parquet(os.path.join(archive, DATA))
        )
    written = T.StructType([f for f in rows.schema.fields if f.name not in partitions])
    commits = runs.select(
        F.col("run_id").cast("long"),
        F.lit(created_ns).cast("long").alias("created_ns"),
        F.lit(written.json()).alias("columns"),
    )
    commits.coalesce(1).write.mode("append").parquet(os.path.join(archive, COMMITS))


def _data_schema(spark: SparkSession, data: str, current: DataFrame) -> T.StructType:
    """Union of the columns written by the current generations, with the
    partition columns typed as the archive defines them.

    Only the distinct column lists of the commit log reach the driver (one per
    archive layout, a handful). Commits that predate the column record fall back
    to merging the schemas of the data files.
    """
    listed = [r["columns"] for r in current.select("columns").distinct().collect()]
    if any(c is None for c in listed):
        merged = spark.read.option("mergeSchema", "true").parquet(data).schema
        fields = [f for f in merged.fields if f.name not in PARTITIONS]
    else:
        fields, seen = [], set()
        for text in sorted(listed):
            for f in T.StructType.fromJson(json.loads(text)).fields:
                if f.name not in seen:
                    seen.add(f.name)
                    fields.append(f)
        if not fields:
            fields = [f for f in BASE_SCHEMA.fields if f.name not in PARTITIONS]
    part = [BASE_SCHEMA["run_id"], BASE_SCHEMA["phase"]]
    return T.StructType(part + fields)


def read_archive(
    spark: SparkSession,
    archive: str,
    run_ids: Optional[DataFrame | Sequence[int]] = None,
) -> DataFrame:
    """Current rows of the archived runs, ``run_id`` and ``phase`` restored from
    the layout. ``run_ids`` (a list or a one-column frame) restricts the runs;
    requested runs that are not archived contribute nothing. Columns missing
    from older files are null in their rows."""
    data = os.path.join(archive, DATA)
    if not path_exists(spark, data):
        return spark.createDataFrame([], BASE_SCHEMA)
    current = committed_runs(spark, archive)
    schema = _data_schema(spark, data, current)
    rows = spark.read.schema(schema).option("basePath", data).parquet(data)
    if run_ids is not None:
        if isinstance(run_ids, DataFrame):
            wanted = run_ids.select(F.col(run_ids.columns[0]).cast("long").alias("run_id")).distinct()
            current = current.join(wanted, "run_id", "left_semi")
        else:
            ids = [int(x) for x in run_ids]
            current = current.where(F.col("run_id").isin(ids))
            rows = rows.where(F.col("run_id").isin(ids))
    out = rows.join(current.select("run_id", "created_ns"), ["run_id", "created_ns"], "left_semi")
    known, stored = BASE_SCHEMA.fieldNames(), schema.fieldNames()
    order = [c for c in known if c in stored] + [c for c in stored if c not in known]
    return out.select(*order)
