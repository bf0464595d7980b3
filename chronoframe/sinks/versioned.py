"""Append-only Parquet outputs that can be replaced without deleting anything.

Plain Parquet has no transactions, and a job must never delete a folder it was
handed. So every write goes to a fresh folder, and a small commit log written
*after* the data records which write is current. Readers follow the log: a
write that died half-way was never committed and stays invisible, and a rerun
replaces the output by committing a newer write.

Two layouts use this:

* :func:`write_version` / :func:`read_current` - the whole table is replaced on
  each run (ingestion jobs);
* the run archive (:mod:`chronoframe.sinks.archive`) commits one generation per
  run, so single runs can be replaced.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "_versions"

_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    Only a session inside one process may name none: it gets a fresh temporary
    folder. On a cluster every machine would write to its own disk, so there the
    setting is required.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronoframe-"))
        d = sc.getCheckpointDir()
    return d


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared scratch folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared scratch folder and read it back, so that
    later steps that use it more than once neither repeat its work nor depend on an executor."""
    path = fresh_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    return _exists(spark, path)


def write_version(
    df: DataFrame,
    root: str,
    *,
    partition_by: Sequence[str] = (),
    version: Optional[str] = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    The data lands in ``root/version=<v>``, a folder that did not exist before;
    only when that write has finished is ``v`` appended to the commit log.
    """
    spark = df.sparkSession
    v = version or f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(root, f"version={v}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    log = spark.createDataFrame([(v, time.time_ns())], _VERSION_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(os.path.join(root, VERSIONS))
    return v


def current_version(spark: SparkSession, root: str) -> Optional[str]:
    """The newest committed version at ``root`` (None when nothing is committed)."""
    log_path = os.path.join(root, VERSIONS)
    if not _exists(spark, log_path):
        return None
    row = (
        spark.read.schema(_VERSION_SCHEMA)
        .parquet(log_path)
        .orderBy(F.desc("committed_ns"), F.desc("version"))
        .select("version")
        .first()
    )
    return None if row is None else row["version"]


def is_committed(spark: SparkSession, root: str, prefix: str) -> bool:
    """Whether a version whose name starts with ``prefix`` has been committed at ``root``."""
    log_path = os.path.join(root, VERSIONS)
    if not path_exists(spark, log_path):
        return False
    log = spark.read.schema(_VERSION_SCHEMA).parquet(log_path)
    return not log.where(F.col("version").startswith(prefix)).isEmpty()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint across restarts. Batch
    numbers start again with every new checkpoint, so they name a batch only with it."""
    return spark.read.schema("id string").json(os.path.join(checkpoint, "metadata")).first()["id"]


BATCHES = "batches"
_BATCH_SCHEMA = T.StructType(
    [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()), T.StructField("query", T.StringType())]
)


def append_batch_once(df: DataFrame, root: str, epoch: int, query: str) -> bool:
    """Append the output of micro-batch ``epoch`` of the streaming query ``query`` to
    the table at ``root`` unless that batch was already committed (a replay after a
    restart). Returns whether anything was written.

    Each attempt writes its own folder and is committed afterwards, so a failed
    attempt leaves nothing visible and a replayed epoch is never added twice.
    """
    spark = df.sparkSession
    log_path = os.path.join(root, "_batches")
    if path_exists(spark, log_path):
        done = spark.read.schema(_BATCH_SCHEMA).parquet(log_path).where((F.col("epoch") == epoch) & (F.col("query") == query))
        if not done.isEmpty():
            return False
    attempt = uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(os.path.join(root, BATCHES, f"epoch={epoch}", f"attempt={attempt}"))
    spark.createDataFrame([(epoch, attempt, query)], _BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed micro-batch appended with :func:`append_batch_once`
    (the first committed attempt of each epoch); empty when nothing is committed."""
    log_path = os.path.join(root, "_batches")
    data = os.path.join(root, BATCHES)
    if not path_exists(spark, log_path) or not path_exists(spark, data):
        return spark.createDataFrame([], schema)
    commits = (
        spark.read.schema(_BATCH_SCHEMA).parquet(log_path).groupBy("query", "epoch").agg(F.min("attempt").alias("attempt"))
    )
    full = T.StructType(list(schema.fields) + [_BATCH_SCHEMA["epoch"], _BATCH_SCHEMA["attempt"]])
    rows = spark.read.schema(full).option("basePath", data).parquet(data)
    return rows.join(commits, ["epoch", "attempt"], "left_semi").select(*schema.fieldNames())


def read_current(spark: SparkSession, root: str, schema: Optional[T.StructType] = None) -> DataFrame:
    """The committed current version of the table at ``root``."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(root, f"version={v}"))
