"""Streaming fixed-step means by event time, with a lateness allowance.

A sample counts towards its bucket if it was logged before the bucket closed plus the
allowance; later samples, however late they come, are only counted as dropped.

Each micro-batch appends what it adds to the buckets it touches, one small row per bucket,
and :func:`read_bucket_means` sums these up: one row per bucket at any time. Batches are
committed once (:func:`append_batch_once`), so a restart neither loses nor double counts
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronoframe.functions.time import NS_PER_HOUR, NS_PER_SECOND, bucket_of, bucket_start, timestamp_to_ns
from chronoframe.functions.values import nan_to_null
from chronoframe.sinks.versioned import append_batch_once, query_id, read_batches

PART_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("window_start_ns", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("n_counted", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
    ]
)


def bucket_parts(samples: DataFrame, anchor: int, step_ns: int, allowance_ns: int) -> DataFrame:
    """Sum and counts that ``samples``, free of re-deliveries, add to each bucket."""
    bucket = bucket_of("ts_ns", anchor, step_ns)
    start = bucket_start(bucket, anchor, step_ns)
    counted = timestamp_to_ns("logged_at") < start + F.lit(step_ns + allowance_ns)
    rows = samples.select(
        bucket.alias("bucket"), start.alias("window_start_ns"), counted.alias("counted"), F.when(counted, nan_to_null("value")).alias("v")
    )
    return rows.groupBy("bucket", "window_start_ns").agg(
        F.sum("v").alias("total"),
        F.count("v").alias("n_values"),
        F.count_if("counted").alias("n_counted"),
        F.count_if(~F.col("counted")).alias("n_dropped"),
    )


def start_bucket_means(
    samples: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    system: str,
    variable: str,
    anchor: int,
    step_ns: int = 300 * NS_PER_SECOND,
    allowance_ns: int = NS_PER_HOUR,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the bucket means of one variable at ``sink``.

    ``samples`` is a streaming DataFrame of scalar samples with ``logged_at``.
    Re-deliveries are recognised by ``seq`` over the whole life of the checkpoint: its
    state keeps every number seen, because a bound on it would drop late samples."""
    spark = samples.sparkSession

    def each_batch(batch: DataFrame, epoch: int) -> None:
        append_batch_once(bucket_parts(batch, anchor, step_ns, allowance_ns), sink, epoch, query_id(spark, checkpoint))

    wanted = samples.where((F.col("system") == system) & (F.col("variable") == variable)).dropDuplicates(["seq"])
    writer = wanted.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_bucket_means(spark: SparkSession, sink: str) -> DataFrame:
    """The means so far: one row per bucket that has any sample, counted or dropped.
    ``mean_value`` is null without a counted value."""
    parts = read_batches(spark, sink, PART_SCHEMA)
    sums = parts.groupBy("bucket", "window_start_ns").agg(*[F.sum(c).alias(c) for c in PART_SCHEMA.fieldNames()[2:]])
    return sums.select("bucket", "window_start_ns", F.try_divide("total", "n_values").alias("mean_value"), "n_counted", "n_dropped")
