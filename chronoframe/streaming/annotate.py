"""Tagging streamed measurements with the facility state as samples arrive.

Every micro-batch lands its state samples, then tags each new measurement
sample with the latest state at or before its instant among all states landed
so far (an as-of lookup through :func:`chronoframe.operators.asof.state_at`).
A state logged later than a measurement it precedes in time cannot reach that
measurement: the stream tags with what was known on arrival.

Outputs are appended once per micro-batch (:func:`append_batch_once`), so a
batch replayed after a restart adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronoframe.operators.align import WideColumn, selection
from chronoframe.operators.asof import state_at
from chronoframe.sinks.versioned import append_batch_once, query_id, read_batches
from chronoframe.streaming.archive import LANDED_SCHEMA

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ns", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def start_state_annotation(
    spark: SparkSession,
    samples: DataFrame,
    measurement: WideColumn,
    states: Sequence[WideColumn],
    landing: str,
    sink: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start tagging ``measurement`` samples with ``states``. ``samples`` is a
    streaming frame in the landed layout of :mod:`chronoframe.streaming.archive`."""
    states = list(states)
    # state keeps every number seen, so that a re-delivery in a later batch isn't written again
    wanted = samples.where(selection([measurement, *states])).dropDuplicates(["seq", "system", "variable"])

    def each_batch(batch: DataFrame, epoch: int) -> None:
        query = query_id(spark, checkpoint)
        append_batch_once(batch.where(selection(states)), landing, epoch, query)
        landed = read_batches(spark, landing, LANDED_SCHEMA)
        rows = (
            batch.where(selection([measurement]))
            .select("seq", "ts_ns", F.col(measurement.value_col).alias(measurement.name))
        )
        tags = state_at(rows, landed, states)
        append_batch_once(rows.join(tags, "ts_ns", "left"), sink, epoch, query)

    writer = wanted.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_annotated(spark: SparkSession, sink: str, measurement: WideColumn, states: Sequence[WideColumn]) -> DataFrame:
    """Everything the annotation stream has written to ``sink``."""
    types = {"double": T.DoubleType(), "long": T.LongType(), "string": T.StringType()}
    schema = T.StructType(
        [
            T.StructField("ts_ns", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField(measurement.name, types[measurement.kind]),
            *[T.StructField(s.name, types[s.kind]) for s in states],
        ]
    )
    return read_batches(spark, sink, schema)
