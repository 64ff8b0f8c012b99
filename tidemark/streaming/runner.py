"""Run a Structured Streaming query over everything available, then stop.

Jobs are written as ordinary ``readStream -> transform -> writeStream`` queries with a
checkpoint, so they can also run continuously; ``drain`` runs one to the end of the
currently available input (``availableNow``), however long that takes, unless a
timeout is given.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed stream starts with the RocksDB state store, which keyed state
    with timers and several state variables needs; the session setting is restored after."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def drain(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with an available-now trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()


def drain_with_timers(writer: DataStreamWriter, timeout_s: float | None = None, interval: str = "1 second") -> None:
    """Run a stream with processing-time timers until its input is drained and the
    timers armed by that input have fired, then stop it.

    Timer-driven queries keep scheduling batches, so an available-now trigger never
    ends for them; this polls the query's progress instead.
    """
    query = writer.trigger(processingTime=interval).start()
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    try:
        idle_after_data = 0
        seen_data = False
        last_batch = -1
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            progress = query.lastProgress
            if progress and progress["batchId"] != last_batch:
                last_batch = progress["batchId"]
                if progress["numInputRows"] > 0:
                    seen_data, idle_after_data = True, 0
                elif seen_data:
                    idle_after_data += 1
            if seen_data and idle_after_data >= 2 and not query.status["isDataAvailable"]:
                return
            time.sleep(0.2)
        raise TimeoutError(f"stream {query.name or query.id} did not settle in {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()


def to_files(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> DataStreamWriter:
    """Append-mode Parquet file sink: exactly-once through its own commit log."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Committed output of a file sink (files listed in its commit log only)."""
    return spark.read.schema(schema).parquet(path)
