"""Structured Streaming jobs: stateless maps, watermarked joins, keyed state and timers,
running-sum change feeds and checkpointed copies with restart.

Every job takes streaming DataFrames and returns a streaming DataFrame or a writer;
keyed state lives in Spark's state store and is partitioned by the grouping key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.scalars import prefix_value, upper_case

# ------------------------------------------------------------------ joins


def dedupe_within_watermark(df: DataFrame, ts: str, delay: str, ident: Sequence[str]) -> DataFrame:
    """Event-time watermark, then repeated rows (same identity) once; state expires with the watermark."""
    return df.withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(ident))


def interval_join(
    visits: DataFrame,
    payments: DataFrame,
    key: str = "uid",
    upper_s: int = 300,
    delay: str = "2 hours",
) -> DataFrame:
    """Payments at or after a visit of the same user and at most ``upper_s`` seconds later, both ends inclusive.

    Both sides carry a watermark on ``ts``, so the join state is bounded by the
    time range plus the allowed disorder. A null key never matches. Time is cut into
    slots of ``upper_s``; a payment can only follow a visit of its own or the previous
    slot, so a busy user's rows spread over as many keys as there are slots.
    """
    slot = F.floor(F.unix_seconds("ts") / upper_s)
    v = dedupe_within_watermark(visits, "ts", delay, ["visit_id"])
    v = v.withColumn("slot", F.explode(F.array(slot, slot + 1))).alias("v")
    p = dedupe_within_watermark(payments, "ts", delay, ["payment_id"]).withColumn("slot", slot).alias("p")
    cond = (
        (F.col(f"v.{key}") == F.col(f"p.{key}"))
        & (F.col("v.slot") == F.col("p.slot"))
        & (F.col("p.ts") >= F.col("v.ts"))
        & (F.col("p.ts") <= F.col("v.ts") + F.expr(f"INTERVAL {upper_s} SECONDS"))
    )
    return v.join(p, cond, "inner").select(
        F.col("v.visit_id").alias("visit_id"),
        F.col("p.payment_id").alias("payment_id"),
        F.col(f"v.{key}").alias(key),
        F.col("v.name").alias("name"),
        F.col("p.amount").alias("amount"),
        F.col("v.ts").alias("visit_ts"),
        F.col("p.ts").alias("payment_ts"),
    )


def first_seen(df: DataFrame, key: str) -> DataFrame:
    """Each non-null value of ``key`` once, the first time it appears; the state never expires."""
    return df.where(F.col(key).isNotNull()).select(key).dropDuplicates([key])


# ------------------------------------------------------------------ stateless maps


def even_and_square(lines: DataFrame) -> DataFrame:
    """Even readings and their squares, each output row keeping its input's event time."""
    x = F.col("reading")
    return (
        lines.where(x % 2 == 0)
        .select("line_id", F.posexplode(F.array(x, x * x)).alias("pos", "value"), "ts_ms")
        .select("line_id", F.col("pos").cast("int"), F.col("value").cast("bigint"), "ts_ms")
    )


# ------------------------------------------------------------------ keyed state

PERSON = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("dt", T.StringType()),
    ]
)


def upper_city(people: DataFrame) -> DataFrame:
    """Every record with its city upper-cased; those without a city are unchanged."""
    return people.select(*[upper_case(c).alias(c) if c == "city" else c for c in PERSON.fieldNames()])


def last_upper_city(people: DataFrame) -> DataFrame:
    """Per original city text, the latest record (by feed_id) with its city upper-cased.

    Only one record per city and input task is shuffled, so a city with many records takes no longer.
    """
    upper = F.struct(*[upper_case(c).alias(c) if c == "city" else F.col(c) for c in PERSON.fieldNames()])
    known = people.where(F.col("city").isNotNull()).select(F.col("city").alias("orig_city"), upper.alias("person"))
    return known.groupBy("orig_city").agg(F.max_by("person", F.col("person.feed_id")).alias("person"))


# ------------------------------------------------------------------ timers

TIMER_MESSAGE = "timer due at %d ms"


def prefix_with_timers(lines: DataFrame, key: str, value: str, timer_at_ms: int = 50) -> DataFrame:
    """Per key: emit each value prefixed with 'vx=>' at once, and register a processing-time
    timer at the absolute instant ``timer_at_ms``; when it fires, emit the timer message.

    Registering again after the timer fired arms it again, so every batch of values
    for a key is followed by one timer message. Values are emitted where they are read; only
    the keys of each Arrow batch, once each, move to their timers.
    """
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

    out_schema = T.StructType(
        [T.StructField("__k", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("output", T.StringType())]
    )

    class Timers(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle

        def handleInputRows(self, key, rows, timerValues):
            self.handle.registerTimer(timer_at_ms)
            yield pd.DataFrame({"__k": [], "kind": [], "output": []}, dtype=str)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            fired = expiredTimerInfo.getExpiryTimeInMs()
            yield pd.DataFrame({"__k": [key[0]], "kind": ["timer"], "output": [TIMER_MESSAGE % fired]})

        def close(self) -> None:
            pass

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0).unique()], [key])

    keys = lines.select(key)
    timers = keys.mapInArrow(distinct, keys.schema).groupBy(key).transformWithStateInPandas(
        statefulProcessor=Timers(), outputStructType=out_schema, outputMode="Append", timeMode="ProcessingTime"
    )
    values = lines.select(key, F.lit("value").alias("kind"), prefix_value(value).alias("output"))
    return values.union(timers)


# ------------------------------------------------------------------ running-sum feed


def _running_feed(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total = int(state.get[0]) if state.exists else None
    parts = [pdf for pdf in chunks]
    if not parts:
        return
    pdf = pd.concat(parts).sort_values(["ingest_ts", "payment_id"], kind="stable")
    uids, ids, kinds, sums = [], [], [], []
    for pid, amount in zip(pdf["payment_id"].tolist(), pdf["amount"].tolist()):
        if total is None:
            total = int(amount)
            uids.append(key[0]), ids.append(pid), kinds.append("+I"), sums.append(total)
        else:
            uids += [key[0], key[0]]
            ids += [pid, pid]
            kinds += ["-U", "+U"]
            sums += [total, total + int(amount)]
            total += int(amount)
    state.update((total,))
    yield pd.DataFrame({"uid": uids, "payment_id": ids, "rowkind": kinds, "amount_sum": sums})


def running_sum_feed(payments: DataFrame) -> DataFrame:
    """Streaming form of the payment running-sum feed, in append mode: per payment, '+I'
    for a user's first, else '-U' with the previous total and '+U' with the new one.

    Within a micro-batch a user's payments are applied in (ingest_ts, payment_id)
    order; batches are applied as they come. No payment is too late to count: its id is
    remembered for good, and the running total is the only other state.
    """
    out = T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("payment_id", T.LongType()),
            T.StructField("rowkind", T.StringType()),
            T.StructField("amount_sum", T.LongType()),
        ]
    )
    state = T.StructType([T.StructField("total", T.LongType())])
    clean = (
        payments.dropDuplicates(["payment_id"])
        .where(F.col("uid").isNotNull() & F.col("amount").isNotNull())
        .select("uid", "payment_id", "amount", "ingest_ts")
    )
    return clean.groupBy("uid").applyInPandasWithState(_running_feed, out, state, "append", GroupStateTimeout.NoTimeout)
