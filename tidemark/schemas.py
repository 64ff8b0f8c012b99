"""Declared schemas of the tables the jobs read. Inputs are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNT_CHANGES = T.StructType(
    [
        T.StructField("_seq", T.LongType()),
        T.StructField("_commit", T.LongType()),
        T.StructField("_commit_time", T.TimestampType()),
        T.StructField("rowkind", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("holder", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("salary", T.LongType()),
        T.StructField("sum_cnt", T.IntegerType()),
        T.StructField("sg_1", T.IntegerType()),
        T.StructField("sg_2", T.IntegerType()),
        T.StructField("dt", T.StringType()),
        T.StructField("op_ts", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

CDC_RAW = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("uid", T.LongType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

PERSON_FEED = T.StructType(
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

COUNTER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("reading", T.LongType()),
        T.StructField("csv_values", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("row_key", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
    ]
)

LEDGER_LEGACY = T.StructType([f for f in LEDGER.fields if f.name != "labels"])

# Declared schema per table name; ledger_legacy is the export without labels.
TABLES: dict[str, T.StructType] = {
    "account_changes": ACCOUNT_CHANGES,
    "cdc_raw": CDC_RAW,
    "visits": VISITS,
    "payments": PAYMENTS,
    "person_feed": PERSON_FEED,
    "counter_lines": COUNTER_LINES,
    "ledger_base": LEDGER,
    "ledger_copy": LEDGER,
    "ledger_legacy": LEDGER_LEGACY,
}
