"""Landed database change events: decode, validate, deduplicate and turn into change rows.

Each landed row holds one JSON envelope ``{before, after, source, op, ts_ms}`` as text.
Envelopes are parsed with a declared schema (never inferred). Tombstones (null
payloads) are skipped; payloads that do not parse, carry an unknown ``op`` or lack
the image their ``op`` needs are quarantined. One source event is identified by
``(source.file, source.pos, source.row)``; redeliveries of it collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPS = ("c", "r", "u", "d")  # create, snapshot read, update, delete
EVENT_ORDER = ("file", "pos", "row")

SOURCE = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("weight", T.DecimalType(10, 3)),
    ]
)

STOCK_LEVEL = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("qty", T.IntegerType()),
    ]
)

CORRUPT = "_corrupt"


def envelope(image: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("source", SOURCE),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )


def is_one_object(payload: str) -> Column:
    """Whether the text is one JSON value and nothing after it, which a plain parse would ignore."""
    listed = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), "array<struct<op: string>>")
    return F.coalesce(F.size(listed) == 1, F.lit(False))


def parse(raw: DataFrame, image: T.StructType) -> DataFrame:
    """Non-tombstone rows with their parsed envelope ``e`` and a ``problem`` (null when sound)."""
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = raw.where(F.col("payload").isNotNull()).withColumn("e", F.from_json("payload", envelope(image), opts))
    e = F.col("e")
    op = e.getField("op")
    needs_before = op.isin("u", "d")
    needs_after = op.isin("c", "r", "u")
    src = e.getField("source")
    problem = (
        F.when(e.getField(CORRUPT).isNotNull() | ~is_one_object("payload"), F.lit("unparseable payload"))
        .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown op"))
        .when(needs_before & e.getField("before").isNull(), F.lit("missing before image"))
        .when(needs_after & e.getField("after").isNull(), F.lit("missing after image"))
        .when(src.isNull() | src.getField("file").isNull() | src.getField("pos").isNull() | src.getField("row").isNull(), F.lit("missing source position"))
    )
    return parsed.withColumn("problem", problem)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("problem").isNotNull()).select("log_offset", "topic", "payload", "problem")


def events(parsed: DataFrame) -> DataFrame:
    """Sound events, one per source event, with their position columns lifted out."""
    src = F.col("e.source")
    sound = parsed.where(F.col("problem").isNull()).select(
        src.getField("file").alias("file"),
        src.getField("pos").alias("pos"),
        src.getField("row").alias("row"),
        F.col("e.op").alias("op"),
        F.col("e.before").alias("before"),
        F.col("e.after").alias("after"),
        F.col("e.ts_ms").alias("ts_ms"),
    )
    return sound.dropDuplicates(list(EVENT_ORDER))


def _image(image: str, kind: str | Column, row: Column, cols: list[str]) -> Column:
    k = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(F.lit(image).alias("image"), k.alias("rowkind"), *[row.getField(c).alias(c) for c in cols])


def change_rows(ev: DataFrame, image: T.StructType, key: str = "id") -> DataFrame:
    """One change row per image: c and r give '+I' of after; d gives '-D' of before;
    u gives '-U' of before and '+U' of after, or '-D' and '+I' when the key changed."""
    cols = image.fieldNames()
    before, after, op = F.col("before"), F.col("after"), F.col("op")
    key_changed = ~before.getField(key).eqNullSafe(after.getField(key))
    rows = (
        F.when(op.isin("c", "r"), F.array(_image("after", "+I", after, cols)))
        .when(op == "d", F.array(_image("before", "-D", before, cols)))
        .when(
            op == "u",
            F.array(
                _image("before", F.when(key_changed, "-D").otherwise("-U"), before, cols),
                _image("after", F.when(key_changed, "+I").otherwise("+U"), after, cols),
            ),
        )
    )
    return ev.select(*EVENT_ORDER, F.inline(rows), "ts_ms")


def mirror(rows: DataFrame, image: T.StructType, key: str = "id") -> DataFrame:
    """Keyed mirror: per key the last change row in event order decides (before image first);
    a retraction there means the key is absent."""
    cols = [c for c in image.fieldNames() if c != key]
    ordered = rows.withColumn("__img", F.when(F.col("image") == "before", 0).otherwise(1))
    packed = F.struct(*[F.col(o) for o in (*EVENT_ORDER, "__img")], F.col("rowkind"), *[F.col(c) for c in cols])
    last = ordered.groupBy(key).agg(F.max(packed).alias("w"))
    return last.where(F.col("w.rowkind").isin("+I", "+U")).select(key, *[F.col(f"w.{c}").alias(c) for c in cols])


def route(raw: DataFrame, database: str, table_pattern: str) -> tuple[DataFrame, DataFrame]:
    """(routed, quarantined): raw events of ``database`` whose table name fully matches
    ``table_pattern``, with the table name beside the untouched payload. Redeliveries
    are kept; tombstones are skipped."""
    schema = T.StructType(
        [
            T.StructField("source", T.StructType([T.StructField("db", T.StringType()), T.StructField("table", T.StringType())])),
            T.StructField("op", T.StringType()),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )
    parsed = raw.where(F.col("payload").isNotNull()).withColumn(
        "e", F.from_json("payload", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    )
    bad = F.col(f"e.{CORRUPT}").isNotNull() | ~is_one_object("payload") | F.col("e.source.db").isNull() | F.col("e.source.table").isNull()
    good = parsed.where(~bad)
    full = f"^(?:{table_pattern})\\z"
    routed = good.where((F.col("e.source.db") == database) & F.col("e.source.table").rlike(full)).select(
        F.col("e.source.table").alias("source_table"), "log_offset", F.col("e.op").alias("op"), "payload"
    )
    return routed, parsed.where(bad).select("log_offset", "topic", "payload")
