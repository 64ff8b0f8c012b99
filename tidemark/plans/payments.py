"""Jobs over the payment stream (``payments``): running-sum change feed and per-user totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import feeds
from tidemark.schemas import PAYMENTS
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.streaming.loads import KeyedRows, follow, land, outcome


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments once each (copies share ``payment_id``), with a user."""
    return read_table(spark, root, "payments").dropDuplicates(["payment_id"]).where(F.col("uid").isNotNull())


def feed_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each payment retracts the user's previous total and adds the new one.

    Ordered per user by (ingest_ts, payment_id); the per-user scan is split by the
    hour of ``ingest_ts`` so a user holding a large share of payments spreads over
    many tasks.
    """
    return _running_sum(clean_payments(spark, root).where(F.col("amount").isNotNull()))


def _running_sum(pay: DataFrame) -> DataFrame:
    pay = pay.select("uid", "payment_id", "ingest_ts", F.col("amount").cast("bigint").alias("amount"))
    return feeds.running_sum_feed(
        pay, "uid", "payment_id", ["ingest_ts", "payment_id"], "amount", F.date_trunc("hour", "ingest_ts"), out="amount_sum"
    ).select("uid", "payment_id", "rowkind", "amount_sum")


_LANDED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS.fields)


def _day(ts: str) -> Column:
    """Days since 1970 in UTC."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def _day_name(day: Column) -> Column:
    return F.date_from_unix_date(day).cast("string")


def land_payments(pay: DataFrame, path: str) -> list[int]:
    """Land payments as one load per day of arrival."""
    return land(pay.select(*PAYMENTS.fieldNames()), _day("ingest_ts"), path)


def follow_running_sum(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """The running-sum feed of all payments landed so far, made load by load in append mode.

    Of every user only the total is kept. It enters the next load as if it were one earlier payment.
    """
    kept = KeyedRows(spark, f"{out}/totals", ["uid"], {"amount": F.sum("amount")}, "uid bigint, amount bigint")

    def apply(rows: DataFrame, batch: int, load: int) -> None:
        pay = rows.dropDuplicates(["payment_id"]).where(F.col("uid").isNotNull() & F.col("amount").isNotNull())
        kept.keep(batch, pay.groupBy("uid").agg(F.sum(F.col("amount").cast("bigint")).alias("amount")))
        known = kept.before(batch, of=pay).withColumn("ingest_ts", F.timestamp_seconds(F.lit(0)))
        feed = _running_sum(pay.unionByName(known, allowMissingColumns=True)).where(F.col("payment_id").isNotNull())
        feed.write.mode("overwrite").parquet(f"{out}/feed/batch={batch}")

    follow(spark, landed, _LANDED, f"{out}/checkpoint", apply)
    return outcome(spark, f"{out}/feed", "uid bigint, payment_id bigint, rowkind string, amount_sum bigint")


FEED_RUNNING_SUM_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE uid IS NOT NULL AND amount IS NOT NULL)
, r AS (SELECT uid, payment_id, amount,
    sum(amount) OVER (PARTITION BY uid ORDER BY ingest_ts, payment_id ROWS UNBOUNDED PRECEDING) AS s,
    row_number() OVER (PARTITION BY uid ORDER BY ingest_ts, payment_id) AS n FROM p)
SELECT uid, payment_id, '+I' AS rowkind, CAST(s AS BIGINT) AS amount_sum FROM r WHERE n = 1
UNION ALL SELECT uid, payment_id, '-U', CAST(s - amount AS BIGINT) FROM r WHERE n > 1
UNION ALL SELECT uid, payment_id, '+U', CAST(s AS BIGINT) FROM r WHERE n > 1
"""


def payment_total_by_uid(spark: SparkSession, root: str) -> DataFrame:
    """Sum of payment amounts and number of payments per user."""
    return clean_payments(spark, root).groupBy("uid").agg(
        F.sum(F.col("amount").cast("bigint")).alias("amount_sum"), F.count(F.lit(1)).alias("n_payments")
    )


PAYMENT_TOTAL_BY_UID_SQL = """
SELECT uid, CAST(sum(amount) AS BIGINT) AS amount_sum, CAST(count(*) AS BIGINT) AS n_payments
FROM (SELECT DISTINCT * FROM payments WHERE uid IS NOT NULL) GROUP BY uid
"""


def follow_payment_days(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Every daily total that a load changed, for all loads landed so far.

    Each load's own sums are stored, and totals are the sum of those up to it, so a load that is
    repeated counts once.
    """
    sums = {"payments": F.sum("payments"), "amount": F.sum("amount")}
    group = ["day", "currency"]
    stored = KeyedRows(spark, f"{out}/totals", group, sums, "day string, currency string, payments bigint, amount bigint")

    def apply(rows: DataFrame, batch: int, load: int) -> None:
        pay = rows.dropDuplicates(["payment_id"]).where(F.col("amount").isNotNull())
        pay = pay.groupBy(_day_name(_day("ts")).alias("day"), "currency")
        new = pay.agg(F.count("*").alias("payments"), F.sum(F.col("amount").cast("bigint")).alias("amount"))
        stored.keep(batch, new)
        now = stored.before(batch + 1, of=new).alias("now")
        both = new.alias("new").join(now, [F.col(f"new.{c}").eqNullSafe(F.col(f"now.{c}")) for c in group])
        both = both.select(
            _day_name(F.lit(load).cast("int")).alias("load"), "now.day", "now.currency", F.col("new.payments").alias("new_payments"),
            F.col("new.amount").alias("new_amount"), "now.payments", "now.amount",
        )
        both.write.mode("overwrite").parquet(f"{out}/changed/batch={batch}")

    follow(spark, landed, _LANDED, f"{out}/checkpoint", apply)
    counts = "new_payments bigint, new_amount bigint, payments bigint, amount bigint"
    return outcome(spark, f"{out}/changed", f"load string, day string, currency string, {counts}")


def restate_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored payment totals per day and currency, brought up to date with each day's arrivals."""
    out = run_folder(spark, "restate_payment_days")
    land_payments(read_table(spark, root, "payments"), f"{out}/landed")
    return follow_payment_days(spark, f"{out}/landed", out)


RESTATE_PAYMENT_DAYS_SQL = """
WITH p AS (
  SELECT strftime(timezone('UTC', ingest_ts), '%Y-%m-%d') AS load, strftime(timezone('UTC', ts), '%Y-%m-%d') AS day, currency, amount
  FROM (SELECT DISTINCT * FROM payments WHERE amount IS NOT NULL))
, n AS (SELECT load, day, currency, count(*) AS new_payments, CAST(sum(amount) AS BIGINT) AS new_amount FROM p GROUP BY ALL)
SELECT *, CAST(sum(new_payments) OVER w AS BIGINT) AS payments, CAST(sum(new_amount) OVER w AS BIGINT) AS amount
FROM n WINDOW w AS (PARTITION BY day, currency ORDER BY load)
"""

#: Seconds after a visit in which a payment is credited to it.
CREDIT_SECONDS = 300


def payment_credit_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Visits per page, and the payments that followed them within five minutes.

    A payment's last visit lies in its own five-minute slot or the one before, so a busy user's rows
    are sorted slot by slot, and no pairs of visits and payments are made.
    """
    visits = read_table(spark, root, "visits").dropDuplicates(["visit_id"]).select("visit_id", "ts", "uid", "page")
    slot = F.floor(F.unix_seconds("ts") / CREDIT_SECONDS).alias("slot")
    seen = visits.where(F.col("uid").isNotNull()).select("uid", "ts", slot, F.struct("ts", "visit_id").alias("visit"))
    paid = clean_payments(spark, root).where("amount > 0").select("uid", "ts", slot, F.lit(True).alias("paid"))
    order = Window.partitionBy("uid", "slot").orderBy("ts", F.col("paid").isNotNull(), "visit.visit_id")
    rows = seen.unionByName(paid, allowMissingColumns=True).withColumn("inside", F.last("visit", ignorenulls=True).over(order))
    before = seen.groupBy("uid", (F.col("slot") + 1).alias("slot")).agg(F.max("visit").alias("before"))
    credited = rows.where("paid").join(before, ["uid", "slot"], "left").select("ts", F.coalesce("inside", "before").alias("visit"))
    credited = credited.where(F.col("ts") <= F.col("visit.ts") + F.expr(f"INTERVAL {CREDIT_SECONDS} SECONDS"))
    credited = credited.groupBy(F.col("visit.visit_id").alias("visit_id")).agg(F.count("*").alias("n"))
    return visits.join(credited, "visit_id", "left").groupBy("page").agg(
        F.count("*").alias("visits"), F.count("n").alias("paying_visits"), F.coalesce(F.sum("n"), F.lit(0)).alias("payments")
    )


PAYMENT_CREDIT_BY_PAGE_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits)
, c AS (
  SELECT arg_max(v.visit_id, (v.ts, v.visit_id)) AS visit_id
  FROM (SELECT DISTINCT * FROM payments WHERE amount > 0) p JOIN v ON p.uid = v.uid AND p.ts BETWEEN v.ts AND v.ts + INTERVAL 5 MINUTE
  GROUP BY payment_id)
, n AS (SELECT visit_id, count(*) AS n FROM c GROUP BY visit_id)
SELECT page, count(*) AS visits, count(n) AS paying_visits, CAST(coalesce(sum(n), 0) AS BIGINT) AS payments
FROM v LEFT JOIN n USING (visit_id) GROUP BY page
"""
