"""Jobs over landed change events of the ``storedb`` source database (``cdc_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import CDC_RAW
from tidemark.session import run_folder
from tidemark.sources import cdc
from tidemark.sources.tables import read_table
from tidemark.streaming.loads import KeyedRows, follow, land

PRODUCTS_TOPIC = "storesrv.storedb.products"
STOCK_TOPIC = "storesrv.storedb.stock_levels"


def _changes(spark: SparkSession, root: str, topic: str, image: T.StructType, quarantine_to: str) -> DataFrame:
    raw = read_table(spark, root, "cdc_raw").where(F.col("topic") == topic)
    parsed = cdc.parse(raw, image)
    cdc.quarantined(parsed).write.mode("overwrite").parquet(quarantine_to)
    return cdc.change_rows(cdc.events(parsed), image)


def cdc_products_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Product change events decoded into ordered change rows, one per image."""
    quarantine_to = f"{run_folder(spark, 'cdc_products_changelog')}/quarantine"
    return _changes(spark, root, PRODUCTS_TOPIC, cdc.PRODUCT, quarantine_to)


def _mirror(spark: SparkSession, root: str, topic: str, image: T.StructType, job: str) -> DataFrame:
    out = run_folder(spark, job)
    rows = _changes(spark, root, topic, image, quarantine_to=f"{out}/quarantine")
    table = cdc.mirror(rows, image)
    table.repartition("id").write.mode("overwrite").parquet(f"{out}/mirror")
    return spark.read.schema(image).parquet(f"{out}/mirror")


def cdc_products_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Typed mirror of the source products table, from the earliest landed event."""
    return _mirror(spark, root, PRODUCTS_TOPIC, cdc.PRODUCT, "cdc_products_mirror")


def cdc_stock_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Typed mirror of the source stock_levels table, under the same event rules."""
    return _mirror(spark, root, STOCK_TOPIC, cdc.STOCK_LEVEL, "cdc_stock_mirror")


def follow_products(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """The last known state of every product ever seen, from all events landed so far.

    Of each id the change row latest in the source's order is kept, deletions included, so an event
    that lands late never revives a product. Calling it again goes on with the events that landed
    since.
    """
    state = "file: string, pos: bigint, row: int, after: boolean, rowkind: string, name: string, description: string, weight: decimal(10,3)"
    known = KeyedRows(spark, f"{out}/products", ["id"], {"last": F.max("last")}, f"id int, last struct<{state}>")

    def apply(rows: DataFrame, batch: int, load: int) -> None:
        parsed = cdc.parse(rows, cdc.PRODUCT)
        cdc.quarantined(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch}")
        changed = cdc.change_rows(cdc.events(parsed), cdc.PRODUCT).withColumn("after", F.col("image") == "after")
        last = F.max(F.struct("file", "pos", "row", "after", "rowkind", "name", "description", "weight"))
        known.keep(batch, changed.groupBy("id").agg(last.alias("last")))

    follow(spark, landed, "log_offset bigint, topic string, payload string", f"{out}/checkpoint", apply)
    values = ["name", "description", "weight", "file", "pos", "row"]
    return known.now().select("id", F.col("last.rowkind").isin("-U", "-D").alias("deleted"), *[f"last.{c}" for c in values])


def land_events(raw: DataFrame, path: str) -> list[int]:
    """Land change events as one load per week."""
    week = F.floor(F.unix_seconds("landed_at") / (7 * 86400))
    return land(raw.select(*[f.name for f in CDC_RAW.fields]), week, path)


def cdc_products_with_deleted(spark: SparkSession, root: str) -> DataFrame:
    """All products, those deleted marked as such, mirrored from a stream of their change events."""
    out = run_folder(spark, "cdc_products_with_deleted")
    land_events(read_table(spark, root, "cdc_raw").where(F.col("topic") == PRODUCTS_TOPIC), f"{out}/landed")
    return follow_products(spark, f"{out}/landed", out)


def stock_changes_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Every stock change with its product's name and weight at that moment.

    A product's changes are looked up inside the log file of the stock change first, and then at the
    end of the last file before that has any, so a busy product is never sorted in one task.
    """
    out = run_folder(spark, "stock_changes_with_product")
    raw = read_table(spark, root, "cdc_raw").where(F.col("topic") == STOCK_TOPIC)
    parsed = cdc.parse(raw, cdc.STOCK_LEVEL)
    cdc.quarantined(parsed).write.parquet(f"{out}/stock_quarantine")
    stock = cdc.events(parsed).where("op <> 'd'").select(*cdc.EVENT_ORDER, "after.*")
    changed = _changes(spark, root, PRODUCTS_TOPIC, cdc.PRODUCT, f"{out}/product_quarantine")
    states = changed.select(
        F.col("id").alias("product_id"), *cdc.EVENT_ORDER, F.when(F.col("image") == "before", 0).otherwise(1).alias("turn"),
        F.struct(F.col("rowkind").isin("+I", "+U").alias("known"), "name", "weight").alias("state"),
    )
    rows = states.unionByName(stock.withColumn("turn", F.lit(2)).withColumn("stock", F.struct("id", "warehouse", "qty")), True)
    inside = Window.partitionBy("product_id", "file").orderBy("pos", "row", "turn")
    rows = rows.withColumn("inside", F.last("state", ignorenulls=True).over(inside)).where("turn = 2").drop("state")
    ends = states.groupBy("product_id", "file").agg(F.max(F.struct("pos", "row", "turn", "state"))["state"].alias("end"))
    files = rows.select("product_id", "file").distinct().join(ends, ["product_id", "file"], "full_outer")
    earlier = Window.partitionBy("product_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.last("end", ignorenulls=True).over(earlier)).drop("end")
    rows = rows.join(files, ["product_id", "file"], "left")
    state = F.coalesce("inside", "before")
    known = F.coalesce(state["known"], F.lit(False))
    return rows.select(
        *cdc.EVENT_ORDER, "stock.id", "product_id", "stock.warehouse", "stock.qty", known.alias("product_known"),
        F.when(known, state["name"]).alias("product_name"), F.when(known, state["weight"]).alias("product_weight"),
    )


def cdc_route_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw events of every captured storedb table, written to one folder per table."""
    out = run_folder(spark, "cdc_route_by_table")
    routed, bad = cdc.route(read_table(spark, root, "cdc_raw"), "storedb", ".*")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    routed.write.mode("overwrite").partitionBy("source_table").parquet(f"{out}/routed")
    schema = "log_offset bigint, op string, payload string, source_table string"
    return spark.read.schema(schema).parquet(f"{out}/routed").select("source_table", "log_offset", "op", "payload")


def stock_weight_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """What each warehouse holds now: stock rows, pieces, total weight and rows of unknown products.

    Stock is summed per warehouse and product before it meets the products, so neither a large
    warehouse nor a common product gathers its rows in one task.
    """
    held = cdc_stock_mirror(spark, root).groupBy("warehouse", "product_id")
    held = held.agg(F.count("*").alias("n"), F.sum("qty").alias("qty"))
    products = cdc_products_mirror(spark, root).select(F.col("id").alias("product_id"), "weight", F.lit(True).alias("known"))
    weight = F.col("qty").cast("decimal(19,0)") * F.col("weight")
    return (
        held.join(products, "product_id", "left")
        .groupBy("warehouse")
        .agg(
            F.sum("n").alias("stock_rows"),
            F.sum("qty").alias("pieces"),
            F.sum(weight).cast("decimal(38,3)").alias("total_weight"),
            F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown_products"),
        )
    )
