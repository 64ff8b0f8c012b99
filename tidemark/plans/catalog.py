"""Catalog and metadata jobs: warehouse setup and listing, file inventory, schema history."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import layouts, merge
from tidemark.operators.changes import valid_changes
from tidemark.plans.members import LOADS
from tidemark.session import run_folder
from tidemark.sources.tables import read_table, scan_parquet, table_path

ACCOUNT_DDL = (
    "account_id BIGINT, _commit BIGINT, _seq BIGINT, holder STRING, gender STRING, dept STRING, city STRING, "
    "income DOUBLE, salary BIGINT, sum_cnt INT, sg_1 INT, sg_2 INT, dt STRING, op_ts TIMESTAMP, note STRING"
)


def setup_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse database and its keyed account table, idempotently.

    Key and merge policy are table properties; the data layout is plain Parquet.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.accounts ({ACCOUNT_DDL}) USING parquet "
        f"TBLPROPERTIES ('primary-key' = 'account_id', 'merge-engine' = 'deduplicate', 'sequence' = '_commit,_seq')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.account_totals (account_id BIGINT, income_sum DOUBLE, change_cnt BIGINT) "
        f"USING parquet TBLPROPERTIES ('primary-key' = 'account_id', 'merge-engine' = 'aggregation')"
    )


def catalog_setup_and_list(spark: SparkSession, root: str) -> DataFrame:
    """Set up the warehouse, load the current account state into it, and list databases,
    tables, their properties and DDL as (object_type, name, detail) rows. The warehouse is dropped again."""
    database = f"tidemark_wh_{uuid.uuid4().hex[:8]}"
    setup_warehouse(spark, database, run_folder(spark, "warehouse"))
    setup_warehouse(spark, database, run_folder(spark, "warehouse"))  # a second run changes nothing
    chg = valid_changes(read_table(spark, root, "account_changes"), "account_id")
    payload = ["holder", "gender", "dept", "city", "income", "salary", "sum_cnt", "sg_1", "sg_2", "dt", "op_ts", "note"]
    merge.last_row(chg, "account_id", payload).write.insertInto(f"{database}.accounts", overwrite=True)
    merge.retracting_sum(chg, "account_id").write.insertInto(f"{database}.account_totals", overwrite=True)
    rows = [("database", d.name, d.locationUri) for d in spark.catalog.listDatabases() if d.name == database]
    for t in spark.catalog.listTables(database):
        name = f"{database}.{t.name}"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if not r["key"].startswith("spark.")}
        rows.append(("table", name, json.dumps(props, sort_keys=True)))
        rows.append(("ddl", name, spark.sql(f"SHOW CREATE TABLE {name}").first()[0]))
        rows.append(("row_count", name, str(spark.table(name).count())))
    spark.sql(f"DROP DATABASE {database} CASCADE")  # made above, under a name of its own
    return spark.createDataFrame(rows, "object_type string, name string, detail string")


def inventory(df: DataFrame, partition: str, key: str) -> DataFrame:
    """Per data file: partition value, rows, bytes and key range."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path"), F.col(partition).alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_metadata.file_size").alias("bytes"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which files make up the day-partitioned person table written by a keyed upsert."""
    from tidemark.schemas import PERSON_FEED

    path = run_folder(spark, "file_inventory")
    layouts.upsert_moving_partition(read_table(spark, root, "person_feed"), path, ["id"], ["dt"], "feed_id")
    return inventory(layouts.read_partitioned(spark, path, PERSON_FEED).select("id", "dt", "_metadata"), "dt", "id")


def store_load(df: DataFrame, table: str, load: int, source: str) -> None:
    """Store one load of a table whose columns may change, and log its schema and row count beside it."""
    stored = Observation()
    df.observe(stored, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{table}/rows/load={load}")
    # Neither the order of columns nor whether they may be null makes a new version.
    columns = json.dumps(sorted((f.name, f.dataType.simpleString()) for f in df.schema))
    entry = [(source, df.schema.json(), columns, len(df.columns), stored.get["rows"])]
    log = df.sparkSession.createDataFrame(entry, LOGGED)
    log.coalesce(1).write.mode("overwrite").parquet(f"{table}/schemas/load={load}")


LOGGED = "source string, schema_json string, columns string, n_columns int, rows bigint"


def schema_versions(spark: SparkSession, table: str) -> DataFrame:
    """The loads of ``table`` that changed its column set or types, read from the log alone."""
    log = spark.read.schema(f"{LOGGED}, load bigint").parquet(f"{table}/schemas")
    w = Window.orderBy("load")  # one row per load
    changed = log.withColumn("prev", F.lag("columns").over(w)).where(~F.col("columns").eqNullSafe(F.col("prev")))
    return changed.select(
        F.row_number().over(w).cast("bigint").alias("schema_id"), "load", "source", "n_columns", "schema_json", "rows"
    )


def schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Schema versions of the member table over its loads: one row per load whose
    column set or types changed."""
    table = run_folder(spark, "schema_history")
    for n, name in enumerate(LOADS, start=1):
        store_load(scan_parquet(spark, table_path(root, name)), table, n, name)
    return schema_versions(spark, table)
