"""Readers for table folders: declared-schema Parquet, Avro, CSV and labelled multi-path scans."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import TABLES

# Spark's built-in Avro data source, addressed by class name so that no short-name
# registration is needed on the classpath.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a table with its declared schema (never inferred)."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``, stored as one Parquet file or as a folder of them."""
    reader = spark.readStream.schema(schema or TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream over a plain path has to be a folder; a pattern may match a single file as well.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema embedded in its files."""
    return spark.read.parquet(path)


def scan_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every record of Avro container files, with or without a ``.avro`` extension."""
    reader = spark.read.format(AVRO).option("ignoreExtension", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless CSV read with an explicit schema."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def _readable(spark: SparkSession, path: str) -> DataFrame | None:
    """Open ``path`` as Parquet when it is named so, else as Avro; None if it cannot be read."""
    try:
        if path.rstrip("/").endswith(".parquet"):
            return scan_parquet(spark, path)
        return scan_avro(spark, path)
    except (PySparkException, Py4JJavaError):  # missing, empty and corrupt paths are reported by the caller, not raised
        return None


def scan_many(
    spark: SparkSession, paths: dict[str, str], columns: Iterable[str] | None = None
) -> tuple[DataFrame | None, list[str]]:
    """Read several datasets, each with its own schema, labelled by dataset name.

    Returns the union of the readable datasets (a ``dataset`` column first, then
    the union of their columns by name, missing ones null) and the list of
    dataset names whose path could not be read.
    """
    frames: list[DataFrame] = []
    unreadable: list[str] = []
    for label, path in paths.items():
        df = _readable(spark, path)
        if df is None:
            unreadable.append(label)
            continue
        frames.append(df.select(F.lit(label).alias("dataset"), *df.columns))
    if not frames:
        return None, unreadable
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    if columns is not None:
        out = out.select("dataset", *columns)
    return out, unreadable
