"""Jobs over device lines (``counter_lines``): per-row maps, list parsing and flat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import scalars
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def increment_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reading plus one."""
    lines = read_table(spark, root, "counter_lines")
    return lines.select("line_id", scalars.increment("reading").alias("reading_plus_one"))


INCREMENT_READINGS_SQL = "SELECT line_id, reading + 1 AS reading_plus_one FROM counter_lines"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed ``total`` and whether every token parsed (``valid``)."""
    total, valid = scalars.delimited_sum("csv_values")
    return lines.select("line_id", "csv_values", total.alias("total"), valid.alias("valid"))


def delimited_sum_lines(spark: SparkSession, root: str) -> DataFrame:
    """One sum per comma-separated integer list; lines that do not parse are written to a quarantine folder."""
    return sum_lines(read_table(spark, root, "counter_lines"), f"{run_folder(spark, 'delimited_sum_lines')}/quarantine")


def sum_lines(lines: DataFrame, quarantine_to: str) -> DataFrame:
    """Sums of the lines that parse; the others go to ``quarantine_to`` with their text."""
    parsed = parse_lines(lines)
    parsed.where(~F.col("valid")).select("line_id", "csv_values").write.parquet(quarantine_to)
    return parsed.where("valid").select("line_id", "total")
