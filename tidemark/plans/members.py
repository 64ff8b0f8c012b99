"""Jobs over successive loads of one member table whose columns and types change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.tables import scan_parquet, table_path

LOADS = [f"member_load_{n}" for n in range(1, 6)]
MEMBER = {"name": "string", "age": "int", "points": "bigint", "city": "string"}


def merge_loads(loads: Sequence[DataFrame], key: str, columns: Mapping[str, str]) -> DataFrame:
    """One row per key with the latest value that is not null of each column, and its ``last_load``.

    Loads are matched by column name and widened to the given types. A load without a
    column changes nothing in it.
    """
    merged = None
    for number, load in enumerate(loads, start=1):
        known = [F.col(c).cast(t).alias(c) if c in load.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        rows = load.select(key, F.lit(number).alias("load"), *known)
        merged = rows if merged is None else merged.unionByName(rows)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("load", c))).getField(c).alias(c) for c in columns]
    return merged.groupBy(key).agg(*latest, F.max("load").alias("last_load"))


def merge_changing_loads(spark: SparkSession, root: str) -> DataFrame:
    """The member table after all loads, written and read back."""
    loads = [scan_parquet(spark, table_path(root, name)) for name in LOADS]
    path = run_folder(spark, "merge_changing_loads")
    merged = merge_loads(loads, "member_id", MEMBER)
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


_ALL = " UNION ALL BY NAME ".join(f"SELECT *, {n} AS load FROM {name}" for n, name in enumerate(LOADS, start=1))
MERGE_CHANGING_LOADS_SQL = f"""
SELECT member_id, {", ".join(f"arg_max({c}, load) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MEMBER)},
  CAST(max(load) AS INTEGER) AS last_load
FROM ({_ALL}) GROUP BY member_id
"""
