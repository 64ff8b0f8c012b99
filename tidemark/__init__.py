"""tidemark: keyed change data on Spark.

Merge change rows into current state, derive change feeds, query table history,
ingest landed CDC events, run stateful streams and compare datasets, all as
ordinary DataFrame, Spark SQL and Structured Streaming jobs.

Subpackages:
    sources    readers with declared schemas, Avro/CSV scans, generated sources, CDC decoding
    operators  DataFrame -> DataFrame building blocks (merges, feeds, history, layouts, comparison)
    functions  column expressions used by the jobs
    streaming  Structured Streaming jobs and a bounded runner for them
    plans      ready-made jobs of the form job(spark, root) over a folder of tables
"""

__version__ = "0.1.0"
