"""Catalog setup, file inventory and schema history."""

from __future__ import annotations

from tidemark.plans import catalog, persons
from tidemark.session import run_folder


def test_catalog_setup_and_list(spark, odd):
    before = spark.catalog.listDatabases()
    rows = catalog.catalog_setup_and_list(spark, odd).collect()
    kinds = {r["object_type"] for r in rows}
    assert kinds == {"database", "table", "ddl", "row_count"}
    props = [r["detail"] for r in rows if r["object_type"] == "table"]
    assert any('"primary-key": "account_id"' in p for p in props)
    live = [int(r["detail"]) for r in rows if r["object_type"] == "row_count" and r["name"].endswith(".accounts")][0]
    from tidemark.plans import accounts

    assert live == accounts.count_live_accounts(spark, odd).first()[0]
    assert spark.catalog.listDatabases() == before


def test_file_inventory_covers_every_row(spark, odd):
    inv = catalog.file_inventory(spark, odd)
    total = inv.agg({"rows": "sum"}).first()[0]
    assert total == persons.upsert_moving_partition(spark, odd).count()
    assert inv.where("min_key > max_key").count() == 0


def test_schema_history(spark, odd):
    rows = catalog.schema_history(spark, odd).orderBy("schema_id").collect()
    # The fourth load only has its columns in another order.
    assert [r["load"] for r in rows] == [1, 2, 3, 5]
    assert [r["n_columns"] for r in rows] == [4, 5, 5, 4]
    assert [r["rows"] for r in rows] == [spark.read.parquet(f"{odd}/{r['source']}.parquet").count() for r in rows]


def test_schema_versions_open_no_load(spark):
    table = run_folder(spark, "test_schemas")
    for n, columns in enumerate(["1 a", "1 a, 'x' b", "'x' b, 2 a", "'1' a, 'x' b"]):
        catalog.store_load(spark.sql(f"SELECT {columns}"), table, n, "t")
    found = catalog.schema_versions(spark, table)
    assert [r.load for r in found.orderBy("load").collect()] == [0, 1, 3]
    assert all("/schemas/" in f for f in found.inputFiles())
