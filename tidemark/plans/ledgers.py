"""Jobs over three exports of one ledger: scanning, alignment, differences and browsing.

``ledger_base`` is the base export; ``ledger_copy`` and ``ledger_legacy`` are
compared against it by ``row_key``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import compare
from tidemark.sources.tables import read_table, scan_many, scan_parquet, table_path

log = logging.getLogger(__name__)

KEY = "row_key"
LEDGER_COLS = ["row_key", "code", "amount", "qty", "status", "updated_at", "labels"]
# A dataset name whose export is expected but absent; the scan reports and skips it.
MISSING_EXPORT = "ledger_archive"


def scan_labelled_datasets(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the readable ledger exports, labelled by dataset; unreadable paths are reported."""
    names = ["ledger_base", "ledger_copy", "ledger_legacy", MISSING_EXPORT]
    df, unreadable = scan_many(spark, {n: table_path(root, n) for n in names}, LEDGER_COLS)
    for name in unreadable:
        log.warning("skipped unreadable dataset %s at %s", name, table_path(root, name))
    return df


SCAN_LABELLED_DATASETS_SQL = """
SELECT 'ledger_base' AS dataset, * FROM ledger_base
UNION ALL SELECT 'ledger_copy', * FROM ledger_copy
UNION ALL SELECT 'ledger_legacy', *, NULL FROM ledger_legacy
"""


def dataset_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Column-set issues (which block a comparison) and one-sided rows, per other dataset."""
    # With the columns the files have, not those declared for them.
    base = scan_parquet(spark, table_path(root, "ledger_base"))
    others = {n: scan_parquet(spark, table_path(root, n)) for n in ("ledger_copy", "ledger_legacy")}
    return compare.alignment(spark, base, others, KEY)


DATASET_ALIGNMENT_SQL = """
SELECT 'ledger_copy' AS dataset, 'missing_row' AS kind, CAST(row_key AS VARCHAR) AS item FROM (SELECT row_key FROM ledger_base EXCEPT SELECT row_key FROM ledger_copy)
UNION ALL SELECT 'ledger_copy', 'extra_row', CAST(row_key AS VARCHAR) FROM (SELECT row_key FROM ledger_copy EXCEPT SELECT row_key FROM ledger_base)
UNION ALL SELECT 'ledger_legacy', 'missing_column', 'labels'
UNION ALL SELECT 'ledger_legacy', 'missing_row', CAST(row_key AS VARCHAR) FROM (SELECT row_key FROM ledger_base EXCEPT SELECT row_key FROM ledger_legacy)
UNION ALL SELECT 'ledger_legacy', 'extra_row', CAST(row_key AS VARCHAR) FROM (SELECT row_key FROM ledger_legacy EXCEPT SELECT row_key FROM ledger_base)
"""


def dataset_diff(spark: SparkSession, root: str) -> DataFrame:
    """Base rows that differ from the copy, with the names of the differing columns."""
    return compare.diff(*(scan_parquet(spark, table_path(root, n)) for n in ("ledger_base", "ledger_copy")), KEY)


_DIFF_COLS = ["code", "amount", "qty", "status", "updated_at", "labels"]
DATASET_DIFF_SQL = (
    "SELECT row_key, differences FROM (SELECT b.row_key, concat_ws(',', "
    + ", ".join(
        f"CASE WHEN (b.{c} IS DISTINCT FROM o.{c}) AND NOT coalesce(isnan(b.{c}) AND isnan(o.{c}), false) THEN '{c}' END"
        if c == "amount"
        else f"CASE WHEN b.{c} IS DISTINCT FROM o.{c} THEN '{c}' END"
        for c in _DIFF_COLS
    )
    + ") AS differences FROM ledger_base b JOIN ledger_copy o USING (row_key)) t WHERE differences <> ''"
)


def changes_between_exports(spark: SparkSession, root: str) -> DataFrame:
    """The change feed from the base export to the copy, for consumers that apply differences."""
    exports = (scan_parquet(spark, table_path(root, n)) for n in ("ledger_base", "ledger_copy"))
    return compare.changes_between(*exports, KEY).select(KEY, "rowkind", *LEDGER_COLS[1:])


_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM o.{c}" for c in _DIFF_COLS)
CHANGES_BETWEEN_EXPORTS_SQL = f"""
SELECT row_key, '-D' AS rowkind, {', '.join(_DIFF_COLS)} FROM ledger_base WHERE row_key NOT IN (SELECT row_key FROM ledger_copy)
UNION ALL SELECT row_key, '+I', {', '.join(_DIFF_COLS)} FROM ledger_copy WHERE row_key NOT IN (SELECT row_key FROM ledger_base)
UNION ALL SELECT b.row_key, '-U', {', '.join('b.' + c for c in _DIFF_COLS)} FROM ledger_base b JOIN ledger_copy o USING (row_key) WHERE NOT ({_SAME})
UNION ALL SELECT o.row_key, '+U', {', '.join('o.' + c for c in _DIFF_COLS)} FROM ledger_base b JOIN ledger_copy o USING (row_key) WHERE NOT ({_SAME})
"""


def merge_ledger_edits(spark: SparkSession, root: str) -> DataFrame:
    """The base ledger with the edits that its two copies received, and the columns where these conflict."""
    exports = (scan_parquet(spark, table_path(root, n)) for n in ("ledger_base", "ledger_copy", "ledger_legacy"))
    return compare.merge_edits(*exports, KEY)


# NaN equals NaN and nothing else here, as DuckDB compares them.
MERGE_LEDGER_EDITS_SQL = (
    "WITH j AS (SELECT row_key, "
    + ", ".join(
        f"b.{c} AS {c}, o.{c} AS o_{c}, o.row_key IS NOT NULL AND o.{c} IS DISTINCT FROM b.{c} AS eo_{c}, "
        + (f"l.{c} AS l_{c}, l.row_key IS NOT NULL AND l.{c} IS DISTINCT FROM b.{c} AS el_{c}" if c != "labels" else "b.labels AS l_labels, false AS el_labels")
        for c in _DIFF_COLS
    )
    + " FROM ledger_base b FULL JOIN ledger_copy o USING (row_key) FULL JOIN ledger_legacy l USING (row_key)) SELECT row_key, "
    + ", ".join(
        f"CASE WHEN eo_{c} AND el_{c} AND o_{c} IS DISTINCT FROM l_{c} THEN {c} WHEN eo_{c} THEN o_{c} WHEN el_{c} THEN l_{c} ELSE {c} END AS {c}"
        for c in _DIFF_COLS
    )
    + ", nullif(concat_ws(',', "
    + ", ".join(f"CASE WHEN eo_{c} AND el_{c} AND o_{c} IS DISTINCT FROM l_{c} THEN '{c}' END" for c in _DIFF_COLS)
    + "), '') AS conflicts FROM j"
)


def filter_by_value_lists(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose status is 'open' or 'held'; the empty code selection filters nothing."""
    return compare.filter_in(read_table(spark, root, "ledger_base"), {"status": ["open", "held"], "code": []})


FILTER_BY_VALUE_LISTS_SQL = "SELECT * FROM ledger_base WHERE status IN ('open', 'held')"


def distinct_values_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values of status and qty, as text, for selection lists."""
    return compare.distinct_values(read_table(spark, root, "ledger_base"), ["status", "qty"])


DISTINCT_VALUES_PER_COLUMN_SQL = """
SELECT DISTINCT 'status' AS column_name, status AS value FROM ledger_base WHERE status IS NOT NULL
UNION ALL SELECT DISTINCT 'qty', CAST(qty AS VARCHAR) FROM ledger_base WHERE qty IS NOT NULL
"""


def sort_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """Open and posted rows by amount descending, missing amounts last, numbered from 1."""
    rows = compare.filter_in(read_table(spark, root, "ledger_base"), {"status": ["open", "posted"]}).select(KEY, "amount")
    order = [*compare.missing_last_desc("amount"), F.col(KEY).asc()]
    return compare.numbered(rows, order).select("position", KEY, "amount")


SORT_NULLS_LAST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY (amount IS NULL OR isnan(amount)), CASE WHEN NOT isnan(amount) THEN amount END DESC, row_key) AS BIGINT) AS position,
  row_key, amount
FROM ledger_base WHERE status IN ('open', 'posted')
"""
