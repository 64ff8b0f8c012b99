"""Jobs that keep the account table merged as loads arrive, and its versions readable at a bounded cost.

Each ``*_SQL`` constant states the same result in plain SQL over a view named ``account_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.accounts import (
    COMMITS_PER_DAY,
    FEED_COLS,
    FEED_TYPES,
    KEY,
    PAYLOAD,
    VALID_ROWS_SQL,
    VERSION,
    VERSION_AS_OF_SQL,
    changes,
    kept_versions,
    land_changes,
)
from tidemark.schemas import ACCOUNT_CHANGES
from tidemark.session import run_folder
from tidemark.streaming import versions
from tidemark.streaming.loads import land

CHANGES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACCOUNT_CHANGES.fields)


def ruled_accounts(spark: SparkSession, landed: str, out: str) -> versions.MergedTable:
    """Accounts of which every column has its own merge rule.

    The holder follows its version column; salary is the greatest one seen, the counter a sum; income
    is booked and taken back with the changes; department and city keep their last known value.
    """
    rules = [
        versions.by_version("sg_1", "holder"),
        versions.greatest("salary"),
        versions.total("sum_cnt"),
        versions.net("income", "income_sum"),
        versions.net(F.lit(1), "change_cnt"),
        versions.last_value("dept"),
        versions.last_value("city"),
    ]
    return versions.MergedTable(spark, landed, out, KEY, rules, CHANGES)


def merge_by_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """The account table with a merge rule for each column, brought up to date day by day from new changes alone."""
    out = run_folder(spark, "merge_by_column_rules")
    land_changes(changes(spark, root), f"{out}/landed")
    return ruled_accounts(spark, f"{out}/landed", out).refresh().at()


MERGE_BY_COLUMN_RULES_SQL = VALID_ROWS_SQL + """
, r AS (SELECT *, rowkind IN ('+I', '+U') AS add FROM v)
SELECT account_id,
  arg_max(struct_pack(h := holder), (sg_1, _commit, _seq)) FILTER (WHERE add AND sg_1 IS NOT NULL).h AS holder,
  max(sg_1) FILTER (WHERE add) AS sg_1, max(salary) FILTER (WHERE add) AS salary,
  CAST(sum(sum_cnt) FILTER (WHERE add) AS BIGINT) AS sum_cnt,
  coalesce(sum(CASE WHEN add THEN income ELSE -income END), 0) AS income_sum,
  CAST(sum(CASE WHEN add THEN 1 ELSE -1 END) AS BIGINT) AS change_cnt,
  arg_max(dept, (_commit, _seq)) FILTER (WHERE add AND dept IS NOT NULL) AS dept,
  arg_max(city, (_commit, _seq)) FILTER (WHERE add AND city IS NOT NULL) AS city
FROM r GROUP BY account_id
"""


def version_from_stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The account table as it stood at commit 4320, read from the rows stored by then instead of the change log."""
    out = run_folder(spark, "version_from_stored_rows")
    land_changes(changes(spark, root), f"{out}/landed")
    table = versions.MergedTable(spark, f"{out}/landed", out, KEY, [versions.last_row(*PAYLOAD)], CHANGES)
    return table.refresh().at(VERSION)


VERSION_FROM_STORED_ROWS_SQL = VERSION_AS_OF_SQL


def folded_accounts(spark: SparkSession, out: str) -> versions.FoldedHistory:
    """The account change table in which only versions that are kept stay apart."""
    schema = f"{KEY} bigint, _commit bigint, _commit_time timestamp, _seq bigint, rowkind string, {FEED_TYPES}"
    return versions.FoldedHistory(spark, out, KEY, FEED_COLS, schema, kept_versions)


def compact_history_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Fold expired versions of the account history away week by week, reading only what each week changes."""
    out = run_folder(spark, "compact_history_weekly")
    land(changes(spark, root), F.ceil(F.col("_commit") / (7 * COMMITS_PER_DAY)), f"{out}/landed")
    folded = folded_accounts(spark, out).refresh(f"{out}/landed")
    return folded.select(KEY, "_commit", "_seq", "rowkind", *FEED_COLS)
