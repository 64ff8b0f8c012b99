"""The change table: validation, quarantine and ordering of keyed change rows.

A change table is an ordinary DataFrame with, beside its payload:

    rowkind       '+I' insert, '-U' update-before, '+U' update-after, '-D' delete
    _commit       load number, from 1
    _seq          order inside a commit, taken from the source log
    _commit_time  one timestamp per commit

Rows are ordered per key by (_commit, _seq), never by file or task order. Rows that
are equal in ``_seq`` are redelivered copies of one change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four change kinds, in their exact notation: insert, update-before, update-after, delete.
ROW_KINDS = ("+I", "-U", "+U", "-D")
# Kinds that add a row to the keyed table, and kinds that retract one.
ADDS = ("+I", "+U")
RETRACTIONS = ("-U", "-D")

ORDER = ("_commit", "_seq")


def is_add(kind: str | Column = "rowkind") -> Column:
    kind = F.col(kind) if isinstance(kind, str) else kind
    return kind.isin(*ADDS)


def is_retraction(kind: str | Column = "rowkind") -> Column:
    kind = F.col(kind) if isinstance(kind, str) else kind
    return kind.isin(*RETRACTIONS)


def invalid_reason(key: str = "account_id") -> Column:
    """Why a change row cannot be applied, or null when it is valid.

    Kinds are matched exactly: case and blanks matter, so '+u', 'U' and ' +I' are invalid.
    """
    return (
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("rowkind").isNull(), F.lit("null rowkind"))
        .when(~F.col("rowkind").isin(*ROW_KINDS), F.lit("unknown rowkind"))
    )


def fault(cols: Sequence[str], previous: str = "previous") -> Column:
    """How a change contradicts the one before it on the same key, or null when it does not.

    ``previous`` is a struct of the earlier change's ``rowkind`` and ``cols``, null for the first.
    """
    before = F.col(f"{previous}.rowkind")
    live = F.coalesce(is_add(before), F.lit(False))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{previous}.{c}")) for c in cols])
    return (
        F.when((F.col("rowkind") == "+I") & live, "repeated_insert")
        .when(is_retraction() & ~live, "nothing_to_retract")
        .when(is_retraction() & ~same, "stale_image")
        .when((F.col("rowkind") == "+U") & ~before.eqNullSafe(F.lit("-U")), "update_without_before")
    )


def valid_changes(chg: DataFrame, key: str = "account_id") -> DataFrame:
    """Rows that carry a key and a known change kind. Filters reach the scan."""
    return chg.where(F.col(key).isNotNull() & F.col("rowkind").isin(*ROW_KINDS))


def distinct_changes(chg: DataFrame) -> DataFrame:
    """One row per change: redelivered copies share ``_seq`` and collapse to one.

    Needed before sums and counts; merges built from max/min are indifferent to
    copies and skip this shuffle. The shuffle is hashed on ``_seq``, which is
    spread evenly even when one key holds a large share of the rows.
    """
    return chg.dropDuplicates(["_seq"])


def quarantine(chg: DataFrame, key: str = "account_id") -> DataFrame:
    """Invalid rows with the reason they were set aside."""
    return chg.withColumn("reason", invalid_reason(key)).where(F.col("reason").isNotNull())
