"""Keyed tables that grow load by load and whose earlier versions stay readable.

``MergedTable`` stores partial results, one row for each key that a load changes, so no load and no
look at an earlier version reads the changes before it again. ``FoldedHistory`` keeps the changes
themselves, but folds those between two versions that anyone may still ask for into one per key.

Loads bring their commits in ascending order. Commits that a table has seen are passed over, so a
load that lands twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.changes import distinct_changes, is_add
from tidemark.operators.merge import latest, signed
from tidemark.streaming.loads import KeyedRows, follow


class Rule(NamedTuple):
    """How one column, or a few that go together, are merged."""

    #: Aggregate over a load's changes.
    partial: Column
    #: Aggregate over what ``partial`` gave for several loads.
    whole: Callable[[str], Column]
    #: Columns of the table, each with its field in the partial result; no field: the result itself.
    columns: dict[str, str | None]
    #: Whether retractions are read; the other rules see additions alone.
    retractions: bool = False
    #: Whether a change that was delivered twice would count twice.
    counts: bool = False
    #: Whether a key is absent once its last change retracts it.
    deletes: bool = False


def last_row(*cols: str) -> Rule:
    """The row of the last change, with its place in the log; no row after a retraction."""
    places = {"_commit": "__o0", "_seq": "__o1"}
    return Rule(latest("rowkind", *cols), F.max, places | {c: c for c in cols}, retractions=True, deletes=True)


def last_value(col: str) -> Rule:
    """The last value that was not null."""
    return Rule(latest(col, where=is_add() & F.col(col).isNotNull()), F.max, {col: col})


def by_version(version: str, *cols: str) -> Rule:
    """The values beside the greatest ``version``, nulls included; the later change among equal ones."""
    newest = latest(version, *cols, where=is_add() & F.col(version).isNotNull(), order=(version, "_commit", "_seq"))
    return Rule(newest, F.max, {c: c for c in (*cols, version)})


def greatest(col: str) -> Rule:
    return Rule(F.max(F.when(is_add(), F.col(col))), F.max, {col: None})


def total(col: str) -> Rule:
    """Sum over additions."""
    return Rule(F.sum(F.when(is_add(), F.col(col).cast("bigint"))), F.sum, {col: None}, counts=True)


def net(value: str | Column, name: str) -> Rule:
    """Sum over additions less that over retractions; zero where all values are null."""
    return Rule(F.coalesce(F.sum(signed(value)), F.lit(0)), F.sum, {name: None}, retractions=True, counts=True)


class MergedTable:
    """A table with one row per key, merged from the loads of ``landed`` by a rule for each column."""

    LOADS = "load bigint, after bigint, upto bigint, batch int"

    def __init__(self, spark: SparkSession, landed: str, out: str, key: str, rules: Sequence[Rule], schema: str, fold: int = 16):
        self.spark, self.landed, self.out, self.key, self.rules, self.schema = spark, landed, out, key, rules, schema
        stored = self._partial(spark.createDataFrame([], schema)).schema
        self.kept = KeyedRows(spark, f"{out}/kept", [key], {f"r{i}": r.whole(f"r{i}") for i, r in enumerate(rules)}, stored, fold)

    def _partial(self, chg: DataFrame) -> DataFrame:
        if not any(r.retractions for r in self.rules):
            chg = chg.where(is_add())
        if any(r.counts for r in self.rules):
            chg = distinct_changes(chg)
        return chg.groupBy(self.key).agg(*[r.partial.alias(f"r{i}") for i, r in enumerate(self.rules)])

    def _loads(self, batches: int | None = None) -> list:
        """Of each load, the commits ``(after, upto]`` that it brought; one small row per load."""
        if batches == 0:
            return []
        found = self.spark.read.schema(self.LOADS).parquet(f"{self.out}/loads")
        return found.where(F.lit(True) if batches is None else F.col("batch") < batches).orderBy("batch").collect()

    def _apply(self, rows: DataFrame, batch: int, load: int) -> None:
        earlier = self._loads(batch)
        after = earlier[-1].upto if earlier else 0
        rows = rows.where(F.col("_commit") > after)
        self.kept.keep(batch, self._partial(rows))
        upto = rows.agg(F.max("_commit")).first()[0] or after
        done = self.spark.createDataFrame([(load, after, upto)], "load bigint, after bigint, upto bigint")
        done.coalesce(1).write.mode("overwrite").parquet(f"{self.out}/loads/batch={batch}")

    def refresh(self) -> MergedTable:
        """Merge the loads that landed since the last call."""
        follow(self.spark, self.landed, self.schema, f"{self.out}/checkpoint", self._apply)
        return self

    def at(self, commit: int | None = None) -> DataFrame:
        """The table as it stood at ``commit``, inclusive, or as it is now.

        Read from what was stored up to the load before, and from that commit's own load if the
        commit is not its last. A version below 1 or above the highest commit is an error.
        """
        loads = self._loads()
        if commit is None:
            commit = loads[-1].upto
        elif not 1 <= commit <= loads[-1].upto:
            raise ValueError(f"version {commit} is not between 1 and the highest commit {loads[-1].upto}")
        whole, part = sum(x.upto <= commit for x in loads), None
        if whole < len(loads) and loads[whole].after < commit:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.landed}/rows/load={loads[whole].load}")
            part = self._partial(rows.where((F.col("_commit") > loads[whole].after) & (F.col("_commit") <= commit)))
        table = self.kept.before(whole, plus=part)
        for i, rule in enumerate(self.rules):
            if rule.deletes:
                table = table.where(is_add(f"r{i}.rowkind"))
        values = [F.col(f"r{i}.{f}" if f else f"r{i}").alias(c) for i, r in enumerate(self.rules) for c, f in r.columns.items()]
        return table.select(self.key, *values)


class FoldedHistory:
    """A change table that holds, for each key, one change between any two versions that are kept.

    ``kept`` picks the commits to keep from ``(_commit, _commit_time)`` rows. It has to keep the newest
    commit, and never one that it let go before. Each load rewrites only the spans between kept
    versions that it adds or joins; the listing of each batch says where every span lies.
    """

    PLACES = "span_end bigint, place int"

    def __init__(self, spark: SparkSession, out: str, key: str, cols: Sequence[str], schema: str, kept: Callable[[DataFrame], DataFrame]):
        self.spark, self.out, self.key, self.cols, self.kept = spark, out, key, list(cols), kept
        self.schema = schema
        fields = spark.createDataFrame([], schema).select(key, "_seq", "rowkind", *cols, "_commit")
        self.stored = fields.schema

    def places(self, batches: int) -> dict[int, int]:
        """The batch that wrote each span, after so many batches; one row per kept version."""
        if not batches:
            return {}
        return {r[0]: r[1] for r in self.spark.read.schema(self.PLACES).parquet(f"{self.out}/spans/batch={batches - 1}").collect()}

    def rows(self, places: dict[int, int]) -> DataFrame:
        """The changes of the spans of ``places``."""
        if not places:
            return self.spark.createDataFrame([], self.stored)
        paths = [f"{self.out}/rows/batch={batch}/_commit={end}" for end, batch in places.items()]
        rows = self.spark.read.schema(self.stored).option("basePath", f"{self.out}/rows").parquet(*paths)
        return rows.select(self.stored.names)

    def apply(self, rows: DataFrame, batch: int, load: int) -> None:
        """Add a load's changes and fold what lies between the versions that are still kept."""
        before = self.places(batch)
        rows = rows.where(F.col("_commit") > max(before, default=0))
        history.commit_list(rows).coalesce(1).write.mode("overwrite").parquet(f"{self.out}/commits/batch={batch}")
        commits = self.spark.read.schema("_commit bigint, _commit_time timestamp, batch int").parquet(f"{self.out}/commits")
        commits = commits.where(F.col("batch") <= batch).drop("batch")
        marked = commits.join(self.kept(commits).withColumn("keep", F.lit(True)), "_commit", "left")
        spans = history.span_ends(marked, F.coalesce("keep", F.lit(False)))
        spans.write.mode("overwrite").parquet(f"{self.out}/ends/batch={batch}")
        spans = self.spark.read.schema(spans.schema).parquet(f"{self.out}/ends/batch={batch}")
        ends = {r[0] for r in spans.select("span_end").distinct().collect()}
        # A span stays as it is if both its ends are still kept.
        edges = [0, *sorted(before)]
        same = {end: before[end] for start, end in zip(edges, edges[1:]) if end in ends and (start in ends or not start)}
        joined = self.rows({end: at for end, at in before.items() if end not in same}).unionByName(rows.select(self.stored.names))
        folded = history.fold_spans(joined, self.key, self.cols, spans).select(self.stored.names)
        folded.hint("rebalance", "_commit").write.mode("overwrite").partitionBy("_commit").parquet(f"{self.out}/rows/batch={batch}")
        now = [(end, same.get(end, batch)) for end in sorted(ends)]
        self.spark.createDataFrame(now, self.PLACES).coalesce(1).write.mode("overwrite").parquet(f"{self.out}/spans/batch={batch}")

    def refresh(self, landed: str) -> DataFrame:
        """Fold the loads of ``landed`` that came since the last call; the whole folded change table."""
        follow(self.spark, landed, self.schema, f"{self.out}/checkpoint", self.apply)
        done = self.spark.read.schema(f"{self.PLACES}, batch int").parquet(f"{self.out}/spans").agg(F.max("batch")).first()[0]
        return self.rows(self.places(0 if done is None else done + 1))
