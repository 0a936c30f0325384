"""Tables with write-audit-publish semantics on plain Parquet.

A table is a Parquet folder registered in the Spark catalog. Nothing is ever
overwritten in place: a replacement writes a new version folder, audits it (row
count, schema, data tests) and only then repoints the catalog entry with
``ALTER TABLE ... SET LOCATION``. A failed write or a failed audit leaves the
catalog on the old folder, so readers keep seeing the old rows.

Partitioned tables are replaced one partition at a time the same way: the new
content of every affected partition is written once, in one job, to a fresh
folder, and each partition entry is then repointed (``ALTER TABLE ... PARTITION
... SET LOCATION``). Only partition metadata passes through the driver; the
number of affected partitions is the number of distinct partition values in a
batch (for a daily table: the days it touches).

All folders live under one root; on a cluster that root must be on shared
storage (see ``tidewater.session.shared_folder``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.quality import enforce
from tidewater.session import new_run_folder


class SchemaDrift(ValueError):
    """A batch does not have the columns and types of the table it is loaded into."""


class AuditFailed(RuntimeError):
    """A staged version failed its data tests and was not published."""

    def __init__(self, table: str, report: list[tuple]):
        self.table = table
        self.report = report
        super().__init__(f"audit of {table} failed: {report}")


@dataclass
class Staged:
    table: str
    path: str
    n_rows: int
    partition_by: tuple[str, ...] = ()


@dataclass
class LoadResult:
    table: str
    n_rows: int
    published: bool
    path: str | None = None


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def schema_difference(expected: T.StructType, actual: T.StructType) -> str | None:
    """Describe the first difference in column names or types, or None.

    Columns are matched by name (writers bind by name), so order does not matter.
    """
    exp = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    act = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    if exp == act:
        return None
    exp_names = {n for n, _ in exp}
    act_names = {n for n, _ in act}
    extra = [n for n, _ in act if n not in exp_names]
    if extra:
        return f"column {extra[0]!r} is not in the table"
    missing = [n for n, _ in exp if n not in act_names]
    if missing:
        return f"column {missing[0]!r} is missing from the batch"
    types = dict(exp)
    for name, typ in act:
        if types[name] != typ:
            return f"column {name!r} has type {typ}, the table has {types[name]}"
    if len(act) != len(exp):
        return "a column is repeated"
    return None


class Warehouse:
    """A set of tables under one root folder and one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.loads: list[LoadResult] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(self.root + '/_catalog')}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in a fresh folder under the shared folder."""
        root = new_run_folder(spark, purpose)
        return cls(spark, root, f"tw_{uuid.uuid4().hex[:12]}")

    # -- names and reads ---------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex[:16]}"

    # -- creation ----------------------------------------------------------------------
    def ensure(self, table: str, schema: T.StructType, partition_by: Iterable[str] = ()) -> bool:
        """Create the table if absent; an existing table is left alone. True if created."""
        if self.exists(table):
            return False
        parts = tuple(partition_by)
        clause = f" PARTITIONED BY ({', '.join(_quote(p) for p in parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{clause} "
            f"LOCATION {_literal(self._new_folder(table))}"
        )
        return True

    def describe(self, table: str, **properties) -> None:
        """Record settings of a table, such as the encoder of a vector index, as table properties."""
        listed = ", ".join(f"{_literal(k)}={_literal(v)}" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({listed})")

    def publish_view(self, view: str, query: str) -> None:
        """Publish SQL text over catalog tables as a view, replacing an earlier view of that name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def check_schema(self, table: str, df: DataFrame) -> None:
        """Fail before any write when the batch's columns differ from the table's."""
        if not self.exists(table):
            return
        diff = schema_difference(self.read(table).schema, df.schema)
        if diff:
            raise SchemaDrift(f"{table}: {diff}")

    # -- staging and publishing --------------------------------------------------------
    def stage(self, table: str, df: DataFrame, partition_by: Iterable[str] = ()) -> Staged:
        """Write a complete new version of ``table`` to a fresh folder and count its rows."""
        parts = tuple(partition_by)
        path = self._new_folder(table)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        if parts:
            # cluster rows by partition value instead of writing one small file per task and
            # value; adaptive execution splits values that hold much over several tasks
            df = df.hint("rebalance", *parts)
        writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        return Staged(table, path, int(obs.get["n"]), parts)

    def read_staged(self, staged: Staged) -> DataFrame:
        if staged.n_rows == 0:
            return self.spark.createDataFrame([], self.spark.read.parquet(staged.path).schema) \
                if not staged.partition_by else self.spark.read.parquet(staged.path)
        return self.spark.read.parquet(staged.path)

    def audit(self, staged: Staged, checks: Iterable[Callable[[DataFrame], DataFrame]]) -> None:
        """Run data tests on a staged version; each returns rows (test, failures, passed)."""
        checks = list(checks)
        if not checks:
            return
        data = self.read_staged(staged)
        report = None
        for check in checks:
            part = check(data)
            report = part if report is None else report.unionByName(part)
        rows = [tuple(r) for r in report.collect()]
        if any(not r[-1] for r in rows):
            raise AuditFailed(staged.table, rows)

    def _point_at(self, table: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_literal(path)}")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def _rename(self, table: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(new)}")

    def _drop_entry(self, table: str) -> None:
        """Remove a catalog entry; the files of its versions stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def publish(self, staged: Staged) -> Callable[[], None]:
        """Point the table at a staged folder; returns a function that brings the old version back.

        A table that is new gets a catalog entry. One whose columns changed gets a new entry, and
        its old one is kept under another name, so that it can be brought back.
        """
        if staged.partition_by:
            raise ValueError("partitioned versions are published with publish_partitions")
        table, name = staged.table, self.name(staged.table)
        create = f"CREATE TABLE {name} USING parquet LOCATION {_literal(staged.path)}"
        if not self.exists(table):
            self.spark.sql(create)
            return lambda: self._drop_entry(table)
        if not schema_difference(self.read(table).schema, self.spark.read.parquet(staged.path).schema):
            old = self.spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
            self._point_at(table, staged.path)
            return lambda: self._point_at(table, old)
        kept = f"{table}_before_{uuid.uuid4().hex[:8]}"
        self._rename(table, kept)

        def restore() -> None:
            self._drop_entry(table)
            self._rename(kept, table)

        try:
            self.spark.sql(create)
        except Exception:
            restore()
            raise
        return restore

    def publish_all(self, staged: Iterable[Staged]) -> None:
        """Publish several staged versions; if one fails, those before it go back to their old rows."""
        undo: list[Callable[[], None]] = []
        try:
            for s in staged:
                undo.append(self.publish(s))
        except Exception:
            for restore in reversed(undo):
                restore()
            raise

    # -- whole-table loads ----------------------------------------------------------------
    def replace(self, table: str, df: DataFrame, checks: Iterable[Callable[[DataFrame], DataFrame]] = (),
                skip_empty: bool = True, new_columns: bool = False) -> LoadResult:
        """Replace the whole table with ``df`` (full refresh / materialize as table).

        With ``new_columns`` the batch may bring other columns or types, which replace the old ones.

        Order of work: schema check against the existing table, write the new
        version, skip an empty batch (nothing changes, nothing is created), audit,
        publish. Any failure before the publish leaves the old rows in place.
        """
        if not new_columns:
            self.check_schema(table, df)
        staged = self.stage(table, df)
        if staged.n_rows == 0 and skip_empty:
            return self._record(LoadResult(table, 0, False, None))
        self.audit(staged, checks)
        self.publish(staged)
        return self._record(LoadResult(table, staged.n_rows, True, staged.path))

    def gate(self, table: str, report: DataFrame) -> DataFrame:
        """Store a report of data tests, then raise ``QualityGateFailed`` if one of them failed."""
        self.replace(table, report, skip_empty=False)
        enforce(self.read(table))
        return self.read(table)

    def _record(self, result: LoadResult) -> LoadResult:
        """Keep the load report (rows written, published or not) of this warehouse's loads."""
        self.loads.append(result)
        return result

    def append(self, table: str, df: DataFrame) -> LoadResult:
        """Append a batch under the table's column list (by name, then table order)."""
        target = self.read(table)
        ordered = df.select(*[F.col(c).cast(t) for c, t in zip(target.columns, [f.dataType for f in target.schema.fields])])
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        ordered.observe(obs, F.count(F.lit(1)).alias("n")).write.insertInto(f"{self.database}.{table}")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        return self._record(LoadResult(table, int(obs.get["n"]), True, None))

    def delete_where(self, table: str, predicate) -> LoadResult:
        """Rewrite the table without the rows matching ``predicate``.

        Rows where the predicate is NULL (for example a NULL date) are kept. The
        rewrite goes to a new folder, so the folder being read is never touched.
        """
        keep = self.read(table).where(~F.coalesce(predicate, F.lit(False)))
        return self.replace(table, keep, skip_empty=False)

    # -- partition-level loads --------------------------------------------------------------
    def replace_partitions(self, table: str, batch: DataFrame, partition_col: str,
                           scope: DataFrame | None = None, scope_cols: Iterable[str] = ()) -> LoadResult:
        """Replace the rows of the given scopes, touching only the affected partitions.

        ``scope`` lists the (partition value, scope columns...) pairs being
        replaced; it defaults to the distinct pairs present in ``batch``. A scope
        with no batch rows is cleared. Rows outside the scopes, including other
        scope values in the same partition, are carried over unchanged. The new
        content of every affected partition is written in one job to a fresh
        folder, then each partition is repointed; partitions left empty are
        dropped from the catalog.
        """
        scope_cols = list(scope_cols)
        keys = [partition_col, *scope_cols]
        self.check_schema(table, batch)
        if scope is None:
            scope = batch.select(*keys).distinct()
        scope = scope.select(*keys).distinct()
        days = scope.select(partition_col).distinct()
        current = self.read(table)
        affected_old = current.join(days, partition_col, "left_semi")
        if scope_cols:
            kept = affected_old.join(scope, keys, "left_anti")
        else:
            kept = affected_old.where(F.lit(False))
        new_content = kept.unionByName(batch.select(*current.columns))
        staged = self.stage(table, new_content, partition_by=[partition_col])
        self.publish_partitions(staged, days)
        return self._record(LoadResult(table, staged.n_rows, True, staged.path))

    def keep_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one numbered batch; a batch that runs again replaces its own rows only."""
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.ensure(table, numbered.schema, partition_by=["batch_id"])
        scope = self.spark.range(batch_id, batch_id + 1).select(F.col("id").alias("batch_id"))
        self.replace_partitions(table, numbered, "batch_id", scope=scope)

    def publish_partitions(self, staged: Staged, partitions: DataFrame) -> None:
        """Repoint each listed partition at the staged folder, dropping emptied ones.

        New partitions are added in one statement and emptied ones dropped in one
        statement; only partitions that already exist are repointed one by one.
        """
        col = staged.partition_by[0]
        values = [r[0] for r in partitions.collect()]
        written = set()
        if staged.n_rows:
            written = {r[0] for r in self.spark.read.parquet(staged.path).select(col).distinct().collect()}
        name = self.name(staged.table)
        existing = {row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}

        def spec(value) -> str:
            return f"PARTITION ({_quote(col)}={_literal(value)})"

        def location(value) -> str:
            return _literal(f"{staged.path}/{col}={value}")

        added = [v for v in values if v in written and str(v) not in existing]
        moved = [v for v in values if v in written and str(v) in existing]
        dropped = [v for v in values if v not in written and str(v) in existing]
        if added:
            clauses = " ".join(f"{spec(v)} LOCATION {location(v)}" for v in added)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        for v in moved:
            self.spark.sql(f"ALTER TABLE {name} {spec(v)} SET LOCATION {location(v)}")
        if dropped:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(spec(v) for v in dropped)}")
        self.spark.sql(f"REFRESH TABLE {name}")
