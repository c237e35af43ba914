"""Tables that change together, in versions that readers see whole or not at all.

The rows of a version are written beside those of earlier versions, where no
reader looks. One small file then lists, for every table, the folders that make
up the new version. Until that file is in place, readers get the version before
it; from then on, they get the new one. A job that stops at any point leaves the
last complete version published, and its next run writes its own again.

Tables can be cut by month. A version then holds only the months that changed,
and its list names the folders of earlier versions for all others, so unchanged
months keep their files. Earlier versions stay readable.

One job at a time may write a set of tables; any number may read it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A folder is NULL for a table without rows.
_LIST = "version long, name string, year_month string, folder string, columns string"
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


class VersionedTables:
    """The tables under the folder `root`, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _listed(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LIST).parquet(f"{self.root}/versions")
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LIST)

    def latest(self) -> int:
        """Number of the published version, 0 before the first."""
        return self._listed().agg(F.max("version")).first()[0] or 0

    def folders(self, version: int) -> list[Row]:
        """What a version consists of: one row for each table, or for each month of a table."""
        return self._listed().where(F.col("version") == version).collect()

    def _of_folders(self, name: str, rows: list[Row]) -> DataFrame:
        columns = T.StructType.fromJson(json.loads(rows[0].columns))
        paths = [f"{self.root}/{r.folder}" for r in rows if r.folder]
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).option("basePath", f"{self.root}/{name}").parquet(*paths).select(*columns.names)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as it stands in a version, the published one by default."""
        version = self.latest() if version is None else version
        rows = [r for r in self.folders(version) if r.name == name]
        if not rows:
            raise ValueError(f"version {version} under {self.root} has no table {name!r}")
        return self._of_folders(name, rows)

    def changes(self, name: str, old: int, new: int, among: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rows that one version of a table has and the other lacks, with `change` 'removed' or 'added'.

        Only the months that were written anew between the versions are read. A
        row that occurs several times appears as often as its number changed.
        `among` may narrow each version to rows that can have changed, so that fewer
        are compared; it must treat equal rows alike.
        """
        was, now = ([r for r in self.folders(v) if r.name == name] for v in (old, new))
        kept = {r.folder for r in was} & {r.folder for r in now}
        sides = [
            self._of_folders(name, [r for r in rows if r.folder not in kept] or [Row(columns=rows[0].columns, folder=None)])
            for rows in (was, now)
        ]
        sides = [among(side) for side in sides] if among else sides
        columns = sides[1].columns
        both = sides[0].withColumn("_sign", F.lit(-1)).unionByName(sides[1].withColumn("_sign", F.lit(1)))
        counted = both.groupBy(*columns).agg(F.sum("_sign").alias("_more")).where(F.col("_more") != 0)
        change = F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change")
        times = F.explode(F.array_repeat(change, F.abs("_more").cast("int"))).alias("change")
        return counted.select(times, *columns)

    def draft(self) -> Draft:
        """The next version, which starts as a copy of the published one."""
        return Draft(self)


class Draft:
    """A version in the making. Nothing that it writes is seen before `publish`."""

    def __init__(self, tables: VersionedTables):
        self.tables = tables
        latest = tables.latest()
        self.version = latest + 1
        self.rows = tables.folders(latest)

    def read(self, name: str) -> DataFrame:
        """A table as it stands in this draft."""
        return self.tables._of_folders(name, [r for r in self.rows if r.name == name])

    def _replace(self, name: str, entries: list[tuple[str | None, str | None]], columns: T.StructType, kept: list[Row]) -> None:
        row = Row("version", "name", "year_month", "folder", "columns")
        # Files don't keep columns free of NULL.
        nullable = T.StructType([T.StructField(f.name, f.dataType) for f in columns]).json()
        others = [r for r in self.rows if r.name != name]
        self.rows = others + kept + [row(self.version, name, month, folder, nullable) for month, folder in entries]

    def write(self, name: str, rows: DataFrame) -> None:
        """Replace a whole table."""
        folder = f"{name}/version={self.version}"
        rows.write.mode("overwrite").parquet(f"{self.tables.root}/{folder}")
        self._replace(name, [(None, folder)], rows.schema, [])

    def write_months(self, name: str, rows: DataFrame, months: Iterable[str | None] | None = None, by_month: bool = False) -> None:
        """Replace the given months of a table by `rows`, which have no others, or all of its months.

        `rows` have a column year_month, which may be NULL. A month without rows is emptied.
        Rows are gathered by month first, unless they come `by_month` already, as those
        of another table of months do: each task then has few months, and writes few files.
        """
        folder = f"{name}/version={self.version}"
        path = f"{self.tables.root}/{folder}"
        gathered = rows if by_month else rows.hint("rebalance", F.col("year_month"))
        gathered.write.mode("overwrite").partitionBy("year_month").parquet(path)
        # One row for each calendar month.
        written = [r[0] for r in self.tables.spark.read.schema(rows.schema).parquet(path).select("year_month").distinct().collect()]
        replaced = None if months is None else set(months)
        kept = [r for r in self.rows if r.name == name and r.folder and replaced is not None and r.year_month not in replaced]
        entries = [(month, f"{folder}/year_month={_UNDATED if month is None else month}") for month in written]
        self._replace(name, entries if entries or kept else [(None, None)], rows.schema, kept)

    def publish(self) -> int:
        """Make this version the one that readers get, in one step: a single file appears."""
        listed = [(self.version, r.name, r.year_month, r.folder, r.columns) for r in self.rows]
        self.tables.spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{self.tables.root}/versions")
        return self.version
