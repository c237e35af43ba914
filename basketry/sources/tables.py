"""Reading the line and catalogue tables, and writing tables for reuse.

Readers take a folder holding `<name>.parquet` tables, or an explicit path,
and return DataFrames with the declared schema. Writers store a result for
later jobs; a written table is also how long lineages are cut, and it lives
under the session's `spark.checkpoint.dir`, the shared folder every executor
can reach.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.functions.columns import year_month
from basketry.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, PRODUCT_SCHEMA, RAW_SCHEMA

LINES = "shop_lines"
LINE_UPDATES = "shop_line_updates"
PRODUCTS = "product_list"


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in a type that cannot be read as declared."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _can_read_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, T.TimestampNTZType)
    return False


def conform(df: DataFrame, schema: T.StructType, name_map: Mapping[str, str] | None = None) -> DataFrame:
    """Rename source columns by `name_map` (source name -> declared name) and check types.

    Raises SchemaMismatch naming the first declared column that is missing or
    held in a type that cannot be read losslessly as the declared one.
    """
    name_map = dict(name_map or {})
    renamed = df
    for src, dst in name_map.items():
        if src in renamed.columns and src != dst:
            renamed = renamed.withColumnRenamed(src, dst)
    fields = {f.name: f.dataType for f in renamed.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in fields:
            raise SchemaMismatch(f"column {field.name!r} is missing from the source")
        if not _can_read_as(fields[field.name], field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} holds {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def read_lines(
    spark: SparkSession,
    path: str,
    name_map: Mapping[str, str] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Raw lines with the declared nine-column schema.

    With `validate`, the footer of every file is read first: a file that lacks a
    column, or holds it with another type than declared, fails the job with the
    column and the file named. Otherwise the declared schema is applied directly.
    """
    if not validate and not name_map:
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    schemas = _file_schemas(spark, path)
    for columns, file, _ in schemas:
        try:
            conform(spark.createDataFrame([], columns), RAW_SCHEMA, name_map)
        except SchemaMismatch as problem:
            raise SchemaMismatch(f"{problem} in {file}") from None
    if len(schemas) < 2:
        return conform(spark.read.schema(schemas[0][0]).parquet(path), RAW_SCHEMA, name_map) if schemas else spark.createDataFrame([], RAW_SCHEMA)
    # Files may name or type their columns differently, within what is accepted.
    return reduce(DataFrame.union, [conform(spark.read.schema(c).parquet(*files()), RAW_SCHEMA, name_map) for c, _, files in schemas])


def _footer_columns(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The columns of each Parquet file as JSON, or NULL if only Spark can open the file or name its types."""
    for batch in paths:
        found = []
        for path in batch["path"]:
            try:
                # Spark writes local paths with one slash.
                store, file = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(file) as source:
                    found.append(from_arrow_schema(pq.read_schema(source)).json())
            except (OSError, pa.ArrowException, PySparkTypeError):
                found.append(None)
        yield batch.assign(columns=found)


def _file_schemas(spark: SparkSession, path: str) -> list[tuple[T.StructType, str, Callable[[], list[str]]]]:
    """The different schemas of the Parquet files at `path`, each with one file and a way to list all of them.

    Tasks read the footers, and one row for each schema reaches the caller. Files
    in a store that only Spark can open are read by Spark one after another.
    """
    # Without its content, a binary file is only listed.
    listed = spark.read.format("binaryFile").load(path).select("path")
    known = listed.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_footer_columns, "path string, columns string")
    result = []
    for columns, file in known.groupBy("columns").agg(F.min("path")).collect():
        same = known.where(F.col("columns").eqNullSafe(F.lit(columns)))
        files = lambda same=same: [r.path for r in same.select("path").collect()]
        if columns is not None:
            result.append((T.StructType.fromJson(json.loads(columns)), file, files))
            continue
        result += [(spark.read.parquet(one).schema, one, lambda one=one: [one]) for one in files()]
    return result


def load_sales(spark: SparkSession, source: str, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Raw lines from a catalogue table name or a Parquet path, with the declared schema.

    `columns` maps the source's column names onto the declared ones, for
    exports that name them differently.
    """
    if "/" in source or source.endswith(".parquet"):
        return read_lines(spark, source, name_map=columns)
    return conform(spark.table(source), RAW_SCHEMA, columns)


def materialize_sales(sales: DataFrame, path: str | None = None) -> DataFrame:
    """Keep a result for reuse by later reports.

    Without a path the rows are persisted in executor memory and disk; with a
    path they are written there as a table partitioned by month and read back,
    which also cuts the lineage, so a lost executor recomputes from the table.
    """
    if path is None:
        return sales.persist()
    return write_clean_table(sales, path)


def read_table_lines(spark: SparkSession, tables_dir: str, name: str = LINES) -> DataFrame:
    """The raw lines table `name` of a folder of tables, with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, name))


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue of a folder of tables."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path(tables_dir, PRODUCTS))


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's `spark.checkpoint.dir`."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        found = spark.sparkContext.getCheckpointDir()
        path = os.path.dirname(found) if found else None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder under the workspace for the output of `job` over `source`."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{workspace(spark)}/basketry/{job}-{tag}"


def write_clean_table(sales: DataFrame, path: str) -> DataFrame:
    """Write the clean sales table partitioned by year_month, replacing any earlier
    table there, and return it read back with the declared columns and types.

    Rows are gathered by month first, and large months split, so the number of
    files follows the size of the data and not the number of tasks."""
    by_month = sales.select(*CLEAN_COLUMNS).hint("rebalance", F.col("year_month"))
    by_month.write.mode("overwrite").partitionBy("year_month").parquet(path)
    return read_clean_table(sales.sparkSession, path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A clean sales table written by `write_clean_table`."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_raw_table(lines: DataFrame, path: str) -> DataFrame:
    """Write raw lines partitioned by transaction month, NULL dates in a partition of
    their own, replacing any earlier table; return the table read back."""
    spark = lines.sparkSession
    (
        lines.withColumn("transaction_month", year_month("transaction_date"))
        .hint("rebalance", F.col("transaction_month"))
        .write.mode("overwrite")
        .partitionBy("transaction_month")
        .parquet(path)
    )
    return read_raw_table(spark, path)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("transaction_month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*RAW_SCHEMA.fieldNames())
