"""Reading the input tables and writing the pipeline's own tables.

Input tables are Parquet datasets `<root>/<name>.parquet`. Layer tables are
Parquet folders; Silver and the fact are partitioned by creation month and
written through a rebalance on the partition columns, so AQE splits a month
that holds a large share of the rows across several writers instead of one.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_bronze(spark: SparkSession, path: str, with_row_id: bool = False) -> DataFrame:
    """Bronze rows in the declared column order (the row id only on request)."""
    df = spark.read.parquet(path)
    cols = S.BRONZE_COLUMNS + ([S.ROW_ID] if with_row_id and S.ROW_ID in df.columns else [])
    return df.select(*cols)


#: Spark streams rows straight into the files of up to 200 shuffle partitions. With more it
#: holds a task's rows in memory to sort them first, and spills them once they outgrow it.
GATHER_PARTITIONS = 200


def gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of each value of the columns in few tasks, large values over several, whatever the session's shuffle partitions."""
    return df.hint("rebalance", GATHER_PARTITIONS, *columns)


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, laid_out: bool = False) -> None:
    """Replace a table as a whole.

    With `laid_out`, the rows are read from a table with the same partitions. Each
    task then holds few of them already, and no row needs to move.
    """
    w = df
    if partition_by:
        w = df if laid_out else gathered(df, partition_by)
        w.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        w.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table without touching its earlier files."""
    if partition_by:
        gathered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Read a layer table back in its declared column order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    order = columns or (schema.fieldNames() if schema is not None else None)
    return df.select(*order) if order else df


def read_columns(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns of `like`; those that it gained later are NULL in older files."""
    stored = spark.read.parquet(path)
    later = [f for f in like.schema if f.name not in stored.columns]
    if later:
        stored = spark.read.schema(T.StructType([*stored.schema, *later])).parquet(path)
    return stored.select(*[F.col(quoted(c)) for c in like.columns])


def quoted(column: str) -> str:
    """A column name as an SQL identifier."""
    return f"`{column.replace('`', '``')}`"


def path_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> bool:
    """True when a Parquet table is at the path, False when nothing is there.

    Any other error (no permission, a damaged table, a lost connection) is raised:
    a caller that took it for "no table" would replace the table. With a schema, a
    folder without data files counts as an empty table.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        reader.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


ADDED = "field_name string, column_name string"


def added_columns(spark: SparkSession, path: str) -> dict[str, str]:
    """Fields that a table gained after it was designed, and the text columns that hold them."""
    beside = f"{path.rstrip('/')}_added_columns"
    if not path_exists(spark, beside, ADDED):
        return {}
    return {r[0]: r[1] for r in spark.read.schema(ADDED).parquet(beside).orderBy("field_name").toLocalIterator()}


def record_added_columns(spark: SparkSession, path: str, columns: dict[str, str]) -> None:
    """Record new columns beside the table, before rows that use them are written."""
    if columns:
        write_append(spark.createDataFrame(list(columns.items()), ADDED).coalesce(1), f"{path.rstrip('/')}_added_columns")
