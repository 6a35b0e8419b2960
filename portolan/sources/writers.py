"""Writers: delimited text with a header, Parquet partitioned by columns, month-by-month
partition replacement, and JDBC inserts in fixed-size commits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.quality import require_columns

# Rows per commit of a JDBC insert.
JDBC_BATCH_ROWS = 400


def write_csv_with_header(df: DataFrame, out: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Delimited text with a header row; fields holding the delimiter, a quote or a line break
    are quoted with inner quotes doubled; nulls are empty fields.  Leading and trailing spaces
    are kept (Spark's writer trims them unless told not to)."""
    (df.write.mode(mode).option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`write_csv_with_header` back with their schema.

    Every value comes back as written, except that an empty string, like a null, comes back null.
    """
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_partitioned_csv(df: DataFrame, column: str, out: str, mode: str = "overwrite") -> bool:
    """Headerless CSV in one folder per value of ``column``; False (nothing written) when it is absent."""
    if column not in df.columns:
        return False
    (df.write.mode(mode).partitionBy(column).option("header", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    return True


def write_partitioned(df: DataFrame, out: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Parquet in one folder per value combination of ``columns``, replacing earlier output.

    Rows are sorted by the partition columns within each task (no shuffle), so
    a task keeps one file open at a time and a hot partition is written by
    every task that holds its rows rather than by one.
    """
    require_columns(df, columns, what="partitioned output")
    (df.sortWithinPartitions(*columns).write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy(*columns).parquet(out))


def load_month(cleaned: DataFrame, store: str, year: int, month: int) -> None:
    """Replace one (arrival_year, arrival_month) partition of the store, leaving the others untouched."""
    rows = cleaned.where((F.col("arrival_year") == F.lit(year)) & (F.col("arrival_month") == F.lit(month)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_year", "arrival_month").parquet(store))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder read with a declared schema (partition values typed, not inferred)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def partition_counts(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Rows per partition of a partitioned Parquet folder."""
    return read_partitioned(spark, path, schema).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = JDBC_BATCH_ROWS, mode: str = "append") -> None:
    """Insert rows into a relational table; each task commits every ``batch_rows`` rows."""
    (df.write.mode(mode).option("batchsize", batch_rows).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties or {}))
