"""Readers for the raw inputs: Parquet, CSV in three flavours, and per-partition reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.quality import require_columns
from portolan.schemas import RAW_TABLES

# Extracts that don't separate their columns by commas.
CSV_SEPARATORS = {"city_demographics": ";"}

# Text extracts keep every value as it is: white space, and separators, quotes (doubled) and line
# breaks inside quotes. A null is an empty field, an empty text is "". The null mark is a text that
# no file holds; with an empty one, the reader would turn empty texts into nulls.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": "\x01null\x01", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table under ``folder``: ``name.parquet`` or else ``name.csv``, with a header.

    Declared columns have their declared types.  A declared column that the files
    lack (by exact name) is absent from the result, so that checks can name it.
    """
    path, declared = table_path(folder, name), {f.name: f for f in RAW_TABLES[name].fields}
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", RAW_TABLES[name], sep=CSV_SEPARATORS.get(name, ","))
    return spark.read.schema(T.StructType([declared.get(f.name, f) for f in found.fields])).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Snappy (or any) Parquet files; a declared schema skips footer merging."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv_extract(spark: SparkSession, path: str, declared: T.StructType, sep: str = ",") -> DataFrame:
    """CSV with a header, in any column order; columns of ``declared`` have their types, others are text.

    A record with too few or too many fields, or a value that its type can't hold, fails the
    read.  A quoted field may hold line breaks, so one file is read by one task: large
    extracts should come as several files, all with the same header.
    """
    types = {f.name: f for f in declared.fields}
    names = spark.read.options(header=True, sep=sep, **CSV_OPTIONS).csv(path).columns
    schema = T.StructType([types.get(c, T.StructField(c, T.StringType())) for c in names])
    return (spark.read.schema(schema).options(header=True, sep=sep, mode="FAILFAST", enforceSchema=False, columnPruning=False, **CSV_OPTIONS)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header row and inferred types.

    Inference costs an extra pass over the data; production loads should pass a
    schema to :func:`read_csv_extract` instead.
    """
    return spark.read.options(header=True, sep=sep, inferSchema=True, mode="FAILFAST", **CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with every column read as a string."""
    return spark.read.options(header=header, sep=sep, mode="FAILFAST", **CSV_OPTIONS).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
                         sep: str = ",") -> DataFrame:
    """CSV with a positional schema; malformed values become null (permissive mode)."""
    return spark.read.schema(schema).options(header=header, sep=sep, mode="PERMISSIVE", **CSV_OPTIONS).csv(path)


def read_source(spark: SparkSession, path: str, file_type: str = "csv", sep: str = ",",
                schema: T.StructType | None = None, require_rows: bool = True) -> DataFrame:
    """Pick the reader by file type and, if asked, fail when the source has no rows."""
    kind = file_type.lower()
    if kind == "csv":
        df = (read_csv_with_schema(spark, path, schema, header=True, sep=sep) if schema is not None
              else read_csv_inferred(spark, path, sep=sep))
    elif kind == "parquet":
        df = read_parquet(spark, path, schema)
    else:
        reader = spark.read.format(kind)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
    if require_rows:
        from portolan.operators.quality import require_rows as _require_rows
        _require_rows(df, path)
    return df


def read_partition(spark: SparkSession, root: str, column: str, value: str,
                   schema: T.StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read one partition of a ``column=value`` partitioned file set.

    The root is read with partition discovery and filtered on the partition
    column, so only that folder is listed and scanned; the column is kept.
    """
    reader = spark.read.option("basePath", root)
    if fmt == "csv":
        reader = reader.options(header=False, mode="PERMISSIVE", **CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(column, T.StringType())]))
    df = reader.format(fmt).load(root)
    require_columns(df, [column], what=root)
    return df.where(F.col(column) == F.lit(value))
