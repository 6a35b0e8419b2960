"""Projection, cast, fill and filter operators used by the cleaning pipelines.

Every operator is a ``DataFrame -> DataFrame`` function over built-in
expressions, so a chain of them compiles into one whole-stage-codegen span
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.quality import DataQualityError, require_columns


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns; naming a column the frame lacks is an error."""
    require_columns(df, columns, what="frame to drop from")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map; names the frame lacks are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; text casts keep nulls as nulls."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def to_whole_number(column: str, data_type: str = "int", missing: int = 0):
    """A double truncated toward zero into an integer type; null, NaN and overflow give ``missing``."""
    col = F.col(column)
    return F.coalesce(F.when(~F.isnan(col), col.try_cast(data_type)), F.lit(missing).cast(data_type))


def fill_missing(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Replace null (and NaN in floating columns) with ``value`` in the given columns."""
    return df.na.fill(value, subset=list(columns))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``subset`` is null or NaN."""
    return df.na.drop(how="any", subset=list(subset))


def keep_dense_rows(df: DataFrame, thresh: int) -> DataFrame:
    """Keep rows holding at least ``thresh`` values that are neither null nor NaN."""
    return df.na.drop(thresh=thresh)


def filter_equals(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    """Keep rows equal to every filter value exactly; null never matches; no filter keeps all.

    Equality predicates on scan columns are pushed down to the Parquet reader.
    """
    if not filters:
        return df
    require_columns(df, filters.keys(), what="filtered input")
    cond = None
    for column, value in filters.items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(cond)


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None,
            strict_types: bool = False) -> DataFrame:
    """Project ``df`` onto a table's columns by name, casting to the table's types.

    With ``strict_types`` a column of another type is an error instead of a cast.
    Missing columns are always an error.
    """
    if renames:
        df = rename_columns(df, renames)
    require_columns(df, schema.fieldNames(), what="frame to conform")
    if strict_types:
        actual = dict(df.dtypes)
        wrong = [f.name for f in schema.fields if actual[f.name] != f.dataType.simpleString()]
        if wrong:
            raise DataQualityError(f"column type differs from the table: {', '.join(wrong)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_columns_in_order(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns)
