"""Run-time guards and data-quality reports.

Guards raise :class:`DataQualityError` with a message naming what is wrong.
Reports are DataFrames, so they run distributed and can be written or joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when an input or a result breaks a guard of the load."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required columns that ``df`` lacks, compared by exact name (case and spaces matter)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail, naming every missing column, when ``df`` lacks any required column."""
    missing = missing_columns(df, required)
    if missing:
        raise DataQualityError(f"{what} lacks required column(s): {', '.join(missing)}")


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Fail when ``df`` has no rows; reads at most one row."""
    if df.isEmpty():
        raise DataQualityError(f"{what} has no rows")


def column_presence(tables: dict[str, DataFrame], required: dict[str, Sequence[str]]) -> list[tuple[str, str, bool]]:
    """(table, column, present) for each required column; only schemas are inspected."""
    rows = []
    for table, columns in required.items():
        names = set(tables[table].columns)
        rows.extend((table, c, c in names) for c in columns)
    return rows


def duplicate_keys(df: DataFrame, key: Column, table_name: str, null_key: Column | None = None) -> DataFrame:
    """Key values that are null or occur in more than one row, with their occurrences.

    ``key`` is the key rendered as text; ``null_key`` marks rows whose key
    counts as null (defaults to ``key`` being null).  The count is a partial
    aggregate, so a hot key costs one row per map task before the shuffle.
    """
    is_null = key.isNull() if null_key is None else null_key
    keyed = df.select(F.when(~is_null, key).alias("key_value"), is_null.alias("is_null"))
    counted = keyed.groupBy("key_value", "is_null").agg(F.count(F.lit(1)).alias("occurrences"))
    return (counted.where(F.col("is_null") | (F.col("occurrences") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences"))


def orphan_counts(child: DataFrame, child_col: Column, parent_keys: DataFrame, relationship: int,
                  child_column: str) -> DataFrame:
    """Children, orphans and nulls of one foreign key as a one-row frame.

    The child is first reduced to distinct values with their row counts (a
    partial aggregate, so a hot value is pre-combined before the shuffle),
    then matched to the distinct parent values with a left join; the join
    inputs are bounded by the number of distinct codes, not by the rows.
    """
    values = (child.select(child_col.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("p")).where(F.col("p").isNotNull()).distinct()
    matched = values.join(parents, values["v"] == parents["p"], "left")
    return matched.agg(
        F.lit(relationship).alias("relationship"),
        F.lit(child_column).alias("child_column"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("children"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("p").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
    )


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else null."""
    expr = None
    for name, failed in reversed(rules):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def rows_with_parent(child: DataFrame, child_col: str, parents: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key has a parent (a left semi join; parents are de-duplicated by it)."""
    keyed = parents.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keyed, child[child_col] == keyed["_parent_key"], "left_semi")


def orphan_rows(child: DataFrame, child_col: str, parents: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-null key that no parent holds (a left anti join); null keys are not orphans."""
    keyed = parents.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(child_col).isNotNull()).join(keyed, child[child_col] == keyed["_parent_key"], "left_anti")
