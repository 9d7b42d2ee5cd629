"""Column profiles computed in one aggregation pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebeam.functions.nulls import is_null_token


def null_profile(
    df: DataFrame,
    token_columns: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """(column_name, missing_count, total_rows) for columns with any missing value.

    A value is missing when null, or for ``token_columns`` also when it is a
    missing-value token. One aggregate computes every count; ``unpivot``
    turns the single row into one row per column.
    """
    names = list(columns) if columns is not None else list(df.columns)
    tokens = set(token_columns)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in names:
        missing: Column = F.col(name).isNull()
        if name in tokens:
            missing = missing | is_null_token(F.col(name))
        aggs.append(F.count_if(missing).alias(name))
    wide = df.agg(*aggs)
    long = wide.unpivot(["total_rows"], names, "column_name", "missing_count")
    return long.where(F.col("missing_count") > 0).select("column_name", "missing_count", "total_rows")


def value_counts(df: DataFrame, column: str, mapper: Callable[[Column], Column], mapped_name: str) -> DataFrame:
    """One row per distinct value of ``column`` (null included): the value, its mapping and occurrences.

    The mapping runs once per distinct value, after the partial counts.
    """
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("raw_value", mapper(F.col("raw_value")).alias(mapped_name), "occurrences")
