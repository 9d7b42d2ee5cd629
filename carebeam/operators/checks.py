"""Constraint checks that Spark's file tables do not enforce themselves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, occurrences) for null keys and keys on several rows.

    A partial count per task comes before the shuffle, so a repeated key
    costs one row per task, not one per occurrence.
    """
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col("k").isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col("k").cast("string").alias("key_value"), "occurrences")


def orphan_keys(child: DataFrame, child_id: str, parent: DataFrame, key: str) -> DataFrame:
    """(child id, fk_column, fk_value) for non-null keys with no parent row."""
    present = child.where(F.col(key).isNotNull()).select(child_id, key)
    parents = parent.select(key).distinct()
    orphans = present.join(parents, key, "left_anti")
    return orphans.select(child_id, F.lit(key).alias("fk_column"), F.col(key).cast("string").alias("fk_value"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_audit(
    tables: Mapping[str, DataFrame],
    declared: Mapping[str, Sequence[tuple[str, str, bool]]],
) -> DataFrame:
    """One row per declared (table, column): type, nullability, key and breaking counts.

    Each table is measured by one aggregate over all its columns, then
    unpivoted, so every table is read once.
    """
    parts = []
    for table_name, columns in declared.items():
        df = tables[table_name]
        aggs = []
        for name, sql_type, is_key in columns:
            c = F.col(name)
            aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
            length = None
            if sql_type.startswith("VARCHAR("):
                length = int(sql_type[len("VARCHAR(") : -1])
            if length is not None:
                aggs.append(F.count_if(F.char_length(c) > length).alias(f"{name}__over"))
                aggs.append(F.max(F.char_length(c)).cast("int").alias(f"{name}__max"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"{name}__over"))
                aggs.append(F.lit(None).cast("int").alias(f"{name}__max"))
        wide = df.agg(*aggs)
        rows = []
        for name, sql_type, is_key in columns:
            rows.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit(sql_type.lower()).alias("data_type"),
                    F.lit(not is_key).alias("nullable"),
                    F.lit(is_key).alias("is_key"),
                    F.col(f"{name}__nulls").cast("long").alias("null_count"),
                    F.col(f"{name}__over").cast("long").alias("over_length_count"),
                    F.col(f"{name}__max").alias("max_length"),
                )
            )
        parts.append(wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(parts)
