"""Constraint checks as jobs: each returns a violations DataFrame (table, rule, key)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table", "rule", "key"]


def violations(df: DataFrame, table: str, rule: str, bad: Column, key: Column) -> DataFrame:
    """Rows of ``df`` where ``bad`` holds, as (table, rule, key). A null predicate passes."""
    return df.filter(F.coalesce(bad, F.lit(False))).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), key.cast("string").alias("key")
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null(df: DataFrame, table: str, columns: list[str], key: Column) -> DataFrame:
    """One row per (row, column) whose value is null, in one pass over ``df``."""
    tagged = df.select(
        key.cast("string").alias("key"),
        F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]),
                 lambda x: x.isNotNull()).alias("_rules"),
    )
    return tagged.select(F.lit(table).alias("table"), F.explode("_rules").alias("rule"), "key")


def non_negative(df: DataFrame, table: str, columns: list[str], key: Column, prefix: str = "non_negative") -> DataFrame:
    tagged = df.select(
        key.cast("string").alias("key"),
        F.filter(F.array(*[F.when(F.col(c) < 0, F.lit(f"{prefix}:{c}")) for c in columns]), lambda x: x.isNotNull()).alias("_rules"),
    )
    return tagged.select(F.lit(table).alias("table"), F.explode("_rules").alias("rule"), "key")


def duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row per value of ``column`` held by more than one row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit(table).alias("table"), F.lit(f"unique:{column}").alias("rule"), F.col(column).cast("string").alias("key"))
    )


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str, table: str, key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` matches no ``parent.pk`` (an anti join)."""
    p = parent.select(F.col(pk).alias("_pk")).distinct()
    missing = child.filter(F.col(fk).isNotNull()).join(p, F.col(fk) == F.col("_pk"), "left_anti")
    return missing.select(F.lit(table).alias("table"), F.lit(f"fk:{fk}").alias("rule"), F.col(key).cast("string").alias("key"))


def too_wide(df: DataFrame, table: str, columns: list[str], limit, key: Column) -> DataFrame:
    """Values whose magnitude is at least ``limit`` (they would overflow the declared decimal)."""
    lim = F.lit(limit)
    tagged = df.select(
        key.cast("string").alias("key"),
        F.filter(F.array(*[F.when(F.abs(F.col(c)) >= lim, F.lit(f"fit:{c}")) for c in columns]), lambda x: x.isNotNull()).alias("_rules"),
    )
    return tagged.select(F.lit(table).alias("table"), F.explode("_rules").alias("rule"), "key")
