"""Keyed upserts on immutable tables: (old table, batch) -> new table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import max_id, number_rows


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str) -> Column:
    """Join condition on ``keys`` where null equals null (a null date is a key value too)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with null-safe key equality; keys kept once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(r, null_safe_on(left, r, keys, "_r_"), how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        fixed = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
        return joined.select(*fixed, *[c for c in joined.columns if c not in keys and not c.startswith("_r_")])
    return joined.drop(*[f"_r_{k}" for k in keys])


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], id_col: str | None = "id") -> DataFrame:
    """Insert-or-replace ``batch`` into ``target`` on ``keys``; nothing is deleted.

    Unmatched target rows stay as they are; matched rows take every value column from the
    batch but keep their ``id_col``; new keys get ids after the largest existing id, in
    ascending key order. Keys match null-safely. ``batch`` must hold one row per key
    (deduplicate it first). One full outer join on the keys does the matching.
    """
    value_cols = [c for c in target.columns if c not in keys and c != id_col]
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in value_cols], F.lit(True).alias("_in_batch"))
    joined = join_null_safe(target, b, keys, "full")
    chosen = joined.select(
        *keys,
        *([F.col(id_col)] if id_col else []),
        *[F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
    )
    if not id_col:
        return chosen.select(*target.columns)
    base = max_id(target, id_col)
    kept = chosen.filter(F.col(id_col).isNotNull())
    fresh = number_rows(chosen.filter(F.col(id_col).isNull()).drop(id_col), keys, id_col, start=base + 1,
                        id_type=target.schema[id_col].dataType.simpleString())
    return kept.select(*target.columns).unionByName(fresh.select(*target.columns))
