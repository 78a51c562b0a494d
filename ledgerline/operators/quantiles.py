"""Exact nearest-rank percentiles per group without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import number_rows


def exact_percentiles(df: DataFrame, group: list[str], value: str, tiebreak: str,
                      percents: dict[str, float]) -> DataFrame:
    """Per group, the nearest-rank percentile of ``value`` for each entry of ``percents``.

    The nearest-rank p-th percentile is the ceil(p * n)-th smallest value: the smallest
    value with at least p of the group at or below it. Rows are numbered globally in
    (group, value, tiebreak) order; range partitioning spreads a large group over many
    tasks. A group's row k then has the global number first(group) + k - 1, and the
    wanted rows are fetched by an equi-join on that unique number, which no group can
    skew. Returns the group columns, ``n`` and one column per percentile.
    """
    numbered = number_rows(df.select(*group, value, tiebreak), [*group, value, tiebreak], "_rank")
    firsts = numbered.groupBy(*group).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("n"))
    wanted = firsts.select(
        *group, "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("_name"), (F.col("_first") + F.ceil(F.col("n") * F.lit(p)) - 1).cast("int").alias("_rank"))
            for name, p in percents.items()
        ])).alias("_w"),
    ).select(*group, "n", "_w._name", "_w._rank")
    hits = wanted.join(numbered.select("_rank", F.col(value).alias("_value")), "_rank")
    return hits.groupBy(*group, "n").pivot("_name", list(percents)).agg(F.first("_value"))
