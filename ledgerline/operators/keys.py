"""Dense surrogate keys without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import session as S

_LOCAL_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index in partition


def range_partitioned(df: DataFrame, order: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` (a later window or numbering on it needs no shuffle)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *order)


def number_rows(df: DataFrame, order: list[str], id_col: str = "id", start: int = 1,
                num_partitions: int | None = None, partitioned: bool = False, id_type: str = "int") -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ascending ``order`` (unique columns) as ``id_type``.

    Rows are range-partitioned on ``order`` (skipped when ``partitioned`` says the input
    already is) and sorted within partitions, so each row's index inside its partition
    comes from ``monotonically_increasing_id``. That result is written once to the checkpoint
    folder and read back (range bounds are sampled, so it must not be recomputed); the per-partition
    row counts, one small row per partition, give each partition its offset. No step moves
    all rows into one task.
    """
    S.checkpoint_dir(df.sparkSession)
    ranged = df if partitioned else range_partitioned(df, order, num_partitions)
    ranged = S.materialize(
        ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    key = F.struct(*[F.col(c) for c in order])
    stats = ranged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_lo"),
                                                 F.max(key).alias("_hi")).collect()
    if partitioned and not _ordered(stats):
        # The input was not range-partitioned on ``order`` after all: number it properly.
        return number_rows(df, order, id_col, start, num_partitions, id_type=id_type)
    counts = {row["_p"]: row["_n"] for row in stats}
    offsets, running = {}, 0
    for p in sorted(counts):
        offsets[p] = running
        running += counts[p]
    if not offsets:
        return ranged.drop("_mid").withColumn(id_col, F.lit(None).cast(id_type))
    # One row per partition: bounded by the partition count, so it is broadcast.
    offset_table = df.sparkSession.createDataFrame(sorted(offsets.items()), "_p long, _offset long")
    numbered = ranged.withColumn("_p", part).join(F.broadcast(offset_table), "_p").withColumn(
        id_col, (F.col("_offset") + local + F.lit(int(start))).cast(id_type))
    return numbered.drop("_mid", "_p", "_offset")


def _ordered(stats) -> bool:
    """True when partitions, taken in index order, hold ascending, non-overlapping key ranges."""
    rows = sorted(stats, key=lambda r: r["_p"])
    try:
        return all(tuple(a["_hi"]) < tuple(b["_lo"]) for a, b in zip(rows, rows[1:]))
    except TypeError:
        return False


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table (0 when empty); one scalar reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new_keys: DataFrame, existing: DataFrame | None, keys: list[str], id_col: str = "id") -> DataFrame:
    """Ids for keys: existing keys keep theirs, newcomers are numbered after the largest.

    Returns ``keys + [id_col]`` for every key of ``new_keys`` and ``existing``. Newcomers
    are numbered in ascending key order from max(existing id) + 1 (1 on an empty table).
    """
    distinct_new = new_keys.select(*keys).distinct()
    if existing is None:
        return number_rows(distinct_new, keys, id_col)
    existing = existing.select(*keys, id_col)
    fresh = distinct_new.join(existing.select(*keys), keys, "left_anti")
    base = max_id(existing, id_col)
    return existing.unionByName(number_rows(fresh, keys, id_col, start=base + 1))
