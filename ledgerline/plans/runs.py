"""The run calendar: ordered runs and lookups of timestamps against run windows.

Runs are one row per extraction (run_ts, window_from). Their number grows with the
calendar, not with the data, but every lookup here is still an equi-join: a timestamp is
matched only against runs on the few calendar days its windows can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import number_rows


def indexed_runs(runs: DataFrame) -> DataFrame:
    """(run_ts, window_from, idx): runs numbered 0.. in ascending run_ts."""
    return number_rows(runs.select("run_ts", "window_from"), ["run_ts"], "idx", start=0).withColumn(
        "idx", F.col("idx").cast("int")
    )


def max_window_days(runs: DataFrame) -> int:
    """Longest run window in whole days, rounded up (one scalar reaches the driver)."""
    secs = runs.agg(
        F.max(F.unix_micros(F.col("run_ts").cast("timestamp")) - F.unix_micros(F.col("window_from").cast("timestamp")))
    ).first()[0]
    if secs is None:
        return 0
    return int(-(-int(secs) // 86_400_000_000))


def first_covering_run(df: DataFrame, key: list[str], ts: str, after: str | None, runs: DataFrame,
                       span_days: int, out: str = "covered_at", count_out: str | None = None,
                       require_ts_before_run: bool = True) -> DataFrame:
    """Add ``out``: the earliest run (its run_ts) with window_from <= ts <= run_ts and run_ts > after.

    ``after`` null (or no column) means any run. Rows with a null ``ts`` are never covered.
    A run whose window covers ts ends at most ``span_days`` after it, so each row probes
    the runs of ``span_days + 1`` calendar days through an equi-join on the day. With
    ``count_out`` the number of such runs is added too; without ``require_ts_before_run``
    a run only needs window_from <= ts (and run_ts > after).
    """
    r = runs.select(F.col("run_ts").alias("_rt"), F.col("window_from").alias("_wf"), F.to_date("run_ts").alias("_day"))
    after_col = F.col(after) if after else F.lit(None).cast("timestamp_ntz")
    lo_day = F.to_date(F.col(ts)) if require_ts_before_run else F.to_date(F.least(F.col(ts), after_col))
    probe = df.filter(F.col(ts).isNotNull()).select(
        *key, F.col(ts).alias("_ts"), after_col.alias("_after"),
        F.explode(F.sequence(lo_day, F.date_add(F.to_date(ts), span_days))).alias("_day"),
    )
    cond = (F.col("_wf") <= F.col("_ts")) & (F.col("_after").isNull() | (F.col("_rt") > F.col("_after")))
    if require_ts_before_run:
        cond = cond & (F.col("_ts") <= F.col("_rt"))
    aggs = [F.min("_rt").alias(out)] + ([F.count(F.lit(1)).alias(count_out)] if count_out else [])
    # The run table holds one row per run (bounded by the calendar), so it is broadcast.
    hits = probe.join(F.broadcast(r), "_day").filter(cond).groupBy(*key).agg(*aggs)
    return df.join(hits, key, "left")


def next_covering_run(df: DataFrame, ts: str, after: str, runs: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the earliest run (its run_ts) after ``after``, if not null, with window_from <= ts <= run_ts.

    The runs that reach a calendar day are kept beside it. That table grows with the calendar
    alone, so it is broadcast and ``df`` stays partitioned and sorted as it is.
    """
    reach = runs.filter(F.col("window_from") <= F.col("run_ts"))
    by_day = reach.select(F.explode(F.sequence(F.to_date("window_from"), F.to_date("run_ts"))).alias("_day"), F.struct(
        F.col("run_ts").alias("rt"), F.col("window_from").alias("wf")).alias("_run")).groupBy("_day").agg(F.collect_list("_run").alias("_runs"))

    def covers(run: Column) -> Column:
        return (run["wf"] <= F.col(ts)) & (F.col(ts) <= run["rt"]) & (F.col(after).isNull() | (run["rt"] > F.col(after)))

    found = F.array_min(F.transform(F.filter("_runs", covers), lambda run: run["rt"]))
    return df.join(F.broadcast(by_day), F.to_date(F.col(ts)) == F.col("_day"), "left").withColumn(out, found).drop("_day", "_runs")


def first_run_at_or_after(df: DataFrame, ts: str, runs_idx: DataFrame, out: str = "run_idx") -> DataFrame:
    """Add ``out``: the index of the first run with run_ts >= ts (null when no run is that late).

    Each run owns the interval (previous run_ts, run_ts]; the intervals are spread over
    the calendar days they touch (a calendar-sized table), and a timestamp is matched
    against the intervals of its own day only.
    """
    prev = runs_idx.select((F.col("idx") + 1).alias("idx"), F.col("run_ts").alias("_lo"))
    intervals = runs_idx.select("idx", F.col("run_ts").alias("_hi")).join(prev, "idx", "left")
    by_day = intervals.select(
        "idx", "_lo", "_hi",
        F.explode(F.sequence(F.to_date(F.coalesce("_lo", "_hi")), F.to_date("_hi"))).alias("_day"),
    )
    probe = df.select(F.col(ts).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    found = (
        probe.join(F.broadcast(by_day), F.to_date(probe["_t"]) == by_day["_day"])
        .filter((F.col("_lo").isNull() | (F.col("_lo") < F.col("_t"))) & (F.col("_t") <= F.col("_hi")))
        .select("_t", F.col("idx").alias("_found"))
    )
    first = runs_idx.agg(F.min("run_ts").alias("_first_rt"), F.min("idx").alias("_first_idx")).first()
    joined = df.join(found, df[ts] == found["_t"], "left").drop("_t")
    return joined.withColumn(
        out,
        F.when(F.col(ts) <= F.lit(first["_first_rt"]), F.lit(first["_first_idx"])).otherwise(F.col("_found")).cast("int"),
    ).drop("_found")
