"""Properties of the jobs over the shared test tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.keys import number_rows
from ledgerline.plans import refresh as RF
from ledgerline.plans import settlement as ST
from tests.helpers import assert_same, spark_rows


def test_incremental_refresh_equals_clean_ledger(spark, sf0001):
    assert_same(spark_rows(jobs.incremental_ledger_refresh(spark, sf0001)), spark_rows(jobs.courier_ledger(spark, sf0001)),
                "incremental_ledger_refresh")


def test_settlement_refresh_equals_monthly_loop(spark, sf0001):
    inputs = jobs.Inputs(spark, sf0001)
    lines = ST.sales_lines(*inputs.settlement_inputs())
    stored, month = None, dt.date(2024, 1, 1)
    while month <= dt.date(2025, 12, 1):
        stored = RF.refresh(stored, lines, RF.month_end(month)).checkpoint()
        month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    one_pass = jobs.settlement_refresh(spark, sf0001)
    assert_same(spark_rows(stored, one_pass.columns), spark_rows(one_pass), "settlement_refresh")


def test_settlement_refresh_business_columns_equal_report(spark, sf001):
    report = jobs.settlement_report(spark, sf001)
    refreshed = jobs.settlement_refresh(spark, sf001).drop("id")
    assert_same(spark_rows(refreshed, report.columns), spark_rows(report), "refresh vs report")


def test_json_roundtrip_is_exact(spark, sf001):
    assert jobs.json_roundtrip(spark, sf001).filter(~F.col("same")).count() == 0


def test_upsert_ledger_keeps_every_key_and_old_ids(spark, sf001):
    merged = jobs.upsert_courier_ledger(spark, sf001)
    clean = jobs.courier_ledger(spark, sf001)
    keys = ["courier_key", "settlement_year", "settlement_month"]
    assert clean.join(merged, keys, "left_anti").count() == 0
    assert merged.select("id").distinct().count() == merged.count()


def test_ids_are_dense_and_independent_of_partitioning(spark, sf001):
    fact = jobs.load_fact_deliveries(spark, sf001)
    n = fact.count()
    assert sorted(r.id for r in fact.select("id").collect()) == list(range(1, n + 1))
    by_order = {r.order_id: r.id for r in fact.select("order_id", "id").collect()}
    assert [by_order[k] for k in sorted(by_order)] == list(range(1, n + 1))
    keys = fact.select("order_id")
    for parts in (1, 3, 16):
        renum = {r.order_id: r.id for r in number_rows(keys.repartition(parts), ["order_id"], num_partitions=parts).collect()}
        assert renum == by_order


def test_fact_and_ledger_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for df in (jobs.courier_ledger(spark, sf001), jobs.settlement_report(spark, sf001), jobs.reload_window(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clean_feed_gives_no_fit_violations(spark, sf001):
    assert jobs.check_numeric_fit(spark, sf001).count() == 0


def test_ledger_totals_reconcile_with_fact(spark, sf001):
    assert jobs.ledger_fact_reconciliation(spark, sf001).filter(~F.col("balanced")).count() == 0


def test_exact_percentiles_match_sorting_with_a_hot_group(spark):
    import math
    import random

    from ledgerline.operators.quantiles import exact_percentiles

    rng = random.Random(7)
    # Made-up values: one group holds most rows, others are tiny; ties included.
    rows = [("hot", float(rng.randint(0, 50)), i) for i in range(3000)]
    rows += [(f"g{j}", float(rng.randint(0, 9)), 10_000 + j * 10 + i) for j in range(20) for i in range(j % 4 + 1)]
    df = spark.createDataFrame(rows, "g string, v double, t long")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", "t", {"p50": 0.5, "p90": 0.9}).collect()}
    groups = {}
    for g, v, _t in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])


def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(jobs.courier_ledger(spark, sf0001)), spark_rows(jobs.reload_window(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(jobs.courier_ledger(spark, sf0001)), spark_rows(jobs.reload_window(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(few[0], many[0], "courier_ledger")
    assert_same(few[1], many[1], "reload_window")


def test_flow_load_counts_equal_standalone_counts(spark, sf0001):
    assert_same(spark_rows(jobs.courier_flow_load_counts(spark, sf0001)), spark_rows(jobs.load_counts(spark, sf0001)),
                "load counts")


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    est = {r.settlement_date: r.orders_estimate for r in jobs.approx_distinct_orders_by_day(spark, sf001).collect()}
    lines = jobs.Inputs(spark, sf001).lines()
    exact = {r.settlement_date: r.n for r in lines.groupBy("settlement_date").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_tolerance(spark, sf001):
    import math

    from ledgerline.functions.timestamps import minutes_between
    from ledgerline.plans import ledger as L

    got = {(r.restaurant_id, r.settlement_year, r.settlement_month): r for r in
           jobs.approx_delivery_time_quantiles(spark, sf001).collect()}
    inputs = jobs.Inputs(spark, sf001)
    fact = L.with_period(inputs.fact()).withColumn("minutes", minutes_between(F.col("order_ts"), F.col("delivery_ts")))
    orders = inputs.table("dm_orders").select("order_key", "restaurant_id")
    rows = fact.join(orders, fact["order_id"] == orders["order_key"]).select(
        "restaurant_id", "settlement_year", "settlement_month", "minutes").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].deliveries == n
        for p, col in ((0.5, "median_minutes"), (0.9, "p90_minutes")):
            exact = vals[math.ceil(p * n) - 1]
            assert abs(got[key][col] - exact) <= max(0.05 * abs(exact), 0.5)


def test_heavy_hitters_include_every_one_percent_courier(spark, sf001):
    typed = jobs.Inputs(spark, sf001).typed().filter(~F.col("corrupt") & F.col("courier_id").isNotNull())
    counts = {r.courier_id: r["count"] for r in typed.groupBy("courier_id").count().collect()}
    n = sum(counts.values())
    got = {r.courier_id for r in jobs.heavy_hitter_couriers(spark, sf001).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= got
    assert not {c for c, k in counts.items() if k < 0.005 * n} & got


def test_numbering_falls_back_when_input_is_not_range_partitioned(spark):
    keys = spark.range(0, 500).selectExpr("cast(id * 7 % 500 as string) as k").repartition(5, "k")
    got = {r.k: r.id for r in number_rows(keys, ["k"], partitioned=True).collect()}
    assert [got[k] for k in sorted(got)] == list(range(1, 501))
