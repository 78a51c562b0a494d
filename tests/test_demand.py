"""Order forecasts and products ordered together, on rows made up for each case."""

import datetime as dt

from ledgerline.plans.demand import DAYS, bought_together, order_forecast
from tests.tables import ts

START = dt.date(2024, 3, 11)  # a Monday
ORDERS = "id long, order_key string, restaurant_id long, timestamp_id long, order_status string"


def forecast(spark, times):
    orders = spark.createDataFrame([(i, "k", 1, i, None) for i, _ in enumerate(times)], ORDERS)
    timestamps = spark.createDataFrame([(i, ts(x)) for i, x in enumerate(times)], "id long, ts timestamp_ntz")
    rows = {(x.forecast_date, x.hour): x.orders_forecast for x in order_forecast(orders, timestamps, START).collect()}
    assert len(rows) == DAYS * 24 and None not in rows.values()
    return rows


def test_forecasts_use_only_orders_before_the_first_day(spark):
    earlier = ["2024-03-04 10:30:00", "2024-03-04 10:59:59", "2024-02-26 10:00:00", "2024-03-10 23:00:00"]
    rows = forecast(spark, earlier)
    assert rows == forecast(spark, [*earlier, "2024-03-11 00:00:00", "2024-03-20 10:00:00"])
    # Two weeks of history: three orders on Mondays at ten, one on a Sunday at eleven in the evening.
    assert {key: n for key, n in rows.items() if n} == {
        **{(START + dt.timedelta(7 * week), 10): 1.5 for week in range(4)}, **{(START + dt.timedelta(7 * week + 6), 23): 0.5 for week in range(4)}}
    assert set(forecast(spark, ["2024-03-11 00:00:00"]).values()) == set(forecast(spark, []).values()) == {0}


def test_repeated_lines_and_open_orders_do_not_count(spark):
    lines = [(1, 7), (1, 5), (1, 7), (2, 5), (2, 7), (2, 9), (3, 5), (4, 5), (4, 9), (99, 1), (99, 2)]
    sales = spark.createDataFrame(lines, "order_id long, product_id long")
    orders = spark.createDataFrame([(i, "k", 1, 1, "CLOSED" if i < 4 else "closed") for i in range(1, 5)], ORDERS)
    assert {tuple(x) for x in bought_together(sales, orders).collect()} == {
        (5, 7, 2, 3, 2, 1.0), (5, 9, 1, 3, 1, 1.0), (7, 9, 1, 2, 1, 1.5)}
    assert bought_together(sales.where("false"), orders).count() == 0
