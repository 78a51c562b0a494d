"""Typing of payload fields and names, on made-up values."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.text import normalize_text
from ledgerline.functions.timestamps import parse_ntz
from ledgerline.plans.feed import identity_groups


@pytest.mark.parametrize("value, rate, amount", [("4", 4, 4), ('"5"', 5, 5), ("4.7", None, 4.7), ('"4.7"', None, 4.7), ("true", None, None),
                                                 ("null", None, None), ('"x"', None, None)])
def test_rates_are_integers_and_amounts_are_numbers(spark, value, rate, amount):
    payload = spark.createDataFrame([(f'{{"v": {value}}}',)], "data string").select(J.parse("data").alias("p"))
    row = payload.select(J.integer(F.col("p"), "v").alias("i"), J.wide_decimal(F.col("p"), "v").cast("double").alias("d")).first()
    assert (row.i, row.d) == (rate, amount)


def test_a_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01T10:00:00Z",)], "t string").select(parse_ntz(F.col("t")).alias("ts")).collect()
    assert [row.ts is None for row in rows] == [True, False]


def test_names_group_whatever_their_case():
    assert normalize_text("ǰa") == normalize_text("ǰa".upper())


def test_identity_groups_follow_long_chains(spark):
    rows = [(f"d{i:03d}", f"o{i + k:03d}", False, i) for i in range(60) for k in (0, 1)]
    typed = spark.createDataFrame(rows, "delivery_id string, order_id string, corrupt boolean, slice_id long")
    groups = identity_groups(typed).collect()
    assert len(groups) == 60 and {(row.group_id, row.deliveries, row.orders) for row in groups} == {("d000", 60, 61)}
