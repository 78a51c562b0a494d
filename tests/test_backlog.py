from ledgerline.schemas import TABLES
from ledgerline.streaming import flow, stream
from tests.tables import delivery, feed_rows, page


def test_a_backlog_of_small_files_is_one_block(spark, tmp_path):
    """Each block reads the stored tables, so their number must not follow that of the files. All rows are made up for the test."""
    pages = spark.createDataFrame([page(1, "2025-01-01 00:00:00", [{"_id": "c1", "name": "One"}])], TABLES["courier_pages"])
    rows = [row for day in (2, 3, 4) for row in feed_rows(
        f"2025-01-0{day} 23:59:00", [delivery(f"o{day}", f"d{day}", "c1", f"2025-01-0{day} 10:00:00", f"2025-01-0{day} 11:00:00", 5, 10)], day)]
    spark.createDataFrame(rows, TABLES["delivery_feed"]).repartition(3, "run_ts").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    state = stream.run_stream(spark, f"{tmp_path}/landing", pages, f"{tmp_path}/warehouse", f"{tmp_path}/checkpoint")
    assert [row.orders_count for row in flow.ledger_output(state).collect()] == [3]
    assert len(flow.commits(spark, f"{tmp_path}/warehouse")) == 1
