from ledgerline.operators.records import typed_records
from ledgerline.plans import couriers as C
from ledgerline.plans import staging as SG
from ledgerline.plans.feed import runs as feed_runs
from ledgerline.plans.runs import next_covering_run
from ledgerline.schemas import TABLES
from tests.tables import delivery, feed_rows, page, ts


def test_finding_the_covering_run_moves_no_rows(spark):
    runs = spark.createDataFrame([(ts(f"2025-01-0{day} 23:59:00"), ts(f"2025-01-0{day - 2} 00:00:00")) for day in (4, 5, 9)],
                                 "run_ts timestamp_ntz, window_from timestamp_ntz")
    rows = [(1, ts("2025-01-03 12:00:00"), None), (2, ts("2025-01-03 12:00:00"), ts("2025-01-04 23:59:00")), (3, ts("2025-01-06 12:00:00"), None), (4, None, None)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz, after timestamp_ntz").repartition(3, "id")
    found = next_covering_run(df, "t", "after", runs, "run").groupBy("id").agg({"run": "max"})
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(id") == 1
    assert {row.id: row[1] for row in found.collect()} == {1: ts("2025-01-04 23:59:00"), 2: ts("2025-01-05 23:59:00"), 3: None, 4: None}


def test_copies_and_unusable_records_are_counted_once(spark):
    """Records landed twice, without a courier or of an unlisted one; all rows are made up for the test."""
    first = [delivery("o1", "d1", "c1", "2025-01-02 10:00:00", "2025-01-02 11:00:00", 5, 10), delivery("o2", "d2", "c9", "2025-01-02 10:00:00", "2025-01-02 11:00:00", 5, 10),
             {**delivery("o3", "d1", "c1", "2025-01-02 10:00:00", "2025-01-02 11:00:00", 5, 10), "courier_id": None}]
    later = [delivery("o1", "d1", "c1", "2025-01-02 10:00:00", "2025-01-02 11:00:00", 4, 12), delivery("o1", "d1", "c1", "2025-01-02 10:00:00", "2025-01-02 11:00:00", 3, 12)]
    feed = spark.createDataFrame(feed_rows("2025-01-02 23:59:00", first, 1) * 2 + feed_rows("2025-01-03 23:59:00", later, 2), TABLES["delivery_feed"])
    pages = spark.createDataFrame([page(1, "2025-01-01 00:00:00", [{"_id": "c1", "name": "One"}])], TABLES["courier_pages"])
    runs = feed_runs(feed)
    step = SG.apply_runs(None, SG.with_status(typed_records(feed, dedup=False), C.courier_first_seen(C.land_objects(pages))), runs)
    counts = SG.run_counts(feed, step, runs).orderBy("run_ts").drop("run_ts").collect()
    assert [tuple(row) for row in counts] == [(3, 3, 1, 1, 0, 1, 1), (2, 0, 0, 0, 1, 1, 0)]
    assert [(row.delivery_id, row.rate) for row in step.staged.collect()] == [("d1", 3)]
