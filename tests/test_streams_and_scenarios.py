"""Streams against the batch results over the same records, and scenarios against single plans."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.operators import forecast
from shelfwise.operators.extracts import DEFAULT_SITE
from shelfwise.plans import runs
from shelfwise.plans.incremental import read_daily_sales
from shelfwise.sources import feeds
from shelfwise.sources.tables import SourceTables, schema_of
from shelfwise.streaming import feed_ingest, tables as streams

AS_OF = dt.date(2025, 10, 1)


def _rows(df, columns=None):
    # Sums of doubles may differ in their last digits.
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(repr([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in rows)


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_purchase_files_are_read_once(spark, scratch):
    landing, rows, rejected, checkpoint = (f"{scratch}/{p}" for p in ("landing", "rows", "rejected", "checkpoint"))
    arrivals = {
        "a.csv": ["24.10.2022;500;Alfa Ltd;96,00;2506,1", "no purchase"],
        "b.csv": ["24.10.2022;500;Alfa Ltd;96,00;2506,1", "4-10-2022 10:22;1263;;48;"],
    }
    for name, lines in arrivals.items():
        _land(landing, name, lines)
        feed_ingest.await_all(feed_ingest.ingest_purchase_files(spark, landing, rows, rejected, checkpoint))
    feed_ingest.await_all(feed_ingest.ingest_purchase_files(spark, landing, rows, rejected, checkpoint))
    lines = feeds.read_feed_folder(spark, landing)
    expected = feeds.load_purchase_feed(lines)
    assert expected.count() == 3
    assert _rows(spark.read.parquet(rows), expected.columns) == _rows(expected)
    quarantine = feeds.purchase_feed_quarantine(lines)
    assert _rows(spark.read.parquet(rejected), quarantine.columns) == _rows(quarantine)


def test_batches_are_bounded_by_their_bytes(spark, scratch, monkeypatch):
    for k in range(60):
        _land(f"{scratch}/landing", f"{k}.csv", [f"05/03/2025;{k};1;3"])

    def batches(name):
        paths = [f"{scratch}/{name}/{p}" for p in ("rows", "rejected", "checkpoint")]
        feed_ingest.await_all(feed_ingest.ingest_sales_files(spark, f"{scratch}/landing", *paths))
        assert spark.read.parquet(paths[0]).count() == 60
        return len([f for f in os.listdir(f"{paths[2]}/rows/commits") if f.isdigit()])

    assert batches("whole") == 1
    monkeypatch.setattr(feed_ingest, "BYTES_PER_BATCH", 800)
    assert 1 < batches("small") < 10


def test_files_keep_their_names_under_a_landing_url(spark, scratch):
    _land(f"{scratch}/landing/north", "a.csv", ["05/03/2025;12;1;3"])
    paths = [f"file://{scratch}/{p}" for p in ("landing", "rows", "rejected", "checkpoint")]
    feed_ingest.await_all(feed_ingest.ingest_sales_files(spark, *paths))
    assert [r.file_name for r in spark.read.parquet(paths[1]).collect()] == ["north/a.csv"]


def test_many_files_are_looked_up_in_few_tasks(spark, scratch):
    for k in range(100):
        _land(f"{scratch}/landing", f"{k}.csv", [f"05/03/2025;{k};1;3"])
    paths = [f"{scratch}/{p}" for p in ("landing", "rows", "rejected", "checkpoint")]
    queries = feed_ingest.ingest_sales_files(spark, *paths)
    feed_ingest.await_all(queries)
    assert spark.read.parquet(paths[1]).count() == 100
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for query in queries for job in status.getJobIdsForGroup(query.runId)]
    tasks = [status.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) < 100


def test_daily_demand_follows_sales_files(spark, scratch):
    landing, rows, rejected, checkpoint = (f"{scratch}/{p}" for p in ("landing", "rows", "rejected", "checkpoint"))
    arrivals = {
        "a.csv": ["05/03/2025;12;1,5;3", "06/03/2025;12;1;2", "31/02/2025;12;1;1"],
        "b.csv": ["05/03/2025;12;2;4", "05/04/2025;13;1;1"],
    }
    for name, lines in arrivals.items():
        _land(landing, name, lines)
        feed_ingest.await_all(feed_ingest.ingest_sales_files(spark, landing, rows, rejected, checkpoint))
        streams.start_feed_daily_stream(spark, rows, f"{scratch}/daily", f"{scratch}/daily-checkpoint").awaitTermination()
    expected = forecast.feed_daily_demand(feeds.load_sales_feed(feeds.read_feed_folder(spark, landing)))
    daily = spark.read.schema(streams.FEED_DAILY_SCHEMA).parquet(f"{scratch}/daily")
    assert expected.count() == 3
    assert _rows(daily, expected.columns) == _rows(expected)


def test_daily_sales_totals_are_computed_once_a_batch(spark, scratch):
    catalog = spark.createDataFrame([("7", "A", "R-7", "Rice", 1.0, 0)], schema_of("product_catalog")).withColumn("site_id", F.lit(DEFAULT_SITE))
    days = [dt.datetime(2025, 3, day, 9) for day in (1, 2, 2, 3)]
    sold = [(f"i{k}", day, day, 0, k, "7", 1.0, 2.0) for k, day in enumerate(days)]
    spark.createDataFrame(sold, streams.SALES_ARRIVAL_SCHEMA).write.parquet(f"{scratch}/landing")
    query = streams.start_daily_sales_stream(spark, f"{scratch}/landing", catalog, f"{scratch}/daily", f"{scratch}/checkpoint")
    query.awaitTermination()
    # Every run of the aggregation adds its rows to this count.
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 3
    daily = read_daily_sales(spark, f"{scratch}/daily").orderBy("sale_date").collect()
    assert [(r.sale_date.day, r.quantity, r.total_amount) for r in daily] == [(1, 1.0, 2.0), (2, 2.0, 4.0), (3, 1.0, 2.0)]


def test_scenarios_equal_single_plans(spark, data_dir, scratch):
    tables = SourceTables(spark, os.path.join(data_dir, "odd"))
    inputs = runs.planning_inputs(tables).materialized()
    pairs = [("mean", 7), ("trend", 30)]
    report = runs.replenishment_scenarios(inputs, pairs, AS_OF)
    plan_columns = [c for c in report.columns if c not in ("method", "coverage_days")]
    for method, days in pairs:
        single = runs.replenishment_run(tables, method, days, f"{scratch}/{method}", AS_OF)
        rows = _rows(report.where(f"method = '{method}' and coverage_days = {days}"), plan_columns)
        assert rows and rows == _rows(single, plan_columns)
