"""Exports, text forecasts, stock cover and file names."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.plan import stock_cover, units_needed
from shelfwise.operators.suppliers import supplier_price_trend
from shelfwise.plans.reports import export_orders, export_report, order_totals, read_exported, read_orders
from shelfwise.sources.feeds import read_feed_folder


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_returns_the_rows_written(spark, scratch, fmt):
    # Deliberately awkward product names.
    names = ["Arroz  ", " a", 'b "c"', "d\\e", "f,g", "h\ni", "", None]
    report = spark.createDataFrame([(k, n, k / 3) for k, n in enumerate(names)], "id int, name string, cost double")
    folder = os.path.join(scratch, "reports")
    assert export_report(report, folder, "20250101_0000", fmt)
    assert export_report(report.where("id < 2"), folder, "20250101_0001", fmt)
    assert export_report(report.where("id < 3"), folder, "20250101_0001", fmt)
    assert not export_report(report.where("id < 0"), folder, "20250101_0002", fmt)

    def rows(stamp):
        return read_exported(spark, folder, stamp, report.schema, fmt).drop("run_stamp").orderBy("id").collect()

    assert rows("20250101_0000") == report.collect()
    assert rows("20250101_0001") == report.collect()[:3]
    assert rows("20250101_0002") == []


def test_extract_jobs_write_their_table(spark, data_dir):
    sales = jobs.sales_extract_job(spark, os.path.join(data_dir, "sf0.001"))
    assert all("sales-extract" in path for path in sales.inputFiles())
    assert sales.count() > 0


def test_text_forecast_counts_zero(spark):
    forecast = spark.createDataFrame([("1", "2.5"), ("2", "none")], "product_id string, forecast string")
    stock = spark.createDataFrame([], "product_id string, current_stock double")
    safety = spark.createDataFrame([], "product_id string, min_stock double")
    found = {r.product_id: r.need for r in units_needed(forecast, stock, safety, 2).collect()}
    assert found == {"1": 5, "2": 0}


def test_stock_cover_beyond_the_calendar(spark):
    rows = [("1", 10.0), ("2", 1e12), ("3", 4e6)]
    stock = spark.createDataFrame(rows, "product_id string, current_stock double").selectExpr(
        "*", "'c' AS product_code", "'n' AS product_name"
    )
    forecast = stock.select("product_id", F.lit(1.0).alias("forecast"))
    found = stock_cover(stock, forecast, F.lit(dt.date(2025, 1, 1))).orderBy("product_id").collect()
    assert [r.stockout_date for r in found] == [dt.date(2025, 1, 11), None, None]
    assert [r.cover_days for r in found] == [10.0, 1e12, 4e6]


def test_file_names_keep_blanks(spark, scratch):
    with open(os.path.join(scratch, "día 1+2.csv"), "w", encoding="utf-8") as file:
        file.write("a;b\n")
    assert [tuple(r) for r in read_feed_folder(spark, scratch).collect()] == [("día 1+2.csv", 1, "a;b")]


def test_orders_keep_every_supplier_name(spark, scratch):
    # Made-up names that no folder could carry as they are.
    names = ["Acme", "acme", "Acme ", "", "a/b=c%20", "UNKNOWN", "UNKNOWN"]
    rows = [(str(k), name, None if k > 4 else k / 2) for k, name in enumerate(names)]
    report = spark.createDataFrame(rows, "product_id string, best_supplier string, est_total_cost double")
    folder = os.path.join(scratch, "orders")
    assert export_orders(report, folder, "20250101_0000")
    assert export_orders(report.where("product_id < '2'"), folder, "20250101_0001")
    assert not export_orders(report.where("false"), folder, "20250101_0002")
    lines = read_orders(spark, folder, "20250101_0000", report.schema)
    assert lines.orderBy("product_id").collect() == report.collect()
    assert read_orders(spark, folder, "20250101_0000", report.schema, "").collect() == [report.collect()[3]]
    totals = {r.best_supplier: tuple(r)[1:] for r in order_totals(lines).collect()}
    assert totals["UNKNOWN"] == (2, 2, None) and totals["Acme "] == (1, 0, 1.0) and len(totals) == 6


def test_price_trend_counts_dates_once(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 6)]
    rows = [("1", "a", day[0], 1.0, 9.0), ("1", "a", day[1], 2.0, 4.0), ("1", "a", day[1], 1.0, 5.0), ("1", "a", day[4], 1.0, 3.0)]
    rows += [("1", None, day[2], 1.0, 7.0), ("2", "a", day[0], 3.0, 0.3), ("2", "a", day[3], 1.0, 0.1)]
    schema = "product_id string, supplier_name string, purchase_date date, quantity_purchased double, total_amount double"
    found = supplier_price_trend(spark.createDataFrame(rows, schema), window=2).collect()
    assert {tuple(r) for r in found} == {
        ("1", "a", 2, day[4], 3.0, 1.0, True),
        ("1", None, 1, day[2], 7.0, None, None),
        ("2", "a", 2, day[3], 0.1, 0.0, False),
    }
