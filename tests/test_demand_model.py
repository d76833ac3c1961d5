"""The demand model: which rows it gives, that it sees nothing ahead, and its error on weeks it has not seen."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import demand_model

LAST = dt.date(2025, 9, 30)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "product_id STRING, sale_date DATE, quantity DOUBLE, total_amount DOUBLE")


def test_rows_and_actuals_match_plain_sums(spark, data_dir):
    sales = jobs.sales_extract_job(spark, os.path.join(data_dir, "odd"))
    rows = demand_model.model_forecast(sales).collect()
    sold = [(r.product_id, r.sale_date, r.quantity) for r in sales.collect()]
    last = max(date for _, date, _ in sold)
    first, weeks = {}, {}
    for product, date, quantity in sold:
        first[product] = min(date, first.get(product, date))
        week = (last - date).days // 7
        weeks[product, week] = weeks.get((product, week), 0) + quantity
    want = {}
    for j in range(13):
        origin = last - dt.timedelta(7 * j)
        for product, since in first.items():
            if since <= origin:
                want[origin, product] = weeks.get((product, j - 1), 0) if j else None
    got = {(r.origin, r.product_id): r.actual for r in rows}
    assert len(rows) == len(got) and got == pytest.approx(want, abs=1e-5)
    assert all(0 <= r.forecast < float("inf") for r in rows)


def test_later_sales_change_no_earlier_forecast(spark):
    days = [("a", LAST - dt.timedelta(d), float(d % 5 + 1), 1.0) for d in range(400)]
    before = demand_model.model_forecast(_sales(spark, days))
    after = demand_model.model_forecast(_sales(spark, [(p, d, q * (9 if d > LAST - dt.timedelta(84) else 1), x) for p, d, q, x in days]))
    oldest = LAST - dt.timedelta(84)
    assert before.where(F.col("origin") == oldest).first().forecast == after.where(F.col("origin") == oldest).first().forecast


def test_error_on_unseen_weeks(spark, data_dir):
    sales = jobs.sales_extract_job(spark, os.path.join(data_dir, "sf0.01"))
    measured = demand_model.model_forecast(sales).where("actual IS NOT NULL")
    past = measured.select("origin", "product_id").join(sales, "product_id").where("sale_date > origin - 60 AND sale_date <= origin")
    average = past.groupBy("origin", "product_id").agg((F.sum("quantity") / 60).alias("average"))
    errors = measured.join(average, ["origin", "product_id"], "left").select(
        F.sum((7 * F.col("forecast") - F.col("actual")) ** 2).alias("model"),
        F.sum((7 * F.coalesce("average", F.lit(0.0)) - F.col("actual")) ** 2).alias("average"),
    ).first()
    print("squared errors against the 60-day average:", errors.model / errors.average)
    assert errors.model <= 1.05 * errors.average


def test_short_history_and_no_sales(spark):
    rows = demand_model.model_forecast(_sales(spark, [("a", LAST, 8.0, 1.0)])).collect()
    assert [tuple(r) for r in rows] == [(LAST, "a", pytest.approx(1 / 7), None)]
    assert demand_model.model_forecast(_sales(spark, [])).count() == 0
