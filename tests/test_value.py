"""Margins and stock values against their reference SQL, which sums in another order, and small worked cases."""

import datetime as dt
import os

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.operators import value
from shelfwise.reference_sql import reference_queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, keys", [("product_margins", ["product_id", "month"]), ("stock_value", ["product_id"])])
def test_job_matches_reference_sql(spark, data_dir, folder, name, keys):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for file in os.listdir(base):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{base}/{file}')")
    df = getattr(jobs, f"{name}_job")(spark, base)
    got = sorted((tuple(row) for row in df.collect()), key=lambda row: row[: len(keys)])
    want = con.sql(f"SELECT {', '.join(df.columns)} FROM ({reference_queries()[name]}) ORDER BY {', '.join(keys)}").fetchall()
    assert len(got) == len(want) > 0
    for mine, theirs in zip(got, want):
        for a, b in zip(mine, theirs):
            assert a == (pytest.approx(b, rel=1e-9, abs=1.1e-6) if isinstance(b, float) else b)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "product_id STRING, sale_date DATE, quantity DOUBLE, total_amount DOUBLE")


def _priced(spark, rows):
    return spark.createDataFrame(
        rows, "product_id STRING, purchase_date DATE, quantity_purchased DOUBLE, total_amount DOUBLE, unit_cost DOUBLE"
    )


def test_equal_revenues_share_a_class(spark):
    day = dt.date(2025, 5, 1)
    amounts = {"a": 50.0, "b": 20.0, "c": 20.0, "d": 6.0, "e": 4.0, "f": 0.0, "g": -3.0}
    rows = value.abc_classes(_sales(spark, [(p, day, 1.0, x) for p, x in amounts.items()])).collect()
    assert {r.product_id: r["class"] for r in rows} == {"a": "A", "b": "A", "c": "A", "d": "B", "e": "C", "f": "C", "g": "C"}
    assert {r.product_id: r.share_before for r in rows} == {"a": 0, "b": 0.5, "c": 0.5, "d": 0.9, "e": 0.96, "f": 1, "g": 1}


def test_no_revenue_at_all(spark):
    rows = value.abc_classes(_sales(spark, [("a", dt.date(2025, 5, 1), 1.0, 0.0)])).collect()
    assert [tuple(r) for r in rows] == [("a", 0.0, 0.0, 0.0, "C")]


def test_newest_lots_hold_the_stock(spark):
    stock = spark.createDataFrame([("a", 12.0), ("b", 5.0), ("c", -1.0)], "product_id STRING, current_stock DOUBLE")
    lots = [(dt.date(2025, 1, 1), 10.0, 10.0), (dt.date(2025, 2, 1), 10.0, 20.0), (dt.date(2025, 3, 1), 4.0, 12.0)]
    rows = value.stock_value(stock, _priced(spark, [("a", d, q, x, x / q) for d, q, x in lots])).collect()
    assert {tuple(r) for r in rows} == {("a", 12.0, 12.0, 28.0, dt.date(2025, 2, 1)), ("b", 5.0, 0.0, None, None)}


def test_sales_before_the_first_purchase_are_uncosted(spark):
    sales = _sales(spark, [("a", dt.date(2025, 1, 2), 1.0, 5.0), ("a", dt.date(2025, 1, 3), 2.0, 10.0)])
    bought = _priced(spark, [("a", dt.date(2025, 1, 3), 1.0, 3.0, 3.0), ("a", dt.date(2025, 1, 3), 1.0, 2.0, 2.0)])
    rows = value.product_margins(sales, bought).collect()
    assert [tuple(r) for r in rows] == [("a", dt.date(2025, 1, 1), 3.0, 15.0, 1, 4.0, 6.0)]
