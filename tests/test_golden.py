"""Worked cases: a small end-to-end dataset fed through the file loaders."""

import datetime as dt
import os

import pytest

from shelfwise.operators import forecast, packs, plan, safety, suppliers
from shelfwise.sources import delimited, feeds

D = dt.date

SALES_LINES = """25/03/2025;1;1;2
26/03/2025;1;2;4
27/03/2025;1;3;6
28/03/2025;1;4;8
29/03/2025;1;5;10
30/03/2025;1;6;12
31/03/2025;1;7;14
01/03/2025;2;4;12
01/03/2025;2;6;18
20/03/2025;2;2;6
29/01/2025;3;100;100
30/01/2025;3;5;5
31/01/2025;4;9;36
10/03/2025;4;1;4
15/03/2025;5;0,5;1,25"""

PURCHASE_LINES = """05/03/2025;1;Alfa;10;8
20/03/2025;1;Alfa;10;12
10/03/2025;1;Beta;10;11
30/03/2025;1;Gamma;20;22
30/05/2025;1;Delta;0;0
05/01/2025;2;Alfa;1;1
27/02/2025;2;Beta;8;17
28/02/2025;4;Alfa;1;2
15/03/2025;4;Beta;1;3"""

PRODUCT_LINES = """1;A-1;Rice;6;1
2;A-2;Oil;-1.5;1
3;A-3;Salt;34;1
4;A-4;Tea;35;1
6;A-6;Flour;-10;1"""

PACKAGING_LINES = """1;BOX;48
1;PACK;6
1;DISPLAY;12
2;NEG X3;3
3;PACK;6"""

AS_OF = "2025-03-31"


def _lines(spark, text, name):
    rows = [(name, i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def _file(scratch, name, text):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as handle:
        handle.write(text + "\n")
    return folder


@pytest.fixture()
def inputs(spark, scratch):
    sales = feeds.load_sales_feed(_lines(spark, SALES_LINES, "sales.csv")).drop("file_name", "line_no")
    purchases = feeds.load_purchase_feed(_lines(spark, PURCHASE_LINES, "purchases.csv")).drop("file_name", "line_no")
    products = delimited.read_products_file(spark, _file(scratch, "products", PRODUCT_LINES))
    packaging = delimited.read_packaging_file(spark, _file(scratch, "packaging", PACKAGING_LINES))
    return sales, purchases, products, packaging


def pid(n):
    return str(n).zfill(10)


def test_forecasts_by_method(inputs):
    sales = inputs[0]
    got = {r.product_id: r for r in forecast.forecast_all_methods(sales, days=60, window=7).collect()}
    expected = {
        1: (4, 4, 5, 8),
        2: (6, None, 14 / 3, 0),
        3: (5, None, 5, 5),
        4: (5, None, 11 / 3, 0),
        5: (0.5, None, 0.5, 0.5),
    }
    assert set(got) == {pid(k) for k in expected}
    for key, values in expected.items():
        row = got[pid(key)]
        for value, actual in zip(values, (row.forecast_mean, row.forecast_rolling, row.forecast_weighted, row.forecast_trend)):
            if value is None:
                assert actual is None
            else:
                assert actual == pytest.approx(value)


def test_safety_stock_boundary(inputs):
    got = {r.product_id: r.min_stock for r in safety.safety_stock(inputs[0], AS_OF, 2, 2).collect()}
    assert got == {pid(1): 8.0, pid(2): 8.0, pid(4): 2.0, pid(5): 1.0}


def test_supplier_choice(inputs):
    got = {r.product_id: (r.best_supplier, r.best_cost) for r in suppliers.best_supplier(inputs[1]).collect()}
    assert got[pid(1)] == ("Beta", pytest.approx(1.1))
    assert got[pid(2)] == ("Beta", pytest.approx(2.125))
    assert got[pid(4)] == ("Alfa", pytest.approx(2.0))
    assert set(got) == {pid(1), pid(2), pid(4)}


def test_end_to_end_report(inputs):
    sales, purchases, products, packaging = inputs
    demand = forecast.demand_forecast(sales, days=60, method="mean", window=7)
    min_stock = safety.safety_stock(sales, AS_OF, 2, 2)
    units = plan.units_needed(demand, products, min_stock, 7)
    needs = {r.product_id: r.need for r in units.collect()}
    assert needs == {pid(1): 30, pid(2): 52, pid(3): 1, pid(4): 2, pid(5): 5}
    report = plan.replenishment_plan(units, packaging, suppliers.best_supplier(purchases), products)
    rows = [tuple(r)[1:] for r in report.collect()]
    expected = [
        ("A-1", "Rice", 6.0, 8, 28, 2, "DISPLAY", "Beta", 13.2, 26.4),
        ("A-2", "Oil", -1.5, 8, 42, 52, "UND", "Beta", 2.12, 110.24),
        ("A-3", "Salt", 34.0, 0, 35, 1, "PACK", "UNKNOWN", None, None),
        (None, None, 0.0, 1, 4, 5, "UND", "UNKNOWN", None, None),
    ]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    dropped = plan.dropped_small_orders(units, packaging).collect()
    assert [(r.product_id, r.need, r.pack_count, r.pack_name) for r in dropped] == [(pid(4), 2, 2, "UND")]


def test_unknown_method_and_window_are_rejected(inputs):
    with pytest.raises(ValueError):
        forecast.demand_forecast(inputs[0], method="median")
    with pytest.raises(ValueError):
        forecast.demand_forecast(inputs[0], window=0)


@pytest.mark.parametrize(
    "need,size,count",
    [(0, 1, 0), (1, 6, 1), (6, 6, 1), (8, 6, 1), (9, 6, 2), (11, 6, 2), (12, 12, 1), (17, 12, 1),
     (18, 12, 2), (30, 12, 2), (47, 12, 4), (48, 48, 1), (120, 48, 2), (168, 48, 4)],
)
def test_pack_ladder(spark, need, size, count):
    packaging = spark.createDataFrame(
        [("p", "PACK", 6.0), ("p", "DISPLAY", 12.0), ("p", "BOX", 48.0)],
        "product_id STRING, name STRING, unit_conversion DOUBLE",
    )
    needs = spark.createDataFrame([("p", need)], "product_id STRING, need BIGINT")
    row = packs.fit_packs(needs, packaging).first()
    assert (row.pack_size, row.pack_count) == (size, count)


def test_equal_sizes_pick_first_on_match_and_last_below(spark):
    packaging = spark.createDataFrame(
        [("p", "B", 6.0), ("p", "A", 6.0)], "product_id STRING, name STRING, unit_conversion DOUBLE"
    )
    needs = spark.createDataFrame([("p", 6), ("p", 7)], "product_id STRING, need BIGINT")
    got = {r.need: r.pack_name for r in packs.fit_packs(needs, packaging).collect()}
    assert got == {6: "A", 7: "B"}
