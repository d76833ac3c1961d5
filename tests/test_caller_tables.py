"""Planning from a caller's own tables, and the rows a plan leaves out."""

import datetime as dt

import pytest

from shelfwise.operators import packs, plan
from shelfwise.plans.runs import PlanningInputs, replenishment_from_forecast

AS_OF = dt.date(2025, 1, 10)


@pytest.fixture(scope="module")
def inputs(spark):
    return PlanningInputs(
        sales=spark.createDataFrame([("7", dt.date(2025, 1, 5), 3.0)], "product_id string, sale_date date, quantity double"),
        purchases=spark.createDataFrame(
            [(dt.date(2025, 1, 2), "7", "Acme", 2.0, 5.0)],
            "purchase_date date, product_id string, supplier_name string, quantity_purchased double, total_amount double",
        ),
        stock=spark.createDataFrame([], "product_id string, product_code string, product_name string, current_stock double"),
        packaging=spark.createDataFrame([], "product_id string, name string, unit_conversion double"),
    )


@pytest.mark.parametrize(
    "text,demand",
    [("2.5", 18), (" +2.5e0 ", 18), ("12,5", 0), ("n/a", 0), (None, 0), ("NaN", 0), ("Infinity", 0), ("1e999", 0), ("2.5d", 0), ("-2", -14), ("", 0)],
)
def test_text_forecasts(spark, inputs, text, demand):
    stock = spark.createDataFrame([(7, -50.0)], "product_id int, on_hand double")
    catalog = spark.createDataFrame([(7, "C7", "Seven", "x")], "product_id long, code string, name string, other string")
    rows = spark.createDataFrame([(7, text)], "product_id short, forecast string")
    found = replenishment_from_forecast(inputs, rows, stock, catalog, as_of=AS_OF).collect()
    assert [(r.product_id, r.product_code, r.product_name, r.current_stock) for r in found] == [("7", "C7", "Seven", -50.0)]
    assert (found[0].expected_demand, found[0].suggested_purchase) == (demand, 56 + demand)
    assert (found[0].best_supplier, found[0].best_cost) == ("Acme", 2.5)


@pytest.mark.parametrize("value,demand", [(2.5, 18), (float("nan"), 0), (float("-inf"), 0), (-2.0, -14)])
def test_number_forecasts_and_repeated_products(spark, inputs, value, demand):
    stock = spark.createDataFrame([("x", "7", -50.0)], "other string, product_id string, current_stock double")
    catalog = spark.createDataFrame([("Seven", "7", "C7")], "product_name string, product_id string, product_code string")
    rows = spark.createDataFrame([("7", value), ("7", value)], "product_id string, forecast double")
    found = replenishment_from_forecast(inputs, rows, stock, catalog, as_of=AS_OF).collect()
    assert [(r.product_code, r.expected_demand) for r in found] == [("C7", demand)] * 2


def test_tables_with_too_few_columns(spark):
    with pytest.raises(ValueError, match="current_stock"):
        plan.named_columns(spark.createDataFrame([("7",)], "product_id string"), "current_stock")


def test_dropped_orders_have_a_row_per_catalog_row(spark):
    stock = spark.createDataFrame(
        [("1", "a", "A", 5.0), ("1", "b", "A", 4.0), ("2", "c", "C", -9.0)],
        "product_id string, product_code string, product_name string, current_stock double",
    )
    demand = spark.createDataFrame([("1", 1.0), ("2", 1.0), ("3", 0.1)], "product_id string, forecast double")
    safety = spark.createDataFrame([], "product_id string, min_stock double")
    sizes = spark.createDataFrame([], "product_id string, name string, unit_conversion double")
    units = plan.units_needed(demand, stock, safety, 6)
    dropped = plan.dropped_small_orders(units, sizes, stock).collect()
    # Two stock rows and two catalog rows of one product.
    assert sorted((r.product_id, r.need) for r in dropped) == [("1", 1), ("1", 1), ("1", 2), ("1", 2), ("3", 1)]
    suppliers = spark.createDataFrame([], "product_id string, best_supplier string, best_cost double")
    report = plan.replenishment_plan(units, sizes, suppliers, stock)
    assert report.count() + len(dropped) == units.join(stock, "product_id", "left").count()
    assert packs.LOOSE_LABEL == dropped[0].pack_name
