"""Edge cases of the extracts and stock balances, on small invented tables."""

import datetime as dt

from shelfwise.operators import extracts, stock, suppliers
from shelfwise.sources.tables import schema_of

T = dt.datetime


def _catalog(spark, rows):
    return spark.createDataFrame(rows, schema_of("product_catalog"))


def test_same_day_sales_merge_and_voided_invoices_drop(spark):
    invoices = spark.createDataFrame(
        [("i1", T(2025, 3, 5, 9), T(2025, 3, 5, 9), 0), ("i2", T(2025, 3, 5, 17), T(2025, 3, 5, 17), 0),
         ("i3", T(2025, 3, 5, 12), T(2025, 3, 5, 12), 1), ("i4", T(2025, 3, 6, 12), T(2025, 3, 6, 12), None)],
        schema_of("sales_invoices"),
    )
    lines = spark.createDataFrame(
        [(1, "i1", "12", 2.0, 2.0), (2, "i2", "12", 3.0, 3.0), (3, "i3", "12", 100.0, 1.0),
         (4, "i4", "12", 7.0, 7.0), (5, "i9", "12", 1.0, 1.0), (6, "i1", "99", 1.0, 1.0)],
        schema_of("invoice_lines"),
    )
    catalog = _catalog(spark, [("12", "A", "C", "N", 1.0, 1)])
    rows = extracts.sales_extract(lines, invoices, catalog).collect()
    assert [tuple(r) for r in rows] == [("0000000012", dt.date(2025, 3, 5), 5.0, 5.0)]
    orphans = {r.line_id: r.reason for r in extracts.orphan_sales_lines(lines, invoices, catalog).collect()}
    assert orphans == {5: "no_invoice", 6: "no_product"}


def test_purchase_extract_distinct_date_bound_and_name_cut(spark):
    long_a = "Distribuidora Central de Abastos Norte"
    long_b = "Distribuidora Central de Abastos Sur"
    invoices = spark.createDataFrame(
        [("p1", T(2023, 3, 1), "s1", 0, T(2023, 3, 1)), ("p2", T(2023, 3, 1, 10), "s1", 0, T(2023, 3, 1)),
         ("p3", T(2022, 12, 31), "s1", 0, T(2023, 1, 1)), ("p4", T(2023, 1, 1), "s1", 0, T(2023, 1, 1)),
         ("p5", T(2023, 3, 2), "s2", 0, T(2023, 3, 2)), ("p6", T(2023, 3, 2), "s3", 0, T(2023, 3, 2))],
        schema_of("purchase_invoices"),
    )
    lines = spark.createDataFrame(
        [("p1", "7", 10.0, 20.0), ("p2", "7", 10.0, 20.0), ("p3", "7", 1.0, 1.0), ("p4", "7", 2.0, 2.0),
         ("p5", "8", 1.0, 5.0), ("p6", "8", 1.0, 4.0)],
        schema_of("purchase_lines"),
    )
    creditors = spark.createDataFrame(
        [("s1", "Alfa"), ("s2", long_a), ("s3", long_b)], schema_of("creditors")
    )
    catalog = _catalog(spark, [("7", "A", None, None, None, 0), ("8", "A", None, None, None, 0)])
    rows = extracts.purchases_extract(lines, invoices, catalog, creditors).collect()
    dated = sorted((r.purchase_date, r.product_id, r.supplier_name, r.quantity_purchased) for r in rows)
    assert dated == [
        (dt.date(2023, 1, 1), "0000000007", "Alfa", 2.0),
        (dt.date(2023, 3, 1), "0000000007", "Alfa", 10.0),
        (dt.date(2023, 3, 2), "0000000008", long_a[:25], 1.0),
        (dt.date(2023, 3, 2), "0000000008", long_a[:25], 1.0),
    ]
    chosen = {r.product_id: (r.best_supplier, r.best_cost) for r in suppliers.best_supplier(extracts.purchases_extract(lines, invoices, catalog, creditors)).collect()}
    assert chosen["0000000008"] == (long_a[:25], 4.0)
    collisions = [tuple(r) for r in extracts.supplier_name_collisions(creditors).collect()]
    assert collisions == [(long_a[:25], 2, 2)]


def test_stock_rounds_signs_and_combines_sites(spark):
    catalog = _catalog(spark, [
        ("1", "A", "C1", "Name", 1.0, 0), ("1", "B", "C1", "Name", 1.0, 0),
        ("2", "A", "C2", "Two", 1.0, 0), ("2", "B", "C2", "TWO", 1.0, 0),
        ("3", "A", "C3", "Three", 1.0, 0),
    ])
    ledger = spark.createDataFrame(
        [(1, "1", "A", "W01", T(2025, 1, 1), 10.125, 0, 0), (2, "1", "A", "W01", T(2025, 1, 2), 2.125, 1, 0),
         (3, "1", "A", "W01", T(2025, 1, 3), 50.0, 0, 1), (4, "1", "A", "W02", T(2025, 1, 4), 70.0, 0, 0),
         (5, "1", "B", "W21", T(2025, 1, 5), 4.0, None, 0), (6, "2", "A", "W01", T(2025, 1, 5), 1.0, 0, 0),
         (7, "2", "B", "W21", T(2025, 1, 5), 2.0, 0, 0), (8, "3", "A", "W01", T(2025, 1, 5), 2.0, 0, None)],
        schema_of("stock_ledger"),
    )
    rows = {(r.product_id, r.product_name): r.current_stock for r in stock.stock_extract(ledger, catalog).collect()}
    assert rows == {("0000000001", "Name"): 12.0, ("0000000002", "Two"): 1.0, ("0000000002", "TWO"): 2.0}
    balances = {(r.site_id, r.warehouse_id, r.product_id): (r.balance, r.movements) for r in stock.ledger_balance(ledger).collect()}
    assert balances[("A", "W01", "1")] == (8.0, 2)
    conflicts = [r.product_id for r in stock.site_catalog_conflicts(catalog).collect()]
    assert conflicts == ["2"]
