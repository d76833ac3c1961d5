"""Checks of dirty feed lines."""

import datetime as dt

from shelfwise.sources import feeds


def _lines(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def test_dirty_sales_lines(spark):
    lines = [
        "5/3/2025;12;1,5;3",
        "05/03/2025;12345678901;1;1",
        "31/02/2025;12;1;1",
        "2025-03-05;12;1;1",
        "05/03/2025;12;1;NULL",
        "05/03/2025;;1;1",
        "05/03/2025;12;1.234,5;1",
        "05/03/2025;12;1;1;",
        "05/03/2025; 12 ;nan;1",
    ]
    parsed = {r.line_no: r for r in feeds.parse_sales_lines(_lines(spark, lines)).collect()}
    first = parsed[1]
    assert (first.reason, first.sale_date, first.product_id, first.quantity, first.total_amount) == (
        None, dt.date(2025, 3, 5), "0000000012", 1.5, 3.0)
    assert parsed[2].reason is None and parsed[2].product_id == "12345678901"
    assert [parsed[n].reason for n in range(3, 10)] == [
        "date", "date", "amount", "product", "quantity", "fields", "quantity"]
    assert parsed[9].product_id == "000000 12 "


def test_purchase_lines_keep_missing_values(spark):
    lines = [
        "24.10.2022;500;Alfa Ltd;96,00;2506,1",
        "4-10-2022 10:22;1263;;48;",
        "2022-10-12 7:05;1034; beta;NA;nan",
        "31/02/2023;1;x;1;1",
        "01/10/2022;1;x;1.234,5;1",
        "01/10/2022;1;x;1",
        "99/99/9999 25:00;;x;1;abc",
    ]
    parsed = {r.line_no: r for r in feeds.parse_purchase_lines(_lines(spark, lines)).collect()}
    assert (parsed[1].purchase_date, parsed[1].product_id, parsed[1].quantity_purchased, parsed[1].total_amount) == (
        dt.date(2022, 10, 24), "0000000500", 96.0, 2506.1)
    assert (parsed[2].purchase_date, parsed[2].supplier_name, parsed[2].total_amount) == (dt.date(2022, 10, 4), None, None)
    assert (parsed[3].purchase_date, parsed[3].supplier_name, parsed[3].quantity_purchased) == (dt.date(2022, 10, 12), " beta", None)
    assert parsed[4].reason is None and parsed[4].purchase_date is None
    assert [parsed[n].reason for n in (5, 6, 7)] == ["quantity", "fields", "amount"]


def test_feed_folder_round_trip(spark, scratch):
    import os

    os.makedirs(os.path.join(scratch, "in", "a"))
    with open(os.path.join(scratch, "in", "a", "s1.csv"), "w") as handle:
        handle.write("1;x\r\n\r\n3;z\n")
    rows = sorted(tuple(r) for r in feeds.read_feed_folder(spark, os.path.join(scratch, "in")).collect())
    assert rows == [("a/s1.csv", 1, "1;x"), ("a/s1.csv", 2, ""), ("a/s1.csv", 3, "3;z")]
