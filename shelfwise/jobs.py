"""Batch jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the source tables as
``<name>.parquet`` and returns its result as a lazy DataFrame.  They run the
operators with their documented defaults; planning jobs run as of the day
after the latest recorded sale, so replaying a historical extract plans as
the buyer would have planned on that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import extracts, forecast, packs, plan, safety, stock, suppliers, transfers, value
from shelfwise.plans import backtest, demand_model, reports, runs, savings, simulation
from shelfwise.sources import feeds
from shelfwise.sources.tables import SourceTables
from shelfwise.workspace import new_folder

PLAN_DAYS = 45
PLAN_SAFETY_DAYS = 3
RUN_METHOD = "mean"
RUN_COVERAGE_DAYS = 7
#: Month ends whose reports are compared.
HISTORY_DATES = (dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30))


def _tables(spark: SparkSession, base_dir: str) -> SourceTables:
    return SourceTables(spark, base_dir)


def _sales(t: SourceTables) -> DataFrame:
    return extracts.sales_extract(t.invoice_lines, t.sales_invoices, t.product_catalog)


def _purchases(t: SourceTables) -> DataFrame:
    return extracts.purchases_extract(t.purchase_lines, t.purchase_invoices, t.product_catalog, t.creditors)


def _stock(t: SourceTables) -> DataFrame:
    return stock.stock_extract(t.stock_ledger, t.product_catalog)


def _packaging(t: SourceTables) -> DataFrame:
    return extracts.packaging_extract(t.pack_sizes)


def planning_date(sales: DataFrame) -> Column:
    """The day after the latest sale: the date a nightly plan is made for."""
    return F.date_add(sales.select(F.max("sale_date")).scalar(), 1)


# -- extracts and joins ---------------------------------------------------------


def _stored(extract: DataFrame, name: str) -> DataFrame:
    """Write an extract as a table of its own under the work folder, and read it back."""
    folder = new_folder(extract.sparkSession, name)
    extract.write.parquet(folder)
    return extract.sparkSession.read.schema(extract.schema).parquet(folder)


def sales_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(_sales(_tables(spark, base_dir)), "sales-extract")


def purchases_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(_purchases(_tables(spark, base_dir)), "purchases-extract")


def stock_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(_stock(_tables(spark, base_dir)), "stock-extract")


def packaging_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(_packaging(_tables(spark, base_dir)), "packaging-extract")


def sales_lines_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return extracts.sales_lines_join(t.invoice_lines, t.sales_invoices, t.product_catalog)


def orphan_sales_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return extracts.orphan_sales_lines(t.invoice_lines, t.sales_invoices, t.product_catalog)


def purchase_lines_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return extracts.purchase_lines_join(t.purchase_lines, t.purchase_invoices, t.product_catalog, t.creditors)


def orphan_purchase_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return extracts.orphan_purchase_lines(t.purchase_lines, t.purchase_invoices, t.product_catalog, t.creditors)


def supplier_name_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.supplier_name_collisions(_tables(spark, base_dir).creditors)


# -- stock ------------------------------------------------------------------------


def product_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return stock.product_movements(t.stock_ledger, t.product_catalog)


def ledger_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.ledger_balance(_tables(spark, base_dir).stock_ledger)


def stockout_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stockout_periods(_tables(spark, base_dir).stock_ledger)


def site_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return stock.site_stock(t.stock_ledger, t.product_catalog)


def site_catalog_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.site_catalog_conflicts(_tables(spark, base_dir).product_catalog)


def site_transfers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return transfers.site_transfers(t.stock_ledger, t.product_catalog)


# -- feed files -------------------------------------------------------------------


def _write_feed(parsed: DataFrame, accepted: DataFrame, folder: str) -> None:
    accepted.write.mode("overwrite").parquet(f"{folder}/rows")
    feeds.rejected_lines(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")


def sales_csv_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the sales feed, writing the typed rows and the quarantine."""
    folder = new_folder(spark, "sales-feed")
    parsed = feeds.parse_sales_lines(_tables(spark, base_dir).sales_feed)
    _write_feed(parsed, feeds.accepted_sales(parsed), folder)
    return spark.read.parquet(f"{folder}/rows")


def sales_feed_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.sales_feed_quarantine(_tables(spark, base_dir).sales_feed)


def purchases_csv_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the purchase feed, writing the typed rows and the quarantine."""
    folder = new_folder(spark, "purchase-feed")
    parsed = feeds.parse_purchase_lines(_tables(spark, base_dir).purchase_feed)
    _write_feed(parsed, feeds.accepted_purchases(parsed), folder)
    return spark.read.parquet(f"{folder}/rows")


def purchase_feed_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.purchase_feed_quarantine(_tables(spark, base_dir).purchase_feed)


def feed_daily_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = feeds.load_sales_feed(_tables(spark, base_dir).sales_feed)
    return forecast.feed_daily_demand(rows)


# -- forecasts --------------------------------------------------------------------
# These read the stored daily sales, so that finding the latest dates costs no
# second join of the invoices.


def trailing_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.trailing_sales(sales_extract_job(spark, base_dir), PLAN_DAYS)


def demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(sales_extract_job(spark, base_dir), PLAN_DAYS, "mean", 7)


def forecast_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(sales_extract_job(spark, base_dir), PLAN_DAYS, "mean", 7)


def forecast_rolling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(sales_extract_job(spark, base_dir), PLAN_DAYS, "rolling", 7)


def forecast_weighted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(sales_extract_job(spark, base_dir), PLAN_DAYS, "weighted", 7)


def forecast_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_forecast(sales_extract_job(spark, base_dir), PLAN_DAYS, "trend", 7)


def forecast_all_methods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_all_methods(sales_extract_job(spark, base_dir), 60, 7)


def forecast_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.forecast_backtest(sales_extract_job(spark, base_dir))


def forecast_method_choice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest.forecast_method_choice(backtest.forecast_backtest(sales_extract_job(spark, base_dir)))


def model_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_model.model_forecast(sales_extract_job(spark, base_dir))


def safety_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = sales_extract_job(spark, base_dir)
    return safety.safety_stock(sales, planning_date(sales), 2, PLAN_SAFETY_DAYS)


# -- suppliers --------------------------------------------------------------------


def purchase_unit_costs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.purchase_unit_costs(_purchases(_tables(spark, base_dir)))


def latest_supplier_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.latest_supplier_price(purchases_extract_job(spark, base_dir))


def recent_best_supplier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.recent_best_supplier(purchases_extract_job(spark, base_dir))


def stale_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.stale_products(purchases_extract_job(spark, base_dir))


def fallback_supplier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.fallback_supplier(purchases_extract_job(spark, base_dir))


def best_supplier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.best_supplier(purchases_extract_job(spark, base_dir))


def supplier_price_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers.supplier_price_trend(_purchases(_tables(spark, base_dir)))


def purchase_savings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return savings.purchase_savings(purchases_extract_job(spark, base_dir))


# -- value ------------------------------------------------------------------------


def abc_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value.abc_classes(sales_extract_job(spark, base_dir))


def product_margins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value.product_margins(_sales(_tables(spark, base_dir)), purchase_unit_costs_job(spark, base_dir))


def stock_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value.stock_value(_stock(_tables(spark, base_dir)), purchase_unit_costs_job(spark, base_dir))


# -- packs and the plan -----------------------------------------------------------


def usable_packs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return packs.usable_packs(_packaging(_tables(spark, base_dir)))


def pack_ladder_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return packs.pack_ladder(packs.usable_packs(_packaging(_tables(spark, base_dir))))


def _units(inputs: runs.PlanningInputs) -> DataFrame:
    demand = forecast.demand_forecast(inputs.sales, PLAN_DAYS, "mean", 7)
    min_stock = safety.safety_stock(inputs.sales, planning_date(inputs.sales), 2, PLAN_SAFETY_DAYS)
    return plan.units_needed(demand, inputs.stock, min_stock, plan.DEFAULT_COVERAGE_DAYS)


def _inputs(spark: SparkSession, base_dir: str) -> runs.PlanningInputs:
    return runs.planning_inputs(_tables(spark, base_dir)).materialized()


def units_needed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _units(_inputs(spark, base_dir))


def fit_packs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    return packs.fit_packs(_units(inputs), inputs.packaging)


def order_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    fits = packs.fit_packs(_units(inputs), inputs.packaging)
    return plan.order_cost(fits, suppliers.best_supplier(inputs.purchases))


def dropped_small_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = _inputs(spark, base_dir)
    return plan.dropped_small_orders(_units(inputs), inputs.packaging, inputs.stock)


def _plan(inputs: runs.PlanningInputs) -> DataFrame:
    return plan.replenishment_plan(
        _units(inputs), inputs.packaging, suppliers.best_supplier(inputs.purchases), inputs.stock
    )


def replenishment_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _plan(_inputs(spark, base_dir))


def stock_cover_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of mean demand (45-day window) each product's stock covers."""
    inputs = _inputs(spark, base_dir)
    demand = forecast.demand_forecast(inputs.sales, PLAN_DAYS, "mean", 7)
    return plan.stock_cover(inputs.stock, demand, planning_date(inputs.sales))


# -- reports and runs -------------------------------------------------------------


def report_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_preview(_plan(_inputs(spark, base_dir)))


def report_column_widths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_column_widths(_plan(_inputs(spark, base_dir)).drop("product_id"))


def report_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the plan under a run stamp and read that stamp back."""
    stamp = reports.run_stamp_now()
    report = _plan(_inputs(spark, base_dir))
    folder = new_folder(spark, "reports")
    reports.export_report(report, folder, stamp)
    return reports.read_exported(spark, folder, stamp, report.schema)


def supplier_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one order per supplier, and return the size and cost of each."""
    stamp = reports.run_stamp_now()
    report = _plan(_inputs(spark, base_dir))
    folder = new_folder(spark, "orders")
    if not reports.export_orders(report, folder, stamp):
        return reports.order_totals(report)
    return reports.order_totals(reports.read_orders(spark, folder, stamp, report.schema))


def replenishment_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stamp = reports.run_stamp_now()
    inputs = _inputs(spark, base_dir)
    folder = new_folder(spark, "reports")
    return runs.run_report(
        inputs, RUN_METHOD, RUN_COVERAGE_DAYS, folder, as_of=planning_date(inputs.sales), run_stamp=stamp
    )


def replenishment_scenarios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan all 16 (method, coverage) pairs, write them, and read them back."""
    stamp = reports.run_stamp_now()
    inputs = _inputs(spark, base_dir)
    folder = new_folder(spark, "scenarios")
    report = runs.replenishment_scenarios(inputs, as_of=planning_date(inputs.sales))
    if not runs.export_scenarios(report, folder, stamp):
        return report
    return reports.read_exported(
        spark, folder, stamp, report.drop("method", "coverage_days").schema,
        partition_schema=[report.schema["method"], report.schema["coverage_days"]],
    ).drop("run_stamp")


def replenishment_from_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stamp = reports.run_stamp_now()
    t = _tables(spark, base_dir)
    inputs = runs.file_planning_inputs(t).materialized()
    folder = new_folder(spark, "reports-from-files")
    for name, rows in inputs.extra.items():
        reports.export_report(rows, f"{folder}/_quarantine/{name}", stamp)
    return runs.run_report(
        inputs, RUN_METHOD, RUN_COVERAGE_DAYS, folder, as_of=planning_date(inputs.sales), run_stamp=stamp
    )


def replenishment_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last four weekly order plans against what sold in the week after each."""
    t = _tables(spark, base_dir)
    return backtest.replenishment_backtest(
        sales_extract_job(spark, base_dir), t.stock_ledger, t.product_catalog, _packaging(t)
    )


def replenishment_simulation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every method and coverage over the last 26 weeks, each with the stock its own orders left."""
    t = _tables(spark, base_dir)
    return simulation.replenishment_simulation(
        sales_extract_job(spark, base_dir), t.stock_ledger, t.product_catalog, _packaging(t)
    )


def report_history_job(spark: SparkSession, base_dir: str, run_dates: Sequence[dt.date] = HISTORY_DATES) -> DataFrame:
    """Export the report of each run date and set them side by side."""
    folder = new_folder(spark, "report-history")
    runs.export_past_reports(_tables(spark, base_dir), run_dates, folder)
    return reports.report_history(spark, folder)
