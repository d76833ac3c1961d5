"""The replenishment run: extracts, forecast, plan and export as one job.

``planning_inputs`` builds the four planner inputs once (daily sales,
distinct purchases, stock with catalog fields, packs); the run functions
then forecast, plan and write the report.  Scenario runs plan many (method,
coverage) pairs in one pass over the same inputs: all four forecasts come
from one aggregation and are unpivoted and joined to the small list of
pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extracts import (
    DEFAULT_PURCHASES_SINCE,
    DEFAULT_SITE,
    SUPPLIER_NAME_WIDTH,
    packaging_extract,
    purchases_extract,
    sales_extract,
)
from shelfwise.operators.forecast import METHODS, demand_forecast, forecast_all_methods
from shelfwise.operators.plan import named_columns, replenishment_plan, units_needed
from shelfwise.operators.safety import safety_stock
from shelfwise.operators.stock import DEFAULT_SITES, stock_extract, stock_extracts_at
from shelfwise.operators.suppliers import DEFAULT_RECENT_DAYS, best_supplier
from shelfwise.plans.reports import PREVIEW_ROWS, export_report, read_exported, report_preview, run_stamp_now
from shelfwise.sources.feeds import (
    load_purchase_feed,
    parse_purchase_lines,
    parse_sales_lines,
    accepted_sales,
    rejected_lines,
)
from shelfwise.sources.tables import SourceTables
from shelfwise.workspace import ensure_checkpoint_dir


COVERAGE_CHOICES = (7, 15, 21, 30)
DEFAULT_PAIRS = tuple((m, c) for m in METHODS for c in COVERAGE_CHOICES)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a replenishment run."""

    days: int = 60
    window: int = 7
    safety_days: float = 2
    safety_months: int = 2
    recent_days: int = DEFAULT_RECENT_DAYS
    min_units: float = 3
    supplier_width: int = SUPPLIER_NAME_WIDTH
    excluded_text: str = "neg"
    catalog_site: str = DEFAULT_SITE
    sites: tuple[tuple[str, str], ...] = DEFAULT_SITES
    purchases_since: dt.date = DEFAULT_PURCHASES_SINCE


@dataclass
class PlanningInputs:
    """The four planner inputs."""

    sales: DataFrame
    purchases: DataFrame
    stock: DataFrame
    packaging: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def materialized(self) -> PlanningInputs:
        """The same inputs with the daily sales computed once and checkpointed.

        A plan reads the daily sales several times (forecast, its anchor,
        the planning date, safety stock); checkpointing them into the
        shared checkpoint folder runs the big invoice join once and cuts
        the lineage, so a lost executor re-reads the small daily table
        instead of re-running the join.  Purchases and stock are read once
        or twice and stay lazy.
        """
        ensure_checkpoint_dir(self.sales.sparkSession)
        return PlanningInputs(
            sales=self.sales.checkpoint(),
            purchases=self.purchases,
            stock=self.stock,
            packaging=self.packaging,
            extra=self.extra,
        )


def planning_inputs(tables: SourceTables, settings: RunSettings = RunSettings()) -> PlanningInputs:
    """Build the daily sales, purchases, stock and packaging extracts."""
    return PlanningInputs(
        sales=sales_extract(
            tables.invoice_lines, tables.sales_invoices, tables.product_catalog, settings.catalog_site
        ),
        purchases=purchases_extract(
            tables.purchase_lines,
            tables.purchase_invoices,
            tables.product_catalog,
            tables.creditors,
            settings.catalog_site,
            settings.purchases_since,
            settings.supplier_width,
        ),
        stock=stock_extract(tables.stock_ledger, tables.product_catalog, settings.sites),
        packaging=packaging_extract(tables.pack_sizes),
    )


def file_planning_inputs(tables: SourceTables, settings: RunSettings = RunSettings()) -> PlanningInputs:
    """Planner inputs with sales and purchases loaded from the feed files.

    Supplier names stay whole until the report cuts them.  The parsed
    feeds' rejected lines are kept in ``extra`` as the two quarantines.
    """
    parsed_sales = parse_sales_lines(tables.sales_feed)
    parsed_purchases = parse_purchase_lines(tables.purchase_feed)
    sales = accepted_sales(parsed_sales).select("sale_date", "product_id", "quantity", "total_amount")
    purchases = load_purchase_feed(tables.purchase_feed).drop("file_name", "line_no")
    return PlanningInputs(
        sales=sales,
        purchases=purchases,
        stock=stock_extract(tables.stock_ledger, tables.product_catalog, settings.sites),
        packaging=packaging_extract(tables.pack_sizes),
        extra={
            "sales_quarantine": rejected_lines(parsed_sales),
            "purchase_quarantine": rejected_lines(parsed_purchases),
        },
    )


def plan_from_forecast(
    inputs: PlanningInputs,
    forecast: DataFrame,
    coverage_days: int | str,
    as_of: Column | dt.date | str | None,
    settings: RunSettings = RunSettings(),
    catalog: DataFrame | None = None,
) -> DataFrame:
    """The report for a forecast, with the stock extract as stock and, if none is given, as catalog."""
    safety = safety_stock(inputs.sales, as_of, settings.safety_months, settings.safety_days)
    units = units_needed(forecast, inputs.stock, safety, coverage_days)
    suppliers = best_supplier(inputs.purchases, settings.recent_days)
    return replenishment_plan(
        units,
        inputs.packaging,
        suppliers,
        catalog or inputs.stock,
        settings.min_units,
        settings.supplier_width,
        settings.excluded_text,
    )


def replenishment_from_forecast(
    inputs: PlanningInputs,
    forecast: DataFrame,
    stock: DataFrame,
    catalog: DataFrame,
    coverage_days: int = 7,
    as_of: Column | dt.date | str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """The report for the tables of a caller: another model's forecast, a stock list and a catalog.

    ``forecast`` has product_id and forecast, a number or text; what is no
    finite number counts 0, and negative forecasts stay.  A stock table
    without ``current_stock`` has it in its second column, and a catalog
    without ``product_code`` and ``product_name`` has them in the second and
    third.  Ids of any type are compared as text.  A product that a table
    lists twice has its rows twice.  ``inputs`` gives sales, purchases and packs.
    """
    demand = named_columns(forecast.select("product_id", "forecast"), "forecast")
    on_hand = replace(inputs, stock=named_columns(stock, "current_stock"))
    names = named_columns(catalog, "product_code", "product_name")
    return plan_from_forecast(on_hand, demand, coverage_days, as_of, settings, names)


def export_past_reports(
    tables: SourceTables,
    dates: Sequence[dt.date],
    folder: str,
    method: str = "mean",
    coverage_days: int = 7,
    settings: RunSettings = RunSettings(),
) -> None:
    """Export the report that a run on each of ``dates`` would have given, under the stamp of that midnight.

    Each report sees the invoices issued and the movements made up to the end
    of its date.  The extracts are built once for all dates.
    """
    inputs = planning_inputs(tables, settings).materialized()
    purchases = inputs.purchases.checkpoint()
    stock = stock_extracts_at(tables.stock_ledger, tables.product_catalog, dates, settings.sites).checkpoint()
    for date in dates:
        then = PlanningInputs(
            sales=inputs.sales.where(F.col("sale_date") <= F.lit(date)),
            purchases=purchases.where(F.col("purchase_date") <= F.lit(date)),
            stock=stock.where(F.col("origin") == F.lit(date)).drop("origin"),
            packaging=inputs.packaging,
        )
        forecast = demand_forecast(then.sales, settings.days, method, settings.window)
        report = plan_from_forecast(then, forecast, coverage_days, date, settings)
        export_report(report, folder, date.strftime("%Y%m%d_0000"))


def _check_pair(method: str, coverage_days: int) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown forecast method {method!r}; expected one of {METHODS}")
    if not isinstance(coverage_days, int) or coverage_days < 1:
        raise ValueError(f"coverage_days must be a positive integer, got {coverage_days!r}")


def _announce(report: DataFrame, written: bool, stamp: str) -> None:
    if not written:
        print(f"Run {stamp}: nothing needs buying, no report written")
        return
    print(f"Run {stamp}: report written; its first rows:")
    report_preview(report).show(PREVIEW_ROWS, truncate=False)


def run_report(
    inputs: PlanningInputs,
    method: str,
    coverage_days: int,
    folder: str,
    as_of: Column | dt.date | str | None = None,
    run_stamp: str | None = None,
    fmt: str = "parquet",
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Forecast by ``method``, plan for ``coverage_days`` and export the report.

    Returns the report rows as written (read back from the export), or the
    empty report.  An empty report writes nothing and the run says that
    nothing needs buying; otherwise it shows a 15-row preview of the written rows.
    """
    _check_pair(method, coverage_days)
    stamp = run_stamp or run_stamp_now()
    forecast = demand_forecast(inputs.sales, settings.days, method, settings.window)
    report = plan_from_forecast(inputs, forecast, coverage_days, as_of, settings)
    written = export_report(report, folder, stamp, fmt)
    if written:
        report = read_exported(report.sparkSession, folder, stamp, report.schema, fmt).drop("run_stamp")
    _announce(report, written, stamp)
    return report


def replenishment_run(
    tables: SourceTables,
    method: str,
    coverage_days: int,
    folder: str,
    as_of: Column | dt.date | str | None = None,
    run_stamp: str | None = None,
    fmt: str = "parquet",
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """The interactive run as one batch job over the operational tables."""
    return run_report(
        planning_inputs(tables, settings), method, coverage_days, folder, as_of, run_stamp, fmt, settings
    )


def replenishment_from_files(
    tables: SourceTables,
    method: str,
    coverage_days: int,
    folder: str,
    as_of: Column | dt.date | str | None = None,
    run_stamp: str | None = None,
    fmt: str = "parquet",
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """The run fed by the sales and purchase feed files.

    Rejected feed lines are written under ``<folder>/_quarantine/sales`` and
    ``<folder>/_quarantine/purchases``, partitioned by run stamp.
    """
    stamp = run_stamp or run_stamp_now()
    inputs = file_planning_inputs(tables, settings)
    for name, rows in inputs.extra.items():
        target = f"{folder.rstrip('/')}/_quarantine/{name.split('_')[0]}"
        export_report(rows, target, stamp, "parquet")
    return run_report(inputs, method, coverage_days, folder, as_of, stamp, fmt, settings)


def scenario_forecasts(
    inputs: PlanningInputs,
    pairs: Sequence[tuple[str, int]],
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Forecasts tagged with every requested (method, coverage_days) pair.

    All four methods come from one aggregation; the list of pairs is a
    small parameter table, broadcast to the unpivoted forecasts.
    """
    for method, coverage in pairs:
        _check_pair(method, coverage)
    every = forecast_all_methods(inputs.sales, settings.days, settings.window)
    long = every.unpivot(
        "product_id", [f"forecast_{m}" for m in METHODS], "method", "forecast"
    ).withColumn("method", F.regexp_replace("method", "^forecast_", ""))
    spark = every.sparkSession
    chosen = spark.createDataFrame(list(dict.fromkeys(pairs)), "method STRING, coverage_days INT")
    return long.join(F.broadcast(chosen), "method", "inner").select(
        "method", "coverage_days", "product_id", "forecast"
    )


def replenishment_scenarios(
    inputs: PlanningInputs,
    pairs: Sequence[tuple[str, int]] = DEFAULT_PAIRS,
    as_of: Column | dt.date | str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Reports for many (method, coverage_days) pairs, tagged with the pair."""
    forecasts = scenario_forecasts(inputs, pairs, settings)
    return plan_from_forecast(inputs, forecasts, "coverage_days", as_of, settings)


def export_scenarios(report: DataFrame, folder: str, run_stamp: str | None = None, fmt: str = "parquet") -> bool:
    """Write each non-empty scenario under its run stamp, method and coverage."""
    return export_report(report, folder, run_stamp, fmt, partition_by=("method", "coverage_days"))
