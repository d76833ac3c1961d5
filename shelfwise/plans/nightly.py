"""The nightly run: stored extracts brought up to date from new records, then the report.

A store is a folder with the four extracts that planning reads.  Each night
takes in only what was recorded since the one before.  Sales and purchases are
merged in place, in ways that may be repeated.  Stock balances add up, so the
new movements' balances are added to the stored ones, in a new folder each
night.  The last step of an update notes how far it reached and which folders
are current; a night that dies before it leaves the old ones in force and is
simply run again.  A store takes one writer at a time, and records must arrive
in the order of their times.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.extracts import packaging_extract, purchases_extract_full_names, sales_extract
from shelfwise.operators.stock import product_balances, stock_from_balances
from shelfwise.plans import incremental
from shelfwise.plans.runs import PlanningInputs, RunSettings, run_report
from shelfwise.sources.tables import SourceTables, ddl_schema

NIGHTS = ddl_schema("reached TIMESTAMP_NTZ, version STRING")


def last_night(spark: SparkSession, store: str) -> Row | None:
    """How far the store reaches and its current version, or None for a new store."""
    nights = incremental.read_partitioned(spark, f"{store}/nights", NIGHTS)
    return nights.orderBy(F.col("reached").desc()).first()


def _latest_record(tables: SourceTables) -> dt.datetime | None:
    times = [(tables.sales_invoices, "recorded_at"), (tables.purchase_invoices, "recorded_at"), (tables.stock_ledger, "moved_at")]
    return max(filter(None, (table.agg(F.max(time)).first()[0] for table, time in times)), default=None)


def update_extracts(
    tables: SourceTables, store: str, until: dt.datetime | None = None, settings: RunSettings = RunSettings()
) -> bool:
    """Take everything recorded up to ``until``, by default all there is, into the stored extracts.

    Returns False, leaving the store untouched, if nothing is new.
    """
    spark, last = tables.spark, last_night(tables.spark, store)
    until = until or _latest_record(tables)
    if until is None or (last and until <= last.reached):
        return False

    def recorded(table: DataFrame, time: str, new: bool = False) -> DataFrame:
        rows = table.where(F.col(time) <= F.lit(str(until)).cast("timestamp_ntz"))
        return rows.where(F.col(time) > F.lit(str(last.reached)).cast("timestamp_ntz")) if new and last else rows

    movements = recorded(tables.stock_ledger, "moved_at", new=True)
    sales, purchases = recorded(tables.sales_invoices, "recorded_at"), recorded(tables.purchase_invoices, "recorded_at")
    catalog, site = tables.product_catalog, settings.catalog_site
    balances = product_balances(movements, settings.sites)
    if last is None:
        daily = sales_extract(tables.invoice_lines, sales, catalog, site)
        incremental.write_daily_sales(daily, f"{store}/sales")
        full = purchases_extract_full_names(
            tables.purchase_lines, purchases, catalog, tables.creditors, site, settings.purchases_since
        )
        incremental.write_purchases(full, f"{store}/purchases")
    else:
        incremental.merge_daily_sales(f"{store}/sales", tables.invoice_lines, sales, catalog, last.reached, site)
        incremental.merge_purchases(
            f"{store}/purchases", tables.purchase_lines, purchases, catalog, tables.creditors, last.reached, site,
            settings.purchases_since,
        )
        stored = spark.read.parquet(f"{store}/{last.version}/balances")
        sums = stored.unionByName(balances).groupBy("site_id", "product_id").agg(F.sum("current_stock").alias("current_stock"))
        balances = sums.withColumn("current_stock", F.col("current_stock").cast(stored.schema["current_stock"].dataType))
    version = f"version-{uuid.uuid4().hex[:12]}"
    balances.write.parquet(f"{store}/{version}/balances")
    stock = stock_from_balances(spark.read.parquet(f"{store}/{version}/balances"), catalog)
    stock.write.parquet(f"{store}/{version}/stock")
    packaging_extract(tables.pack_sizes).write.parquet(f"{store}/{version}/packaging")
    spark.createDataFrame([(until, version)], NIGHTS).coalesce(1).write.mode("append").parquet(f"{store}/nights")
    return True


def stored_inputs(spark: SparkSession, store: str, settings: RunSettings = RunSettings()) -> PlanningInputs:
    """The planner inputs of a store that has had a night."""
    version = last_night(spark, store).version
    return PlanningInputs(
        sales=incremental.read_daily_sales(spark, f"{store}/sales"),
        purchases=incremental.read_purchases(spark, f"{store}/purchases", settings.supplier_width),
        stock=spark.read.parquet(f"{store}/{version}/stock"),
        packaging=spark.read.parquet(f"{store}/{version}/packaging"),
    )


def nightly_replenishment(
    tables: SourceTables,
    store: str,
    folder: str,
    until: dt.datetime | None = None,
    method: str = "mean",
    coverage_days: int = 7,
    as_of: Column | dt.date | str | None = None,
    run_stamp: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Update the stored extracts, plan from them alone, and export the report under its run stamp.

    ``as_of`` defaults to the day after the latest stored sale.  The report
    equals that of a full run over everything recorded up to ``until``.
    """
    update_extracts(tables, store, until, settings)
    inputs = stored_inputs(tables.spark, store, settings)
    if as_of is None:
        as_of = F.date_add(inputs.sales.select(F.max("sale_date")).scalar(), 1)
    return run_report(inputs, method, coverage_days, folder, as_of, run_stamp, settings=settings)
