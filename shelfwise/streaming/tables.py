"""Streaming maintenance of the daily sales, stock and supplier tables.

Arrivals are read from a landing folder of Parquet files.  A sales or
purchase arrival row is one invoice line with its header fields (an
invoice's lines arrive together); a ledger arrival row is one movement.

Daily sales and stock balances are stateful aggregations in update mode:
each batch emits the new totals of the keys it touched, which are stored once, and
:func:`shelfwise.plans.incremental.upsert_partitions` rewrites just the
partitions holding them.  Supplier choice depends on the latest purchase of
the whole input, so the aggregation keeps each (product, supplier)'s latest
price in complete mode, and each batch recomputes the small per-product
choice from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import ledger_round, pad_id
from shelfwise.operators.extracts import (
    DEFAULT_PURCHASES_SINCE,
    DEFAULT_SITE,
    SUPPLIER_NAME_WIDTH,
    listed_products,
)
from shelfwise.operators.suppliers import (
    DEFAULT_RECENT_DAYS,
    choose_suppliers,
    latest_prices,
    purchase_unit_costs,
)
from shelfwise.plans.incremental import (
    DAILY_SALES_KEYS,
    DAILY_SALES_SCHEMA,
    remove_own_folder,
    upsert_partitions,
    with_month,
)
from shelfwise.sources.tables import ddl_schema, schema_of

SALES_ARRIVAL_SCHEMA = ddl_schema(
    "invoice_id STRING, issued_at TIMESTAMP_NTZ, recorded_at TIMESTAMP_NTZ, voided INT, "
    "line_id BIGINT, product_id STRING, quantity DOUBLE, amount DOUBLE"
)
PURCHASE_ARRIVAL_SCHEMA = ddl_schema(
    "invoice_id STRING, issued_at TIMESTAMP_NTZ, supplier_id STRING, voided INT, "
    "recorded_at TIMESTAMP_NTZ, product_id STRING, quantity DOUBLE, amount DOUBLE"
)
FEED_DAILY_SCHEMA = ddl_schema(
    "product_id STRING, quantity DOUBLE, total_amount DOUBLE, lines BIGINT, sale_date DATE, month STRING"
)
BALANCE_SCHEMA = ddl_schema(
    "product_id STRING, balance DOUBLE, movements BIGINT, site_id STRING, warehouse_id STRING"
)
SUPPLIER_CHOICE_SCHEMA = ddl_schema(
    "product_id STRING, best_supplier STRING, best_cost DOUBLE"
)
SALES_ROWS_SCHEMA = ddl_schema(
    "file_name STRING, line_no BIGINT, sale_date DATE, product_id STRING, "
    "quantity DOUBLE, total_amount DOUBLE"
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def arrivals(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of arrival rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _valid_header():
    return F.coalesce(F.col("voided") == 0, F.lit(False))


@contextmanager
def _stored_batch(spark: SparkSession, batch: DataFrame, target: str) -> Iterator[DataFrame]:
    """The rows of a batch, stored beside ``target`` and read back in the session ``spark``.

    Each use of a batch repeats its stateful aggregation, and its own session
    plans every query without adaptive execution.
    """
    folder = f"{target.rstrip('/')}_batches/{uuid.uuid4().hex}"
    batch.write.parquet(folder)
    yield spark.read.schema(batch.schema).parquet(folder)
    remove_own_folder(spark, folder)


def _upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    schema: T.StructType,
) -> None:
    """Put the totals of a batch in the place of the stored ones."""
    with _stored_batch(spark, batch, target) as totals:
        upsert_partitions(totals, target, keys, partition_by, schema)


# -- daily sales --------------------------------------------------------------


def daily_sales_totals(sales_arrivals: DataFrame, catalog: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Running quantity and amount per product and sale day of valid invoices."""
    counted = sales_arrivals.where(
        _valid_header() & F.col("issued_at").isNotNull() & F.col("line_id").isNotNull()
    ).join(listed_products(catalog, site), "product_id", "left_semi")
    return counted.groupBy(
        pad_id(F.col("product_id")).alias("product_id"), F.to_date("issued_at").alias("sale_date")
    ).agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("total_amount"))


def _upsert_daily(spark: SparkSession, schema: T.StructType, target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        complete = batch.where(F.col("quantity").isNotNull() & F.col("total_amount").isNotNull())
        _upsert_batch(spark, with_month(complete, "sale_date"), target, DAILY_SALES_KEYS, ["month"], schema)

    return write


def start_daily_sales_stream(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    target: str,
    checkpoint: str,
    site: str = DEFAULT_SITE,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the daily sales table current as invoices arrive.

    A late invoice updates its own sale day; no row is dropped for lateness.
    """
    totals = daily_sales_totals(arrivals(spark, landing, SALES_ARRIVAL_SCHEMA, files_per_batch), catalog, site)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_daily(spark, DAILY_SALES_SCHEMA, target))
    )
    return _trigger(writer, available_now).start()


def start_feed_daily_stream(
    spark: SparkSession,
    sales_rows_path: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily sales per product current from ingested feed rows.

    Reads the sales table the feed ingest appends to; lines of earlier days
    update their own day.
    """
    rows = spark.readStream.schema(SALES_ROWS_SCHEMA).parquet(sales_rows_path)
    totals = rows.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(spark, with_month(batch, "sale_date"), target, DAILY_SALES_KEYS, ["month"], FEED_DAILY_SCHEMA)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


# -- stock balances -----------------------------------------------------------


def start_stock_balance_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep per-warehouse balances current as ledger movements arrive."""
    movements = arrivals(spark, landing, schema_of("stock_ledger"), files_per_batch)
    rounded = ledger_round(F.col("quantity"))
    signed = F.when(F.col("outflow") == 1, -rounded).otherwise(rounded)
    balances = (
        movements.where(_valid_header())
        .groupBy("site_id", "warehouse_id", "product_id")
        .agg(
            F.coalesce(F.sum(signed), F.lit(0).cast("decimal(28,2)")).cast("double").alias("balance"),
            F.count(F.lit(1)).alias("movements"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(
            spark, batch, target, ["site_id", "warehouse_id", "product_id"], ["site_id", "warehouse_id"], BALANCE_SCHEMA
        )

    writer = balances.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


# -- supplier choice ----------------------------------------------------------


def purchase_rows(
    purchase_arrivals: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    site: str = DEFAULT_SITE,
    purchases_since=DEFAULT_PURCHASES_SINCE,
    supplier_width: int = SUPPLIER_NAME_WIDTH,
) -> DataFrame:
    """Purchase rows as the purchases extract defines them, names cut.

    No distinct step is needed: supplier choice keeps one row per supplier.
    """
    since = F.lit(str(purchases_since)).cast("timestamp_ntz")
    counted = (
        purchase_arrivals.where(_valid_header() & (F.col("issued_at") >= since) & F.col("product_id").isNotNull())
        .join(creditors.select("supplier_id", "supplier_name"), "supplier_id", "inner")
        .join(listed_products(catalog, site), "product_id", "left_semi")
    )
    return counted.select(
        F.to_date("issued_at").alias("purchase_date"),
        pad_id(F.col("product_id")).alias("product_id"),
        F.substring("supplier_name", 1, supplier_width).alias("supplier_name"),
        F.col("quantity").alias("quantity_purchased"),
        F.col("amount").alias("total_amount"),
    )


def start_best_supplier_stream(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    creditors: DataFrame,
    target: str,
    checkpoint: str,
    recent_days: int = DEFAULT_RECENT_DAYS,
    site: str = DEFAULT_SITE,
    purchases_since=DEFAULT_PURCHASES_SINCE,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each product's chosen supplier and unit cost current.

    The recent window moves with the latest valid purchase, so a product can
    fall back to its latest purchase as newer invoices arrive.
    """
    rows = purchase_rows(
        arrivals(spark, landing, PURCHASE_ARRIVAL_SCHEMA, files_per_batch), catalog, creditors, site, purchases_since
    )
    latest = latest_prices(purchase_unit_costs(rows))

    def write(batch: DataFrame, batch_id: int) -> None:
        with _stored_batch(spark, batch, target) as prices:
            choice = choose_suppliers(prices, recent_days).select(*[f.name for f in SUPPLIER_CHOICE_SCHEMA.fields])
            choice.write.mode("overwrite").parquet(target)

    writer = latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()
