"""Stock balances from the movement ledger of both sites.

Movements are rounded to cents half away from zero, negated when they leave
stock and summed as exact decimals.  The ledger is aggregated per product
before it meets the catalog, so the join sees one row per product and site
rather than every movement of a hot product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ledger_round, pad_id

# (site, warehouse) pairs whose stock is available for planning.
DEFAULT_SITES: tuple[tuple[str, str], ...] = (("A", "W01"), ("B", "W21"))

CATALOG_FIELDS = ["product_code", "product_name", "unit_conversion"]


def _counted() -> Column:
    # voided must be exactly 0: NULL fails the test.
    return F.col("voided") == 0


def _signed_quantity() -> Column:
    rounded = ledger_round(F.col("quantity"))
    return F.when(F.col("outflow") == 1, -rounded).otherwise(rounded)


def _decimal_balance() -> Column:
    return F.coalesce(F.sum(_signed_quantity()), F.lit(0).cast("decimal(28,2)"))


def product_movements(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movements joined to the catalog row of their own site.

    Products not listed at the movement's site drop out.  No void,
    warehouse or outflow filter is applied.
    """
    listed = catalog.select(
        "product_id", "site_id", *CATALOG_FIELDS, F.col("voided").alias("product_voided")
    )
    joined = ledger.join(listed, ["product_id", "site_id"], "inner")
    return joined.select(
        "movement_id",
        "site_id",
        "warehouse_id",
        "product_id",
        *CATALOG_FIELDS,
        "product_voided",
        "moved_at",
        "quantity",
        "outflow",
        "voided",
    )


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Balance and counted movements per site, warehouse and product.

    Only movements with ``voided = 0`` count; NULL quantities add nothing
    but are counted as movements.  The catalog plays no part.
    """
    return (
        ledger.where(_counted())
        .groupBy("site_id", "warehouse_id", "product_id")
        .agg(
            _decimal_balance().cast("double").alias("balance"),
            F.count(F.lit(1)).alias("movements"),
        )
    )


def _chosen_movements(ledger: DataFrame, sites: Sequence[tuple[str, str]]) -> DataFrame:
    chosen = F.lit(False)
    for site, warehouse in sites:
        chosen = chosen | ((F.col("site_id") == site) & (F.col("warehouse_id") == warehouse))
    return ledger.where(chosen & _counted())


def product_balances(ledger: DataFrame, sites: Sequence[tuple[str, str]] = DEFAULT_SITES) -> DataFrame:
    """Exact balance per site and product over the chosen warehouse of each site.

    Balances of two sets of movements add up to the balance of both.
    """
    return _chosen_movements(ledger, sites).groupBy("site_id", "product_id").agg(_decimal_balance().alias("current_stock"))


def _with_catalog(balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """The balances of listed, non-retired products with their site's catalog fields."""
    active = catalog.where(F.col("voided") == 0).select(
        "site_id", "product_id", *CATALOG_FIELDS
    )
    return balances.join(active, ["site_id", "product_id"], "inner")


def _over_sites(balances: DataFrame, catalog: DataFrame, *extra: str) -> DataFrame:
    keys = [*extra, pad_id(F.col("product_id")).alias("product_id"), *CATALOG_FIELDS]
    return (
        _with_catalog(balances, catalog)
        .groupBy(*keys)
        .agg(F.sum("current_stock").cast("double").alias("current_stock"))
        .select(*extra, "product_id", *CATALOG_FIELDS, "current_stock")
    )


def site_stock(
    ledger: DataFrame, catalog: DataFrame, sites: Sequence[tuple[str, str]] = DEFAULT_SITES
) -> DataFrame:
    """Per-site stock of listed, non-retired products in each site's chosen warehouse."""
    return _with_catalog(product_balances(ledger, sites), catalog).select(
        "site_id",
        pad_id(F.col("product_id")).alias("product_id"),
        *CATALOG_FIELDS,
        F.col("current_stock").cast("double").alias("current_stock"),
    )


def site_outflows(
    ledger: DataFrame, catalog: DataFrame, sites: Sequence[tuple[str, str]] = DEFAULT_SITES
) -> DataFrame:
    """Quantity that left each site's chosen warehouse per day, for the products of :func:`site_stock`."""
    left = _chosen_movements(ledger, sites).where((F.col("outflow") == 1) & F.col("quantity").isNotNull())
    daily = left.groupBy("site_id", "product_id", F.to_date("moved_at").alias("moved_on")).agg(
        F.sum(ledger_round(F.col("quantity"))).alias("quantity")
    )
    return _with_catalog(daily, catalog).select(
        "site_id", pad_id(F.col("product_id")).alias("product_id"), "moved_on", F.col("quantity").cast("double").alias("quantity")
    )


def stock_extract(
    ledger: DataFrame, catalog: DataFrame, sites: Sequence[tuple[str, str]] = DEFAULT_SITES
) -> DataFrame:
    """Current stock per product, summed over the chosen warehouse of each site.

    One row per distinct (product_id, product_code, product_name,
    unit_conversion): a product whose catalog fields differ between sites
    gives one row per variant.
    """
    return stock_from_balances(product_balances(ledger, sites), catalog)


def stock_from_balances(balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stock extract from the balances that :func:`product_balances` gives."""
    return _over_sites(balances, catalog)


def stock_extracts_at(
    ledger: DataFrame,
    catalog: DataFrame,
    dates: Sequence[dt.date],
    sites: Sequence[tuple[str, str]] = DEFAULT_SITES,
) -> DataFrame:
    """The stock extract as it was at the end of each of ``dates``, with the date as ``origin``.

    All balances come from one pass over the ledger, which sums each product
    once per date.  The catalog is taken as it stands.
    """
    movements = _chosen_movements(ledger, sites)
    made = [F.col("moved_at") < F.lit(str(date + dt.timedelta(1))).cast("timestamp_ntz") for date in dates]
    balances = movements.groupBy("site_id", "product_id").agg(
        F.array(
            *[
                F.struct(
                    F.lit(date).alias("origin"),
                    F.count_if(before).alias("movements"),
                    F.coalesce(F.sum(F.when(before, _signed_quantity())), F.lit(0).cast("decimal(28,2)")).alias("current_stock"),
                )
                for date, before in zip(dates, made)
            ]
        )
        .cast("array<struct<origin:date,movements:bigint,current_stock:decimal(28,2)>>")
        .alias("balances")
    )
    at_dates = balances.select("site_id", "product_id", F.inline("balances")).where("movements > 0")
    return _over_sites(at_dates, catalog, "origin")


def site_catalog_conflicts(catalog: DataFrame, site_a: str = "A", site_b: str = "B") -> DataFrame:
    """Products listed at both sites whose code, name or conversion differ.

    Comparison is exact and NULL-safe; voided rows take part.
    """
    a = catalog.where(F.col("site_id") == site_a).select(
        "product_id",
        F.col("product_code").alias("code_a"),
        F.col("product_name").alias("name_a"),
        F.col("unit_conversion").alias("conversion_a"),
    )
    b = catalog.where(F.col("site_id") == site_b).select(
        "product_id",
        F.col("product_code").alias("code_b"),
        F.col("product_name").alias("name_b"),
        F.col("unit_conversion").alias("conversion_b"),
    )
    same = (
        F.col("code_a").eqNullSafe(F.col("code_b"))
        & F.col("name_a").eqNullSafe(F.col("name_b"))
        & F.col("conversion_a").eqNullSafe(F.col("conversion_b"))
    )
    return (
        a.join(b, "product_id", "inner")
        .where(~same)
        .select("product_id", "code_a", "code_b", "name_a", "name_b", "conversion_a", "conversion_b")
    )


def stockout_periods(ledger: DataFrame) -> DataFrame:
    """The periods in which a product closed every day without stock in a warehouse.

    A day closes at 0 or less by all counted movements up to its end; days
    without movements keep the balance of the day before.  Periods run up to
    the latest movement of the whole ledger, and those that reach it are
    ongoing.  Movements are summed per day before any window sees them.
    """
    keys = ["site_id", "warehouse_id", "product_id"]
    dated = ledger.where(_counted() & F.col("moved_at").isNotNull())
    last_day = dated.select(F.max(F.to_date("moved_at"))).scalar()
    daily = dated.groupBy(*keys, F.to_date("moved_at").alias("day")).agg(_decimal_balance().alias("moved"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    closing = daily.withColumn("balance", F.sum("moved").over(by_day)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    )
    # Days with stock separate the periods, so their running count names each one.
    return (
        closing.withColumn("period", F.count_if(F.col("balance") > 0).over(by_day))
        .where(F.col("balance") <= 0)
        .groupBy(*keys, "period")
        .agg(
            F.min("day").alias("first_date"),
            F.max("until").alias("last_date"),
            F.min("balance").cast("double").alias("lowest_balance"),
        )
        .select(
            *keys,
            "first_date",
            "last_date",
            (F.datediff("last_date", "first_date") + 1).cast("long").alias("days"),
            "lowest_balance",
            (F.col("last_date") == last_day).alias("ongoing"),
        )
    )
