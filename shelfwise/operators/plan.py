"""The purchase plan: units needed, fitted packs, costs and the report.

All inputs are per product (forecast, stock, safety stock, supplier, packs)
and are combined with left joins on ``product_id``; a product listed more
than once in the stock table multiplies its rows, as the stock extract
keeps one row per catalog variant.  Extra columns of the forecast (such as
a scenario's method and coverage) are carried through, so many scenarios
can be planned in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions import finite_number, money_round
from shelfwise.operators.extracts import SUPPLIER_NAME_WIDTH
from shelfwise.operators.packs import DEFAULT_EXCLUDED_TEXT, LOOSE_LABEL, with_fitted_packs

DEFAULT_COVERAGE_DAYS = 7
DEFAULT_MIN_UNITS = 3
UNKNOWN_SUPPLIER = "UNKNOWN"

REPORT_COLUMNS = [
    "product_code",
    "product_name",
    "current_stock",
    "min_stock",
    "expected_demand",
    "suggested_purchase",
    "packaging",
    "best_supplier",
    "best_cost",
    "est_total_cost",
]


def _coverage(coverage_days: int | str | Column) -> Column:
    if isinstance(coverage_days, Column):
        return coverage_days
    if isinstance(coverage_days, str):
        return F.col(coverage_days)
    return F.lit(coverage_days)


def units_needed(
    forecast: DataFrame,
    stock: DataFrame,
    safety: DataFrame,
    coverage_days: int | str | Column = DEFAULT_COVERAGE_DAYS,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Units each forecast product must buy to cover demand plus safety stock.

    ``expected_demand = forecast * coverage_days`` (a forecast that is
    NULL or no finite number counts 0), ``need = ceil((expected_demand + safety) - stock)`` when positive,
    else 0; missing stock or safety count 0.  ``coverage_days`` is a number
    or the name of a forecast column.  ``keys`` are the columns that stock and
    safety share with the forecast.
    """
    extra = [c for c in forecast.columns if c not in ("product_id", "forecast")]
    cov = _coverage(coverage_days)
    joined = forecast.join(
        stock.select(*keys, "current_stock"), list(keys), "left"
    ).join(safety.select(*keys, "min_stock"), list(keys), "left")
    is_text = isinstance(forecast.schema["forecast"].dataType, StringType)
    value = finite_number(F.col("forecast")) if is_text else F.col("forecast").cast("double")
    expected = F.when(F.abs(value) < float("inf"), value).otherwise(0.0) * cov
    safety_units = F.coalesce(F.col("min_stock"), F.lit(0.0))
    stock_units = F.coalesce(F.col("current_stock"), F.lit(0.0))
    short = (F.col("expected_demand") + F.col("safety")) - F.col("stock")
    return (
        joined.select(
            *extra,
            "product_id",
            expected.cast("double").alias("expected_demand"),
            safety_units.cast("double").alias("safety"),
            stock_units.cast("double").alias("stock"),
        )
        .withColumn("need", F.when(short > 0, F.ceil(short)).otherwise(F.lit(0)).cast("bigint"))
        .select(*extra, "product_id", "expected_demand", "safety", "stock", "need")
    )


def with_order_cost(fitted: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the chosen supplier and the cost per pack and in total, in cents.

    ``pack_cost = round(best_cost * pack_size)`` and ``total_cost =
    round(pack_cost * pack_count)``, each rounded to cents half to even; a
    product without a supplier keeps NULL supplier and costs.
    """
    chosen = suppliers.select("product_id", "best_supplier", "best_cost")
    pack_cost = money_round(F.col("best_cost") * F.col("pack_size"))
    return (
        fitted.join(chosen, "product_id", "left")
        .withColumn("pack_cost", pack_cost)
        .withColumn("total_cost", money_round(F.col("pack_cost") * F.col("pack_count")))
    )


def order_cost(fits: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Price fitted orders with each product's chosen supplier."""
    return with_order_cost(fits, suppliers).select(
        "product_id", "need", "pack_count", "pack_size", "best_supplier", "pack_cost", "total_cost"
    )


def dropped_small_orders(
    units: DataFrame,
    packaging: DataFrame,
    catalog: DataFrame | None = None,
    min_units: float = DEFAULT_MIN_UNITS,
    excluded_text: str = DEFAULT_EXCLUDED_TEXT,
    loose_label: str = LOOSE_LABEL,
) -> DataFrame:
    """Fitted orders that come to fewer than ``min_units`` units, needs of 0 included.

    Like the report, it has a row for every catalog row of the product, so
    that the two together account for all of them.  Without a catalog, each
    order is listed once.
    """
    fitted = with_fitted_packs(units, packaging, excluded_text, loose_label)
    extra = [c for c in units.columns if c not in ("product_id", "expected_demand", "safety", "stock", "need")]
    small = fitted.where(F.col("pack_count") * F.col("pack_size") < min_units)
    if catalog is not None:
        small = small.join(catalog.select("product_id"), "product_id", "left")
    return small.select(
        *extra, "product_id", "need", "pack_count", "pack_name", "pack_size"
    )


def replenishment_plan(
    units: DataFrame,
    packaging: DataFrame,
    suppliers: DataFrame,
    catalog: DataFrame,
    min_units: float = DEFAULT_MIN_UNITS,
    supplier_width: int = SUPPLIER_NAME_WIDTH,
    excluded_text: str = DEFAULT_EXCLUDED_TEXT,
    loose_label: str = LOOSE_LABEL,
) -> DataFrame:
    """The purchase suggestion report.

    Each ``units`` row is fitted to packs, priced with its supplier and
    matched with every catalog row of its product (several multiply it;
    none leaves code and name NULL).  Orders of fewer than ``min_units``
    units are dropped (a need of 1 met by a 6-pack stays).  Safety and
    demand are shown rounded up, so the shown figures need not add up to the
    order.  ``product_id`` is kept in front of the ten report columns, and
    any scenario columns of ``units`` before it.
    """
    extra = [c for c in units.columns if c not in ("product_id", "expected_demand", "safety", "stock", "need")]
    fitted = with_fitted_packs(units, packaging, excluded_text, loose_label).where(
        F.col("pack_count") * F.col("pack_size") >= min_units
    )
    priced = with_order_cost(fitted, suppliers)
    names = catalog.select("product_id", "product_code", "product_name")
    report = priced.join(names, "product_id", "left")
    supplier = F.coalesce(F.substring("best_supplier", 1, supplier_width), F.lit(UNKNOWN_SUPPLIER))
    return report.select(
        *extra,
        "product_id",
        "product_code",
        "product_name",
        F.col("stock").alias("current_stock"),
        F.ceil("safety").cast("bigint").alias("min_stock"),
        F.ceil("expected_demand").cast("bigint").alias("expected_demand"),
        F.col("pack_count").alias("suggested_purchase"),
        F.col("pack_name").alias("packaging"),
        supplier.alias("best_supplier"),
        F.col("pack_cost").alias("best_cost"),
        F.col("total_cost").alias("est_total_cost"),
    )


def named_columns(table: DataFrame, *names: str) -> DataFrame:
    """``product_id`` as text and the columns ``names`` of a caller's table.

    If it has none of these names, its second and following columns are taken
    for them.  Ids are not padded.
    """
    unnamed = set(names).isdisjoint(table.columns)
    if unnamed and len(table.columns) <= len(names):
        raise ValueError(f"expected the columns {names} or as many behind the first, got {table.columns}")
    found = table.columns[1:] if unnamed else names
    return table.select(
        F.col("product_id").cast("string").alias("product_id"),
        *[F.col(f"`{old}`").alias(new) for old, new in zip(found, names)],
    )


def stock_cover(stock: DataFrame, forecast: DataFrame, as_of: Column) -> DataFrame:
    """Days of forecast demand each stock row covers, and the day it runs out.

    ``cover_days = current_stock / forecast`` for a positive forecast (NULL
    otherwise; negative stock gives negative cover), and ``stockout_date``
    is ``as_of`` plus the whole days covered, NULL if no date is that far off.  Products without a forecast
    keep a NULL forecast.
    """
    first_date, last_date = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    joined = stock.join(forecast.select("product_id", "forecast"), "product_id", "left")
    cover = F.when(F.col("forecast") > 0, F.col("current_stock") / F.col("forecast"))
    return joined.select(
        "product_id",
        "product_code",
        "product_name",
        "current_stock",
        "forecast",
        cover.alias("cover_days"),
        F.when(
            F.floor(cover).between(F.datediff(first_date, as_of), F.datediff(last_date, as_of)),
            F.date_add(as_of, F.floor(cover).try_cast("int")),
        ).alias("stockout_date"),
    )
