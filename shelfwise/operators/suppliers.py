"""Supplier choice: the cheapest current price, else the latest purchase.

A purchase row is valid when it is dated and its quantity is positive; its
unit cost is amount / quantity, unrounded.  The anchor is the latest valid
purchase date of the whole input and a row is recent when dated on or after
``anchor - recent_days``.  Among recent rows each supplier's latest price
counts and the product takes the cheapest of those; a product with valid
rows but none recent takes its latest valid purchase.

Everything is derived from one aggregation: the latest valid row of every
(product, supplier) over all dates.  A supplier's latest recent row is its
latest row when that is recent, and a product's latest row is the first of
its suppliers' latest rows, so the recent and fallback choices both run on
this small table.  Each top-1 is a ``min`` over a struct sort key (see
:func:`shelfwise.functions.first_by`), aggregated partially before the
shuffle, so one product or supplier holding most purchases does not land in
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import asc_key, desc_date_key, first_by

DEFAULT_RECENT_DAYS = 30
TREND_PURCHASES = 7
#: A smaller change of cost per purchase counts as none.
LEAST_SLOPE = 1e-6

CHOICE_COLUMNS = ["product_id", "best_supplier", "best_cost", "purchase_date"]


def purchase_unit_costs(purchases: DataFrame) -> DataFrame:
    """Valid purchase rows (dated, quantity > 0) with their unrounded unit cost."""
    valid = purchases.where(
        F.col("purchase_date").isNotNull() & (F.col("quantity_purchased") > 0)
    )
    return valid.withColumn(
        "unit_cost", F.try_divide(F.col("total_amount"), F.col("quantity_purchased"))
    )


def latest_prices(priced: DataFrame) -> DataFrame:
    """Latest row per (product, supplier); equal dates go to the lower unit
    cost, NULL last.  A NULL supplier name is one supplier."""
    return first_by(
        priced,
        ["product_id", "supplier_name"],
        [*desc_date_key("purchase_date"), *asc_key("unit_cost")],
        ["purchase_date", "unit_cost"],
    )


def supplier_latest_prices(purchases: DataFrame) -> tuple[DataFrame, Column]:
    """Latest valid price of every supplier of every product, over all dates,
    and the latest valid purchase date (read from the valid rows directly,
    which needs no shuffle)."""
    priced = purchase_unit_costs(purchases)
    return latest_prices(priced), latest_valid_date(priced)


def latest_valid_date(priced: DataFrame) -> Column:
    """The latest purchase date of the valid rows, as a scalar subquery."""
    return priced.select(F.max("purchase_date")).scalar()


def _flag_recent(latest: DataFrame, recent_days: int, anchor: Column | None = None) -> DataFrame:
    anchor = latest_valid_date(latest) if anchor is None else anchor
    return latest.withColumn(
        "is_recent", F.col("purchase_date") >= F.date_sub(anchor, recent_days)
    )


def _cheapest(prices: DataFrame) -> DataFrame:
    """Cheapest row per product, NULL cost last; cost ties go to the first
    supplier name in binary order, NULL name last."""
    best = first_by(
        prices,
        ["product_id"],
        [*asc_key("unit_cost"), *asc_key("supplier_name")],
        ["supplier_name", "unit_cost", "purchase_date"],
    )
    return _as_choice(best)


def _as_choice(rows: DataFrame) -> DataFrame:
    return rows.select(
        "product_id",
        F.col("supplier_name").alias("best_supplier"),
        F.col("unit_cost").alias("best_cost"),
        "purchase_date",
    )


def _latest_per_product(flagged: DataFrame) -> DataFrame:
    """Latest row per product (date ties: lower cost, then first name, NULLs
    last), with whether the product has any recent row."""
    return first_by(
        flagged,
        ["product_id"],
        [*desc_date_key("purchase_date"), *asc_key("unit_cost"), *asc_key("supplier_name")],
        ["supplier_name", "unit_cost", "purchase_date"],
        extra={"_any_recent": F.max(F.col("is_recent").cast("int"))},
    )


def recent_prices(
    latest: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS, anchor: Column | None = None
) -> DataFrame:
    """The rows of ``latest`` that fall in the recent window."""
    return _flag_recent(latest, recent_days, anchor).where("is_recent").drop("is_recent")


def choose_suppliers(
    latest: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS, anchor: Column | None = None
) -> DataFrame:
    """Each product's choice from the latest price of each of its suppliers.

    ``anchor`` is the latest valid purchase date; by default it is read
    from ``latest`` itself.
    """
    flagged = _flag_recent(latest, recent_days, anchor)
    recent = _cheapest(flagged.where("is_recent"))
    fallback = _as_choice(_latest_per_product(flagged).where(F.col("_any_recent") == 0))
    return recent.unionByName(fallback)


def _latest_and_anchor(purchases: DataFrame, recent_days: int) -> tuple[DataFrame, int, Column]:
    latest, anchor = supplier_latest_prices(purchases)
    return latest, recent_days, anchor


def latest_supplier_price(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """The current price of every supplier of every product: its latest
    purchase, when that falls in the recent window."""
    return recent_prices(*_latest_and_anchor(purchases, recent_days)).select(
        "product_id", "supplier_name", "purchase_date", "unit_cost"
    )


def recent_best_supplier(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """The cheapest current supplier of each product bought recently."""
    return _cheapest(recent_prices(*_latest_and_anchor(purchases, recent_days)))


def stale_products(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Products with a valid purchase but none in the recent window."""
    flagged = _flag_recent(*_latest_and_anchor(purchases, recent_days))
    return (
        flagged.groupBy("product_id")
        .agg(F.max(F.col("is_recent").cast("int")).alias("_any_recent"))
        .where(F.col("_any_recent") == 0)
        .select("product_id")
    )


def fallback_supplier(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Latest valid purchase of each product with no recent purchase."""
    flagged = _flag_recent(*_latest_and_anchor(purchases, recent_days))
    return _as_choice(_latest_per_product(flagged).where(F.col("_any_recent") == 0))


def best_supplier(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """Each product's supplier and unit cost: the cheapest current price
    among suppliers bought from recently, else the latest purchase."""
    latest, anchor = supplier_latest_prices(purchases)
    choice = choose_suppliers(latest, recent_days, anchor)
    return choice.select("product_id", "best_supplier", "best_cost")


def supplier_price_trend(purchases: DataFrame, window: int = TREND_PURCHASES) -> DataFrame:
    """How the unit cost of every product and supplier moves from purchase to purchase.

    Each purchase date counts once, with its lowest cost, and the latest
    ``window`` dates give the least-squares slope; with one date it is NULL.
    Rows are reduced to dates before the window ranks them.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    pair = ["product_id", "supplier_name"]
    priced = purchase_unit_costs(purchases).where(F.col("unit_cost").isNotNull())
    dates = priced.groupBy(*pair, "purchase_date").agg(F.min("unit_cost").alias("cost"))
    newest_first = Window.partitionBy(*pair).orderBy(F.col("purchase_date").desc())
    latest = dates.withColumn("back", F.row_number().over(newest_first)).where(F.col("back") <= window)
    slope = F.regr_slope("cost", -F.col("back"))
    return (
        latest.groupBy(*pair)
        .agg(
            F.count("*").alias("purchases"),
            F.max("purchase_date").alias("last_date"),
            F.max_by("cost", "purchase_date").alias("last_cost"),
            F.when(F.count("*") > 1, F.when(F.abs(slope) < LEAST_SLOPE, F.lit(0.0)).otherwise(slope)).alias("slope"),
        )
        .withColumn("rising", F.col("slope") > 0)
    )
