"""Backtesting the forecast methods and whole order plans at past origins.

For each origin ``o`` the forecasts are computed as the planner would have on
that day (only sales up to ``o``, anchored on the latest of them) and compared
with the quantity actually sold in the following ``horizon`` days.  Order
plans are replayed in the same way, with the stock of that day.  Each daily
row is tagged with the few origins whose history window or horizon it falls in
(an ``explode`` over the fixed list of origins), so all origins are evaluated
in one pass without any cross join.  The sale dates are read once: there is one
for each day of the calendar at most, so the origins' anchors are looked up in
their sorted list.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import asc_key, first_by
from shelfwise.operators.forecast import METHODS, daily_quantities, forecast_columns
from shelfwise.operators.packs import with_fitted_packs
from shelfwise.operators.plan import DEFAULT_COVERAGE_DAYS, DEFAULT_MIN_UNITS, units_needed
from shelfwise.operators.safety import safety_stock_at
from shelfwise.operators.stock import stock_extracts_at

DEFAULT_ORIGINS = 8
DEFAULT_STEP_DAYS = 7


def sale_dates(sales: DataFrame) -> list[dt.date]:
    """All dates with sales, in order."""
    return sorted(row.sale_date for row in sales.select("sale_date").distinct().collect() if row.sale_date)


def weekly_origins(dates: Sequence[dt.date], count: int = DEFAULT_ORIGINS, step: int = DEFAULT_STEP_DAYS) -> list[dt.date]:
    """``count`` origins, ``step`` days apart, before the latest of ``dates``."""
    return [dates[-1] - dt.timedelta(step * j) for j in range(1, count + 1)] if dates else []


def tagged_sales(daily: DataFrame, dates: Sequence[dt.date], origins: Sequence[dt.date], days: int, horizon: int) -> DataFrame:
    """Daily rows with each ``origin`` whose trailing window or horizon they fall in."""
    windows = []
    for origin in origins:
        before = bisect_right(dates, origin)
        first = dates[before - 1] - dt.timedelta(days) if before else origin
        windows.append(F.struct(F.lit(origin).alias("origin"), F.lit(first).alias("first")))
    if not windows:
        return daily.select(F.lit(None).cast("date").alias("origin"), "*").where("false")
    date = F.col("sale_date")
    within = F.filter(F.array(*windows), lambda w: date.between(w["first"], F.date_add(w["origin"], horizon)))
    return daily.select("*", F.explode(within).alias("w")).select("w.origin", *daily.columns)


def forecast_backtest(
    sales: DataFrame,
    origins: Sequence[dt.date | str] | None = None,
    days: int = 60,
    window: int = 7,
    horizon: int = 7,
) -> DataFrame:
    """Forecast, expected and actual quantity per origin, method and product.

    ``expected = forecast * horizon``; ``actual`` is the quantity sold after
    the origin and up to ``horizon`` days later (0 when none);
    ``abs_error = |expected - actual|``.  Both are NULL when the forecast is.
    """
    dates = sale_dates(sales)
    chosen = weekly_origins(dates) if origins is None else [dt.date.fromisoformat(str(o)) for o in origins]
    tagged = tagged_sales(daily_quantities(sales), dates, chosen, days, horizon)
    history = tagged.where(F.col("sale_date") <= F.col("origin"))
    future = tagged.where(F.col("sale_date") > F.col("origin"))
    forecasts = forecast_columns(history, ("origin", "product_id"), window)
    actual = future.groupBy("origin", "product_id").agg(F.sum("y").alias("actual"))
    joined = forecasts.join(actual, ["origin", "product_id"], "left")
    long = joined.unpivot(
        ["origin", "product_id", "actual"], [f"forecast_{m}" for m in METHODS], "method", "forecast"
    )
    expected = F.col("forecast") * horizon
    actual_qty = F.coalesce(F.col("actual"), F.lit(0.0))
    return long.select(
        "origin",
        F.regexp_replace("method", "^forecast_", "").alias("method"),
        "product_id",
        "forecast",
        expected.alias("expected"),
        actual_qty.alias("actual"),
        F.abs(expected - actual_qty).alias("abs_error"),
    )


def forecast_method_choice(backtest: DataFrame) -> DataFrame:
    """The method with the smallest mean absolute error for each product.

    Ties go to the first of mean, rolling, weighted, trend; errors are
    ranked rounded to 9 decimals, so that differences left by the order of
    floating-point summation count as ties.  Products whose errors are all
    NULL get no row.
    """
    scored = (
        backtest.where(F.col("abs_error").isNotNull())
        .groupBy("product_id", "method")
        .agg(F.avg("abs_error").alias("mean_abs_error"), F.count(F.lit(1)).alias("origins"))
        .withColumn("_rank", F.array_position(F.array(*[F.lit(m) for m in METHODS]), F.col("method")))
    )
    return first_by(
        scored,
        ["product_id"],
        [*asc_key(F.round("mean_abs_error", 9)), *asc_key("_rank")],
        ["method", "mean_abs_error", "origins"],
    )


def replenishment_backtest(
    sales: DataFrame,
    ledger: DataFrame,
    catalog: DataFrame,
    packaging: DataFrame,
    origins: Sequence[dt.date | str] | None = None,
    coverage_days: int = DEFAULT_COVERAGE_DAYS,
    min_units: float = DEFAULT_MIN_UNITS,
    method: str = "mean",
    days: int = 60,
    window: int = 7,
    safety_days: float = 2,
) -> DataFrame:
    """What each past order plan would have left short or over.

    At every origin (by default the last four, a coverage apart) the plan is
    made from the sales and movements up to that day, and its order counts as
    delivered at once.  ``shortage`` is what then sold within the coverage
    beyond stock and order, ``leftover`` what remained of them.  Orders under
    ``min_units`` are not placed.  One row per origin and row of the plan.
    """
    dates = sale_dates(sales)
    chosen = weekly_origins(dates, 4, coverage_days) if origins is None else [dt.date.fromisoformat(str(o)) for o in origins]
    keys = ["origin", "product_id"]
    tagged = tagged_sales(daily_quantities(sales), dates, chosen, days, coverage_days)
    past, later = (tagged.where(F.col("sale_date") <= F.col("origin")), tagged.where(F.col("sale_date") > F.col("origin")))
    demand = forecast_columns(past, keys, window).select(*keys, F.col(f"forecast_{method}").alias("forecast"))
    stock = stock_extracts_at(ledger, catalog, chosen)
    safety = safety_stock_at(sales, chosen, safety_days=safety_days)
    fitted = with_fitted_packs(units_needed(demand, stock, safety, coverage_days, keys), packaging)
    sold = later.groupBy(*keys).agg(F.sum("y").alias("sold"))
    units = F.col("pack_count") * F.col("pack_size")
    missing = F.col("sold") - (F.col("stock") + F.col("ordered"))
    return (
        fitted.join(sold, keys, "left")
        .select(*keys, "stock", "need", F.when(units >= min_units, units).otherwise(0.0).alias("ordered"), F.coalesce("sold", F.lit(0.0)).alias("sold"))
        .withColumn("shortage", F.round(F.greatest(missing, F.lit(0.0)), 6))
        .withColumn("leftover", F.round(F.greatest(-missing, F.lit(0.0)), 6))
    )
