"""Daily-demand forecasts over a trailing window of sales days.

The window is anchored on the latest sale date of the whole input, found
by a scalar subquery, so no data passes through the driver.  Sales are
summed per product and day (days without sales are not filled), each
product's days are ranked newest first in one window pass, and a single
aggregation then yields all four methods:

* ``mean``     - average of the daily sums;
* ``rolling``  - average of the last ``window`` daily sums, NULL with fewer;
* ``weighted`` - last ``k = min(n, window)`` sums weighted 1..k, newest heaviest;
* ``trend``    - least-squares line through ``(i - 1, y_i)`` evaluated at ``n``.

Negative forecasts become 0; NULL stays NULL.  After the daily sum a
product has at most ``days + 1`` rows, so the per-product window is bounded
however skewed the raw sales are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METHODS = ("mean", "rolling", "weighted", "trend")
DEFAULT_DAYS = 45
DEFAULT_WINDOW = 7


def _date_value(value: Column | dt.date | str) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def latest_date(df: DataFrame, column: str = "sale_date") -> Column:
    """The latest ``column`` value of the whole input, as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def trailing_sales(
    sales: DataFrame,
    days: int = DEFAULT_DAYS,
    anchor: Column | dt.date | str | None = None,
) -> DataFrame:
    """Sales rows dated from ``anchor - days`` through ``anchor``, both included.

    ``anchor`` defaults to the latest ``sale_date`` in the whole input (not
    per product).  Passing an explicit date lets the filter reach the scan.
    """
    end = latest_date(sales) if anchor is None else _date_value(anchor)
    return sales.where(
        (F.col("sale_date") >= F.date_sub(end, days)) & (F.col("sale_date") <= end)
    )


def daily_quantities(sales: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Quantity summed per ``keys`` and sale date, as ``y``."""
    return sales.groupBy(*keys, "sale_date").agg(F.sum("quantity").alias("y"))


def _clamp(forecast: Column) -> Column:
    return F.when(forecast < 0, F.lit(0.0)).otherwise(forecast)


def forecast_columns(
    daily: DataFrame, keys: Sequence[str] = ("product_id",), window: int = DEFAULT_WINDOW
) -> DataFrame:
    """All four forecasts per ``keys`` group from its daily sums ``y``."""
    _check_window(window)
    newest_first = Window.partitionBy(*keys).orderBy(F.col("sale_date").desc())
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = daily.select(
        *keys,
        "y",
        F.row_number().over(newest_first).alias("r"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    n = F.col("n")
    r = F.col("r")
    y = F.col("y")
    k = F.least(n, F.lit(window))
    stats = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean"),
        F.avg(F.when(r <= window, y)).alias("last_mean"),
        F.sum(F.when(r <= k, (k - r + 1) * y)).alias("weighted_sum"),
        F.sum((n - r) * y).alias("sum_xy"),
        F.sum(y).alias("sum_y"),
        F.max(F.when(r == 1, y)).alias("only_y"),
    )
    n = F.col("n")
    k = F.least(n, F.lit(window))
    rolling = F.when(n >= window, F.col("last_mean"))
    weighted = F.col("weighted_sum") / (k * (k + 1) / 2)
    slope_form = (6 * F.col("sum_xy") - 2 * (n - 1) * F.col("sum_y")) / (n * (n - 1))
    trend = F.when(n == 1, F.col("only_y")).otherwise(slope_form)
    return stats.select(
        *keys,
        _clamp(F.col("mean")).alias("forecast_mean"),
        _clamp(rolling).alias("forecast_rolling"),
        _clamp(weighted).alias("forecast_weighted"),
        _clamp(trend).alias("forecast_trend"),
    )


def _check_window(window: int) -> None:
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be a positive integer, got {window!r}")


def _check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown forecast method {method!r}; expected one of {METHODS}")


def forecast_all_methods(
    sales: DataFrame,
    days: int = 60,
    window: int = DEFAULT_WINDOW,
    anchor: Column | dt.date | str | None = None,
) -> DataFrame:
    """The four forecasts of every product side by side, from one pass."""
    daily = daily_quantities(trailing_sales(sales, days, anchor))
    return forecast_columns(daily, ("product_id",), window)


def demand_forecast(
    sales: DataFrame,
    days: int = DEFAULT_DAYS,
    method: str = "mean",
    window: int = DEFAULT_WINDOW,
    anchor: Column | dt.date | str | None = None,
) -> DataFrame:
    """One daily-demand forecast per product by ``method``.

    Products without sales in the window get no row.  Columns:
    ``product_id, forecast``.
    """
    _check_method(method)
    _check_window(window)
    every = forecast_all_methods(sales, days, window, anchor)
    return every.select("product_id", F.col(f"forecast_{method}").alias("forecast"))


def feed_daily_demand(sales_rows: DataFrame) -> DataFrame:
    """Daily quantity, amount and line count per product from loaded sales rows.

    One product-day may span many lines and files; ids are compared as loaded.
    """
    return sales_rows.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
    )
