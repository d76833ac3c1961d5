"""Safety stock from recent sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MONTHS = 2
DEFAULT_SAFETY_DAYS = 3


def as_of_date(as_of: Column | dt.date | str | None) -> Column:
    """The planning date as a column; today when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def safety_stock(
    sales: DataFrame,
    as_of: Column | dt.date | str | None = None,
    months: int = DEFAULT_MONTHS,
    safety_days: float = DEFAULT_SAFETY_DAYS,
) -> DataFrame:
    """Average sale quantity per row in the recent months, times ``safety_days``.

    A row counts when its ``sale_date`` is strictly after the same day of
    the month ``months`` before ``as_of`` (that month's last day when it is
    shorter); there is no upper bound.  The mean is per input row, which is
    a daily mean when the input holds one row per product and day.
    """
    cutoff = F.add_months(as_of_date(as_of), -months)
    return (
        sales.where(F.col("sale_date") > cutoff)
        .groupBy("product_id")
        .agg((F.avg("quantity") * F.lit(float(safety_days))).alias("min_stock"))
    )


def safety_stock_at(
    sales: DataFrame, dates: Sequence[dt.date], months: int = DEFAULT_MONTHS, safety_days: float = DEFAULT_SAFETY_DAYS
) -> DataFrame:
    """The safety stock as of each of ``dates``, from the sales up to that day, with the date as ``origin``."""
    origins = F.array(*[F.lit(date) for date in dates]).cast("array<date>")
    sold = F.col("sale_date")
    counted = F.filter(origins, lambda o: (sold > F.add_months(o, -months)) & (sold <= o))
    return (
        sales.select("product_id", "quantity", F.explode(counted).alias("origin"))
        .groupBy("origin", "product_id")
        .agg((F.avg("quantity") * F.lit(float(safety_days))).alias("min_stock"))
    )
