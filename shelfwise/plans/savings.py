"""Replaying the supplier choice before every past purchase.

On any day the choice depends on the purchases before it: on the latest of all
(the anchor) and, for each supplier of the product, on its latest purchase
within the recent days.  So each purchase is a supplier's current price on the
purchase days that follow it, until the supplier's next purchase or until it is
no longer recent.  Spread over these few days, the cheapest price of a day is a
plain aggregation, and no purchase is compared with all others.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import asc_key, first_by
from shelfwise.operators.suppliers import DEFAULT_RECENT_DAYS, purchase_unit_costs


def _current_on(dates: Sequence[dt.date], recent_days: int) -> list[tuple[dt.date, list[dt.date]]]:
    """Each purchase date with the later ones on which a purchase of that date is still recent.

    The last of them is the first one after the recent days: only the purchases before it set its anchor.
    """
    ends = [bisect_right(dates, date + dt.timedelta(recent_days)) for date in dates]
    return [(date, list(dates[i + 1 : end + 1])) for i, (date, end) in enumerate(zip(dates, ends))]


def purchase_savings(purchases: DataFrame, recent_days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """What every purchase would have saved at the supplier suggested on the day before.

    One row per valid purchase, repeats kept.  ``best_supplier`` and
    ``best_cost`` are what :func:`shelfwise.operators.suppliers.best_supplier`
    gives for the purchases of earlier dates, NULL for a product's first.
    ``saving`` is 0 when the suggestion was dearer.
    """
    priced = purchase_unit_costs(purchases)
    prices = priced.groupBy("product_id", "supplier_name", "purchase_date").agg(F.min("unit_cost").alias("unit_cost"))
    # One date for each day of the calendar at most.
    dates = sorted(row.purchase_date for row in priced.select("purchase_date").distinct().collect())
    current_on = priced.sparkSession.createDataFrame(
        _current_on(dates, recent_days), "purchase_date DATE, days ARRAY<DATE>"
    )
    by_supplier = Window.partitionBy("product_id", "supplier_name").orderBy("purchase_date")
    current = (
        prices.withColumn("next_date", F.lead("purchase_date").over(by_supplier))
        .join(F.broadcast(current_on), "purchase_date")
        .withColumn("days", F.filter("days", lambda day: F.col("next_date").isNull() | (day <= F.col("next_date"))))
        .select("product_id", "supplier_name", "unit_cost", F.explode("days").alias("purchase_date"))
    )
    choice = ["supplier_name", "unit_cost"]
    cheapest_first = [*asc_key("unit_cost"), *asc_key("supplier_name")]
    day = ["product_id", "purchase_date"]
    recent = first_by(current, day, cheapest_first, choice).select(*day, F.struct(*choice).alias("recent"))
    own_days = first_by(prices, day, cheapest_first, choice)
    before = F.lag(F.struct(*choice)).over(Window.partitionBy("product_id").orderBy("purchase_date"))
    suggested = (
        own_days.select(*day, before.alias("latest"))
        .join(recent, day, "left")
        .select(*day, F.coalesce("recent", "latest").alias("best"))
    )
    saving = F.round((F.col("unit_cost") - F.col("best_cost")) * F.col("quantity_purchased"), 6)
    return (
        priced.join(suggested, day)
        .select(
            "purchase_date", "product_id", "supplier_name", "quantity_purchased", "unit_cost",
            F.col("best.supplier_name").alias("best_supplier"),
            F.col("best.unit_cost").alias("best_cost"),
        )
        .withColumn("saving", F.when(saving < 0, 0.0).otherwise(saving))
    )
