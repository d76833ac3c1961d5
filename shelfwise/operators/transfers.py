"""Stock that one site can spare and the other lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.forecast import daily_quantities, forecast_columns, trailing_sales
from shelfwise.operators.plan import DEFAULT_COVERAGE_DAYS
from shelfwise.operators.stock import DEFAULT_SITES, site_outflows, site_stock

DEFAULT_DEMAND_DAYS = 60


def site_transfers(
    ledger: DataFrame,
    catalog: DataFrame,
    sites: Sequence[tuple[str, str]] = DEFAULT_SITES,
    days: int = DEFAULT_DEMAND_DAYS,
    coverage_days: int = DEFAULT_COVERAGE_DAYS,
) -> DataFrame:
    """Whole units to move between two sites before buying any.

    Invoices name no site, so a site's demand is what leaves its warehouse: the
    mean of its days with outflow in the last ``days`` days, up to the latest
    outflow of either site.  A site's balance is its stock less the demand of
    ``coverage_days``.  A product has a row if it is stocked at both sites, one
    balance is positive, the other negative, and at least one unit can move.
    """
    if len(sites) != 2:
        raise ValueError(f"transfers need two sites, got {len(sites)}")
    keys = ["site_id", "product_id"]
    outflows = site_outflows(ledger, catalog, sites).withColumnRenamed("moved_on", "sale_date")
    demand = forecast_columns(daily_quantities(trailing_sales(outflows, days), keys), keys)
    stock = site_stock(ledger, catalog, sites).select(*keys, "current_stock")
    balances = stock.join(demand, keys, "left").withColumn(
        "balance", F.col("current_stock") - F.coalesce("forecast_mean", F.lit(0.0)) * coverage_days
    )
    (first, _), (second, _) = sites
    at_sites = balances.groupBy("product_id").agg(
        *[F.max(F.when(F.col("site_id") == site, F.col("balance"))).alias(name) for site, name in ((first, "one"), (second, "other"))]
    )
    spare = F.col("one") > 0
    return (
        at_sites.where((spare & (F.col("other") < 0)) | ((F.col("one") < 0) & (F.col("other") > 0)))
        .select(
            "product_id",
            F.when(spare, first).otherwise(second).alias("from_site"),
            F.when(spare, second).otherwise(first).alias("to_site"),
            F.greatest("one", "other").alias("surplus"),
            (-F.least("one", "other")).alias("shortage"),
        )
        .withColumn("units", F.floor(F.least("surplus", "shortage")))
        .where("units >= 1")
    )
