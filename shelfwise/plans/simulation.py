"""Running a replenishment setting over past weeks, with the stock carried along.

A backtest of single plans takes the stock of each week as it was.  Here the
stock of a week is what the setting's own earlier orders left, so weeks depend
on each other.  Everything else a week needs (forecasts, safety stock, sales)
does not, and comes from one pass over the daily sales.  A product's weeks, 26
by default, then stand in one array, and a fold over it carries the stock
through them for each setting, inside Spark's own expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.forecast import METHODS, daily_quantities, forecast_columns
from shelfwise.operators.packs import fit_columns, pack_steps, usable_packs
from shelfwise.operators.plan import DEFAULT_MIN_UNITS
from shelfwise.operators.safety import safety_stock_at
from shelfwise.operators.stock import stock_extracts_at
from shelfwise.plans.backtest import sale_dates, tagged_sales, weekly_origins
from shelfwise.plans.runs import DEFAULT_PAIRS

DEFAULT_WEEKS = 26
WEEK_DAYS = 7


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _ordered(stock: Column, week: Column, min_units: float) -> Column:
    """The units that the plan of ``week`` orders with this stock."""
    forecast = F.coalesce(F.get(week["forecasts"], F.col("method_no")), F.lit(0.0))
    short = (forecast * F.col("coverage_days") + week["safety"]) - stock

    def placed(need: Column) -> Column:
        pack = fit_columns(need, F.col("steps"))
        return _bind(pack["pack_count"] * pack["pack_size"], lambda units: F.when(units >= min_units, units).otherwise(0.0))

    need = F.when(short > 0, F.ceil(short)).otherwise(F.lit(0)).cast("bigint")
    return F.when(week["planned"], _bind(need, placed)).otherwise(0.0)


def _after(state: Column, week: Column, min_units: float) -> Column:
    """The state after a week: its order arrives at once, then its sales leave the stock."""

    def closed(ordered: Column) -> Column:
        left = (state["stock"] + ordered) - week["sold"]
        closing = F.round(F.greatest(left, F.lit(0.0)), 6)
        return F.struct(
            closing.alias("stock"),
            (state["ordered"] + ordered).alias("ordered"),
            (state["sold"] + F.round(week["sold"], 6)).alias("sold"),
            (state["lost"] + F.round(F.greatest(-left, F.lit(0.0)), 6)).alias("lost"),
            (state["held"] + closing).alias("held"),
        )

    return _bind(_ordered(state["stock"], week, min_units), closed)


def _weeks(sales: DataFrame, dates: Sequence[dt.date], origins: Sequence[dt.date], days: int, window: int, safety_days: float) -> DataFrame:
    """Each product's weeks in order, with what its plans and sales were; products never forecast have no row."""
    keys = ["origin", "product_id"]
    tagged = tagged_sales(daily_quantities(sales), dates, origins, days, WEEK_DAYS)
    forecasts = forecast_columns(tagged.where("sale_date <= origin"), keys, window).select(
        *keys, F.lit(True).alias("planned"), F.array(*[f"forecast_{m}" for m in METHODS]).alias("forecasts")
    )
    sold = tagged.where("sale_date > origin").groupBy(*keys).agg(F.sum("y").alias("sold"))
    safety = safety_stock_at(sales, origins, safety_days=safety_days)
    week = F.struct(
        "origin",
        F.coalesce("planned", F.lit(False)).alias("planned"),
        "forecasts",
        F.coalesce("min_stock", F.lit(0.0)).alias("safety"),
        F.coalesce("sold", F.lit(0.0)).alias("sold"),
    )
    return (
        forecasts.join(sold, keys, "full")
        .join(safety, keys, "left")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(week)).alias("weeks"), F.bool_or(F.coalesce("planned", F.lit(False))).alias("ever_planned"))
        .where("ever_planned")
        .select("product_id", "weeks")
    )


def _idle(origin: Column) -> Column:
    return F.struct(
        origin.alias("origin"),
        F.lit(False).alias("planned"),
        F.lit(None).cast("array<double>").alias("forecasts"),
        F.lit(0.0).alias("safety"),
        F.lit(0.0).alias("sold"),
    )


def replenishment_simulation(
    sales: DataFrame,
    ledger: DataFrame,
    catalog: DataFrame,
    packaging: DataFrame,
    pairs: Sequence[tuple[str, int]] = DEFAULT_PAIRS,
    origins: Sequence[dt.date] | None = None,
    days: int = 60,
    window: int = 7,
    safety_days: float = 2,
    min_units: float = DEFAULT_MIN_UNITS,
) -> DataFrame:
    """What every (method, coverage) pair would have ordered, sold out of and held.

    A product starts with its stock at the end of the first origin, at least
    0.  At each origin (by default the last 26 weeks) it gets the order of that
    day's plan for its simulated stock, or none if it had no sales in the
    forecast window; a forecast that is NULL counts 0, as in the report.  Then
    the sales of the following week leave the stock, and what it lacks is lost.
    A week without stock movements keeps its stock, which counts in
    ``mean_stock`` like any other.
    """
    dates = sale_dates(sales)
    chosen = sorted(set(weekly_origins(dates, DEFAULT_WEEKS, WEEK_DAYS) if origins is None else origins))
    weeks = _weeks(sales, dates, chosen, days, window, safety_days)
    # A product without a row in a week neither orders nor sells: it only keeps its stock.
    every = F.array(*[F.lit(origin) for origin in chosen]).cast("array<date>")
    whole = F.transform(every, lambda origin: F.coalesce(F.get(F.filter("weeks", lambda w: w["origin"] == origin), 0), _idle(origin)))
    opening = (
        stock_extracts_at(ledger, catalog, chosen[:1]).groupBy("product_id").agg(F.sum("current_stock").alias("opening"))
    )
    settings = F.array(*[
        F.struct(F.lit(m).alias("method"), F.lit(c).alias("coverage_days"), F.lit(METHODS.index(m)).alias("method_no"))
        for m, c in dict.fromkeys(pairs)
    ])
    start = F.struct(
        F.greatest(F.coalesce("opening", F.lit(0.0)), F.lit(0.0)).alias("stock"),
        *[F.lit(0.0).alias(name) for name in ("ordered", "sold", "lost", "held")],
    )
    return (
        weeks.withColumn("weeks", whole)
        .join(opening, "product_id", "left")
        .join(pack_steps(usable_packs(packaging)), "product_id", "left")
        .select("*", F.inline(settings))
        .withColumn("end", F.aggregate("weeks", start, lambda state, week: _after(state, week, min_units)))
        .select(
            "method",
            "coverage_days",
            "product_id",
            *[F.round(f"end.{name}", 6).alias(name) for name in ("ordered", "sold", "lost")],
            (F.col("end.held") / max(len(chosen), 1)).alias("mean_stock"),
        )
    )
