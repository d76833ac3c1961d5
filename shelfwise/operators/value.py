"""What products earn, what their stock is worth, and which of them matter most.

Costs come from the valid purchases.  They are reduced to one row per product
and purchase date before any window sees them, as sales are to one per sale
date, so a window holds at most the days of the calendar for a product however
many invoices it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ledger_round
from shelfwise.operators.forecast import trailing_sales

DEFAULT_CLASS_DAYS = 365
DEFAULT_A_SHARE = 0.8
DEFAULT_B_SHARE = 0.95


def _magnitude(amount: Column) -> Column:
    """A number that never falls as a positive amount of cents grows: its count of digits and first three digits."""
    digits = (amount * 100).cast("decimal(30,0)").cast("string")
    return F.length(digits) * 1000 + F.rpad(F.substring(digits, 1, 3), 3, "0").cast("int")


def _sum_above(amounts: DataFrame) -> DataFrame:
    """Each distinct amount with the exact sum of all higher ones.

    Amounts are first summed by magnitude.  One task ranks the magnitudes, of
    which there are at most 27,000 whatever the input; the amounts within
    each are then ranked apart.
    """
    levels = amounts.groupBy("revenue").agg(F.sum("revenue").alias("together")).withColumn("magnitude", _magnitude(F.col("revenue")))
    higher = Window.orderBy(F.col("magnitude").desc()).rowsBetween(Window.unboundedPreceding, -1)
    by_magnitude = levels.groupBy("magnitude").agg(F.sum("together").alias("subtotal"))
    above = by_magnitude.select("magnitude", F.sum("subtotal").over(higher).alias("above"))
    within = Window.partitionBy("magnitude").orderBy(F.col("revenue").desc()).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        levels.withColumn("within", F.sum("together").over(within))
        .join(above, "magnitude")
        .select("revenue", (F.coalesce("above", zero) + F.coalesce("within", zero)).alias("before"))
    )


def abc_classes(
    sales: DataFrame, days: int = DEFAULT_CLASS_DAYS, a_share: float = DEFAULT_A_SHARE, b_share: float = DEFAULT_B_SHARE
) -> DataFrame:
    """Products classed by their share of the revenue of the last ``days`` days.

    With products in falling order of revenue, those that begin below
    ``a_share`` of the total are A, below ``b_share`` B, the rest C.  Equal
    revenues share a class.  Products that earned nothing are C and take no
    part in the total.
    """
    revenue = trailing_sales(sales, days).groupBy("product_id").agg(
        F.round(F.sum("total_amount"), 2).cast("decimal(28,2)").alias("revenue")
    )
    earning = revenue.where("revenue > 0")
    total = earning.select(F.sum("revenue").cast("double")).scalar()
    before = F.when(F.col("revenue") > 0, F.col("before").cast("double") / total).when(total > 0, 1.0).otherwise(0.0)
    return (
        revenue.join(_sum_above(earning), "revenue", "left")
        .select(
            "product_id",
            F.col("revenue").cast("double").alias("revenue"),
            F.when(F.col("revenue") > 0, F.col("revenue").cast("double") / total).otherwise(0.0).alias("share"),
            before.alias("share_before"),
        )
        .withColumn(
            "class",
            F.when(F.col("revenue") <= 0, "C")
            .when(F.col("share_before") < a_share, "A")
            .when(F.col("share_before") < b_share, "B")
            .otherwise("C"),
        )
    )


def product_margins(sales: DataFrame, priced: DataFrame) -> DataFrame:
    """Monthly quantity, revenue, cost and margin of every product sold.

    ``priced`` holds purchases with their unit cost.  A day's sales cost what
    the product's latest purchase up to that day did, the lowest cost if it
    was bought several times on that date.  Sales before the first purchase
    are counted as uncosted and stay out of cost and margin.
    """
    costs = (
        priced.where(F.col("unit_cost").isNotNull())
        .groupBy("product_id", F.col("purchase_date").alias("date"))
        .agg(F.min("unit_cost").alias("unit_cost"))
    )
    sold = sales.select("product_id", F.col("sale_date").alias("date"), "quantity", "total_amount", F.lit(True).alias("sold"))
    # A range frame takes in purchases of the same date.
    so_far = Window.partitionBy("product_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    costed = (
        sold.unionByName(costs, allowMissingColumns=True)
        .withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far))
        .where("sold")
        .withColumn("cost", F.col("quantity") * F.col("unit_cost"))
    )
    return costed.groupBy("product_id", F.trunc("date", "month").alias("month")).agg(
        F.round(F.sum("quantity"), 6).alias("quantity"),
        F.round(F.sum("total_amount"), 6).alias("revenue"),
        F.count_if(F.col("unit_cost").isNull()).alias("uncosted_days"),
        F.round(F.sum("cost"), 6).alias("cost"),
        F.round(F.sum(F.when(F.col("cost").isNotNull(), F.col("total_amount"))) - F.sum("cost"), 6).alias("margin"),
    )


def stock_value(stock: DataFrame, priced: DataFrame) -> DataFrame:
    """What the stock on hand cost, its units being the ones bought last.

    The purchases of a date form one lot.  Lots are taken from the newest back
    until they hold the stock, the last of them in part.  ``covered`` is
    the number of units found; stock that no purchase explains has no value.
    """
    on_hand = stock.groupBy("product_id").agg(F.sum(ledger_round(F.col("current_stock"))).alias("stock")).where("stock > 0")
    lots = (
        priced.where(F.col("total_amount").isNotNull())
        .groupBy("product_id", "purchase_date")
        .agg(F.sum(ledger_round(F.col("quantity_purchased"))).alias("units"), F.sum("total_amount").alias("amount"))
        .where("units > 0")
    )
    newer = Window.partitionBy("product_id").orderBy(F.col("purchase_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("stock") - F.coalesce(F.sum("units").over(newer), F.lit(0).cast("decimal(38,2)"))
    used = (
        on_hand.join(lots, "product_id", "left")
        .withColumn("left", left)
        .where("left > 0")
        .withColumn("used", F.when(F.col("units") <= F.col("left"), F.col("units")).when(F.col("units").isNotNull(), F.col("left")))
    )
    part = F.col("used").cast("double") / F.col("units").cast("double")
    return used.groupBy("product_id").agg(
        F.first("stock").cast("double").alias("stock"),
        F.coalesce(F.sum("used").cast("double"), F.lit(0.0)).alias("covered"),
        F.sum(F.col("amount") * part).alias("stock_value"),
        F.min(F.when(F.col("units").isNotNull(), F.col("purchase_date"))).alias("oldest_purchase"),
    )
