"""One demand model for all products, trained on their weekly sales.

Sales are summed into the weeks that end on the latest sale date and on every
seventh day before it.  A product's next week is predicted from its average
weekly sales over several trailing spans.  How much each span counts is learned
by ridge regression from all products together: Spark sums the products of the
features, and the driver solves a system of as many equations as there are
spans, whatever the number of products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.forecast import latest_date

#: Weeks whose average weekly sales predict the next week.
SPANS = (1, 2, 4, 8, 13, 26)
#: What the spans count before anything is learned: the last eight weeks alone.
PRIOR = (0.0, 0.0, 0.0, 1.0, 0.0, 0.0)
HELD_OUT_WEEKS = 12
TRAINING_WEEKS = 52
RIDGE = 0.01


def weekly_features(sales: DataFrame, weeks: int) -> DataFrame:
    """One row per product and week back from the latest sale, for the last ``weeks`` weeks since its first sale.

    ``f0, f1, ...`` are the average weekly sales of each span up to the end of the week, ``next`` the quantity
    sold in the week after, NULL for the latest.  Weeks without sales count 0.
    """
    back = F.floor(F.datediff(latest_date(sales), "sale_date") / 7).cast("int")
    sold = sales.groupBy("product_id", back.alias("week")).agg(F.sum("quantity").alias("sold"))
    depth = weeks + max(SPANS) - 1
    since = sales.groupBy("product_id").agg(F.max(back).alias("first_week"))
    grid = since.select("product_id", "first_week", F.explode(F.sequence(F.lit(0), F.least("first_week", F.lit(depth - 1)))).alias("week"))
    in_order = Window.partitionBy("product_id").orderBy(F.col("week").desc())
    # Weeks before the first sale count 0 too, so sums are divided by the whole span.
    averages = [F.sum("sold").over(in_order.rowsBetween(1 - span, 0)) / span for span in SPANS]
    return (
        grid.join(sold, ["product_id", "week"], "left")
        .withColumn("sold", F.coalesce("sold", F.lit(0.0)))
        .select("product_id", "week", F.lead("sold").over(in_order).alias("next"), *[a.alias(f"f{i}") for i, a in enumerate(averages)])
        .where(F.col("week") < weeks)
    )


def fit_weights(examples: DataFrame, ridge: float = RIDGE) -> list[float]:
    """How much each span counts, by least squares over ``examples``, drawn towards :data:`PRIOR`.

    A product's errors grow with its sales, so examples weigh less the more the product sells.  Without
    examples the prior remains.
    """
    features = [F.col(f"f{i}") for i in range(len(SPANS))]
    weight = 1 / (1 + F.abs(features[-2]))
    residual = F.col("next") - sum(p * f for p, f in zip(PRIOR, features) if p)
    sums = [F.sum(weight * a * b) for a in features for b in [*features, residual]]
    found = np.array([x or 0.0 for x in examples.select(*sums).first()]).reshape(len(SPANS), len(SPANS) + 1)
    gram, target = found[:, :-1], found[:, -1]
    scale = ridge * max(float(np.trace(gram)) / len(SPANS), 1e-9)
    return (np.array(PRIOR) + np.linalg.solve(gram + scale * np.eye(len(SPANS)), target)).tolist()


def _predicted(weights: list[float]) -> Column:
    return F.greatest(sum(w * F.col(f"f{i}") for i, w in enumerate(weights)), F.lit(0.0))


def model_forecast(sales: DataFrame, held_out_weeks: int = HELD_OUT_WEEKS, training_weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Daily demand of every product for the week after the latest sale and after each of the held-out weeks before.

    The model learns from the ``training_weeks`` weeks before the held-out ones, so every ``actual`` is of a
    week that it has not seen.  A product has a row from its first sale on; ``actual`` is NULL where the week
    lies ahead.
    """
    features = weekly_features(sales, held_out_weeks + 1 + training_weeks)
    weights = fit_weights(features.where(F.col("week") > held_out_weeks))
    return features.where(F.col("week") <= held_out_weeks).select(
        F.date_sub(latest_date(sales), F.col("week") * 7).alias("origin"),
        "product_id",
        (_predicted(weights) / 7).alias("forecast"),
        F.round("next", 6).alias("actual"),
    )
