"""Top-1 per group as an aggregate.

A ``row_number() == 1`` window sorts every row of a group in one task, so a
product holding a third of all rows would sit on one executor.  ``first_by``
instead takes the minimum of a struct whose leading fields encode the sort
order; ``min`` is partially aggregated before the shuffle, so each map task
sends at most one row per group and hot keys cost nothing extra.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER_PREFIX = "_k"


def asc_key(col: Column | str) -> list[Column]:
    """Sort key parts for ascending order with NULLs last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def desc_key(col: Column | str) -> list[Column]:
    """Sort key parts for descending order with NULLs last.

    Works for numbers and dates (dates are turned into day numbers).
    """
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), -c]


def desc_date_key(col: Column | str) -> list[Column]:
    """Descending key for a DATE column, NULLs last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), -F.unix_date(c)]


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    alias: str = "_first",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep, per ``keys`` group, the payload of the row that sorts first.

    ``order`` is a flat list of key parts (from :func:`asc_key`,
    :func:`desc_key`, :func:`desc_date_key`).  Rows tied on the whole order
    are settled by the payload values themselves, so the result is
    deterministic.  ``extra`` adds further aggregates of the same groups.
    """
    fields = [part.alias(f"{_ORDER_PREFIX}{i}") for i, part in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    extra = extra or {}
    aggs = [F.min(F.struct(*fields)).alias(alias), *[c.alias(n) for n, c in extra.items()]]
    best = df.groupBy(*keys).agg(*aggs)
    return best.select(
        *keys, *[F.col(f"{alias}.{p}").alias(p) for p in payload], *extra.keys()
    )
