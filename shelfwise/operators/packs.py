"""Orderable packs and fitting a unit need to one of them.

For a need of ``q`` units and a product's usable packs sorted by size (then
name, NULL first):

* no usable pack, or ``q <= 0``: ``q`` loose units (``UND``, size 1);
* ``q`` equals a size: 1 of the first pack of that size;
* ``q`` is below the smallest size: 1 of the first pack;
* otherwise, with ``s`` the largest size below ``q``: ``round(q / s)``
  (half to even) of the last pack of size ``s``.  An order can therefore
  fall short of the need (30 units in packs of 12 gives 2).

Fitting uses a per-product ladder of distinct sizes, each with the first and
last pack name of that size, built by two aggregations that collapse
repeated pack rows before anything is collected.  The fit itself is a
handful of higher-order array expressions on the row, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_EXCLUDED_TEXT = "neg"
LOOSE_LABEL = "UND"


def usable_packs(packaging: DataFrame, excluded_text: str = DEFAULT_EXCLUDED_TEXT) -> DataFrame:
    """Packs with a positive size whose name is NULL or does not contain
    ``excluded_text`` in any letter case (a substring match, so 'NEGRO X12'
    is excluded too).  Repeated rows are kept."""
    name = F.col("name")
    allowed = name.isNull() | ~F.lower(name).contains(excluded_text.lower())
    positive = F.col("unit_conversion").isNotNull() & (F.col("unit_conversion") > 0)
    return packaging.where(positive & allowed)


def pack_ladder(usable: DataFrame) -> DataFrame:
    """Each product's usable packs as one list of (size, name), sorted by
    size and then name with a NULL name first; repeats included."""
    pack = F.struct(F.col("unit_conversion").alias("size"), F.col("name").alias("name"))
    return usable.groupBy("product_id").agg(F.sort_array(F.collect_list(pack)).alias("packs"))


def pack_steps(usable: DataFrame) -> DataFrame:
    """Per product, its distinct pack sizes in ascending order, each with the
    first and the last pack name of that size in ladder order."""
    named = F.struct(F.col("name").isNotNull().alias("has_name"), F.col("name").alias("name"))
    by_size = usable.groupBy("product_id", "unit_conversion").agg(
        F.min(named).alias("lo"), F.max(named).alias("hi")
    )
    step = F.struct(
        F.col("unit_conversion").alias("size"),
        F.col("lo.name").alias("first_name"),
        F.col("hi.name").alias("last_name"),
    )
    return by_size.groupBy("product_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))


def fit_columns(need: Column, steps: Column, loose_label: str = LOOSE_LABEL) -> dict[str, Column]:
    """Pack count, name and size for ``need`` units on a product's ``steps``."""
    equal = F.get(F.filter(steps, lambda p: p["size"] == need), 0)
    below = F.try_element_at(F.filter(steps, lambda p: p["size"] < need), F.lit(-1))
    first = F.get(steps, 0)
    loose = steps.isNull() | (F.size(steps) == 0) | (need <= 0)
    count = (
        F.when(loose, need)
        .when(equal.isNotNull() | below.isNull(), F.lit(1))
        .otherwise(F.rint(need / below["size"]))
    )
    name = (
        F.when(loose, F.lit(loose_label))
        .when(equal.isNotNull(), equal["first_name"])
        .when(below.isNull(), first["first_name"])
        .otherwise(below["last_name"])
    )
    size = (
        F.when(loose, F.lit(1.0))
        .when(equal.isNotNull(), equal["size"])
        .when(below.isNull(), first["size"])
        .otherwise(below["size"])
    )
    return {
        "pack_count": count.cast("bigint"),
        "pack_name": name,
        "pack_size": size.cast("double"),
    }


def with_fitted_packs(
    needs: DataFrame,
    packaging: DataFrame,
    excluded_text: str = DEFAULT_EXCLUDED_TEXT,
    loose_label: str = LOOSE_LABEL,
) -> DataFrame:
    """Add ``pack_count, pack_name, pack_size`` to rows holding ``product_id, need``."""
    steps = pack_steps(usable_packs(packaging, excluded_text))
    joined = needs.join(steps, "product_id", "left")
    fitted = fit_columns(F.col("need"), F.col("steps"), loose_label)
    return joined.withColumns(fitted).drop("steps")


def fit_packs(
    needs: DataFrame,
    packaging: DataFrame,
    excluded_text: str = DEFAULT_EXCLUDED_TEXT,
    loose_label: str = LOOSE_LABEL,
) -> DataFrame:
    """One fitted order per distinct (product_id, need) pair."""
    pairs = needs.select("product_id", "need").distinct()
    fitted = with_fitted_packs(pairs, packaging, excluded_text, loose_label)
    return fitted.select("product_id", "need", "pack_count", "pack_name", "pack_size")
