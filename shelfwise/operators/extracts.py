"""Extracts of the operational tables into the planner's inputs.

The planner takes four tables: daily sales, distinct purchases, stock with
catalog fields, and packs.  These functions build the first two and the
packs from the invoice headers and lines, the catalog of one site and the
supplier list, and also expose the joined lines and the lines the joins
lose, for auditing.

Catalog and supplier lookups are applied as semi joins after the sales have
been summed per product and day where the result allows it, so the largest
table (invoice lines) is shuffled once, on invoice id, and a product that
holds a large share of all lines is pre-aggregated on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import pad_id

DEFAULT_SITE = "A"
DEFAULT_PURCHASES_SINCE = dt.date(2023, 1, 1)
SUPPLIER_NAME_WIDTH = 25


def listed_products(catalog: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Ids listed in the catalog of ``site``, voided or not."""
    return catalog.where(F.col("site_id") == site).select("product_id").distinct()


def _is_valid_header() -> Column:
    # A filter drops NULL; the plain comparison reaches the scan.
    return F.col("voided") == 0


# -- sales --------------------------------------------------------------------


def sales_lines_join(
    lines: DataFrame, invoices: DataFrame, catalog: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Invoice lines with their header's issue time and void flag, limited to
    products listed at ``site``.  No void or date filter is applied."""
    headers = invoices.select("invoice_id", "issued_at", "voided")
    joined = lines.join(headers, "invoice_id", "inner").join(
        listed_products(catalog, site), "product_id", "left_semi"
    )
    return joined.select(
        "line_id", "invoice_id", "product_id", "issued_at", "voided", "quantity", "amount"
    )


def orphan_sales_lines(
    lines: DataFrame, invoices: DataFrame, catalog: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Invoice lines the sales join cannot place: ``no_invoice`` when the
    header is missing, else ``no_product`` when the product is not listed."""
    headers = invoices.select("invoice_id", F.lit(True).alias("_has_header")).distinct()
    listed = listed_products(catalog, site).withColumn("_listed", F.lit(True))
    tagged = lines.join(headers, "invoice_id", "left").join(listed, "product_id", "left")
    reason = F.when(F.col("_has_header").isNull(), F.lit("no_invoice")).when(
        F.col("_listed").isNull(), F.lit("no_product")
    )
    return tagged.select("line_id", "invoice_id", "product_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def sales_extract(
    lines: DataFrame, invoices: DataFrame, catalog: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Daily quantity and amount sold per product from valid invoices.

    A line counts when its header has ``voided = 0`` and an issue time, and
    its product is listed at ``site`` (voided products included).  Lines are
    summed per product and calendar day; negative and zero quantities net
    into the sums and a day whose quantity or amount sum is NULL is dropped.
    Ids are zero-padded to ten characters.
    """
    headers = invoices.where(_is_valid_header() & F.col("issued_at").isNotNull()).select(
        "invoice_id", F.to_date("issued_at").alias("sale_date")
    )
    by_raw_id = (
        lines.select("invoice_id", "product_id", "quantity", "amount")
        .join(headers, "invoice_id", "inner")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("total_amount"))
        .join(listed_products(catalog, site), "product_id", "left_semi")
    )
    # Ids that differ only by padding merge into one product-day.
    daily = by_raw_id.groupBy(pad_id(F.col("product_id")).alias("product_id"), "sale_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("total_amount")
    )
    return daily.where(F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()).select(
        "product_id", "sale_date", "quantity", "total_amount"
    )


# -- purchases ----------------------------------------------------------------


def purchase_lines_join(
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Supplier invoice lines with header, supplier and a listed product.

    No void, date or distinct step: repeated lines stay repeated.
    """
    headers = invoices.select("invoice_id", "issued_at", "voided", "supplier_id")
    suppliers = creditors.select("supplier_id", "supplier_name")
    joined = (
        lines.join(headers, "invoice_id", "inner")
        .join(suppliers, "supplier_id", "inner")
        .join(listed_products(catalog, site), "product_id", "left_semi")
    )
    return joined.select(
        "invoice_id",
        "issued_at",
        "voided",
        "supplier_id",
        "supplier_name",
        "product_id",
        "quantity",
        "amount",
    )


def orphan_purchase_lines(
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Supplier invoice lines lost by the purchase join, with the reason:
    ``no_invoice``, else ``no_supplier``, else ``no_product``."""
    known_suppliers = creditors.select("supplier_id", F.lit(True).alias("_known")).distinct()
    headers = invoices.select("invoice_id", "supplier_id").join(
        known_suppliers, "supplier_id", "left"
    ).select("invoice_id", F.lit(True).alias("_has_header"), "_known")
    listed = listed_products(catalog, site).withColumn("_listed", F.lit(True))
    tagged = lines.join(headers, "invoice_id", "left").join(listed, "product_id", "left")
    reason = (
        F.when(F.col("_has_header").isNull(), F.lit("no_invoice"))
        .when(F.col("_known").isNull(), F.lit("no_supplier"))
        .when(F.col("_listed").isNull(), F.lit("no_product"))
    )
    return tagged.select(
        "invoice_id", "product_id", "quantity", "amount", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def purchases_extract_full_names(
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    site: str = DEFAULT_SITE,
    purchases_since: dt.date | str = DEFAULT_PURCHASES_SINCE,
) -> DataFrame:
    """Distinct valid purchase lines with full supplier names.

    A line counts when its header has ``voided = 0`` and was issued on or
    after ``purchases_since``, its supplier is known and its product is
    listed at ``site``.  Identical (date, product, supplier name, quantity,
    amount) tuples collapse into one row and are not summed.
    """
    since = F.to_timestamp(F.lit(str(purchases_since))).cast("timestamp_ntz")
    headers = invoices.where(_is_valid_header() & (F.col("issued_at") >= since)).select(
        "invoice_id", "supplier_id", F.to_date("issued_at").alias("purchase_date")
    )
    joined = (
        lines.join(headers, "invoice_id", "inner")
        .join(creditors.select("supplier_id", "supplier_name"), "supplier_id", "inner")
        .join(listed_products(catalog, site), "product_id", "left_semi")
    )
    return joined.select(
        "purchase_date",
        pad_id(F.col("product_id")).alias("product_id"),
        "supplier_name",
        F.col("quantity").alias("quantity_purchased"),
        F.col("amount").alias("total_amount"),
    ).distinct()


def shorten_supplier_names(purchases: DataFrame, width: int = SUPPLIER_NAME_WIDTH) -> DataFrame:
    """Cut supplier names to their first ``width`` characters (case and blanks kept)."""
    return purchases.withColumn("supplier_name", F.substring("supplier_name", 1, width))


def purchases_extract(
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    site: str = DEFAULT_SITE,
    purchases_since: dt.date | str = DEFAULT_PURCHASES_SINCE,
    supplier_width: int = SUPPLIER_NAME_WIDTH,
) -> DataFrame:
    """Distinct valid purchase lines, then supplier names cut to ``supplier_width``.

    Suppliers sharing their leading characters can then give identical
    rows; these are kept, as the distinct step ran on the full names.
    """
    full = purchases_extract_full_names(lines, invoices, catalog, creditors, site, purchases_since)
    return shorten_supplier_names(full, supplier_width)


def supplier_name_collisions(
    creditors: DataFrame, width: int = SUPPLIER_NAME_WIDTH
) -> DataFrame:
    """Short supplier names shared by at least two distinct full names.

    ``names`` counts the distinct full names and ``suppliers`` the supplier
    ids carrying them; their purchases merge once names are cut.
    """
    named = creditors.where(F.col("supplier_name").isNotNull()).select(
        F.substring("supplier_name", 1, width).alias("short_name"), "supplier_name", "supplier_id"
    )
    return (
        named.groupBy("short_name")
        .agg(
            F.count_distinct("supplier_name").alias("names"),
            F.count_distinct("supplier_id").alias("suppliers"),
        )
        .where(F.col("names") >= 2)
    )


# -- packs --------------------------------------------------------------------


def packaging_extract(pack_sizes: DataFrame) -> DataFrame:
    """Pack names and sizes per product, renamed for planning; nothing filtered."""
    return pack_sizes.select(
        pad_id(F.col("product_id")).alias("product_id"),
        F.col("pack_name").alias("name"),
        F.col("pack_size").alias("unit_conversion"),
    )
