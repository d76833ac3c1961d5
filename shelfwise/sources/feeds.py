"""Semicolon feed files dropped by stores and buyers.

A feed arrives as text lines, one row per line with its file name and line
number (``file_name, line_no, line``).  Each line is split on ';' into a
fixed all-text record and checked field by field; accepted lines become
typed rows and every other line goes to a quarantine with the first check it
fails.  The same functions run on batch and on streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import (
    day_first_date,
    decimal_comma_number,
    is_null_token,
    mixed_day_first_date,
    pad_id,
)

SALES_FIELDS = ("date", "product", "quantity", "amount")
PURCHASE_FIELDS = ("date", "product", "supplier", "quantity", "amount")

SALES_COLUMNS = ["file_name", "line_no", "sale_date", "product_id", "quantity", "total_amount"]
PURCHASE_COLUMNS = [
    "file_name",
    "line_no",
    "purchase_date",
    "product_id",
    "supplier_name",
    "quantity_purchased",
    "total_amount",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

# The scheme and host that a path may begin with, as in hdfs://host:8020/folder.
_FILE_SYSTEM = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?"


def split_fields(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Split ``line`` on ';' into one text column per expected field.

    ``n_fields`` keeps the real field count, so lines with a missing or an
    extra ';' can be rejected instead of silently padded or cut.
    """
    parts = F.split(F.col("line"), ";", -1)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("n_fields"),
        *[F.get(parts, i).alias(f"f_{name}") for i, name in enumerate(names)],
    )


def _sales_checks() -> tuple[Column, dict[str, Column]]:
    sale_date = day_first_date(F.col("f_date"))
    quantity = decimal_comma_number(F.col("f_quantity"))
    amount = decimal_comma_number(F.col("f_amount"))
    values = {
        "sale_date": sale_date,
        "product_id": pad_id(F.col("f_product")),
        "quantity": quantity,
        "total_amount": amount,
    }
    reason = (
        F.when(F.col("n_fields") != len(SALES_FIELDS), F.lit("fields"))
        .when(sale_date.isNull(), F.lit("date"))
        .when(F.trim(F.col("f_product")) == "", F.lit("product"))
        .when(quantity.isNull(), F.lit("quantity"))
        .when(amount.isNull(), F.lit("amount"))
    )
    return reason, values


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Check and type every sales feed line.

    A line ``date;product_id;quantity;total_amount`` is accepted when it has
    exactly four fields, a real ``d/M/yyyy`` date, a non-blank product and
    decimal-comma numbers for quantity and amount.  The result keeps every
    line with a ``reason`` column: NULL when accepted, else the first failing
    check out of fields, date, product, quantity, amount.
    """
    reason, values = _sales_checks()
    fields = split_fields(lines, SALES_FIELDS)
    return fields.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        *[v.alias(k) for k, v in values.items()],
    )


def accepted_sales(parsed: DataFrame) -> DataFrame:
    """Typed sales rows of the accepted lines."""
    return parsed.where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines unchanged, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def load_sales_feed(lines: DataFrame) -> DataFrame:
    """Typed sales rows from sales feed lines (rejected lines left out)."""
    return accepted_sales(parse_sales_lines(lines))


def sales_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected sales feed lines with the first check they fail."""
    return rejected_lines(parse_sales_lines(lines))


def _optional_text(col: Column) -> Column:
    return F.when(col != "", col)


def _optional_number(col: Column) -> tuple[Column, Column]:
    """Value and validity of a field that may be empty or a null token."""
    number = decimal_comma_number(col)
    missing = col.isNull() | is_null_token(col)
    return F.when(~missing, number), missing | number.isNotNull()


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Check and type every purchase feed line.

    A line ``date;product_id;supplier_name;quantity;total_amount`` is
    accepted when it has exactly five fields and quantity and amount are each
    empty, a null token or a decimal-comma number.  Accepted lines are never
    dropped for missing values: unreadable dates, empty ids and empty names
    become NULL.  ``reason`` is NULL for accepted lines, else fields,
    quantity or amount.
    """
    quantity, quantity_ok = _optional_number(F.col("f_quantity"))
    amount, amount_ok = _optional_number(F.col("f_amount"))
    product = _optional_text(F.col("f_product"))
    reason = (
        F.when(F.col("n_fields") != len(PURCHASE_FIELDS), F.lit("fields"))
        .when(~quantity_ok, F.lit("quantity"))
        .when(~amount_ok, F.lit("amount"))
    )
    fields = split_fields(lines, PURCHASE_FIELDS)
    return fields.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        mixed_day_first_date(F.col("f_date")).alias("purchase_date"),
        pad_id(product).alias("product_id"),
        _optional_text(F.col("f_supplier")).alias("supplier_name"),
        quantity.alias("quantity_purchased"),
        amount.alias("total_amount"),
    )


def accepted_purchases(parsed: DataFrame) -> DataFrame:
    """Typed purchase rows of the accepted lines."""
    return parsed.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)


def load_purchase_feed(lines: DataFrame) -> DataFrame:
    """Typed purchase rows from purchase feed lines (rejected lines left out)."""
    return accepted_purchases(parse_purchase_lines(lines))


def purchase_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Purchase feed lines that cannot be parsed, with the reason."""
    return rejected_lines(parse_purchase_lines(lines))


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows (``path, value``) into ``file_name, line_no, line``.

    A trailing newline does not add an empty last line and a carriage return
    before a newline is dropped.  ``file_name`` is the path relative to
    ``root``.  Works on batch and streaming DataFrames.
    """
    # Spark may write the scheme otherwise than the caller (file:/a for file:///a), so only paths are compared.
    root = re.sub(_FILE_SYSTEM, "", root).rstrip("/")
    above_root = _FILE_SYSTEM if root.startswith("/") else "^.*?/"
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    exploded = files.where(F.col("value") != "").select(
        "path", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")
    )
    # Spark reports paths percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_replace(path, above_root + re.escape(root) + "/", "")
    return exploded.select(
        relative.alias("file_name"),
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_feed_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read a folder tree of semicolon text files as ``file_name, line_no, line``.

    Each file is read whole so that line numbers can be assigned.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    )
    return file_lines(files, folder)
