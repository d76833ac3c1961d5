"""Headerless semicolon files of products and packs.

These are the hand-maintained catalog-with-stock and packaging files a
buyer may drop instead of database extracts.  They are read with a fixed
all-text schema (no type inference, so codes such as ``007`` keep their
zeros) and typed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import decimal_comma_number, pad_id

PRODUCT_FILE_FIELDS = ("product_id", "product_code", "product_name", "current_stock", "unit_conversion")
PACKAGING_FILE_FIELDS = ("product_id", "name", "unit_conversion")


def _read_text_fields(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", False)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_products_file(spark: SparkSession, path: str) -> DataFrame:
    """Load ``product_id;product_code;product_name;current_stock;unit_conversion`` lines.

    Ids are zero-padded to ten characters; code and name stay text as
    written (empty gives NULL); the two numbers accept a decimal point or a
    decimal comma (empty gives NULL).
    """
    raw = _read_text_fields(spark, path, PRODUCT_FILE_FIELDS)
    return raw.select(
        pad_id(F.col("product_id")).alias("product_id"),
        F.col("product_code"),
        F.col("product_name"),
        decimal_comma_number(F.col("current_stock")).alias("current_stock"),
        decimal_comma_number(F.col("unit_conversion")).alias("unit_conversion"),
    )


def read_packaging_file(spark: SparkSession, path: str) -> DataFrame:
    """Load ``product_id;name;unit_conversion`` lines of pack names and sizes."""
    raw = _read_text_fields(spark, path, PACKAGING_FILE_FIELDS)
    return raw.select(
        pad_id(F.col("product_id")).alias("product_id"),
        F.col("name"),
        decimal_comma_number(F.col("unit_conversion")).alias("unit_conversion"),
    )


def write_semicolon_file(df: DataFrame, path: str) -> None:
    """Write rows as headerless ';'-separated text, NULLs as empty fields.

    Values are written unquoted, so text must not contain ';'.
    """
    (
        df.write.mode("overwrite")
        .option("sep", ";")
        .option("header", False)
        .option("quote", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
