"""Incremental loads into the stored daily sales and purchases tables.

The daily sales table is partitioned by month, which keeps its folders few
and its files large.  A merge recomputes the absolute totals of every
(product, day) that newly recorded invoices touch, from all invoices of those
days, and rewrites only the touched months.  Because the written values are totals rather than increments,
running the same merge again leaves the table unchanged, and a late invoice
simply updates its own old day.

The purchases table keeps full supplier names, so that each distinct
(date, product, supplier, quantity, amount) tuple is stored once; a merge
compares with the stored tuples of the months that arrived, appends only those
not yet stored, and readers cut the names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import ddl_schema

from shelfwise.functions import pad_id
from shelfwise.operators.extracts import (
    DEFAULT_PURCHASES_SINCE,
    DEFAULT_SITE,
    SUPPLIER_NAME_WIDTH,
    listed_products,
    purchases_extract_full_names,
    sales_extract,
    shorten_supplier_names,
)

#: Marks staged partitions that are in place.
APPLIED = "_APPLIED"

DAILY_SALES_SCHEMA = ddl_schema(
    "product_id STRING, quantity DOUBLE, total_amount DOUBLE, sale_date DATE, month STRING"
)
DAILY_SALES_KEYS = ["product_id", "sale_date"]
PURCHASES_SCHEMA = ddl_schema(
    "purchase_date DATE, product_id STRING, supplier_name STRING, "
    "quantity_purchased DOUBLE, total_amount DOUBLE, month STRING"
)


def with_month(rows: DataFrame, date: str) -> DataFrame:
    """Add the partition column ``month`` of the rows' date."""
    return rows.withColumn("month", F.date_format(date, "yyyyMM"))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created."""
    fs, hadoop_path = _fs_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table, or an empty one when it does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _replace_partitions(
    spark: SparkSession, staged: str, target: str, partition_by: Sequence[str], schema: T.StructType
) -> None:
    """Put the staged partitions in the place of the target's, then mark them as applied."""
    (
        spark.read.schema(schema)
        .parquet(staged)
        .hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )
    fs, marker = _fs_path(spark, f"{staged}/{APPLIED}")
    fs.create(marker).close()


def finish_interrupted_upsert(
    spark: SparkSession, target: str, partition_by: Sequence[str], schema: T.StructType
) -> None:
    """Apply partitions that an earlier call staged in full but did not put in place.

    Folders of earlier calls are left where they are: applied ones carry a
    marker, and those without Spark's success file were never complete.
    """
    fs, root = _fs_path(spark, _staging_root(target))
    if not fs.exists(root):
        return
    for status in fs.listStatus(root):
        staged = status.getPath().toString()
        if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/{APPLIED}"):
            _replace_partitions(spark, staged, target, partition_by, schema)


def _staging_root(target: str) -> str:
    return f"{target.rstrip('/')}_staging"


def upsert_partitions(
    updates: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    schema: T.StructType,
) -> None:
    """Replace or insert ``updates`` rows by ``keys`` in a partitioned table.

    Only partitions holding an updated key are read and rewritten: the
    stored rows of those partitions are found by a semi join that dynamic
    partition pruning turns into a partition filter, merged with the
    updates, staged, and written back with dynamic partition overwrite.
    Rows of ``updates`` must carry absolute values, which makes a repeated
    call idempotent.

    Spark deletes a partition before it moves the new one in.  If a job dies
    between the two, the staged copy stays, and the next call puts it in
    place first.  A table takes one writer at a time.
    """
    spark = updates.sparkSession
    finish_interrupted_upsert(spark, target, partition_by, schema)
    columns = [f.name for f in schema.fields]
    updates = updates.select(*columns).persist()
    existing = read_partitioned(spark, target, schema)
    touched = updates.select(*partition_by).distinct()
    kept = (
        existing.join(touched, list(partition_by), "left_semi")
        .join(updates.select(*keys), list(keys), "left_anti")
        .select(*columns)
    )
    staged = f"{_staging_root(target)}/{uuid.uuid4().hex}"
    try:
        kept.unionByName(updates).write.parquet(staged)
    finally:
        updates.unpersist()
    _replace_partitions(spark, staged, target, partition_by, schema)
    remove_own_folder(spark, staged)


# -- daily sales --------------------------------------------------------------


def write_daily_sales(daily: DataFrame, target: str) -> None:
    """Store a daily sales table (``product_id, sale_date, quantity,
    total_amount``), partitioned by month."""
    rows = with_month(daily, "sale_date").select(*[f.name for f in DAILY_SALES_SCHEMA.fields])
    rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(target)


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily sales table."""
    return read_partitioned(spark, target, DAILY_SALES_SCHEMA).select(
        "product_id", "sale_date", "quantity", "total_amount"
    )


def counted_sale_days(
    lines: DataFrame, invoices: DataFrame, catalog: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Distinct (product_id, sale_date) of the lines the sales extract counts."""
    headers = invoices.where(
        F.coalesce(F.col("voided") == 0, F.lit(False)) & F.col("issued_at").isNotNull()
    ).select("invoice_id", F.to_date("issued_at").alias("sale_date"))
    counted = (
        lines.select("invoice_id", "product_id")
        .join(headers, "invoice_id", "inner")
        .join(listed_products(catalog, site), "product_id", "left_semi")
    )
    return counted.select(pad_id(F.col("product_id")).alias("product_id"), "sale_date").distinct()


def merge_daily_sales(
    target: str,
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    recorded_after: dt.datetime | str,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Merge invoices recorded after ``recorded_after`` into the daily table.

    Returns the table after the merge.
    """
    spark = lines.sparkSession
    after = F.lit(str(recorded_after)).cast("timestamp_ntz")
    arrived = invoices.where(F.col("recorded_at") > after)
    touched = counted_sale_days(lines, arrived, catalog, site)
    days = touched.select("sale_date").distinct()
    same_days = invoices.join(
        days, F.to_date(invoices["issued_at"]) == days["sale_date"], "left_semi"
    )
    totals = sales_extract(lines, same_days, catalog, site).join(
        touched, DAILY_SALES_KEYS, "left_semi"
    )
    upsert_partitions(with_month(totals, "sale_date"), target, DAILY_SALES_KEYS, ["month"], DAILY_SALES_SCHEMA)
    return read_daily_sales(spark, target)


# -- purchases ----------------------------------------------------------------


def write_purchases(rows: DataFrame, target: str) -> None:
    """Store distinct purchase rows with full supplier names."""
    _monthly_purchases(rows).write.mode("overwrite").partitionBy("month").parquet(target)


def _monthly_purchases(rows: DataFrame) -> DataFrame:
    named = with_month(rows, "purchase_date").select(*[f.name for f in PURCHASES_SCHEMA.fields])
    return named.hint("rebalance", "month")


def read_purchases(spark: SparkSession, target: str, supplier_width: int = SUPPLIER_NAME_WIDTH) -> DataFrame:
    """The stored purchases, supplier names cut to ``supplier_width``."""
    return shorten_supplier_names(read_partitioned(spark, target, PURCHASES_SCHEMA).drop("month"), supplier_width)


def merge_purchases(
    target: str,
    lines: DataFrame,
    invoices: DataFrame,
    catalog: DataFrame,
    creditors: DataFrame,
    recorded_after: dt.datetime | str,
    site: str = DEFAULT_SITE,
    purchases_since: dt.date | str = DEFAULT_PURCHASES_SINCE,
    supplier_width: int = SUPPLIER_NAME_WIDTH,
) -> DataFrame:
    """Append purchase tuples recorded after ``recorded_after`` that the table
    does not hold yet (NULLs compare equal).  Returns the table after the merge."""
    spark = lines.sparkSession
    after = F.lit(str(recorded_after)).cast("timestamp_ntz")
    arrived = invoices.where(F.col("recorded_at") > after)
    fresh = purchases_extract_full_names(lines, arrived, catalog, creditors, site, purchases_since)
    fresh = with_month(fresh, "purchase_date").persist()
    months = [row.month for row in fresh.select("month").distinct().collect()]
    # Months are few, and named in the filter they keep all others from being read.
    stored = read_partitioned(spark, target, PURCHASES_SCHEMA).where(F.col("month").isin(months))
    same = [fresh[f.name].eqNullSafe(stored[f.name]) for f in PURCHASES_SCHEMA.fields]
    if months:
        _monthly_purchases(fresh.join(stored, same, "left_anti")).write.mode("append").partitionBy("month").parquet(target)
    fresh.unpersist()
    return read_purchases(spark, target, supplier_width)
