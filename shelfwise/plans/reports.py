"""Exporting and profiling the purchase report.

The report is written into a folder partitioned by a minute run stamp
(``yyyyMMdd_HHmm``).  Writing uses dynamic partition overwrite, so a rerun
under the same stamp replaces only that stamp and earlier runs stay intact;
an empty report writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import python_float_text
from shelfwise.operators.plan import REPORT_COLUMNS
from shelfwise.sources.tables import ddl_schema

PREVIEW_ROWS = 15
REPORT_SCHEMA = ddl_schema(
    "product_id STRING, product_code STRING, product_name STRING, current_stock DOUBLE, min_stock BIGINT, "
    "expected_demand BIGINT, suggested_purchase BIGINT, packaging STRING, best_supplier STRING, best_cost DOUBLE, "
    "est_total_cost DOUBLE"
)
FORMATS = ("parquet", "csv")
#: Text comes back from CSV as it was written, with its outer blanks, quotes, backslashes and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def run_stamp_now(now: dt.datetime | None = None) -> str:
    """The run stamp of a start time, ``yyyyMMdd_HHmm``."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M")


def export_report(
    report: DataFrame,
    folder: str,
    run_stamp: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> bool:
    """Write a non-empty report under ``run_stamp=<stamp>`` in ``folder``.

    ``partition_by`` adds further partition columns below the stamp (such
    as a scenario's method and coverage).  Returns False, writing nothing,
    when the report is empty.  The report is persisted so that the
    emptiness test and the write compute it once.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown report format {fmt!r}; expected one of {FORMATS}")
    stamp = run_stamp or run_stamp_now()
    staged = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if staged.isEmpty():
            return False
        writer = (
            staged.withColumn("run_stamp", F.lit(stamp))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_stamp", *partition_by)
        )
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(folder)
        else:
            writer.parquet(folder)
        return True
    finally:
        staged.unpersist()


def read_exported(
    spark: SparkSession,
    folder: str,
    run_stamp: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partition_schema: Sequence[T.StructField] = (),
) -> DataFrame:
    """Read back the rows written under ``run_stamp`` (other stamps pruned)."""
    fields = [T.StructField("run_stamp", T.StringType()), *partition_schema]
    full = T.StructType([*schema.fields, *fields])
    reader = spark.read.schema(full)
    df = reader.options(**CSV_OPTIONS, multiLine=True).csv(folder) if fmt == "csv" else reader.parquet(folder)
    names = [f.name for f in fields] + [f.name for f in schema.fields]
    return df.where(F.col("run_stamp") == run_stamp).select(*names)


def report_preview(report: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` report rows in product order (not ranked by cost)."""
    return report.orderBy("product_id").limit(rows)


def _display_text(field: T.StructField) -> F.Column:
    col = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return python_float_text(col.cast("double"))
    return col.cast("string")


def report_column_widths(report: DataFrame, columns: Sequence[str] = tuple(REPORT_COLUMNS)) -> DataFrame:
    """Display width of each report column: the longer of its name and its
    longest value as text, plus 2.  One aggregation over the report."""
    fields = {f.name: f for f in report.schema.fields}
    longest = report.agg(
        *[F.max(F.length(_display_text(fields[c]))).cast("bigint").alias(c) for c in columns]
    )
    long = longest.unpivot([], list(columns), "column_name", "longest")
    return long.select(
        "column_name",
        (F.greatest(F.coalesce("longest", F.lit(0)), F.length("column_name")) + 2)
        .cast("bigint")
        .alias("width"),
    )


def _supplier_key(name: F.Column) -> F.Column:
    """A folder name for a supplier, whatever characters its own name holds."""
    return F.sha2(name, 256)


def export_orders(report: DataFrame, folder: str, run_stamp: str) -> bool:
    """Write the report with each supplier's lines in a folder of their own.

    Like :func:`export_report`, it replaces only its own run stamp and writes
    nothing for an empty report.
    """
    keyed = report.withColumn("supplier_key", _supplier_key(F.col("best_supplier")))
    return export_report(keyed.hint("rebalance", "supplier_key"), folder, run_stamp, partition_by=["supplier_key"])


def read_orders(
    spark: SparkSession, folder: str, run_stamp: str, schema: T.StructType, supplier: str | None = None
) -> DataFrame:
    """The order lines of a run, or of one supplier, whose folder alone is then read."""
    key = T.StructField("supplier_key", T.StringType())
    lines = read_exported(spark, folder, run_stamp, schema, partition_schema=[key])
    if supplier is not None:
        lines = lines.where(F.col("supplier_key") == _supplier_key(F.lit(supplier)))
    return lines.drop("run_stamp", "supplier_key")


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per supplier: its order lines, those without a price, and the cost of the others."""
    return lines.groupBy("best_supplier").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("est_total_cost").isNull()).alias("unpriced_lines"),
        F.sum("est_total_cost").alias("total_cost"),
    )


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every run in ``folder`` suggested for each product, beside what the run before did.

    One row per product of any report and run stamp.  A product that a report
    lacks has no rows there, so it was to be bought 0 times at no cost; rows
    without a price are left out of the cost, which is NULL if none has one.
    """
    rows = spark.read.schema(T.StructType([*REPORT_SCHEMA.fields, T.StructField("run_stamp", T.StringType())])).parquet(folder)
    # There is one stamp for each run ever exported: a short list.
    stamps = sorted(row.run_stamp for row in rows.select("run_stamp").distinct().collect())
    suggested = rows.groupBy("product_id", "run_stamp").agg(
        F.count("*").alias("report_rows"),
        F.sum("suggested_purchase").alias("suggested_purchase"),
        F.sort_array(F.collect_set("packaging")).alias("packaging"),
        F.min("best_supplier").alias("best_supplier"),
        F.sum("est_total_cost").alias("est_total_cost"),
    )
    figures = ["report_rows", "suggested_purchase", "packaging", "best_supplier", "est_total_cost"]
    by_stamp = F.map_from_entries(F.collect_list(F.struct("run_stamp", F.struct(*figures)))).alias("runs")
    every = F.array(*[F.lit(stamp) for stamp in stamps]).cast("array<string>")
    grid = suggested.groupBy("product_id").agg(by_stamp).select("product_id", "runs", F.posexplode(every).alias("at", "run_stamp"))
    now, before = F.col("runs")[F.col("run_stamp")], F.col("runs")[F.get(every, F.col("at") - 1)]

    def shown(run: Column, figure: str) -> Column:
        return F.when(run.isNull(), F.lit(0)).otherwise(run[figure])

    return grid.select(
        "product_id",
        "run_stamp",
        shown(now, "report_rows").alias("report_rows"),
        shown(now, "suggested_purchase").alias("suggested_purchase"),
        F.coalesce(now["packaging"], F.array().cast("array<string>")).alias("packaging"),
        now["best_supplier"].alias("best_supplier"),
        shown(now, "est_total_cost").alias("est_total_cost"),
        F.when(F.col("at") > 0, shown(before, "suggested_purchase")).alias("previous_purchase"),
        F.when(F.col("at") > 0, shown(before, "est_total_cost")).alias("previous_cost"),
    )
