"""The operational source tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` path under a base folder.  Reads are
lazy: only the columns and rows an operator asks for reach the scan
(``ReadSchema`` / ``PushedFilters`` in the physical plan).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layout of each source table.
SOURCE_SCHEMAS: dict[str, str] = {
    "product_catalog": "product_id STRING, site_id STRING, product_code STRING, "
    "product_name STRING, unit_conversion DOUBLE, voided INT",
    "pack_sizes": "product_id STRING, pack_name STRING, pack_size DOUBLE",
    "creditors": "supplier_id STRING, supplier_name STRING",
    "sales_invoices": "invoice_id STRING, issued_at TIMESTAMP_NTZ, "
    "recorded_at TIMESTAMP_NTZ, voided INT",
    "invoice_lines": "line_id BIGINT, invoice_id STRING, product_id STRING, "
    "quantity DOUBLE, amount DOUBLE",
    "purchase_invoices": "invoice_id STRING, issued_at TIMESTAMP_NTZ, supplier_id STRING, "
    "voided INT, recorded_at TIMESTAMP_NTZ",
    "purchase_lines": "invoice_id STRING, product_id STRING, quantity DOUBLE, amount DOUBLE",
    "stock_ledger": "movement_id BIGINT, product_id STRING, site_id STRING, "
    "warehouse_id STRING, moved_at TIMESTAMP_NTZ, quantity DOUBLE, outflow INT, voided INT",
    "sales_feed": "file_name STRING, line_no BIGINT, line STRING",
    "purchase_feed": "file_name STRING, line_no BIGINT, line STRING",
}


_TYPES = {
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A schema from a ``name TYPE, ...`` list of flat columns."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


def schema_of(name: str) -> T.StructType:
    """The Spark schema of a source table."""
    return ddl_schema(SOURCE_SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class SourceTables:
    """Lazy handles on the source tables under one folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
