"""Reading and writing the labelled tables: Parquet and CSV, with inferred or declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


# CSV conventions of the exports: header row, empty field for null, NaN spelled 'NaN', ISO timestamps.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` the declared types are used (the production path: no inference pass).
    Without it, types are inferred from the contents, which costs an extra scan. Exported times name
    no zone, so they stay as written whatever the session's time zone.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", "true").csv(path).schema
    local = [StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType) for f in inferred]
    return reader.schema(StructType(local)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV in the export conventions (header, empty nulls, 'NaN', ISO timestamps)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_labelled(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a labelled table by file kind: ``.csv`` (or a CSV folder) or Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.parquet(path)


def null_cell_count(df: DataFrame) -> F.Column:
    """Number of null cells over all columns, as one aggregate expression."""
    total = F.lit(0).cast("bigint")
    for name in df.columns:
        total = total + F.sum(F.col(name).isNull().cast("bigint"))
    return total
