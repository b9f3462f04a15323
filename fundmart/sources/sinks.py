"""Writers: CSV exports, per-key folders and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


# Rows per part file of a CSV export; a file whose text has line breaks is read back by one task.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV export (ISO dates, no index column); missing values and NaN are empty fields.

    Text reads back unchanged: edge white space is kept, which Spark's writer would otherwise trim, and quotes within
    quoted text are doubled.
    """
    numbers = [f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    (
        df.withColumns({c: F.when(~F.isnan(F.col(f"`{c}`")), F.col(f"`{c}`")) for c in numbers})
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .csv(path)
    )


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """What a CSV export holds when read back: ``(row_count, columns, empty_fields)``, in records, not lines."""
    rows = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    empty = sum((F.count_if(F.coalesce(F.col(f"`{c}`"), F.lit("")) == "") for c in rows.columns), F.lit(0))
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.array(*map(F.lit, rows.columns)).alias("columns"), empty.cast("long").alias("empty_fields")
    )


def write_per_key(df: DataFrame, key: str, path: str, fmt: str = "parquet") -> None:
    """Write one folder per value of ``key``; folders of keys absent from ``df`` keep their contents.

    Uses dynamic partition overwrite, so only the partitions present in this write are replaced.
    """
    (
        df.repartition(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(key)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table's contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
