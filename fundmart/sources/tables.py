"""Readers for the raw datasets.

Raw datasets live as ``<data_dir>/<name>.parquet`` or, where there is none, ``<name>.csv`` (a file or a folder of part
files). CSV files are read as text by header name and cast afterwards, so a column's position in the file does not
matter and NA tokens become null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from fundmart.schemas import RAW_COLUMNS, RAW_DATASETS, RAW_TYPES, WAREHOUSE_SOURCES

# Fields of CSV landing files that mean "missing", besides empty ones.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw dataset as stored: Parquet, else CSV."""
    try:
        return spark.read.parquet(raw_path(data_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", RAW_TYPES, line_breaks=True)
        except AnalysisException as exc:
            # With neither file there, the message names the Parquet path.
            raise missing if exc.getCondition() == "PATH_NOT_FOUND" else exc


class RawTables:
    """Lazy access to the raw datasets of one folder: ``RawTables(spark, dir).nav_history``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_DATASETS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name)
        return self._cache[name]


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    strict: bool = False,
    na_tokens: Iterable[str] = NA_TOKENS,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a headed CSV as text, turn empty fields and NA tokens into null, then cast named columns.

    All other text stays as it is, white space included; quotes within quoted text are doubled.

    With ``strict`` a value that does not parse as its declared type fails the job (ANSI cast); otherwise it
    becomes null (``try_cast``). With ``line_breaks`` quoted values may contain line breaks; each file is then read by
    one task, so large data should arrive as many files.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks).csv(path)
    na = ["", *na_tokens]
    cleaned = raw.select(
        *[F.when(~F.col(c).isin(na), F.col(c)).alias(c) for c in raw.columns]
    )
    types = dict(types or {})
    out = []
    for c in cleaned.columns:
        if c in types:
            col = F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])
            out.append(col.alias(c))
        else:
            out.append(F.col(c))
    return cleaned.select(*out)


def load_datasets(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_DATASETS
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every named dataset in full; a missing or unreadable one is recorded and skipped.

    Returns the readable frames and a status table ``(dataset, status, error)`` with status loaded, missing or
    unreadable. All values are read once and discarded, since damaged data shows only then.
    """
    frames: dict[str, DataFrame] = {}
    status = []
    for name in names:
        try:
            rows = read_raw(spark, data_dir, name)
            rows.write.format("noop").mode("overwrite").save()
            frames[name] = rows
            status.append((name, "loaded", None))
        except Exception as exc:  # the report lists the reason and the load goes on
            text = str(exc) or type(exc).__name__
            kind = "missing" if "PATH_NOT_FOUND" in text or "does not exist" in text else "unreadable"
            status.append((name, kind, text))
    schema = StructType(
        [StructField("dataset", StringType()), StructField("status", StringType()), StructField("error", StringType())]
    )
    return frames, spark.createDataFrame(status, schema)


def profile_csv_datasets(
    spark: SparkSession, csv_dir: str, names: Iterable[str] = WAREHOUSE_SOURCES
) -> tuple[DataFrame, DataFrame]:
    """Read every ``<csv_dir>/<name>.csv`` in full with its declared types and describe its columns.

    Returns ``(dataset, column_name, column_type, row_count, present_count, distinct_count)`` and a status table
    ``(dataset, status, error)`` with status loaded, missing or failed. A file that is missing or holds a number that
    cannot be read has no column rows; the others still load.
    """
    described, status = [], []
    for name in names:
        columns = RAW_COLUMNS[name]
        try:
            rows = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", RAW_TYPES, strict=True, line_breaks=True).select(*columns)
            figures = rows.agg(F.count(F.lit(1)), *[f(c) for c in columns for f in (F.count, F.count_distinct)]).first()
        except PySparkException as exc:
            status.append((name, "missing" if exc.getCondition() == "PATH_NOT_FOUND" else "failed", str(exc)))
            continue
        status.append((name, "loaded", None))
        for i, c in enumerate(columns):
            described.append((name, c, RAW_TYPES.get(c, "string"), figures[0], figures[1 + 2 * i], figures[2 + 2 * i]))
    ddl = "dataset string, column_name string, column_type string, row_count bigint, present_count bigint, distinct_count bigint"
    return spark.createDataFrame(described, ddl), spark.createDataFrame(status, "dataset string, status string, error string")
