"""Dataset profiling operators: shape, missing values, repeated rows, unparseable numbers, key comparison.

Each profile of one table is a single aggregate pass over it (all columns at once); profiles of several tables
are unioned into one long table, so a report over many datasets is one Spark job with one scan per dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fundmart.functions.numeric import lenient_double


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_shape(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(dataset, row_count, column_count, columns)`` per table; the column list comes from the schema."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "dataset string, row_count bigint, column_count int, columns array<string>")
    return _union(parts)


def missing(df: DataFrame, column: str):
    """True where the top-level ``column`` is null, or NaN in a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_nulls(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(dataset, column_name, null_count)`` for every top-level column with at least one missing value.

    One aggregate per table counts all its columns; the wide result is unpivoted to long form.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "null_count")
        parts.append(long.select(F.lit(name).alias("dataset"), "column_name", "null_count"))
    if not parts:
        return spark.createDataFrame([], "dataset string, column_name string, null_count bigint")
    return _union(parts).where(F.col("null_count") > 0)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One-row frame ``duplicate_rows``: rows beyond the first copy of each distinct row.

    Grouping compares nulls as equal, NaN as equal to NaN and nested values by content; copies collapse in
    each task's partial aggregate before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def profile_duplicates(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(dataset, duplicate_rows)`` per table."""
    parts = [duplicate_rows(df).select(F.lit(name).alias("dataset"), "duplicate_rows") for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], "dataset string, duplicate_rows bigint")
    return _union(parts)


def profile_non_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, bad_values)``: rows whose value is null or does not read as a decimal number."""
    counts = df.agg(*[F.count_if(lenient_double(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "bad_values")


def key_comparison(left: DataFrame, right: DataFrame, key: str, sample: int = 10) -> DataFrame:
    """Compare the distinct non-null ``key`` values of two tables in one row: counts of each side, of keys only
    on the left (``missing``) and only on the right (``extra``), and the ``sample`` smallest of each.

    The distinct keys of both sides meet in one full outer join. The counts (one row) and the two samples
    (distributed top-k selections of at most ``sample`` rows each) are stacked and folded by one aggregate, so
    nothing larger than ``sample`` keys reaches a single task and no join on a constant is needed.
    """
    key_type = left.schema[key].dataType
    lk = left.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, "_k", "full_outer")
    only_left = F.col("_l").isNotNull() & F.col("_r").isNull()
    only_right = F.col("_r").isNotNull() & F.col("_l").isNull()
    counts = both.agg(
        F.count_if(F.col("_l").isNotNull()).alias("left_keys"),
        F.count_if(F.col("_r").isNotNull()).alias("right_keys"),
        F.count_if(only_left).alias("missing"),
        F.count_if(only_right).alias("extra"),
    ).select("*", F.lit(None).cast(key_type).alias("_k"), F.lit(None).cast("string").alias("_side"))
    no_count = F.lit(None).cast("long")

    def smallest(cond, side):
        top = both.where(cond).select("_k").orderBy("_k").limit(sample)
        return top.select(
            *[no_count.alias(c) for c in ["left_keys", "right_keys", "missing", "extra"]],
            "_k",
            F.lit(side).alias("_side"),
        )

    stacked = counts.unionByName(smallest(only_left, "missing")).unionByName(smallest(only_right, "extra"))
    return stacked.agg(
        *[F.max(c).alias(c) for c in ["left_keys", "right_keys", "missing", "extra"]],
        F.array_sort(F.collect_list(F.when(F.col("_side") == "missing", F.col("_k")))).alias("missing_sample"),
        F.array_sort(F.collect_list(F.when(F.col("_side") == "extra", F.col("_k")))).alias("extra_sample"),
    )
