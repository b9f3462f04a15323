"""Grouped aggregation operators: summaries, shares, grids, latest values, box statistics, top-n.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot key is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions.numeric import exact_decimal, round_mean, round_sum


def group_summary(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    names: tuple[str, str, str] = ("count", "total", "average"),
    digits: int = 2,
) -> DataFrame:
    """Row count, exact rounded sum and exact rounded mean of ``value`` per group (null keys form groups)."""
    count_name, sum_name, mean_name = names
    dec = exact_decimal(value)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(dec).alias("_sum"),
        F.count(dec).alias("_n"),
    )
    return agg.withColumns(
        {sum_name: round_sum(F.col("_sum"), digits), mean_name: round_mean(F.col("_sum"), F.col("_n"), digits)}
    ).drop("_sum", "_n")


def value_shares(df: DataFrame, column: str, count_name: str = "txn_count", share_name: str = "share_pct") -> DataFrame:
    """Row count and percentage of rows per non-null value of ``column``; shares sum to 100.

    The grand total comes from the (small) grouped result, not a second scan of ``df``.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return share_of_total(counts, count_name, share_name)


def share_of_total(df: DataFrame, value: str, share_name: str = "share_pct") -> DataFrame:
    """Scale ``value`` so that it sums to 100 over all rows. The total is a scalar subquery (one aggregate,
    partially computed in every task), so no window gathers the rows into one partition."""
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(share_name, F.try_divide(F.col(value).cast("double") * 100.0, total.cast("double")))


def cross_counts(df: DataFrame, a: str, b: str, name: str = "txn_count") -> DataFrame:
    """Row count per pair of non-null values of ``a`` and ``b``."""
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias(name))
    )


def latest_non_null(df: DataFrame, keys: Sequence[str | Column], order: str, columns: Sequence[str]) -> DataFrame:
    """Per group, each column's value on the latest ``order`` where that column is not null."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def full_grid(
    df: DataFrame, row: str, col: str, value: str, strict: bool = True
) -> DataFrame:
    """Long-form pivot: one row for every (row value, column value) pair, value null where the pair is absent.

    Each row label is expanded over the list of distinct column labels, which a scalar subquery supplies, so neither
    the driver nor a wide matrix ever holds the grid. With ``strict`` a pair that occurs twice fails the job.
    """
    cells = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias(value))
    if strict:
        cells = cells.withColumn(
            value,
            F.when(F.col("_n") == 1, F.col(value)).otherwise(
                F.raise_error(F.lit(f"repeated ({row}, {col}) cell")).cast(df.schema[value].dataType)
            ),
        )
    labels = df.agg(F.collect_set(col)).scalar()
    rows = df.select(row).where(F.col(row).isNotNull()).distinct()
    grid = rows.select(row, F.explode(labels).alias(col))
    return grid.join(cells.drop("_n"), [row, col], "left")


# Quantiles reported by box statistics.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    counts: DataFrame, group: str, value: str, probs: dict[str, float], buckets: int = 64
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p·(n−1) (0-based) per group.

    ``counts`` holds ``(group, value, _c)``: each distinct value with its number of occurrences. No group is
    ordered as a whole: an approximate sketch of each group splits its values into about ``buckets`` ranges of
    similar size, the bucket totals give every bucket's first rank, and only the few buckets that hold a target
    rank are ordered, partitioned by (group, bucket). Returns ``(group, n, <name> ...)``.
    """
    splits = [i / buckets for i in range(1, buckets)]
    if splits:
        sketch = counts.groupBy(group).agg(
            F.percentile_approx(value, splits, 10_000).alias("_bounds"), F.sum("_c").alias("n")
        )
        bucket = F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    else:
        sketch = counts.groupBy(group).agg(F.sum("_c").alias("n"))
        bucket = F.lit(0)
    bucketed = counts.join(sketch, group).select(group, value, "_c", "n", bucket.alias("_bk"))
    totals = bucketed.groupBy(group, "n", "_bk").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    # Ranks bracketing every quantile position, and the bucket holding each rank.
    rank_cols = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        rank_cols += [
            F.struct(F.lit(name).alias("q"), F.lit("a").alias("end"), F.floor(pos).alias("r"), (pos - F.floor(pos)).alias("f")),
            F.struct(F.lit(name).alias("q"), F.lit("b").alias("end"), F.ceil(pos).alias("r"), (pos - F.floor(pos)).alias("f")),
        ]
    targets = starts.select(group, "_bk", "_start", "_bc", F.explode(F.array(*rank_cols)).alias("_t")).where(
        (F.col("_t.r") >= F.col("_start")) & (F.col("_t.r") < F.col("_start") + F.col("_bc"))
    ).select(group, "_bk", "_start", "_t.*")
    wanted = targets.select(group, "_bk").distinct()
    local = Window.partitionBy(group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = bucketed.join(wanted, [group, "_bk"], "left_semi").withColumn("_hi", F.sum("_c").over(local))
    ordered = ordered.withColumn("_lo", F.col("_hi") - F.col("_c"))
    picked = ordered.join(targets, [group, "_bk"]).where(
        (F.col("_lo") <= F.col("r") - F.col("_start")) & (F.col("r") - F.col("_start") < F.col("_hi"))
    )
    per_group = picked.groupBy(group, "n").agg(
        *[
            F.max(F.when((F.col("q") == name) & (F.col("end") == end), F.col(value))).alias(f"_{name}_{end}")
            for name in probs
            for end in ("a", "b")
        ],
        *[F.max(F.when(F.col("q") == name, F.col("f"))).alias(f"_{name}_f") for name in probs],
    )
    return per_group.select(
        group,
        "n",
        *[
            (F.col(f"_{k}_a") + (F.col(f"_{k}_b") - F.col(f"_{k}_a")) * F.col(f"_{k}_f")).alias(k)
            for k in probs
        ],
    )


def box_stats(
    df: DataFrame,
    group: str,
    value: str,
    groups: Sequence[str] | None = None,
    whisker: float = 1.5,
    buckets: int = 64,
) -> DataFrame:
    """Box-plot statistics per group: n, quartiles (linear interpolation at p·(n−1)), whiskers at the furthest
    values within ``whisker`` × IQR of the box, and the number of values outside the whiskers.

    Values are first counted per (group, value), which collapses repeats map-side; the quartiles come from
    ``exact_quantiles`` and the whiskers and outliers from one conditional aggregate over the same counts, so
    no task has to hold a whole group.
    """
    data = df.where(F.col(group).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    if groups is not None:
        data = data.where(F.col(group).isin(list(groups)))
    counts = data.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    quart = exact_quantiles(counts, group, value, QUARTILES, buckets)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lf": F.col("q1") - whisker * iqr, "_hf": F.col("q3") + whisker * iqr})
    v = F.col(value)
    stats = counts.join(fences.select(group, "_lf", "_hf"), group).groupBy(group).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_hf")), F.col("_c")).otherwise(0)).alias("outliers"),
    )
    return quart.join(stats, group).select(
        group,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.col("whisker_low").cast("double"),
        F.col("whisker_high").cast("double"),
        F.col("outliers").cast("long"),
    )


def top_n_with_others(df: DataFrame, label: str, value: str, n: int, others: str = "Others") -> DataFrame:
    """Keep the ``n`` largest rows (ties by label) and sum the rest as ``others``; no ``others`` row when there
    are ``n`` rows or fewer.

    The top rows are a distributed top-k; the rest are found by an anti-join against those ``n`` labels (a
    broadcast of at most ``n`` rows), so no window orders all rows in one partition.
    """
    top = df.orderBy(F.col(value).desc(), F.col(label).asc()).limit(n).select(label, value)
    rest = df.join(F.broadcast(top.select(label)), label, "left_anti")
    tail = rest.agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("_k"))
    tail = tail.where(F.col("_k") > 0).select(F.lit(others).alias(label), value)
    return top.unionByName(tail)


def rank_within(df: DataFrame, partition: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Rank rows by ``value`` descending within each partition; ties share a rank and the next rank skips."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w))


def distinct_values(df: DataFrame, columns: Sequence[str], facet: str = "facet", value: str = "value") -> DataFrame:
    """Distinct non-null values of each column, as text, in long form ``(facet, value)``."""
    parts = [
        df.select(F.lit(c).alias(facet), F.col(c).cast("string").alias(value)).where(F.col(value).isNotNull())
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
