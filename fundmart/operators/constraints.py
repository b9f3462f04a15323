"""Table rules checked as queries: keys, required values, allowed values, references and date ranges.

Parquet tables enforce none of these, so each rule is a query over the table. The offending rows of all rules of
one table come from one pass for the row-level rules (each row is tagged with the rules it breaks), one
aggregation per key and one anti-join per reference, and are returned together in long form so that they can
be written for review and counted in one go.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators.relational import drop_by_keys, union_all


@dataclass(frozen=True)
class Rules:
    """Rules of one table: ``key`` columns, ``required`` columns, ``allowed`` values per column (null passes),
    ``fund_ref`` (``amfi_code`` must exist in the fund dimension) and ``date_column`` that must lie in the
    calendar range."""

    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    fund_ref: bool = False
    date_column: str | None = None

    def names(self) -> list[str]:
        out = ["key"] if self.key else []
        out += [f"not_null:{c}" for c in self.required]
        out += [f"allowed:{c}" for c in self.allowed]
        out += ["fund_ref"] if self.fund_ref else []
        out += ["date_ref"] if self.date_column else []
        return out


VIOLATION_DDL = "table_name string, rule string, row string, n bigint"


def _as_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def offending_rows(
    table: str,
    df: DataFrame,
    rules: Rules,
    funds: DataFrame | None = None,
    date_range: tuple[str, str] | None = None,
) -> DataFrame:
    """``(table_name, rule, row, n)`` for every rule a row breaks; ``row`` is the row as JSON and ``n`` = 1.

    The key rule lists each repeated key value once, as JSON of the key and its ``copies``, with ``n`` the
    number of surplus rows (copies − 1). It is a plain aggregation, so a key repeated very often is reduced in
    each task before the shuffle.
    """
    checks: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in rules.required]
    checks += [(f"allowed:{c}", F.col(c).isNotNull() & ~F.col(c).isin(list(v))) for c, v in rules.allowed.items()]
    if rules.date_column and date_range:
        d = F.col(rules.date_column)
        checks.append(("date_ref", (d < F.to_date(F.lit(date_range[0]))) | (d > F.to_date(F.lit(date_range[1])))))
    parts = []
    if checks:
        # A plain OR of the rules (compiled with the rest of the stage) keeps only rows that break one; only
        # those are tagged with each rule they break and turned into JSON.
        any_broken = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, cond in checks])
        tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
        broken = df.where(any_broken)
        tagged = broken.select(F.explode(tags).alias("rule"), _as_json(df).alias("row")).where(F.col("rule").isNotNull())
        parts.append(tagged.select(F.lit(table).alias("table_name"), "rule", "row", F.lit(1).cast("long").alias("n")))
    if rules.key:
        copies = df.groupBy(*rules.key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(
            copies.select(
                F.lit(table).alias("table_name"),
                F.lit("key").alias("rule"),
                F.to_json(F.struct(*rules.key, "copies")).alias("row"),
                (F.col("copies") - 1).alias("n"),
            )
        )
    if rules.fund_ref and funds is not None:
        # The codes are sent to the rows: dealt out by scheme, all rows of a popular one would be sorted in one task.
        orphans = drop_by_keys(df, F.broadcast(funds.select("amfi_code").distinct()), "amfi_code").select(*df.columns)
        parts.append(
            orphans.select(
                F.lit(table).alias("table_name"), F.lit("fund_ref").alias("rule"), _as_json(df).alias("row"), F.lit(1).cast("long").alias("n")
            )
        )
    return union_all(parts)


def rule_list(spark: SparkSession, rules: Mapping[str, Rules], order: Sequence[str] | None = None) -> DataFrame:
    """Every (table_name, rule) pair that is checked, so that rules without violations report 0."""
    pairs = [(t, r) for t in (order or rules) for r in rules[t].names()]
    return spark.createDataFrame(pairs, "table_name string, rule string")


def count_violations(violations: DataFrame, checked: DataFrame) -> DataFrame:
    """``(table_name, rule, violations)`` for every checked pair, 0 where nothing broke the rule."""
    counts = violations.groupBy("table_name", "rule").agg(F.sum("n").alias("violations"))
    return checked.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )
