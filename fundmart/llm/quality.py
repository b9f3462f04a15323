"""Quality rules as a bitmask ledger: every rule is evaluated once per document, policies are applied afterwards.

The ledger keeps each document's measurements and one failure bit per rule. A policy is a named set of rules, so a
new policy version or an ablation ("how many documents would come back without this rule?") is bit arithmetic over
the stored ledger and never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fundmart.llm.text import fields, free_name, to_bytes
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words"]

#: Rule name -> failure condition over the measurements. A rule's bit is its place in this list; append new rules.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, list[str]] = {
    "base": ["too_short", "repeated_phrases"],
    "prose": ["too_short", "repeated_phrases", "too_many_symbols", "repeated_lines", "shouting", "short_words", "long_words"],
}


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES; a missing text measures zero throughout."""
    raw = to_bytes(text)
    words = raw.split()
    joined = b"".join(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = covered = 0
    if len(windows) < len(words) - 2:
        for start, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
            if windows[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    return (
        len(words),
        len(joined.decode("utf-8", "surrogatepass")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(bytes.isupper, words)),
    )


@F.pandas_udf(fields(**dict.fromkeys(MEASURES, LongType())))
def measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES)


def quality_ledger(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned too: every measurement and the ``failed`` bits.

    Null and empty texts have no words and fail ``too_short`` only. Each row is judged by itself, so repeated rows,
    ties and further columns do not matter; an empty table gives an empty ledger.
    """
    measured, name = free_name(docs, "measured"), free_name(docs, "ledger")
    docs = docs.withColumn(measured, measure("text"))
    values = {m: F.col(measured)[m] for m in MEASURES}
    # The rules speak of bare measurement names; a struct lambda binds them without touching other columns.
    failed = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(_over(measured, rule), F.lit(1 << bit).cast("bigint")).otherwise(F.lit(0)))
    fields = [value.alias(m) for m, value in values.items()]
    return docs.withColumn(name, F.struct(*fields, failed.alias("failed"))).drop(measured), name


def _over(struct: str, rule: str) -> Column:
    """The rule's condition with each measurement read from the ``struct`` column."""
    return F.expr(" ".join(f"`{struct}`.{token}" if token in MEASURES else token for token in rule.split()))


def passes(ledger: Column, policy: str) -> Column:
    """Whether a document fails none of the policy's rules."""
    return ledger["failed"].bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("bigint")) == 0


def ablation(ledger: DataFrame, column: str, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects."""
    failed = F.col(column)["failed"].bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("bigint"))
    counts = []
    for rule in POLICIES[policy]:
        bit = F.lit(policy_mask([rule])).cast("bigint")
        counts.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(failed.bitwiseAND(bit) != 0).alias("n_failed"),
                F.count_if(failed == bit).alias("n_only"),
            )
        )
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "prose") -> DataFrame:
    """The documents that the policy accepts, with their own columns.

    Null and empty texts have too few words for both policies and go. Repeated rows are judged alike.
    """
    ledger, name = quality_ledger(docs)
    return ledger.where(passes(F.col(name), policy)).drop(name)


def rule_effects(docs: DataFrame) -> DataFrame:
    """What each rule of each policy does to ``docs``: policy, rule, n_failed and n_only.

    ``n_only`` documents would come back if the policy did without the rule. The texts are measured once for all policies.
    """
    ledger, name = quality_ledger(docs.select("text"))
    stored = materialize(ledger.select(name), "quality_ledger")
    effects = [ablation(stored, name, policy).select(F.lit(policy).alias("policy"), "*") for policy in POLICIES]
    return reduce(DataFrame.unionByName, effects)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its measurements, whether the base rules reject it, and whether the full policy keeps it."""
    ledger, name = quality_ledger(docs.select("doc_id", "text"))
    entry = F.col(name)
    return ledger.select(
        "doc_id",
        *[entry[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(entry, "base")).alias("base_failed"),
        passes(entry, "prose").alias("kept"),
        entry["failed"].alias("failed_rules"),
    )
