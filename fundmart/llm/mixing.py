"""Mixing sources to target weights with pivotal dependent rounding.

A source that must give r times its words gives each document r copies on average: the whole part of r to every
document and one more copy with the fractional part as probability. Independent draws would miss the target by
chance. Here two documents at a time exchange words of their fractional copies, in a random direction that keeps
each one's expected copies, until one of the two is whole. The sum of words never changes, so only the last open
document of a source rounds the total. Documents meet in leaves of bounded size, and the leaves' open documents in
a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.text import WORD, free_name
from fundmart.operators.ids import assign_ids
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
LEAF_ROWS = 20_000
#: Open documents of so many leaves meet in one node of the next level.
FAN_IN = 1_000
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    one_each = F.regexp_replace(text, f"{WORD}[\\x20\\x09-\\x0D]*", "w")
    return F.coalesce(F.length(F.translate(one_each, SPACE, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``, which together make up all sizes.

    Sources in code-point order, null last, take the weights in turn. A target stops at ``most`` times its source's
    size; what is cut off goes to the others by weight, until no target is above its limit.
    """
    ranked = assign_ids(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.withColumn("weight", weight), "source_weights")
    limit, level, capped = F.col("source_size") * most, 0.0, -1
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    while total:
        full = F.col("weight") * level >= limit
        n, used, free = ranked.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (total - used) / free
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def exchange(size: np.ndarray, part: np.ndarray, draw: np.ndarray) -> int:
    """Make the fractional copies ``part`` whole in place, but for one; returns its place, or -1 if none is left.

    The order should be by falling size: a large document that is still open then meets many small ones.
    """
    open_at = -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if open_at < 0:
            open_at = i
            continue
        a, b = open_at, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])  # words that b can give to a
        down = min(part[a] * size[a], (1 - part[b]) * size[b])  # words that a can give to b
        words = up if draw[i] * (up + down) < down else -down
        whole_a = words == ((1 - part[a]) * size[a] if words > 0 else -part[a] * size[a])
        whole_b = words == (part[b] * size[b] if words > 0 else -(1 - part[b]) * size[b])
        part[a] = float(words > 0) if whole_a else part[a] + words / size[a]
        part[b] = float(words < 0) if whole_b else part[b] - words / size[b]
        open_at = b if whole_a and not whole_b else a if whole_b and not whole_a else -1
    return open_at


def _settle(last: bool):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        part = rows["part"].to_numpy(dtype=float, copy=True)
        draw = np.random.default_rng([int(key[0]), int(key[1]), len(rows)]).random(len(rows))
        left = exchange(rows["size"].to_numpy(dtype=float), part, draw)
        if last and left >= 0:
            part[left] = round(part[left])
        return rows.assign(part=part)

    return settle


def copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: doc_id, source, source_size, target, copies (long).

    Takes doc_id, source and size. Rows that share both doc_id and source are one document, whose copies hold for
    each of its rows. Documents without words are taken never. Null is a source of its own. Reruns agree.
    """
    known = docs.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sizes = known.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sizes = materialize(sizes, "source_sizes")
    targets = source_targets(sizes.select("source", "source_size"))
    per_source = materialize(
        targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
            "t.*", F.ceil(F.col("s.n_docs") / LEAF_ROWS).alias("leaves"), F.xxhash64("t.source").alias("tree")
        ),
        "source_targets",
    )
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    planned = (
        known.alias("d")
        .join(per_source.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("d.*", "source_size", "target", "tree", F.pmod(F.xxhash64("doc_id"), "leaves").alias("node"), ratio.alias("ratio"))
        .withColumn("whole", F.when(F.col("size") > 0, F.floor("ratio")).otherwise(0).cast("long"))
        .withColumn("part", F.when(F.col("size") > 0, F.col("ratio") - F.col("whole")).otherwise(0.0))
        .drop("ratio")
    )
    leaves = per_source.agg(F.max("leaves")).first()[0] or 0
    settled = []
    while True:
        last = leaves <= 1
        tree = F.abs(F.col("tree").bitwiseAND(F.lit(0x7FFFFFFF)))
        level = planned.groupBy(tree, "node").applyInPandas(_settle(last), planned.schema)
        if last:
            settled.append(level)
            break
        level = materialize(level, "mix_level")
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(level.where(~still_open))
        planned = level.where(still_open).withColumn("node", F.floor(F.col("node") / FAN_IN).cast("long"))
        leaves = -(-leaves // FAN_IN)
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    return rows.select("doc_id", "source", "source_size", "target", (F.col("whole") + F.col("part").cast("long")).alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, in its own columns.

    Documents with a null or empty text have no words and are left out. Rows that repeat id and source are taken alike.
    """
    doc, source, times, copy = (free_name(docs, name) for name in ("taken_doc", "taken_source", "taken_times", "taken_copy"))
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    plan = copies(sized).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias(doc), F.col("source").alias(source), F.col("copies").alias(times))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & F.col("source").eqNullSafe(F.col(source))
    taken = docs.join(plan, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    plan = copies(sized)
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    return sized.alias("d").join(plan.alias("p"), same).select(
        "d.doc_id", "d.size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("copies") * F.col("d.size")).alias("taken"), "copies",
    )
