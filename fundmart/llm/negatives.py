"""Hard negatives for training embedding models: rows of another label that score almost like an anchor's own positives.

Scores are exact integer inner products, computed as a matrix product in a residue number system. The integer
components are taken modulo several small primes, and each residue matrix is multiplied in float32, which is exact since no sum reaches
2**24. Chinese remaindering puts the signed scores together again. Windows of scores, given by the positives, then select
the negatives.

Rows are dealt over parts and anchors over blocks. Each task scores one block of anchors against one part of the rows and
keeps a few rows per anchor, so neither side has to fit into one task.
"""

from __future__ import annotations

from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.llm.text import free_name
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

#: Components are multiplied by this and rounded down to integers.
SCALE = 256
#: Columns that are multiplied before the sums are reduced. 256 products of residues up to 254 stay below 2**24.
COLUMNS_AT_ONCE = 256
LARGEST_MODULUS = 511
#: Rows and anchors that one task scores at most, and the least number of parts that rows are dealt over.
ROWS_PER_PART, ANCHORS_PER_BLOCK, LEAST_PARTS = 250_000, 16_384, 16
#: Scores that are held at once: anchors by rows.
TILE = (512, 4_096)
#: Scores lie below this, so that they fit into 64 bits.
LARGEST_SCORE = 2**62


@cache
def moduli() -> list[int]:
    """The odd primes up to LARGEST_MODULUS, largest first."""
    return [n for n in range(LARGEST_MODULUS, 2, -2) if all(n % d for d in range(3, isqrt(n) + 1, 2))]


def balanced(values: np.ndarray, modulus: int) -> np.ndarray:
    """The residues nearest to zero. The second step corrects quotients that rounding had moved to the next integer."""
    for _ in range(2):
        values = values - np.rint(values * values.dtype.type(1 / modulus)) * values.dtype.type(modulus)
    return values


class ResidueProduct:
    """Exact inner products of integer vectors, given as float64 matrices with one vector a row."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        norms = [float(np.sqrt((side * side).sum(axis=1).max())) if side.size else 0.0 for side in (left, right)]
        bound = norms[0] * norms[1] * (1 + 1e-9) + 1
        if bound >= LARGEST_SCORE:
            raise ValueError("components are too large: scores would not fit into 64 bits")
        self.moduli, self.span = [], 1
        for prime in moduli():
            if self.span > 2 * bound:
                break
            self.moduli.append(prime)
            self.span *= prime
        self.dtype = np.float32 if self.span < 1 << 24 else np.int64
        self.left, self.right = ([balanced(side, m).astype(np.float32) for m in self.moduli] for side in (left, right))

    def scores(self, rows: slice, columns: slice) -> np.ndarray:
        """Scores of some vectors on the left with some on the right."""
        digits: list[np.ndarray] = []
        total, weight = None, 1
        for k, modulus in enumerate(self.moduli):
            digit = self._residues(k, rows, columns)
            for other, known in zip(self.moduli, digits, strict=False):
                inverse = pow(other, -1, modulus)
                digit = balanced((digit - known) * np.float32(min(inverse, inverse - modulus, key=abs)), modulus)
            digits.append(digit)
            part = digit.astype(self.dtype, copy=False) * self.dtype(weight)
            total = part if total is None else total + part
            weight *= modulus
        return total

    def _residues(self, k: int, rows: slice, columns: slice) -> np.ndarray:
        left, right = self.left[k][rows], self.right[k][columns]
        total = np.zeros((len(left), len(right)), dtype=np.float32)
        for start in range(0, left.shape[1], COLUMNS_AT_ONCE):
            own = slice(start, start + COLUMNS_AT_ONCE)
            total = balanced(total + left[:, own] @ right[:, own].T, self.moduli[k])
        return total


def first_in_windows(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows in each window of each anchor, as arrays: anchor, window, row, score.

    ``low`` and ``high`` have an anchor's windows of scores in its row, both ends included. Of equal scores the earlier row wins.
    """
    n_windows = low.shape[1]
    product = ResidueProduct(anchors, rows)
    found = []
    for a0 in range(0, len(anchors), TILE[0]):
        own = slice(a0, a0 + TILE[0])
        least, most = (np.clip(side[own], -product.span, product.span).astype(product.dtype) for side in (low, high))
        slot, row, score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for r0 in range(0, len(rows), TILE[1]):
            scores = product.scores(own, slice(r0, r0 + TILE[1]))
            for w in range(n_windows):
                a, r = np.nonzero((scores >= least[:, w, None]) & (scores <= most[:, w, None]))
                slot, row = np.r_[slot, a * n_windows + w], np.r_[row, r + r0]
                score = np.r_[score, scores[a, r].astype(np.int64)]
            order = np.lexsort((row, -score, slot))
            slot, row, score = slot[order], row[order], score[order]
            rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
            # Rows that follow lose against equal scores, so a full window asks for more than its last score.
            full = rank == k - 1
            least[slot[full] // n_windows, slot[full] % n_windows] = score[full] + 1
            slot, row, score = slot[rank < k], row[rank < k], score[rank < k]
        found.append((slot // n_windows + a0, slot % n_windows, row, score))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 4


def _usable(rows: pd.DataFrame, width: int) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows with finite components, one per id and in order of ids, and their integer components."""
    vectors = np.zeros((len(rows), width))
    for n, vector in enumerate(rows["vector"]):
        vectors[n, : len(vector)] = vector
    vectors = np.floor(SCALE * vectors)
    finite = np.isfinite(vectors).all(axis=1)
    rows, vectors = rows[finite], vectors[finite]
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    if rows["id"].duplicated().any():
        order = np.array(sorted(range(len(rows)), key=lambda n: (rows["id"].iat[n], rows["label"].iat[n], tuple(vectors[n]))))
    rows, vectors = rows.iloc[order], vectors[order]
    first = ~rows["id"].duplicated().to_numpy()
    return rows[first].reset_index(drop=True), vectors[first]


def _both_usable(anchors: pd.DataFrame, rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame, np.ndarray]:
    width = max((len(vector) for side in (anchors, rows) for vector in side["vector"]), default=0)
    return *_usable(anchors, width), *_usable(rows, width)


def _positives_in(k: int):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        anchors, vectors, rows, others = _both_usable(anchors, rows)
        found = []
        for label in anchors["label"].unique():
            own, same = (np.flatnonzero(side["label"] == label) for side in (anchors, rows))
            any_score = np.full((len(own), 1), LARGEST_SCORE)
            # One more than asked for, since the anchor itself may be among them.
            a, _, r, score = first_in_windows(vectors[own], others[same], -any_score, any_score, k + 1)
            pairs = pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[own[a]], "positive_id": rows["id"].to_numpy()[same[r]], "score": score})
            found.append(pairs[pairs["anchor_id"] != pairs["positive_id"]])
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "score": []}, dtype="int64")

    return search


def _negatives_in(k: int, percent: tuple[int, int]):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        anchors, vectors, rows, others = _both_usable(anchors, rows)
        found = []
        for label in anchors["label"].unique():
            own, other = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] != label)
            known = anchors.iloc[own]
            width = known["positives"].str.len().max()
            ids, scores = np.zeros((len(own), width), dtype=np.int64), np.full((len(own), width), -1)
            for n, (their_ids, their_scores) in enumerate(zip(known["positives"], known["scores"], strict=True)):
                ids[n, : len(their_ids)], scores[n, : len(their_ids)] = their_ids, their_scores
            # No score is at least 30 % and at most 90 % of a negative one, so the padding finds nothing.
            low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
            a, w, r, score = first_in_windows(vectors[own], others[other], low, high, k)
            pairs = {"anchor_id": known["id"].to_numpy()[a], "positive_id": ids[a, w], "negative_id": rows["id"].to_numpy()[other[r]]}
            found.append(pd.DataFrame({**pairs, "positive_score": scores[a, w], "negative_score": score}))
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.concat(found) if found else pd.DataFrame({name: [] for name in columns}, dtype="int64")

    return search


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Per anchor and positive the best rows of other labels whose score lies within ``percent`` of the positive's.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on it. An anchor's positives are the best other
    rows of its label. Higher scores come first, then smaller ids. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id, label or vector, and those with a component that is null or not finite, take no part. Of rows that share an id
    the one with the smallest label and vector counts. Missing components at the end of shorter vectors are zero. An
    anchor without positives, or a positive without rows in its window, has no result.
    """
    kept = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    anchor = free_name(kept, "is_anchor")
    n_rows, n_anchors = kept.select(is_anchor.alias(anchor)).agg(F.count(F.lit(1)), F.count_if(anchor)).first()
    parts, blocks = max(LEAST_PARTS, 1 + n_rows // ROWS_PER_PART), 1 + n_anchors // ANCHORS_PER_BLOCK
    dealt = [F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (parts, blocks)]
    fields = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    every_part, every_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (parts, blocks))
    rows = kept.select(*fields, dealt[0].alias("part"), every_block.alias("block")).groupBy("block", "part")
    anchors = kept.where(is_anchor).select(*fields, dealt[1].alias("block"))

    near = anchors.select("*", every_part.alias("part")).groupBy("block", "part").cogroup(rows)
    near = near.applyInPandas(_positives_in(positives), "anchor_id long, positive_id long, score long")
    best = _first(near, ["anchor_id"], ["score", "positive_id"], positives)
    listed = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("best"))
    listed = materialize(listed.select("anchor_id", F.col("best.positive_id").alias("positives"), F.col("best.score").alias("scores")), "positives")

    known = anchors.join(listed, anchors["id"] == listed["anchor_id"]).drop("anchor_id")
    far = known.select("*", every_part.alias("part")).groupBy("block", "part").cogroup(rows)
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    far = far.applyInPandas(_negatives_in(negatives, percent), schema)
    best = _first(far, ["anchor_id", "positive_id"], ["negative_score", "negative_id"], negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, group: list[str], order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their rank: largest score, then smallest id."""
    window = Window.partitionBy(*group).orderBy(F.desc(order[0]), order[1])
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def negatives_report(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row. The labels of every seventh row are moved on by one first, as label noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", "embedding", moved.alias("label")), F.col("vec_id") % 100 == 0)
