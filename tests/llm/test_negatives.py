"""Hard negatives against scoring every pair in plain integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fundmart.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def slow_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    def usable(row: tuple) -> bool:
        return row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[1])

    own = {row[0]: ([math.floor(256 * float(np.float32(x))) for x in row[1]], row[2]) for row in rows if usable(row)}
    found = set()
    for anchor in anchors & own.keys():
        vector, label = own[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), n) for n, (other, _) in own.items())
        near = [(n, -s) for s, n in scores if n != anchor and own[n][1] == label][:5]
        for positive, best in near:
            far = [(n, -s) for s, n in scores if own[n][1] != label and 30 * best <= -100 * s <= 90 * best][:10]
            found |= {(anchor, positive, rank, n, best, s) for rank, (n, s) in enumerate(far, 1)}
    return found


def test_equals_scoring_every_pair(spark):
    draw = random.Random(5)
    rows = [(n, [draw.choice([draw.gauss(0, 0.4), 0.25]) for _ in range(6)], draw.randrange(3)) for n in range(300)]
    rows += [(300 + n, rows[n % 4][1], n % 3) for n in range(60)]
    rows += [(400, None, 1), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (402, [math.nan] * 6, 1), (403, [math.inf] * 6, 2), (404, [0.1] * 6, None)]
    rows += [(405, [], 1), (406, [0.5, 0.5], 2), (407, [0.0] * 6, 7), (410, None, None)]
    anchors = {n for n, *_ in rows if n % 10 == 0}
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS is_anchor", "2 AS id", "3 AS part")
    found = negatives.hard_negatives(frame, frame["vec_id"] % 10 == 0).collect()
    assert {tuple(row) for row in found} == slow_negatives(rows, anchors)
    assert len(found) == len(slow_negatives(rows, anchors)) > 500


def test_repeated_rows_and_empty_table(spark):
    rows = [(n, [1.0, n / 40], n % 2) for n in range(40)]
    once, twice = (
        sorted(negatives.hard_negatives(spark.createDataFrame(table, SCHEMA), negatives.F.col("vec_id") < 3).collect()) for table in (rows, rows + rows[::-1])
    )
    assert once == twice
    assert negatives.negatives_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 300, 40_000, 2**24])
def test_residue_product_is_exact(size):
    draw = np.random.default_rng(size)
    left, right = draw.integers(-size, size, (7, 600)), draw.integers(-size, size, (9, 600))
    product = negatives.ResidueProduct(left.astype(float), right.astype(float))
    assert (product.scores(slice(None), slice(None)).astype(np.int64) == left @ right.T).all()


def test_scores_beyond_64_bits_are_refused():
    huge = np.full((1, 2), 2.0**40)
    with pytest.raises(ValueError, match="too large"):
        negatives.ResidueProduct(huge, huge)
