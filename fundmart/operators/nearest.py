"""Finds the nearest of many texts by edit distance, without comparing every pair.

The texts to choose from are read as a tree of their last letters, so that texts with the same ending are compared once up to
there. A branch is left as soon as it differs in more letters than allowed. The allowance starts small and doubles for those texts
that have found nothing yet, so a text with a close partner never looks at distant ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

FIRST_ALLOWANCE = 2
#: Most choices in one tree, and texts that one task looks up in it.
CHOICES_PER_TREE = 10_000
TEXTS_PER_TASK = 1_000
#: Numbers that a search holds at most for the branches it follows at once.
CELLS_AT_ONCE = 20_000_000
FAR = 10_000
FOUND = "text string, distance int, code bigint"


class Level(NamedTuple):
    """Branches of one depth: the first child of each branch above, and each one's letter and first text."""

    first: np.ndarray
    letter: np.ndarray
    row: np.ndarray


def letters_from_end(texts: list[str]) -> np.ndarray:
    """The code points of each text from its last to its first, with at least one zero behind."""
    width = max(map(len, texts)) + 1
    return np.array([text[::-1] for text in texts], dtype=f"U{width}").view(np.uint32).reshape(len(texts), width)


def tree_of(letters: np.ndarray) -> list[Level]:
    """The levels of the tree over different rows of letters in ascending order."""
    shared = np.r_[-1, np.argmin(letters[1:] == letters[:-1], axis=1)]
    levels, above = [], np.zeros(1, dtype=np.int64)
    for depth in range(letters.shape[1]):
        row = np.flatnonzero(shared <= depth)
        levels.append(Level(np.searchsorted(row, np.r_[above, len(letters)]), letters[row, depth], row))
        above = row
    return levels


def next_costs(costs: np.ndarray, near: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Edit distances after one more letter, for the beginnings of a text that are about as long.

    ``costs`` holds a row per branch, ``near`` the text's letters in the same places.
    """
    found = costs + (near != letter[:, None])
    found[:, :-1] = np.minimum(found[:, :-1], costs[:, 1:] + 1)
    place = np.arange(costs.shape[1], dtype=costs.dtype)
    return np.minimum.accumulate(found - place, axis=1) + place


def near_texts(levels: list[Level], texts: list[str], allowed: np.ndarray) -> pd.DataFrame:
    """All (text, row, distance, length) of texts and rows of the tree that differ by at most ``allowed`` edits."""
    most = int(allowed.max())
    letters, length = letters_from_end(texts), np.array([len(text) for text in texts])
    padded = np.pad(letters, ((0, 0), (most, len(levels) + most)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * most + 1, axis=1)
    place = np.arange(-most, most + 1)
    text, branch = np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64)
    costs = np.tile(np.where(place < 0, FAR, place).astype(np.int16), (len(texts), 1))
    found = []
    for depth, level in enumerate(levels):
        count = level.first[branch + 1] - level.first[branch]
        parent = np.repeat(np.arange(len(branch)), count)
        branch = level.first[branch][parent] + np.arange(len(parent)) - (np.cumsum(count) - count)[parent]
        letter = level.letter[branch]

        ended = np.flatnonzero(letter == 0)
        at = length[text[parent[ended]]] - depth + most
        ended, at = ended[(at >= 0) & (at <= 2 * most)], at[(at >= 0) & (at <= 2 * most)]
        found.append((text[parent[ended]], level.row[branch[ended]], costs[parent[ended], at], np.full(len(ended), depth)))

        goes_on = np.flatnonzero(letter)
        parent, branch, letter = parent[goes_on], branch[goes_on], letter[goes_on]
        text = text[parent]
        costs = next_costs(costs[parent], windows[text, depth], letter)
        alive = np.flatnonzero(costs.min(axis=1) <= allowed[text])
        text, branch, costs = text[alive], branch[alive], costs[alive]
        if not len(text):
            break
    rows = pd.DataFrame(dict(zip(("text", "row", "distance", "length"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
    return rows[rows["distance"].to_numpy() <= allowed[rows["text"].to_numpy()]]


def _most_edits(length: np.ndarray, most_pct: int) -> np.ndarray:
    """Edits by which a text of this length can differ from another, which may be longer by as many letters."""
    return length * most_pct // (100 - most_pct)


def _look_up(allowance: int, most_pct: int):
    def look_up(texts: pd.DataFrame, choices: pd.DataFrame) -> pd.DataFrame:
        """The nearest choice of each text, null where none is near enough."""
        names = texts["text"].tolist()
        best = pd.DataFrame({"text": names, "distance": None, "code": None})
        if not len(names) or not len(choices):
            return best
        letters = letters_from_end(choices["choice"].tolist())
        order = np.lexsort(letters.T[::-1])
        levels, codes = tree_of(letters[order]), choices["code"].to_numpy()[order]
        at_once = max(1, CELLS_AT_ONCE // (len(choices) * (2 * allowance + 1)))
        parts = [best]
        for n in range(0, len(names), at_once):
            part = names[n : n + at_once]
            length = np.array([len(name) for name in part])
            near = near_texts(levels, part, np.minimum(_most_edits(length, most_pct), allowance))
            near = near[near["distance"] * 100 <= np.maximum(length[near["text"]], near["length"]) * most_pct]
            near = near.assign(code=codes[near["row"]]).sort_values(["distance", "code"]).drop_duplicates("text")
            parts.append(pd.DataFrame({"text": [part[t] for t in near["text"]], "distance": near["distance"], "code": near["code"]}))
        return pd.concat([part.astype({"distance": "Int32", "code": "Int64"}) for part in parts])

    return look_up


def nearest_texts(texts: DataFrame, choices: DataFrame, most_pct: int) -> DataFrame:
    """For each different ``text`` the nearest ``choice``: text, distance and the choice's code, the smaller one of equally near.

    The distance is the fewest letters to insert, delete or replace, at most ``most_pct`` percent of the longer text's length.
    Texts without such a choice are left out. Texts and choices are not empty, and choices differ.
    """
    spark = texts.sparkSession
    texts, choices = materialize(texts.select("text"), "texts"), materialize(choices.select("choice", "code"), "choices")
    trees = 1 + choices.count() // CHOICES_PER_TREE
    # Neighbours in the order of their endings share a tree, so most trees are left after a few letters.
    by_ending = choices.repartitionByRange(trees, F.reverse("choice")).withColumn("tree", F.spark_partition_id())
    by_ending = materialize(by_ending, "choices_by_ending")
    allowance, found = FIRST_ALLOWANCE, []
    while waiting := texts.count():
        parts = 1 + waiting // TEXTS_PER_TASK
        here = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts))).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        there = by_ending.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
        here, there = (side.repartition(trees * parts, "tree", "part").groupBy("tree", "part") for side in (here, there))
        near = here.cogroup(there).applyInPandas(_look_up(allowance, most_pct), FOUND)
        best = near.groupBy("text").agg(F.min(F.when(F.col("code").isNotNull(), F.struct("distance", "code"))).alias("best"))
        best = materialize(best, "nearest_texts")
        found.append(best.where("best IS NOT NULL").select("text", "best.*"))
        texts = best.where(F.col("best").isNull() & (F.floor(F.length("text") * most_pct / (100 - most_pct)) > allowance)).select("text")
        allowance *= 2
    nearest = spark.createDataFrame([], FOUND)
    for part in found:
        nearest = nearest.unionByName(part)
    return nearest
