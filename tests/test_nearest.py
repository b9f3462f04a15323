"""Nearest texts against comparing every pair, over several trees, and how much work the search does."""

from __future__ import annotations

import random

import numpy as np

from fundmart.operators import nearest
from tests.test_names import edits


def _names(draw: random.Random, n: int) -> list[str]:
    """Made-up scheme names that differ in their first words only."""
    syllables = ["ni", "ka", "de", "shi", "to", "ru", "ve", "lo", "mi", "bha", "su", "gé"]
    ends = ["large cap fund direct plan growth", "gilt fund regular plan growth", "elss fund direct plan idcw"]
    names: set[str] = set()
    while len(names) < n:
        names.add(f"{''.join(draw.choices(syllables, k=2))} {''.join(draw.choices(syllables, k=3))} {draw.choice(ends)}")
    return sorted(names)


def _tree(names: list[str]) -> list[nearest.Level]:
    return nearest.tree_of(nearest.letters_from_end(sorted(names, key=lambda name: name[::-1])))


def test_nearest_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHOICES_PER_TREE", 40)
    monkeypatch.setattr(nearest, "TEXTS_PER_TASK", 25)
    draw = random.Random(4)
    choices = [(name, draw.randrange(1000)) for name in _names(draw, 150)]
    texts = [name.replace(" plan", "") for name, _ in choices[::4]] + [name[3:] for name, _ in choices[::7]] + ["gilt", "no such name at all"]
    expected = {}
    for text in set(texts):
        near = [(edits(text, name), code) for name, code in choices if 100 * edits(text, name) <= 20 * max(len(text), len(name))]
        if near:
            expected[text] = min(near)
    found = nearest.nearest_texts(
        spark.createDataFrame([(text,) for text in set(texts)], "text string"), spark.createDataFrame(choices, "choice string, code long"), 20
    ).collect()
    assert {row.text: (row.distance, row.code) for row in found} == expected
    assert len(found) == len(expected)


def test_more_choices_hardly_add_comparisons(monkeypatch):
    compared = []
    step = nearest.next_costs
    monkeypatch.setattr(nearest, "next_costs", lambda costs, *more: compared.append(len(costs)) or step(costs, *more))
    names = _names(random.Random(5), 16_000)
    texts = [name.replace(" plan", "") for name in names[::800]]
    work = []
    for choices in (names[::8], names):
        compared.clear()
        found = nearest.near_texts(_tree(choices), texts, np.full(len(texts), 5))
        assert set(found["text"]) == set(range(len(texts)))
        work.append(sum(compared))
    assert work[1] < 2 * work[0]
    assert work[1] < len(texts) * len(names) / 10
