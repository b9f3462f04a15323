"""Toxicity scores: gradients against finite differences, and accuracy on texts that were held out.

The insults are nonsense words made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np

from fundmart.llm import toxicity
from tests.llm.rows import documents, odd_texts, prose

INSULTS = ["zorgwitz", "krumpfel", "blattnik"]
LABELS = "doc_id long, quality int, toxic int, text string"


def made_texts(count: int) -> list[tuple[int, str, int]]:
    """Texts of which every third is toxic; the insults carry changing endings and come once in about 40 words."""
    draw, rows = random.Random(8), []
    for n in range(count):
        words = prose(1000 + n, draw.randint(30, 400)).split()
        if n % 3 == 0:
            for at in range(draw.randrange(20), len(words), 40):
                words[at] = draw.choice(INSULTS) + draw.choice(["", "s", "en", "ish"])
        rows.append((n, " ".join(words), int(n % 3 == 0)))
    return rows


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(1)
    inputs = draw.random((9, 5, toxicity.FEATURES)).astype(np.float32)
    length, label = np.array([9, 9, 4, 1, 0]), np.array([1, 0, 1, 0, 0], dtype=np.float32)
    inputs *= (np.arange(9)[:, None] < length)[:, :, None]

    def loss(network: toxicity.Network) -> float:
        logit = network.forward(inputs, length)[0].astype(float)
        return float(np.mean(np.logaddexp(0, logit) - label * logit))

    for name in toxicity.Network().weights:
        taught = toxicity.Network()
        taught.learn(inputs, length, label)
        slope = taught.moments[name][0] / 0.1
        for place in [tuple(draw.integers(n) for n in slope.shape) for _ in range(6)]:
            ends = []
            for step in (0.01, -0.01):
                moved = toxicity.Network()
                moved.weights[name][place] += step
                ends.append(loss(moved))
            assert abs((ends[0] - ends[1]) / 0.02 - slope[place]) < 2e-3, name


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(600)
    docs = documents(spark, [row[:2] for row in rows] + odd_texts()[:1])
    labels = spark.createDataFrame([(doc, 1, toxic, "clash") for doc, _, toxic in rows] + [(5000, 1, 1, "no text"), (1, 0, None, "")], LABELS)
    found = toxicity.toxicity_report(docs, labels).collect()
    truth = {doc: toxic for doc, _, toxic in rows}
    held = [row for row in found if row.held_out and row.doc_id]
    assert len(found) == len(rows) + 1 and 150 < len(held) < 250
    assert sum(row.predicted == truth[row.doc_id] for row in held) > 0.95 * len(held)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in found)


def test_one_toxic_window_in_a_long_text_is_enough():
    rows = made_texts(300)
    model = toxicity.train([text for _, text, _ in rows], np.array([toxic for *_, toxic in rows]))
    clean = prose(9, 20_000)
    late = clean + " " + " ".join(f"zorgwitz {word} krumpfels" for word in clean.split()[:20])
    texts = [late, clean, None, "", "!!", "Krumpfel ZORGWITZ blattnik", clean, late]
    score = model.score(texts)
    assert (score[[0, 5, 7]] > 0.7).all() and (score[[1, 2, 3, 4, 6]] < 0.3).all()
    assert np.allclose(score, [model.score([text])[0] for text in texts], atol=1e-5)


def test_nothing_learned_without_both_labels(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "1 AS toxicity")
    for labels in ([], [(4, 1, 0, "")]):
        found = toxicity.toxicity_report(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert len(found) == len(odd_texts()) and all((row.score, row.predicted) == (0, 0) for row in found)
    scored, name = toxicity.with_toxicity(docs, None)
    assert name == "toxicity_" and scored.columns == [*docs.columns, name]
    assert toxicity.toxicity_report(docs.limit(0), spark.createDataFrame([(4, 1, 0, "")], LABELS)).count() == 0
