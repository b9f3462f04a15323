"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundmart.llm import ranking
from tests.llm.rows import documents, odd_texts, prose

QUERIES = "item_id long, text string, doc_id long, score string"


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]


def slow_ranking(texts: list[tuple], queries: list[tuple]) -> set[tuple]:
    own = [(doc, Counter(terms(text))) for doc, text in texts]
    n_docs, n_words = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    df = Counter(term for _, c in own for term in c)
    found = set()
    for item, text in queries:
        scores = []
        for doc, counts in own:
            m = 10 + 90 * counts.total() * n_docs // n_words
            score = 0
            for term in set(terms(text)) & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return found


@pytest.mark.parametrize(("chars_per_pass", "shard"), [(4_000_000, 2_000_000), (500, 40)])
def test_equals_scoring_every_document(spark, monkeypatch, chars_per_pass, shard):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranking, "FIRST_DEPTH", 2)
    draw = random.Random(3)
    common = prose(70, 50).split()
    made = [(100 + n, " ".join(draw.choices(common, weights=range(1, 51), k=draw.randint(1, 80)))) for n in range(300)]
    texts = odd_texts() + made + [(900 + n, made[0][1].upper()) for n in range(25)]
    queries = [(n, " ".join(draw.choices(common, k=draw.randint(1, 12)))) for n in range(40)]
    queries += [(50, made[0][1]), (51, "one"), (52, "no-such-word"), (53, ""), (54, None), (55, odd_texts()[10][1])]
    table = spark.createDataFrame([(*query, 1, "x") for query in queries], QUERIES)
    found = ranking.best_documents(documents(spark, texts), table, chars_per_pass=chars_per_pass).collect()
    assert {tuple(row) for row in found} == slow_ranking(texts, queries)
    assert len(found) == len({(row.item_id, row.rank) for row in found})


def test_missing_ids_repeats_and_empty_tables(spark):
    docs = documents(spark, [(None, "apple pie"), (7, "apple pie"), (7, "apple pie"), (8, "plum tart"), (9, None), (10, "plum cake")])
    queries = spark.createDataFrame([(1, "Apple", 1, "x"), (1, "pie", 1, "x"), (None, "tart", 1, "x")], QUERIES)
    found = ranking.best_documents(docs, queries).collect()
    assert sorted((row.item_id or 0, row["rank"], row.doc_id) for row in found if row.item_id) == [(1, 1, 7), (1, 2, 7), (1, 3, None)]
    assert [row.doc_id for row in found if row.item_id is None] == [8]
    assert ranking.best_documents(docs.limit(0), queries).count() == 0
    assert ranking.best_documents(docs, queries.limit(0)).count() == 0


def test_search_stops_before_the_end_of_long_lists():
    n = 100_000
    impact = np.arange(n, 0, -1)
    term = np.repeat([0, 1], n)
    lists = ranking.ImpactLists(term, np.tile(np.arange(n), 2), np.r_[impact, impact], 2, n)
    doc, score = lists.search(np.array([0, 1]), 10, 0)
    assert doc.tolist() == list(range(10)) and score.tolist() == (2 * impact[:10]).tolist()
    assert not lists.seen.any()
