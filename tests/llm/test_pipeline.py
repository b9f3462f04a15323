"""The pipeline's stages keep the columns, let only clean, single documents through, hide secrets and mix the rest."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_stages_filter_and_keep_columns(spark, tmp_path):
    leak = prose(70, 20)
    texts = [*odd_texts(), (50, prose(60, 100) + " " + leak), (51, prose(61, 100))]
    # Made-up tokens and account numbers, each in a text of its own.
    keys = {200 + n: hashlib.sha1(str(n).encode()).hexdigest() for n in range(30)}
    texts += [(doc, f'{prose(doc, 60)} token = "{key}" {prose(doc + 500, 20)}') for doc, key in keys.items()]
    texts += [(300 + n, f"{prose(300 + n, 70)} account {4000_0000_0000_0000 + 7919 * n}") for n in range(30)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    clean = {row.doc_id: row.text for row in kept.collect()}
    assert set(clean) == {4, 7, 10, 51, *range(200, 230), *range(300, 330)}
    expected = {doc: text.replace(keys.get(doc, "none"), "<secret>") for doc, text in texts if doc in clean}
    assert clean == expected

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns
    taken = [(row.doc_id, row.text) for row in mixed.collect()]
    assert all(expected[doc] == text for doc, text in taken) and all(taken.count(row) <= 3 for row in taken)
    words, wanted = (sum(len(text.split()) for text in own) for own in ([text for _, text in taken], expected.values()))
    # Each of the four sources may miss its target by its last open document, at most half of the longest text.
    assert abs(words - wanted) <= 4 * 3000 / 2


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
