"""Source targets by hand, and mixes that meet them."""

from __future__ import annotations

from fundmart.llm import mixing
from tests.llm.rows import documents, odd_texts, prose


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 190)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 400 words: a stops at 30; b, c and null share 370 by 2, 1 and 5.
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 30.0, "b": 92.5, "c": 46.25, None: 231.25}


def test_each_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAF_ROWS", 40)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    docs = documents(spark, [(n, prose(n, 5 + n % 30)) for n in range(900)])
    rows = mixing.mix_report(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_report(docs.repartition(7)).collect()))
    assert all(row.taken <= 3 * row.size and row.taken % row.size == 0 for row in rows)
    taken: dict[tuple[int, float], int] = {}
    for row in rows:
        taken[row.source_size, row.target] = taken.get((row.source_size, row.target), 0) + row.taken
    assert len(taken) == 4 and all(abs(words - target) <= 35 for (_, target), words in taken.items())


def test_odd_rows(spark):
    texts = odd_texts() + odd_texts()[3:5]
    rows = mixing.mix_report(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and {r.taken for r in rows if r.size == 0} == {0}
    assert mixing.mix_report(documents(spark, [])).count() == 0
    docs = documents(spark, texts).withColumnRenamed("lang", "copies")
    assert mixing.mix(docs).columns == docs.columns
    clashing = docs.selectExpr("*", "1 AS size", "2 AS size_id", "3 AS taken_doc", "4 AS taken_doc_")
    assert mixing.mix(clashing).columns == clashing.columns and mixing.mix(clashing).count() == mixing.mix(docs).count()
