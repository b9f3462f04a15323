"""SimHash fingerprints and groups against comparing every pair."""

from __future__ import annotations

import numpy as np
import xxhash

from fundmart.llm import simhash
from fundmart.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, prose


def slow_fingerprint(text: str | None) -> int:
    own = [word.lower() for word in (text or "").split()]
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    base = prose(50, 400).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 9)]
    texts = odd_texts() + [(100 + n, text) for n, text in enumerate(near)]
    prints = {doc: slow_fingerprint(text) for doc, text in texts}
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash.near_duplicate_report(documents(spark, texts)).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    kept = simhash.keep_one_of_each(documents(spark, texts + texts[:3])).collect()
    assert sorted(row.doc_id for row in kept) == sorted(set(group.values()))


def test_bit_planes_find_all_within_three_bits():
    draw = np.random.default_rng(3)
    prints = np.r_[draw.integers(-(2**63), 2**63 - 1, 50), [0, 7, 15, -1]].astype(np.int64)
    planes = simhash.BitPlanes(prints)
    for own in prints.tolist():
        near = [n for n, other in enumerate(prints.tolist()) if ((own ^ other) & (2**64 - 1)).bit_count() <= 3]
        assert planes.near(own) == sum(1 << n for n in near)


def test_large_groups_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    classes = spark.createDataFrame([((1 << n) - 1, n) for n in range(30)], "fingerprint long, doc long")
    roots = connected_components(simhash.fingerprint_links(classes))
    assert {row.component for row in roots.collect()} == {0} and roots.count() == 29


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    found = dict(tuple(row) for row in connected_components(links).collect())
    assert found == {**{n: 0 for n in range(1, 41)}, 91: 90}
