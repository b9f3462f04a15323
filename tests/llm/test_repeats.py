"""Repeated strings and passages against a direct search over all windows."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np

from fundmart.llm import anchors, passages, suffixes
from fundmart.llm.anchors import unpack
from tests.llm.rows import documents, odd_texts, prose


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def drop(size: int, starts: list[int], width: int) -> list[bool]:
    gone = [False] * size
    for start in starts:
        gone[start : start + width] = [True] * width
    return gone


def strings_left(texts: list[tuple[int, str | None]]) -> dict[int, tuple]:
    raws = {doc: (text or "").encode() for doc, text in texts}
    seen: dict[bytes, int] = {}
    for raw in raws.values():
        for i in range(len(raw) - 399):
            seen[raw[i : i + 400]] = seen.get(raw[i : i + 400], 0) + 1
    expected = {}
    for doc, raw in raws.items():
        gone = drop(len(raw), [i for i in range(len(raw) - 399) if seen[raw[i : i + 400]] > 1], 400)
        runs = re.findall("1+", "".join("1" if g else "0" for g in gone))
        expected[doc] = (len(raw), sum(gone), len(runs), sha(bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return expected


def test_strings_found_anywhere_else_go(spark):
    texts = odd_texts()
    expected = strings_left(texts)
    found = suffixes.substring_report(documents(spark, texts).repartition(5)).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected
    assert expected[7][1] > 0


def test_no_merge_grows_with_a_widespread_line(spark, monkeypatch):
    line = prose(50, 200)
    texts = [(n, prose(100 + n, 90) + line[: (150, 385, 395, 430)[n % 4]] + prose(300 + n // 8, 90)) for n in range(80)] + odd_texts()[4:]
    texts = [(n, text) for n, (_, text) in enumerate(texts)]
    merge, most = suffixes._merge_bucket, 6_000

    def bounded_merge(rows):
        size = sum(int(unpack(places)[2].sum()) for places in rows["places"])
        if size > most:
            raise ValueError(f"{size} suffixes in one merge")
        return merge(rows)

    monkeypatch.setattr(suffixes, "_merge_bucket", bounded_merge)
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_MERGE", 2_000)
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_ANCHOR", 1_000, raising=False)
    found = suffixes.substring_report(documents(spark, texts).repartition(5)).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == strings_left(texts)


def test_passages_found_earlier_go(spark):
    texts = odd_texts()
    seen, expected = set(), {}
    for doc, text in sorted(texts):
        own = (text or "").encode().split()
        starts = []
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            starts += [i] * (window in seen)
            seen.add(window)
        gone = drop(len(own), starts, 20)
        expected[doc] = (len(own), sum(gone), sha(b" ".join(w for w, g in zip(own, gone, strict=True) if not g)))
    found = passages.passage_report(documents(spark, texts).repartition(5)).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected
    assert expected[4][1] == 0 and expected[5][1] == 200


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    texts = odd_texts()[4:6] + [(4, odd_texts()[4][1]), (4, "another text"), (None, "no id")]
    for report in (suffixes.substring_report, passages.passage_report):
        assert report(documents(spark, texts)).count() == len(texts)
        assert report(documents(spark, [])).count() == 0


def test_many_texts_without_an_id(spark):
    texts = [(None, prose(n // 3, 60 + n // 40)) for n in range(600)]
    numbered = [(n, text) for n, (_, text) in enumerate(texts)]
    found = suffixes.substring_report(documents(spark, texts).repartition(5)).collect()
    assert sorted(tuple(row[1:]) for row in found) == sorted(strings_left(numbered).values())
    # Rows that repeat id and text are one document, whose passages start nowhere earlier.
    texts = [(None, prose(n // 3, 60)) for n in range(600)] + [(n // 2, prose(300 + n // 2, 60)) for n in range(40)]
    found = passages.passage_report(documents(spark, texts).repartition(5)).collect()
    assert len(found) == 640 and {row.n_removed for row in found} == {0}


def test_merge_orders_entries_and_reports_shared_prefixes():
    runs = [sorted_texts(k) for k in range(5)]
    entries = [[[0 if n == 0 else suffixes.shared_prefix(run[n - 1], text), text, (k, n), k] for n, text in enumerate(run)] for k, run in enumerate(runs)]
    merged = list(suffixes.merge_runs([iter(run) for run in entries]))
    texts = [runs[k][n] for _, (k, n) in merged]
    assert texts == sorted(text for run in runs for text in run)
    assert [prefix for prefix, _ in merged[1:]] == [suffixes.shared_prefix(a, b) for a, b in zip(texts, texts[1:], strict=False)]


def sorted_texts(seed: int) -> list[bytes]:
    """Different strings of the length of a suffix entry, many of which share long prefixes across seeds."""
    return sorted({(f"{n * 7 % 5}" * (n * (seed + 1) % 90)).encode().ljust(suffixes.ENTRY, b"x") for n in range(30)})


def test_long_texts_are_hashed_in_little_memory():
    units = anchors.byte_hashes(np.random.default_rng(3).integers(0, 256, 4_000_000, dtype=np.uint8))
    tracemalloc.start()
    found = anchors.segments(units, np.array([len(units)]), 400, 32)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.count.sum() == len(units) - 399
    assert peak < units.nbytes


def test_segments_do_not_depend_on_how_many_units_are_hashed_at_once(monkeypatch):
    letters = np.frombuffer("".join(prose(n % 7, 30 + 5 * n) for n in range(40)).encode(), dtype=np.uint8)
    ends = np.array([0, 300, 1_000, 1_000, 1_399, 1_799, 5_000, len(letters)])
    whole = anchors.segments(anchors.byte_hashes(letters), ends, 400, 32)
    for size in (800, 1_000, 1_799, 5_000):
        monkeypatch.setattr(anchors, "UNITS_AT_ONCE", size)
        for expected, found in zip(whole, anchors.segments(anchors.byte_hashes(letters), ends, 400, 32), strict=True):
            assert found.tolist() == expected.tolist()
