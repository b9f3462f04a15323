"""Benchmark decontamination: find passages of benchmark items in documents with Wu-Manber multi-pattern search.

An item's windows of ``window`` consecutive words are the patterns (a shorter item is one pattern). Per block of
``BLOCK`` words a shift table tells how far the search may move on without missing a pattern, so most words of a
clean document are never looked at. Where the shift is zero, a hash of the words up to there names a bucket, whose
patterns are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.text import free_name, plain_words
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

BLOCK = 2
#: Benchmark text that one search table may hold; a larger benchmark is searched in several passes.
CHARS_PER_TABLE = 16_000_000
HITS = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


class PatternTable:
    """Shift table and suffix buckets for word sequences, each a stretch of ``words`` that belongs to an item.

    Both tables are addressed by hash. Blocks that share a slot get the smallest of their shifts, and what a bucket holds is
    compared word by word, so shared slots cost time but neither lose nor add an occurrence.
    """

    def __init__(self, words: list[bytes], start: np.ndarray, length: np.ndarray, item: np.ndarray):
        self.words = words
        self.shortest = int(length.min())
        self.block = min(BLOCK, self.shortest)
        far = min(self.shortest - self.block + 1, 255)
        blocks = _hashes(words, np.arange(len(words)), self.block)
        self.last_shift = (1 << (8 * len(blocks)).bit_length()) - 1
        shift = np.full(self.last_shift + 1, far, dtype=np.uint8)
        for step in range(self.shortest - self.block, -1, -1):
            shift[blocks[start + self.shortest - self.block - step] & self.last_shift] = min(step, far)
        self.shift = shift.tobytes()
        self.last_bucket = (1 << len(start).bit_length()) - 1
        bucket = _hashes(words, start, self.shortest) & self.last_bucket
        order = np.argsort(bucket, kind="stable")
        self.first = np.searchsorted(bucket[order], np.arange(self.last_bucket + 2)).astype(np.int32)
        self.start, self.length, self.item = (column[order].astype(np.int32) for column in (start, length, item))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Every occurrence of a pattern as (first word, word after the last, number of its item)."""
        shift, block, last = self.shift, self.block, self.last_shift
        end = self.shortest
        while end <= len(words):
            step = shift[hash(tuple(words[end - block : end])) & last]
            if not step:
                start = end - self.shortest
                bucket = hash(tuple(words[start:end])) & self.last_bucket
                for n in range(self.first[bucket], self.first[bucket + 1]):
                    at, size = self.start[n], self.length[n]
                    if words[start : start + size] == self.words[at : at + size]:
                        yield start, start + int(size), int(self.item[n])
                step = 1
            end += step


def _hashes(words: list[bytes], starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on. It holds within this process only."""
    return np.fromiter((hash(tuple(words[at : at + size])) for at in starts), dtype=np.int64, count=len(starts))


def build_tables(texts: list[str | None], window: int) -> list[PatternTable]:
    """One table for full windows and one for items shorter than a window, whose shifts would slow the first.

    All patterns are stretches of one list, in which equal words are one object, so a table takes a few bytes for each word.
    """
    known: dict[bytes, bytes] = {}
    words: list[bytes] = []
    sizes = np.zeros(len(texts), dtype=np.int64)
    for n, text in enumerate(texts):
        own = plain_words(text)
        sizes[n] = len(own)
        words += [known.setdefault(word, word) for word in own]
    count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), count)
    start = (np.cumsum(sizes) - sizes)[item] + np.arange(len(item)) - (np.cumsum(count) - count)[item]
    length = np.minimum(sizes, window)[item]
    parts = [length == window, length < window]
    return [PatternTable(words, start[part], length[part], item[part]) for part in parts if part.any()]


def find_hits(text: str | None, tables: list[PatternTable], ids: list[str | None]) -> tuple[int, list[dict[str, int]], list[str]]:
    """Number of words, the maximal runs of words inside benchmark windows, and the ids of the items found."""
    words = plain_words(text)
    runs: list[dict[str, int]] = []
    spans, items = set(), set()
    for table in tables:
        for start, end, item in table.search(words):
            spans.add((start, end))
            items.add(ids[item])
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    return len(words), runs, sorted(items - {None})


def _searcher(items: Broadcast, window: int) -> Callable[[str], Column]:
    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids, texts = items.value
        tables = build_tables(texts, window)
        for documents in batches:
            yield pd.DataFrame([find_hits(text, tables, ids) for text in documents], columns=["n_words", "spans", "items"])

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, chars_per_table: int = CHARS_PER_TABLE) -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned too: n_words, spans (start, end) and items found.

    Null and empty texts have no words and no hits; items without words match nothing; an item without an id marks
    words but is not listed. Repeated items and documents are fine. With an empty benchmark nothing is hit. Spans of
    different passes over a benchmark larger than ``chars_per_table`` may overlap.
    """
    name = free_name(docs, "benchmark_hits")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where(F.length("text") > 0)
    passes = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_table
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n)
        rows = part.collect()
        search = _searcher(docs.sparkSession.sparkContext.broadcast(([row["item"] for row in rows], [row["text"] for row in rows])), window)
        if n == 0:
            docs = docs.withColumn(name, search("text"))
            continue
        more, old = search("text"), F.col(name)
        docs = materialize(docs, "benchmark_hits").withColumn(name + "_more", more)
        new = F.col(name + "_more")
        merged = F.struct(
            old["n_words"].alias("n_words"),
            F.concat(old["spans"], new["spans"]).alias("spans"),
            F.array_union(old["items"], new["items"]).alias("items"),
        )
        docs = docs.withColumn(name, merged).drop(name + "_more")
    return docs, name


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns.

    Null and empty texts stay, as they hold no window. Repeated rows are judged alike.
    """
    found, name = benchmark_hits(docs, benchmark)
    return found.where(F.size(F.col(name)["spans"]) == 0).drop(name)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, number and digest of the items found, and a verdict."""
    found, name = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    hits = F.col(name)
    positions = F.flatten(F.transform(hits["spans"], lambda s: F.sequence(s["start"], s["end"] - 1)))
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        F.size(F.array_distinct(positions)).cast("long").alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(hits["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )
