"""Winnowed anchors: a small, content-chosen set of places through which any repeated passage must go.

A passage is a window of ``window`` units (words or bytes). Its anchor is the leftmost of its smallest hashed runs of
``run`` units, which depends on nothing but the window's content, so equal windows have equal anchors at equal
distances. Neighbouring windows mostly share their anchor; such a group of windows is a segment. Equal segments are
recognised by one hash, and only segments that share an anchor but differ can hold further equal windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Odd multipliers of the rolling hashes, which are taken modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: A segment's place packs a tag of its text, its first unit and its number of windows into one long.
TAG_BITS, START_BITS, COUNT_BITS = 20, 31, 12
#: Ids are expected to be smaller than this.
FIRST_WITHOUT_ID = 1 << 62
_POSITION = np.uint64((1 << 31) - 1)
CHARS_AT_ONCE = 2_000_000
#: Hashing takes some hundred bytes of memory for each unit that is hashed at once.
UNITS_AT_ONCE = 1 << 18
SEGMENT = "anchor bigint, content bigint, doc bigint, place bigint, known boolean, twin boolean"


class Segments(NamedTuple):
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Hashes of any stretch of a unit sequence in constant time each, by differences of weighted prefix sums."""

    def __init__(self, units: np.ndarray, base: int):
        powers = np.full(len(units) + 1, base, dtype=np.uint64)
        powers[0] = 1
        self.back = np.full(len(units) + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(units * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scatter((self.sums[end] - self.sums[start]) * self.back[start])


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    letters = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    starts = np.r_[0, ends[:-1]] if len(words) else ends
    return RollingHash(byte_hashes(letters), BASES[1]).of(starts, ends)


def byte_hashes(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte."""
    return scatter(np.arange(1, 257, dtype=np.uint64))[letters]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(units: np.ndarray, ends: np.ndarray, window: int, run: int) -> Segments:
    """The segments of several texts whose units follow each other; ``ends`` has the end of each text.

    They are found UNITS_AT_ONCE units at a time, so the hashes of a long text are never in memory all at once.
    """
    parts, begin, size = [], 0, max(UNITS_AT_ONCE, 2 * window)
    while True:
        stop = begin + size
        found = _segments(units[begin:stop], ends[(begin < ends) & (ends < stop)] - begin, window, run)
        more = stop < len(units)
        # A segment that reaches the end of these units may go on behind it, and is found again as a whole.
        cut = more and len(found.start) and found.start[-1] + found.count[-1] - 1 + window == size
        parts.append(Segments(found.start[: -1 if cut else None] + begin, *(values[: -1 if cut else None] for values in found[1:])))
        if not more:
            return Segments(*map(np.concatenate, zip(*parts, strict=True)))
        begin = begin + int(found.start[-1]) if cut else stop - window + 1


def _segments(units: np.ndarray, ends: np.ndarray, window: int, run: int) -> Segments:
    if len(units) < window:
        return Segments(*[np.zeros(0, dtype=np.int64)] * 2, *[np.zeros(0, dtype=np.uint64)] * 2)
    rolling = RollingHash(units, BASES[0])
    at = np.arange(len(units) - run + 1)
    runs = rolling.of(at, at + run)
    anchor_at = (sliding_least((runs & ~_POSITION) | at.astype(np.uint64), window - run + 1) & _POSITION).astype(np.int64)
    inside = np.ones(len(units) + 1, dtype=bool)
    for end in ends:
        inside[max(0, end - window + 1) : end] = False
    starts = np.flatnonzero(inside[: len(anchor_at)])
    if not len(starts):
        return _segments(units[:0], ends, window, run)
    anchor_at = anchor_at[starts]
    first = np.flatnonzero(np.r_[True, (anchor_at[1:] != anchor_at[:-1]) | (np.diff(starts) != 1)])
    count = np.diff(np.r_[first, len(starts)])
    start = starts[first]
    return Segments(start, count, runs[anchor_at[first]], rolling.of(start, start + count - 1 + window))


def pack(tag: int | np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (np.int64(tag) if np.isscalar(tag) else tag) << (START_BITS + COUNT_BITS) | start << COUNT_BITS | count


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tag, first unit and number of windows."""
    return place >> (START_BITS + COUNT_BITS), place >> COUNT_BITS & ((1 << START_BITS) - 1), place & ((1 << COUNT_BITS) - 1)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, doc, tag and text. ``doc`` is the id, or a hash of the text above FIRST_WITHOUT_ID, so rows without an
    id come last and don't meet in one group; ``tag`` tells apart rows that share an id but not their text."""
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << TAG_BITS)).cast("long")
    without_id = F.lit(FIRST_WITHOUT_ID) + F.pmod(F.xxhash64(F.lit("text"), "text"), F.lit(FIRST_WITHOUT_ID))
    doc = F.coalesce(F.col("doc_id").cast("long"), without_id)
    return docs.select("doc_id", doc.alias("doc"), tag.alias("tag"), F.coalesce("text", F.lit("")).alias("text"))


def find_segments(docs: DataFrame, units: Callable[[str], np.ndarray], window: int, run: int, copies: bool) -> DataFrame:
    """The segments of all ``docs`` (see keyed), whose texts ``units`` turns into unit hashes.

    With ``copies`` a row that repeats an id and its text is a document of its own, else both are the same one.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in even_parts(rows):
                texts = [units(text) for text in part["text"]]
                ends = np.cumsum([len(text) for text in texts])
                found = segments(np.concatenate(texts), ends, window, run)
                yield segment_rows(found, ends, part["doc"].to_numpy(), part["tag"].to_numpy(), copies)

    return docs.select("doc", "tag", "text").mapInPandas(find, SEGMENT)


def even_parts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``rows`` in parts of about CHARS_AT_ONCE characters, or one text if that is longer."""
    part = rows["text"].str.len().cumsum() // CHARS_AT_ONCE
    for _, own in rows.groupby(part, sort=False):
        yield own


def places_by_doc(events: DataFrame, name: str, kinds: list[str]) -> DataFrame:
    """Per document the places of the given kinds, as a list called ``name``."""
    return events.where(F.col("kind").isin(kinds)).groupBy("doc").agg(F.collect_list("place").alias(name))


def own_places(places: np.ndarray | None, tag: int) -> tuple[np.ndarray, np.ndarray]:
    """First units and window counts of the places that belong to the text with this tag."""
    tags, start, count = unpack(np.asarray([] if places is None else places, dtype=np.int64))
    return start[tags == tag], count[tags == tag]


def covered(size: int, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in any of the stretches."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def segment_rows(found: Segments, ends: np.ndarray, docs: np.ndarray, tags: np.ndarray, copies: bool) -> pd.DataFrame:
    """Segments of several texts as rows. Equal ones are ``twin``, and all but the first ``known`` to repeat another."""
    text = np.searchsorted(ends, found.start, side="right")
    begins = np.r_[0, ends[:-1]]
    rows = pd.DataFrame(
        {
            "anchor": found.anchor.view(np.int64),
            "content": found.content.view(np.int64),
            "doc": docs[text],
            "place": pack(tags[text], found.start - begins[text], found.count),
        }
    )
    rows = rows.sort_values(["doc", "place"], ignore_index=True)
    if not copies:
        rows = rows.drop_duplicates(["doc", "place"], ignore_index=True)
    same = ["anchor", "content"]
    return rows.assign(known=rows.duplicated(same), twin=rows.duplicated(same, keep=False))


def judge_segments(rows: DataFrame, copies: bool) -> DataFrame:
    """What is known of segments that share an anchor: (doc, place, kind, anchor), without the unshared ones.

    Kinds: ``repeat`` (an equal segment comes earlier), ``copied`` (the first of equal ones), ``mixed`` (the first of
    its content, while other contents share its anchor). A segment can be both copied and mixed. Rows that are known
    to repeat are dealt by document, so what many documents share does not meet in one task.
    """
    key: Column = F.when(F.col("known"), F.col("doc")).otherwise(F.col("anchor"))
    dealt = rows.repartition(key).sortWithinPartitions("known", "anchor", "content", "doc", "place")
    return dealt.mapInPandas(_judge(copies), "doc bigint, place bigint, kind string, anchor bigint")


def _judge(copies: bool):
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor = content = None
        opener = first = (0, 0)
        mixed = copied = False
        for rows in batches:
            known = rows["known"].to_numpy()
            repeats = rows[known]
            found = [(doc, place, "repeat", a) for doc, place, a in zip(repeats["doc"], repeats["place"], repeats["anchor"], strict=True)]
            rows = rows[~known]
            for a, c, doc, place, twin in zip(*(rows[name].tolist() for name in ("anchor", "content", "doc", "place", "twin")), strict=True):
                if a != anchor:
                    anchor, content, opener, first, mixed, copied = a, c, (doc, place), (doc, place), False, twin
                    if twin:
                        found.append((doc, place, "copied", a))
                elif c == content and not copies and (doc, place) == first:
                    continue
                elif c == content:
                    found.append((doc, place, "repeat", a))
                    if not copied:
                        found.append((*first, "copied", a))
                        copied = True
                else:
                    if not mixed:
                        found.append((*opener, "mixed", a))
                        mixed = True
                    content, first, copied = c, (doc, place), twin
                    found += [(doc, place, "mixed", a)] + [(doc, place, "copied", a)] * twin
            yield pd.DataFrame(found, columns=["doc", "place", "kind", "anchor"]).astype({"doc": "int64", "place": "int64", "anchor": "int64"})

    return judge
