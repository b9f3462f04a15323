"""Exact substring de-duplication with a distributed, common-prefix-aware merge sort of suffixes.

A string of ``WINDOW`` bytes repeats if its suffix shares that many bytes with a neighbour in sorted order. Winnowed
anchors (see ``anchors``) first settle stretches that repeat as a whole and drop those that share nothing. The bytes around the
other shared anchors are cut out of the texts once, and all later steps read only these. Suffixes whose hash occurs only once are
dropped from them: first many neighbours at a time, by what these have in common, then one by one.

Only suffixes that should repeat are sorted, so equal stretches collapse where they are and a widespread string stays small.
Each sorted run travels with the length of the prefix that neighbours share, its text front-coded. Runs that can hold equal
suffixes, since their neighbours have the same bytes in common, meet in one task, where a loser tree merges them: it compares shared-prefix lengths first and reads bytes only behind
the prefix that is known to be equal. A suffix that has no equal there had a colliding hash and stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from fundmart.llm import anchors
from fundmart.llm.anchors import BASES, RollingHash, byte_hashes, covered, even_parts, own_places, pack, unpack
from fundmart.llm.text import fields, to_bytes
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

WINDOW = 400
ANCHOR_BYTES = 32
#: Different strings of neighbouring windows that one run holds at most, and suffixes that about one merge task gets.
RUN_STRETCHES = 500
SUFFIXES_PER_MERGE = 500_000
#: Neighbouring suffixes that are hashed by what they have in common, pass by pass.
NEIGHBOURS = (32, 1)
STRETCHES_AT_ONCE = 2_000
#: A sorted entry is its anchor's hash in eight bytes, then the window.
ENTRY = 8 + WINDOW
STRETCH = "doc bigint, place bigint, anchor bigint, text binary"
RUN = (
    "bucket bigint, docs array<bigint>, places array<bigint>, keys array<bigint>, shared array<int>, rests array<binary>, "
    "suffixes array<int>, prefixes array<int>, twins array<int>"
)


def _units(text: str) -> np.ndarray:
    return byte_hashes(np.frombuffer(to_bytes(text), dtype=np.uint8))


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two equally long strings that agree in their first ``known`` bytes."""
    if a == b:
        return len(a)
    while (x := a[known : known + 64]) == (y := b[known : known + 64]):
        known += 64
    differing = int.from_bytes(x) ^ int.from_bytes(y)
    return known + len(x) - (differing.bit_length() + 7) // 8


def front_code(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each text as the length of the prefix it shares with the one before, and the rest."""
    shared = []
    for before, text in zip([b"", *texts], texts, strict=False):
        both = min(len(before), len(text))
        shared.append(shared_prefix(before[:both], text[:both]))
    return shared, [text[n:] for n, text in zip(shared, texts, strict=True)]


def front_decode(shared: list[int], rests: list[bytes]) -> list[bytes]:
    texts, last = [], b""
    for n, rest in zip(shared, rests, strict=True):
        last = last[:n] + rest
        texts.append(last)
    return texts


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the texts, in order: its text and where it starts."""
    count = np.array([len(text) - WINDOW + 1 for text in texts])
    text = np.repeat(np.arange(len(texts)), count)
    return text, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def entries_of(texts: list[bytes], keys: list[int]) -> list[bytes]:
    """The windows of the texts, each behind its text's key."""
    heads = [int(key).to_bytes(8, signed=True) for key in keys]
    return [heads[t] + texts[t][at : at + WINDOW] for t, at in zip(*(x.tolist() for x in windows_of(texts)), strict=True)]


def sorted_run(texts: list[bytes], keys: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The texts' different entries in sorted order, the prefix each shares with the one before, and the repeated ones."""
    suffix = entries_of(texts, keys)
    order, prefixes, twins = [], [], set()
    last = b""
    for n in sorted(range(len(suffix)), key=suffix.__getitem__):
        own = suffix[n]
        if own == last:
            twins.update((n, order[-1]))
            continue
        prefixes.append(shared_prefix(last, own) if last else 0)
        order.append(n)
        last = own
    return order, prefixes, sorted(twins)


def merge_runs(runs: list[Iterator[list]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of [shared prefix, suffix, number, run] with a loser tree: yields (shared prefix, number).

    A contender's prefix length is what it shares with the last winner. The longer one is the smaller suffix, so bytes
    are compared only between equals, and only behind that length.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    losers: list[list | None] = [None] * leaves
    # The tree is filled from its leaves up: an entry waits where no rival has come by yet.
    waiting = [False] * leaves
    winner = None
    for run in range(leaves):
        winner = next(runs[run], None) if run < len(runs) else None
        node = (run + leaves) // 2
        while node and waiting[node]:
            winner, losers[node] = _play(winner, losers[node])
            node //= 2
        if node:
            losers[node], waiting[node] = winner, True
    while winner is not None:
        yield winner[0], winner[2]
        run = winner[3]
        node, winner = (run + leaves) // 2, next(runs[run], None)
        while node:
            rival = losers[node]
            if rival is not None and (winner is None or rival[0] >= winner[0]):
                winner, losers[node] = _play(winner, rival)
            node //= 2


def _play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
    """Winner and loser; the loser remembers the prefix that it shares with the winner."""
    if a is None or b is None:
        return (a, b) if b is None else (b, a)
    if a[0] != b[0]:
        return (a, b) if a[0] > b[0] else (b, a)
    known = shared_prefix(a[1], b[1], a[0])
    if known < ENTRY and a[1][known] > b[1][known]:
        a, b = b, a
    b[0] = known
    return a, b


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of all windows at the given places of each text."""
    for rows in batches:
        for part in even_parts(rows):
            found = []
            for doc, tag, text, mixed, keys in part.itertuples(index=False):
                raw = to_bytes(text)
                tags, start, count = unpack(np.asarray(mixed))
                for own, first, n, place, key in zip(tags, start.tolist(), count.tolist(), mixed, keys, strict=True):
                    if own == tag:
                        found.append((doc, place, key, raw[first : first + n - 1 + WINDOW]))
            yield pd.DataFrame(found, columns=["doc", "place", "anchor", "text"])


def cores(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """For up to ``width`` neighbouring windows of a stretch two hashes of the bytes they share, and which windows these are.

    Neighbours are grouped by their distance from the anchor, so equal windows are in groups that share equal bytes.
    """
    rolling = [RollingHash(byte_hashes(np.frombuffer(b"".join(rows["text"]), dtype=np.uint8)), base) for base in BASES]
    count = unpack(rows["place"].to_numpy())[2]
    size = count - 1 + WINDOW
    begin = np.cumsum(size) - size
    anchor = begin
    if width > 1:
        at = begin[:, None] + np.arange(WINDOW - ANCHOR_BYTES + 1)
        keys = rows["anchor"].to_numpy()[:, None]
        anchor = begin + np.argmax(rolling[0].of(at, at + ANCHOR_BYTES).view(np.int64) == keys, axis=1)
    stretch = np.repeat(np.arange(len(rows)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    window = begin[stretch] + offset
    core = anchor[stretch] - (anchor[stretch] - window) // width * width
    first = np.flatnonzero(np.r_[True, (np.diff(core) != 0) | (np.diff(stretch) != 0)])
    h1, h2 = (r.of(core[first], core[first] + WINDOW - width + 1).view(np.int64) for r in rolling)
    own = rows.iloc[stretch[first]]
    block = offset[first] << anchors.COUNT_BITS | np.diff(np.r_[first, len(core)])
    return pd.DataFrame({"h1": h1, "h2": h2, "doc": own["doc"].to_numpy(), "place": own["place"].to_numpy(), "block": block, "text": own["text"].to_numpy()})


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for n in range(0, len(rows), STRETCHES_AT_ONCE):
            yield rows[n : n + STRETCHES_AT_ONCE]


def _hash_cores(width: int):
    def hash_cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _parts(batches):
            yield cores(rows, width).drop(columns="text")

    return hash_cores


def _leave_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each stretch without the windows in ``lone``."""
    for rows in batches:
        found = []
        for doc, place, anchor, text, lone in rows.itertuples(index=False):
            tag, start, count = unpack(place)
            stays = np.ones(count + 2, dtype=bool)
            stays[0] = stays[-1] = False
            for block in () if lone is None else lone.tolist():
                first = 1 + (block >> anchors.COUNT_BITS)
                stays[first : first + (block & ((1 << anchors.COUNT_BITS) - 1))] = False
            for a, b in np.flatnonzero(stays[1:] != stays[:-1]).reshape(-1, 2).tolist():
                found.append((doc, int(pack(tag, start + a, b - a)), anchor, text[a : b - 1 + WINDOW]))
        yield pd.DataFrame(found, columns=["doc", "place", "anchor", "text"])


def without_lone_windows(stretches: DataFrame, width: int) -> DataFrame:
    """The parts of ``stretches`` whose windows may repeat, judged by what ``width`` neighbours have in common.

    Only the members of a hash that occurs once are listed, so no task has to list the places of a widespread string.
    """
    hashes = stretches.mapInPandas(_hash_cores(width), "h1 bigint, h2 bigint, doc bigint, place bigint, block bigint")
    counted = hashes.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), *[F.min(name).alias(name) for name in ("doc", "place", "block")])
    lone = counted.where("n = 1").groupBy("doc", "place").agg(F.collect_list("block").alias("lone"))
    known = stretches.join(lone, ["doc", "place"], "left").select("doc", "place", "anchor", "text", "lone")
    return materialize(known.mapInPandas(_leave_out, STRETCH), "shared_stretches")


def _build_runs(buckets: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Per bucket the different strings of neighbouring windows, each with where it was first seen and whether it came again.
        waiting: dict[int, dict[tuple[bytes, int], list]] = {}
        for rows in _parts(batches):
            found = cores(rows, NEIGHBOURS[0])
            tag, start, _ = unpack(found["place"].to_numpy())
            first, size = found["block"].to_numpy() >> anchors.COUNT_BITS, unpack(found["block"].to_numpy())[2]
            places = pack(tag, start + first, size).tolist()
            for key, doc, text, place, a, n in zip(found["h1"].tolist(), found["doc"].tolist(), found["text"], places, first.tolist(), size.tolist(), strict=True):
                run, own = waiting.setdefault(key % buckets, {}), text[a : a + n - 1 + WINDOW]
                if (own, key) in run:
                    run[own, key][2] = True
                    continue
                run[own, key] = [doc, place, False]
                if len(run) >= RUN_STRETCHES:
                    yield _run(key % buckets, waiting.pop(key % buckets))
        for bucket, run in waiting.items():
            yield _run(bucket, run)

    return build


def _run(bucket: int, stretches: dict[tuple[bytes, int], list]) -> pd.DataFrame:
    texts, keys, docs, places, again = map(list, zip(*sorted((*key, *seen) for key, seen in stretches.items()), strict=True))
    shared, rests = front_code(texts)
    order, prefixes, twins = sorted_run(texts, keys)
    twins = np.union1d(twins, np.flatnonzero(np.asarray(again)[windows_of(texts)[0]])).astype(np.int64)
    columns = ["bucket", "docs", "places", "keys", "shared", "rests", "suffixes", "prefixes", "twins"]
    return pd.DataFrame([(bucket, docs, places, keys, shared, rests, order, prefixes, twins)], columns=columns)


def _merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows in a bucket's runs that equal no other, neighbours joined, as (doc, place)."""
    runs, docs, tags, starts, sizes = [], [], [], [], []
    offset, repeated = 0, []

    def entries(row: NamedTuple, first: int, run: int) -> Iterator[list]:
        texts = front_decode(row.shared, row.rests)
        heads = [int(key).to_bytes(8, signed=True) for key in row.keys]
        text, at = windows_of(texts)
        order = np.asarray(row.suffixes)
        for prefix, n, t, a in zip(row.prefixes.tolist(), order.tolist(), text[order].tolist(), at[order].tolist(), strict=True):
            yield [prefix, heads[t] + texts[t][a : a + WINDOW], first + n, run]

    for row in rows.itertuples(index=False):
        tag, start, count = unpack(np.asarray(row.places))
        runs.append(entries(row, offset, len(runs)))
        repeated.append(np.asarray(row.twins, dtype=np.int64) + offset)
        for known, values in ((docs, row.docs), (tags, tag), (starts, start), (sizes, count)):
            known.append(np.asarray(values))
        offset += int(count.sum())
    found = np.zeros(offset + 1, dtype=bool)
    found[np.concatenate(repeated)] = True
    last = 0
    for prefix, n in merge_runs(runs):
        if prefix >= ENTRY:
            found[n] = found[last] = True
        last = n
    doc, tag, start, size = map(np.concatenate, (docs, tags, starts, sizes))
    ends = np.cumsum(size)
    hit = np.flatnonzero(~found[:offset])
    segment = np.searchsorted(ends, hit, side="right")
    opens = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(segment) != 0)]) if len(hit) else hit
    own = segment[opens]
    places = pack(tag[own], start[own] + hit[opens] - (ends - size)[own], np.diff(np.r_[opens, len(hit)]) if len(hit) else hit)
    return pd.DataFrame({"doc": doc[own], "place": places})


@F.pandas_udf(fields(n_bytes=LongType(), n_removed=LongType(), n_spans=LongType(), kept=BinaryType()))
def _cut(texts: pd.Series, tags: pd.Series, gone: pd.Series, found: pd.Series, lone: pd.Series) -> pd.DataFrame:
    rows = []
    for text, tag, *places in zip(texts, tags, gone, found, lone, strict=True):
        raw = np.frombuffer(to_bytes(text), dtype=np.uint8)
        whole, shared, single = (covered(len(raw), *own_places(p, tag)) for p in places)
        starts = np.flatnonzero(whole | (shared & ~single))
        drop = covered(len(raw), starts, np.full(len(starts), WINDOW))
        spans = np.count_nonzero(np.diff(np.r_[False, drop].astype(np.int8)) == 1)
        rows.append((len(raw), int(drop.sum()), int(spans), raw[~drop].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte goes if a string of WINDOW bytes around it also starts anywhere else, in the same document or another one;
    the first occurrence goes too. Null and empty texts have no bytes. Rows that repeat id and text are one document's
    copies and lose all strings of that length.
    """
    own = anchors.keyed(docs)
    events = materialize(anchors.judge_segments(anchors.find_segments(own, _units, WINDOW, ANCHOR_BYTES, copies=True), copies=True), "suffix_anchors")
    listed = events.where("kind = 'mixed'").groupBy("doc").agg(F.collect_list("place").alias("mixed"), F.collect_list("anchor").alias("keys"))
    cut_out = own.join(listed, "doc").select("doc", "tag", "text", "mixed", "keys").mapInPandas(_cut_out, STRETCH)
    stretches = materialize(cut_out, "anchor_stretches")
    for width in NEIGHBOURS:
        stretches = without_lone_windows(stretches, width)

    size = F.col("place").bitwiseAND(F.lit((1 << anchors.COUNT_BITS) - 1))
    buckets = 1 + (stretches.agg(F.sum(size)).first()[0] or 0) // SUFFIXES_PER_MERGE
    lone = stretches.mapInPandas(_build_runs(buckets), RUN).groupBy("bucket").applyInPandas(_merge_bucket, "doc bigint, place bigint")
    places = [
        anchors.places_by_doc(events, "gone", ["repeat", "copied"]),
        stretches.groupBy("doc").agg(F.collect_list("place").alias("found")),
        lone.groupBy("doc").agg(F.collect_list("place").alias("lone")),
    ]
    known = places[0].join(places[1], "doc", "full").join(places[2], "doc", "left")
    cut = own.join(known, "doc", "left").select("doc_id", _cut("text", "tag", "gone", "found", "lone").alias("cut"))
    return cut.select("doc_id", "cut.*")


def substring_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go, in how many stretches, and the SHA-256 of those that stay."""
    cut = cut_repeated_strings(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
