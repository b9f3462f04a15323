"""Repeated passages: winnowed anchors find where documents may agree, and hashes of whole windows where they do.

Every window of ``WINDOW`` words has an anchor (see ``anchors``). Stretches around one anchor that are equal throughout
repeat as a whole. Where the surroundings differ, every window through the shared anchor is hashed, and equal hashes
are equal windows. Words in a window that also starts earlier go, so only the first of equal passages stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from fundmart.llm import anchors
from fundmart.llm.anchors import BASES, RollingHash, covered, own_places, pack, word_hashes
from fundmart.llm.text import fields, words
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

WINDOW = 20
ANCHOR_WORDS = 5


def _units(text: str) -> np.ndarray:
    return word_hashes(words(text))


def _extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two hashes of each window that goes through a shared anchor with differing surroundings."""
    for rows in batches:
        found = []
        for doc, tag, text, mixed in rows.itertuples(index=False):
            start, count = own_places(mixed, tag)
            units = _units(text)
            first = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = [RollingHash(units, base).of(first, first + WINDOW).view(np.int64) for base in BASES]
            found.append(pd.DataFrame({"h1": hashes[0], "h2": hashes[1], "doc": doc, "place": pack(tag, first, np.int64(1))}))
        if found:
            yield pd.concat(found)


@F.pandas_udf(fields(n_words=LongType(), n_removed=LongType(), kept=StringType()))
def _cut(texts: pd.Series, tags: pd.Series, gone: pd.Series, stays: pd.Series) -> pd.DataFrame:
    rows = []
    for text, tag, repeats, firsts in zip(texts, tags, gone, stays, strict=True):
        own = words(text)
        start, count = own_places(repeats, tag)
        windows = covered(len(own), start, count)
        windows[own_places(firsts, tag)[0]] = False
        starts = np.flatnonzero(windows)
        drop = covered(len(own), starts, np.full(len(starts), WINDOW))
        kept = b" ".join(word for word, out in zip(own, drop.tolist(), strict=True) if not out)
        rows.append((len(own), int(drop.sum()), kept.decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``kept``, its words that stay.

    A word goes if a window around it also starts earlier: in a document with a smaller id, or before in the same
    one. Documents without an id come last. Null and empty texts have no words. Rows that repeat id and text are one
    document and get one result.
    """
    own = anchors.keyed(docs)
    events = materialize(anchors.judge_segments(anchors.find_segments(own, _units, WINDOW, ANCHOR_WORDS, copies=False), copies=False), "passage_anchors")
    mixed = own.join(anchors.places_by_doc(events, "mixed", ["mixed"]), "doc").select("doc", "tag", "text", "mixed")
    windows = mixed.mapInPandas(_extend, "h1 bigint, h2 bigint, doc bigint, place bigint")
    first = windows.groupBy("h1", "h2").agg(F.min(F.struct("doc", "place")).alias("first")).select("first.*")
    stays = first.groupBy("doc").agg(F.collect_list("place").alias("stays"))
    gone = anchors.places_by_doc(events, "gone", ["repeat", "mixed"])
    cut = own.join(gone.join(stays, "doc", "left"), "doc", "left").select("doc_id", _cut("text", "tag", "gone", "stays").alias("cut"))
    return cut.select("doc_id", "cut.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many of them repeat earlier passages, and the SHA-256 of the words that stay."""
    cut = cut_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
