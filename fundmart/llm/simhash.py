"""SimHash near-duplicates: fingerprints compared as vertical bit planes, grouped into connected components.

A fingerprint has 64 bits in six pieces. Two that differ in at most three bits agree in at least three pieces, so
each is filed under its twenty choices of three pieces, and only fingerprints filed together are compared. Within
such a block the fingerprints are stored as bit planes, one big integer per bit position. One pass over the planes
updates the distances of a fingerprint to the whole block at once in carry-save counters, and it stops as soon as
all distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fundmart.llm.components import connected_components
from fundmart.llm.text import folded_words, free_name
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: First bit and width of each piece.
PIECES = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: A block holds about so many fingerprints; larger groups are compared block by block.
BLOCK_ROWS = 2_048
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number; zero without words."""
    words = folded_words(text)
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def simhash(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


class BitPlanes:
    """A block of fingerprints stored by bit position: plane k holds bit k of every fingerprint."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.planes = [int.from_bytes(np.packbits(plane, bitorder="little").tobytes(), "little") for plane in bits.T]
        self.everyone = (1 << len(prints)) - 1

    def near(self, fingerprint: int) -> int:
        """Bit mask of the block's fingerprints that differ in at most three bits."""
        ones = twos = beyond = 0
        for k, plane in enumerate(self.planes):
            differs = plane ^ self.everyone if fingerprint >> k & 1 else plane
            carry = ones & differs
            ones ^= differs
            beyond |= twos & carry
            twos ^= carry
            if beyond == self.everyone:
                return 0
        return self.everyone & ~beyond


def link_block(prints: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int]]:
    """For every group of linked fingerprints in a block, links from its members to its first one."""
    block = BitPlanes(prints)
    waiting = block.everyone
    while waiting:
        first = (waiting & -waiting).bit_length() - 1
        waiting &= waiting - 1
        reached = [first]
        while reached:
            found = block.near(int(prints[reached.pop()])) & waiting
            waiting &= ~found
            while found:
                member = found.bit_length() - 1
                found ^= 1 << member
                reached.append(member)
                yield int(docs[member]), int(docs[first])


def _link_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of rows of one block; the rows come sorted by block."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        blocks = rows[["choice", "pieces", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]).any(axis=1)])
        yield _links(rows.iloc[: starts[-1]], starts)
        rest = rows.iloc[starts[-1] :]
    if rest is not None:
        yield _links(rest, np.array([0, len(rest)]))


def _links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    prints, docs = rows["fingerprint"].to_numpy(), rows["doc"].to_numpy()
    found = [link for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1 for link in link_block(prints[a:b], docs[a:b])]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def fingerprint_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ``doc`` of fingerprints up to three bits apart; ``classes`` has each once."""
    piece = [F.shiftright("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1)) for first, width in PIECES]
    choices = [
        F.struct(F.lit(n).alias("choice"), (F.shiftleft(piece[i], 22) + F.shiftleft(piece[j], 11) + piece[k]).alias("pieces"))
        for n, (i, j, k) in enumerate(combinations(range(len(PIECES)), 3))
    ]
    filed = classes.select("fingerprint", "doc", F.inline(F.array(*choices)))
    sizes = filed.groupBy("choice", "pieces").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A group over the block size is cut into parts, and a block holds two of them, so that all parts meet.
    parts = F.ceil(F.col("n") / (BLOCK_ROWS / 2))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))))
    blocks = (
        filed.join(sizes, ["choice", "pieces"])
        .select("choice", "pieces", "fingerprint", "doc", parts.alias("parts"), own.alias("own"), other.alias("other"))
        .where("parts = 1 OR own != other")
        .select("choice", "pieces", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "doc")
    )
    keys = ["choice", "pieces", "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "doc").mapInPandas(_link_blocks, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, its ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at three or fewer differing bits; a component is named by the smallest doc_id in it. Texts
    without words have fingerprint zero and link like any other. Repeated rows fall into one component. A row without
    a doc_id links nothing but still gets the component of its fingerprint, null if no row with an id has it.
    """
    prints = materialize(docs.select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "fingerprint_classes")
    roots = connected_components(fingerprint_links(classes.where("doc IS NOT NULL")))
    named = classes.join(roots, classes["doc"] == roots["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate component, the one with the smallest doc_id, with its own columns.

    Of rows that repeat a doc_id one stays; rows without a doc_id cannot be told apart by it and stay unless equal.
    """
    groups = near_duplicates(docs)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    unnamed = free_name(docs, "unnamed_text")
    return kept.withColumn(unnamed, F.when(F.col("doc_id").isNull(), F.col("text"))).dropDuplicates(["doc_id", unnamed]).drop(unnamed)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its near-duplicate component."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
