"""Ranked lexical search: the best documents for each query text, found with the Best Position Algorithm.

Every term has a list of the documents that hold it, largest impact first. A search reads the lists of its terms from the
top and looks up each new document's other impacts directly. Such lookups also count as seen. The best position of a list is the end of its
unbroken run of seen entries, so it is often far below the last one read. No unseen document can score more than the
impacts at the best positions together, and the search ends when that is strictly below its kth score.

The lists are made where the documents are, for one shard of them at a time. A task carries its kth scores on from shard to shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from typing import Any

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.llm.text import plain_words
from fundmart.shipping import ship_with_tasks
from fundmart.storage import materialize

ship_with_tasks(__name__)

#: Query text that is searched for in one pass over the documents; more queries take several passes.
CHARS_PER_PASS = 4_000_000
#: Postings in one shard.
SHARD_POSTINGS = 2_000_000
#: Entries of each list that a search reads first; every further step reads four times as deep.
FIRST_DEPTH = 32
#: Orders documents without an id last.
NO_ID = 2**63 - 1


class ImpactLists:
    """The impact lists of one shard. Postings are parallel arrays of term, document (from 0) and impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        self.n_docs = n_docs
        by_impact = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        key = term[by_impact].astype(np.int64) * n_docs + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]
        self.start = np.searchsorted(term[by_impact], np.arange(n_terms + 1))
        self.seen = np.zeros(len(doc), dtype=bool)

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include the shard's ``k`` best with at least the score ``least``."""
        terms = terms[self.start[terms] < self.start[terms + 1]]
        first, end = self.start[terms], self.start[terms + 1]
        best = first.copy()
        known = np.zeros(self.n_docs, dtype=bool)
        docs, scores, touched = [], [], []
        read, depth = first, FIRST_DEPTH
        while len(terms):
            until = np.minimum(first + depth, end)
            entries = np.concatenate([np.arange(a, b) for a, b in zip(read, until, strict=True)])
            new = np.unique(self.doc[entries])
            new = new[~known[new]]
            known[new] = True
            key = (terms[:, None] * self.n_docs + new).ravel()
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            held = self.key[at] == key
            place = self.place[at]
            self.seen[place[held]] = True
            touched.append(place[held])
            docs.append(new)
            scores.append(np.where(held, self.impact[place], 0).reshape(len(terms), len(new)).sum(axis=0))
            least = max(least, self._kth(scores, k))
            threshold = 0
            for n in range(len(terms)):
                unseen = ~self.seen[best[n] : end[n]]
                best[n] = best[n] + unseen.argmax() if unseen.any() else end[n]
                threshold += int(self.impact[best[n] - 1]) if best[n] < end[n] else 0
            if threshold < least or (best == end).all():
                break
            read, depth = until, 4 * depth
        for places in touched:
            self.seen[places] = False
        if not docs:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        doc, score = np.concatenate(docs), np.concatenate(scores)
        good = score >= max(least, 1)
        return doc[good], score[good]

    @staticmethod
    def _kth(scores: list[np.ndarray], k: int) -> int:
        known = np.concatenate(scores)
        return int(np.partition(known, -k)[-k]) if len(known) >= k else 0


def _poster(vocabulary: Broadcast):
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = vocabulary.value
        for rows in batches:
            sizes, terms, counts = [], [], []
            for text in rows["text"]:
                words = plain_words(text)
                found = Counter(map(number.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pd.DataFrame({"doc": rows["doc"], "n": sizes, "terms": terms, "counts": counts})

    return post


def _searcher(queries: Broadcast, n_docs: int, n_words: int, k: int):
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for rows in batches:
            waiting.append(rows)
            size += int(rows["terms"].str.len().sum())
            if size >= SHARD_POSTINGS:
                yield pd.concat(waiting)
                waiting, size = [], 0
        if size:
            yield pd.concat(waiting)

    def lists(rows: pd.DataFrame, weights: np.ndarray) -> ImpactLists:
        term, tf = (np.concatenate(rows[name].to_numpy()).astype(np.int64) for name in ("terms", "counts"))
        doc = np.repeat(np.arange(len(rows)), rows["terms"].str.len())
        length = 100 - 90 + 90 * rows["n"].to_numpy() * n_docs // n_words
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        return ImpactLists(term, doc, impact, len(weights), len(rows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, items = queries.value
        best: dict[Any, list[tuple[int, int]]] = {item: [] for item in items}
        for rows in shards(batches):
            index, ids = lists(rows, weights), rows["doc"].to_numpy()
            for item, terms in items.items():
                known = best[item]
                doc, score = index.search(terms, k, -known[-1][0] if len(known) == k else 0)
                best[item] = nsmallest(k, known + list(zip((-score).tolist(), ids[doc].tolist(), strict=True)))
        found = [(item, doc, -score) for item, own in best.items() for score, doc in own]
        yield pd.DataFrame(found, columns=["item", "doc", "score"]).astype({"doc": "int64", "score": "int64"})

    return search


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """The ``k`` best documents with a score above 0 for each query: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are words of letters, digits and characters beyond
    ASCII, with A-Z lower-cased. Rare terms weigh more, and repeats in a document count less and less, the more so the longer
    it is. Equal scores go by ascending doc_id, documents without an id last.

    Null and empty texts have no terms, are never found and find nothing. Each row of ``docs`` is a document of its own, repeated or not.
    Rows of ``queries`` that share an item_id are one query.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType
    queries = queries.select("item_id", "text").where(F.length("text") > 0)
    passes = 1 + int(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_pass
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    found = None
    for n in range(passes):
        items: dict[Any, set[bytes]] = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect():
            items.setdefault(item, set()).update(plain_words(text))
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*items.values())))}
        post = _poster(spark.sparkContext.broadcast(vocabulary))
        postings = materialize(keyed.mapInPandas(post, "doc long, n long, terms array<int>, counts array<int>"), "postings")
        n_docs, n_words = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, df in held.collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        terms = {item: np.array(sorted(vocabulary[word] for word in own), dtype=np.int64) for item, own in items.items()}
        search = _searcher(spark.sparkContext.broadcast((weights, terms)), n_docs, n_words, k)
        part = postings.where(F.size("terms") > 0).mapInPandas(search, f"item {kind.simpleString()}, doc long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")
