"""Ranked lexical search: the highest-scoring documents for each of a set of queries.

A document scores by the query terms that it holds: rare terms weigh more,
repeats count less and less, and long documents count less than short ones.
All numbers are integers, so ranks do not depend on the order of sums.

The index is local to a task.  Each task reads its documents batch by batch and
gives every query term a posting list.  A list is cut into blocks of similar
documents, and a block's summary has, for each term, the highest impact that the
term has in any of its documents.  A query's score against the summary is an exact
upper bound for the whole block, so a block is skipped only if that bound lies
below the query's worst hit so far.  Terms are taken from the weightiest down; a
query leaves a list, and all later ones, once the highest impacts of its remaining
terms together cannot reach its worst hit.  Every document is indexed, and the
result is that of scoring each of them.

The queries are the small side: they go to all tasks in blocks of about
``QUERY_BYTES`` of text.  The corpus is split into words once for each block and
kept as term numbers and counts.  What leaves a task is at most ``count`` hits a
query.  Null and empty texts score nothing, as queries and as documents.
Documents without an id rank last among equals.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import saved, words_of

QUERY_BYTES = 1 << 23
# Documents in a block of a posting list, numbers of a document's sketch, and cells scored at once.
BLOCK, SKETCH, CELLS = 64, 8, 1 << 22
_LAST = np.iinfo(np.int64).max


def term_counts(docs: DataFrame, terms: Broadcast) -> DataFrame:
    """(place, size, terms, counts) of every document: its id (null last), its length, and the known terms it holds."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = terms.value
        for rows in batches:
            sizes, found = [], []
            for text in rows["text"]:
                words = words_of(text)
                held = Counter(map(known.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(held)
            yield pd.DataFrame({"place": rows["place"], "size": sizes, "terms": [list(c) for c in found],
                                "counts": [list(c.values()) for c in found]})

    return docs.select(F.coalesce("doc_id", F.lit(int(_LAST))).alias("place"), "text").mapInPandas(
        count, "place long, size long, terms array<int>, counts array<int>")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Postings:
    """The impacts of a batch of documents, by document and by term."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, n_docs: int, n_words: int):
        self.ids = rows["place"].to_numpy()
        self.sizes = rows["terms"].str.len().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.concatenate(rows["terms"].to_numpy()).astype(np.int64)
        tf = np.concatenate(rows["counts"].to_numpy()).astype(np.int64)
        # Python's integers hold any product of length and number of documents.
        length = np.array([25 + 75 * n * n_docs // n_words for n in rows["size"].tolist()], np.int64)
        self.impacts = weights[self.terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, self.sizes)))
        owner = np.repeat(np.arange(len(rows)), self.sizes)
        by_term = np.argsort(self.terms, kind="stable")
        self.listed, self.list_ends = owner[by_term], np.searchsorted(self.terms[by_term], np.arange(len(weights) + 1))
        # The highest impact of each term in the batch: the summary of its whole list.
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.impacts)
        self.column = np.full(len(weights), -1)
        axes = np.random.default_rng(3).normal(size=(len(weights), SKETCH)).astype(np.float32)
        sketch = np.zeros((len(rows), SKETCH), np.float32)
        held = np.flatnonzero(self.sizes)
        if len(held):
            sketch[held] = np.add.reduceat(axes[self.terms] * self.impacts.astype(np.float32)[:, None], self.starts[held])
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a term's list, similar ones together, and where each block starts."""
        docs = self.listed[self.list_ends[term]:self.list_ends[term + 1]]
        if len(docs) <= BLOCK:
            return docs, np.zeros(1, np.int64)
        centre = np.argmax(self.sketch[docs] @ self.sketch[docs[::BLOCK]].T, axis=1)
        order = np.argsort(centre, kind="stable")
        return docs[order], np.flatnonzero(np.diff(centre[order], prepend=-1))

    def dense(self, docs: np.ndarray, columns: np.ndarray, dtype: type) -> np.ndarray:
        """The impacts of some terms in some documents."""
        at = ranges(self.starts[docs], self.sizes[docs])
        self.column[columns] = np.arange(len(columns))
        column = self.column[self.terms[at]]
        self.column[columns] = -1
        use = np.flatnonzero(column >= 0)
        out = np.zeros((len(docs), len(columns)), dtype)
        out[np.repeat(np.arange(len(docs)), self.sizes[docs])[use], column[use]] = self.impacts[at[use]]
        return out


class Search:
    """The best hits of each query among the documents that a task has seen."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, count: int):
        self.queries, self.weights = queries, weights
        self.scores = np.zeros((len(queries), count), np.int64)
        self.ids = np.full((len(queries), count), -1 - _LAST)
        self.rows = np.full((len(queries), count), -1)
        self.seen = 0
        owner = np.repeat(np.arange(len(queries)), [len(t) for t, _ in queries])
        terms = np.concatenate([t for t, _ in queries])
        by = np.argsort(terms, kind="stable")
        cuts = np.searchsorted(terms[by], np.arange(1, len(weights)))
        repeats = np.concatenate([r for _, r in queries])
        # The queries with each term, and how often they have it.
        self.askers = list(zip(np.split(owner[by], cuts), np.split(repeats[by], cuts)))
        # Doubles hold these integers exactly unless a query is extremely long.
        longest = max(int(r.sum()) for _, r in queries)
        self.dtype = np.float64 if longest * int(weights.max()) * 1_000_000 < 1 << 53 else np.int64

    def add(self, postings: Postings) -> None:
        """Take in a batch of documents."""
        rest = np.array([int(postings.highest[t] @ r) for t, r in self.queries])
        for term in np.argsort(-self.weights, kind="stable").tolist():
            asking, repeats = self.askers[term]
            if postings.list_ends[term] < postings.list_ends[term + 1]:
                open_to = asking[(rest[asking] >= self.scores[asking, -1]) & (rest[asking] > 0)]
                if len(open_to):
                    docs, starts = postings.blocks(term)
                    words = sum(len(self.queries[q][0]) for q in open_to)
                    for part in np.array_split(open_to, min(len(open_to), -(-words * len(docs) // CELLS))):
                        self._search_list(postings, docs, starts, part)
                rest[asking] -= postings.highest[term] * repeats
        self.seen += len(postings.ids)

    def _search_list(self, postings: Postings, docs: np.ndarray, starts: np.ndarray, asking: np.ndarray) -> None:
        sizes = [len(self.queries[q][0]) for q in asking]
        columns, at = np.unique(np.concatenate([self.queries[q][0] for q in asking]), return_inverse=True)
        asked = np.zeros((len(columns), len(asking)), self.dtype)
        asked[at, np.repeat(np.arange(len(asking)), sizes)] = np.concatenate([self.queries[q][1] for q in asking])
        impacts = postings.dense(docs, columns, self.dtype)
        bounds = np.maximum.reduceat(impacts, starts, axis=0) @ asked
        worst, worst_id = self.scores[asking, -1], self.ids[asking, -1]
        least_id = np.minimum.reduceat(postings.ids[docs], starts)[:, None]
        visit = (bounds > worst) | ((bounds == worst) & (bounds > 0) & (least_id < worst_id))
        block = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(docs)))
        for k in np.flatnonzero(visit.any(0)).tolist():
            rows = np.flatnonzero(visit[block, k])
            scores = (impacts[rows] @ asked[:, k]).astype(np.int64)
            good = (scores >= worst[k]) & (scores > 0)
            self._offer(int(asking[k]), scores[good], postings.ids[docs[rows[good]]], docs[rows[good]] + self.seen)

    def _offer(self, query: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        new = ~np.isin(rows, self.rows[query])
        scores, ids, rows = (np.concatenate(p) for p in (
            (self.scores[query], scores[new]), (self.ids[query], ids[new]), (self.rows[query], rows[new])))
        best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.scores[query], self.ids[query], self.rows[query] = scores[best], ids[best], rows[best]


def _search_block(docs: DataFrame, queries: list[tuple[int | None, str]], count: int) -> DataFrame | None:
    """(item_id, query, place, score): the best hits of each task, at most ``count`` a query."""
    asked = [(item, Counter(words_of(text))) for item, text in queries]
    asked = [(item, words) for item, words in asked if words]
    vocabulary = {w: k for k, w in enumerate(sorted(set().union(*[words for _, words in asked])))}
    if not vocabulary:
        return None
    context = docs.sparkSession.sparkContext
    held = saved(term_counts(docs, context.broadcast(vocabulary)))
    n_docs, n_words = held.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not n_docs:
        return None
    holding = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(k, 0) + 1)))
                        for k in range(len(vocabulary))], np.int64)
    terms = [sorted((vocabulary[w], r) for w, r in words.items()) for _, words in asked]
    parts = context.broadcast(([(np.array([t for t, _ in q]), np.array([r for _, r in q])) for q in terms], weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Search(*parts.value, count)
        for rows in batches:
            if len(rows):
                found.add(Postings(rows, parts.value[1], n_docs, n_words))
        query, k = np.nonzero(found.scores)
        yield pd.DataFrame({"query": query, "place": found.ids[query, k], "score": found.scores[query, k]})

    hits = held.mapInPandas(search, "query long, place long, score long")
    items = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(asked)], "query long, item_id long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "place")
    top = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return top.join(items, "query").select(
        "item_id", "rank", F.when(F.col("place") != int(_LAST), F.col("place")).alias("doc_id"), "score")


def search_documents(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best of ``docs`` (doc_id, text) for each distinct row of ``queries`` (item_id, text).

    Rows (item_id, rank, doc_id, score), ranks from 1; only documents that score
    above 0, so fewer rows for a query that few match.  Equal scores rank by doc_id.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    distinct = queries.select("item_id", "text").distinct()
    found = None
    for block in range(blocks):
        part = distinct.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        hits = _search_block(docs, [tuple(r) for r in part.orderBy("item_id", "text").collect()], count)
        if hits is not None:
            found = hits if found is None else found.unionByName(hits)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found
