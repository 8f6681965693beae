"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies from the whole corpus.  A randomised singular value decomposition
turns them into short vectors.  Every text is read in overlapping windows of
words, long enough that one holds any passage, and short passages are also looked
for in shorter windows, where the words around them weigh less; windows whose
latent vector has a high cosine with a passage's are candidates.  Words that very
many documents have say little there, so a run of words from each passage makes a
place a candidate too: a word-for-word copy is found whatever its words are.
A candidate counts if the longest
common subsequence of words covers most of the passage, so that reworded and
interrupted copies count too, and if the window has the passage's telling words:
those by which one could know its answer.  A document holds an item if it holds
one of its passages; items of up to ``PASSAGE`` words are one passage.

Texts are searched where they lie, nothing is joined or shuffled, and all windows
of all texts are read, once.  The benchmark is a stated query set: it goes to all
tasks in blocks of about ``ITEM_BYTES`` of text, each with an index of its own.  Null and
empty texts match nothing; items without an id count as one with a null id.  Words are compared without
punctuation and ASCII case.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import private_names, saved, words_of

ITEM_BYTES = 1 << 23
PASSAGE = 64
# Words of a run that is looked for as it stands.
RUN = 8
# Half the words of a window, for passages of at most as many; each is twice the one before.
HALVES = (8, 16, 32, PASSAGE)
RANK = 128
HITS = "array<struct<item_id:long,coverage:double,cosine:double>>"


def common_subsequence(a: dict[bytes, int], size: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence; ``a`` has the places of each of ``size`` words as bits."""
    full = (1 << size) - 1
    rest = full
    for w in words:
        if w in a:
            both = rest & a[w]
            rest = ((rest + both) | (rest - both)) & full
    return size - rest.bit_count()


def document_frequencies(docs: DataFrame, words: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those that hold each of ``words``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = Counter(), 0
        for rows in batches:
            for text in rows["text"]:
                n += 1
                found.update(words.intersection(words_of(text)))
        yield pd.DataFrame({"word": [b"", *found], "n": [n, *found.values()]})

    sums = {bytes(r["word"]): r["n"] for r in docs.select("text").mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return sums.pop(b"", 0), sums


def latent_basis(passages: DataFrame, terms: int, rank: int, rounds: int = 2, seed: int = 5) -> np.ndarray:
    """Right singular vectors (terms x rank) of the rows ``ids`` and ``weights``, by randomised subspace iteration.

    Each round multiplies by the matrix and its transpose in the tasks that hold
    its rows; only their sums, of the basis's size, come back.
    """
    def product(basis: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for rows in batches:
                for ids, weights in zip(rows["ids"], rows["weights"]):
                    total[ids] += np.outer(weights, weights @ basis[ids])
            yield pd.DataFrame({"total": [total.tobytes()]})

        found = passages.mapInPandas(partial, "total binary").toLocalIterator()
        return sum((np.frombuffer(r["total"]).reshape(basis.shape) for r in found), np.zeros_like(basis))

    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(terms, min(rank, terms))))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0]
    return basis


def run_keys(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A number for the run of ``size`` words from each of ``starts``; equal runs have the same one."""
    keys = np.zeros(len(starts), np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (ids[starts + k] + 2).astype(np.uint64)
        keys ^= keys >> np.uint64(29)
    return keys


@dataclasses.dataclass
class PassageIndex:
    """A block of benchmark items, ready to be searched for in texts."""
    words: dict[bytes, int]    # number of each word; those of terms come first
    basis: np.ndarray          # weighted latent vector of each term
    passages: np.ndarray       # unit latent vectors, shortest passage first
    lengths: np.ndarray        # words of each passage
    known: list[tuple[int | None, dict[bytes, int], set[bytes]]]  # item's id, places and telling words of each passage
    # By size: the words that such runs begin with (a flag each, the last for other words), sorted keys of the
    # runs, and the (passage, place in it) of each.
    runs: dict[int, tuple[np.ndarray, np.ndarray, list[list[tuple[int, int]]]]]

    def search(self, text: str | None, min_cosine: float, min_coverage: float) -> list[dict]:
        """The items that a text holds, the best passage and window of each."""
        words = words_of(text)
        ids = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        best: dict[int | None, dict] = {}

        def check(p: int, region: list[bytes], cosine: float) -> None:
            (item, places, telling), size = self.known[p], int(self.lengths[p])
            if item in best and best[item]["coverage"] == 1 or 2 * len(telling.intersection(region)) < len(telling):
                return
            coverage = common_subsequence(places, size, region) / size
            if coverage >= min_coverage and (item not in best or coverage > best[item]["coverage"]):
                best[item] = {"item_id": item, "coverage": coverage, "cosine": cosine}

        for p, begin, end, cosine in self._similar_windows(ids, min_cosine):
            check(p, words[begin:end], cosine)
        for p, begin, end in self._equal_runs(ids):
            check(p, words[begin:end], self._cosine(p, ids[begin:end]))
        return [best[i] for i in sorted(best, key=lambda i: (i is None, i))]

    def _cosine(self, passage: int, ids: np.ndarray) -> float:
        total = self.basis[ids[(ids >= 0) & (ids < len(self.basis))]].sum(0)
        return float(total @ self.passages[passage] / max(np.linalg.norm(total), 1e-12))

    def _equal_runs(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, begin, end) where the run of a passage stands, with some words to spare."""
        for size, (first, keys, owners) in self.runs.items():
            starts = np.flatnonzero(first[ids[:max(0, len(ids) - size + 1)]])
            if not len(starts):
                continue
            found = run_keys(ids, starts, size)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            same = np.flatnonzero(keys[at] == found)
            for start, key in zip(starts[same].tolist(), at[same].tolist()):
                for p, place in owners[key]:
                    length = int(self.lengths[p])
                    spare = length // 4
                    yield p, max(0, start - place - spare), start - place + length + spare

    def _similar_windows(self, ids: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, int, float]]:
        """(passage, begin, end, cosine) of the windows that are like a passage."""
        known = np.flatnonzero((ids >= 0) & (ids < len(self.basis)))
        if not len(known):
            return
        sums, at = self.basis[ids[known]], known
        for half in HALVES:
            # Half windows first; each window is two of them.
            at = at // (half if half == HALVES[0] else 2)
            first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
            sums, at = np.add.reduceat(sums, first), at[first]
            fitting = self.passages[:np.searchsorted(self.lengths, half, "right")]
            if not len(fitting):
                continue
            windows = sums.copy()
            joined = np.flatnonzero(at[1:] - at[:-1] == 1)
            windows[joined] += sums[joined + 1]
            norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
            cosines = windows @ fitting.T / np.maximum(norms, 1e-12)[:, None]
            w, p = np.nonzero(cosines >= min_cosine)
            # The passage may begin in a half without known terms, so the window is widened by its length.
            begin, size = at[w] * half, self.lengths[p]
            yield from zip(p.tolist(), np.maximum(begin - size, 0).tolist(), (begin + 2 * half + size).tolist(), cosines[w, p].tolist())


def telling_runs(passages: list[list[bytes]], words: dict[bytes, int], idf: dict[bytes, float]) -> dict:
    """:attr:`PassageIndex.runs` of the passages, one run for each."""
    owners: dict[int, dict[int, list[tuple[int, int]]]] = {}
    first = {size: np.zeros(len(words) + 1, bool) for size in range(1, RUN + 1)}
    for p, passage in enumerate(passages):
        size = min(RUN, len(passage))
        # A run that begins with a rare word can begin in few places of a text.
        place = int(np.argmax([idf[w] for w in passage[:len(passage) - size + 1]]))
        ids = np.array([words[w] for w in passage[place:place + size]])
        first[size][ids[0]] = True
        owners.setdefault(size, {}).setdefault(int(run_keys(ids, np.zeros(1, np.int64), size)[0]), []).append((p, place))
    return {size: (first[size], np.array(sorted(found), np.uint64), [found[k] for k in sorted(found)]) for size, found in owners.items()}


def build_index(spark: SparkSession, items: list[tuple[int | None, list[bytes]]], n: int, seen: dict[bytes, int]) -> PassageIndex:
    """The index of (id, words) items, where each word stands in ``seen`` of ``n`` documents."""
    vocabulary = sorted({x for _, w in items for x in w})
    idf = {w: float(np.log((n + 1) / (seen.get(w, 0) + 1))) + 1e-3 for w in vocabulary}
    # Words in a large part of all documents say nothing about what a passage is about.
    bar = min(np.log(20.0), max(idf.values()) / 2)
    numbers = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: idf[w] < bar))}
    terms = sum(v >= bar for v in idf.values())
    weight = np.array([idf[w] for w in numbers])[:terms]
    # Passages of about equal length: a short rest would be found in many texts.
    passages = [(item, words[part[0]:part[-1] + 1]) for item, words in items
                for part in np.array_split(np.arange(len(words)), -(-len(words) // PASSAGE))]
    passages.sort(key=lambda p: len(p[1]))
    rows, known = [], []
    for item, passage in passages:
        counts = Counter(numbers[w] for w in passage if numbers[w] < terms)
        ids = np.array(list(counts), np.int64)
        values = np.array(list(counts.values())) * weight[ids]
        rows.append((ids.tolist(), (values / max(np.linalg.norm(values), 1e-12)).tolist()))
        places: dict[bytes, int] = {}
        for k, w in enumerate(passage):
            places[w] = places.get(w, 0) | 1 << k
        known.append((item, places, set(sorted(places, key=lambda w: (-idf[w], w))[:max(1, len(places) // 4)])))
    basis = latent_basis(saved(spark.createDataFrame(rows, "ids array<long>, weights array<double>")), terms, RANK)
    latent = np.array([np.array(v) @ basis[np.array(i, np.int64)] for i, v in rows])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    return PassageIndex(numbers, (basis * weight[:, None]).astype(np.float32), latent.astype(np.float32),
                        np.array([len(p) for _, p in passages]), known, telling_runs([p for _, p in passages], numbers, idf))


def _search(index: Broadcast, min_cosine: float, min_coverage: float) -> Column:
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.search(t, min_cosine, min_coverage) for t in texts])

    return F.pandas_udf(search, HITS)(F.col("text"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.3,
                   min_coverage: float = 0.8) -> Column:
    """A column for ``docs`` with the benchmark items (item_id, text) that each text holds."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1

    def items(block: int) -> list[tuple[int | None, list[bytes]]]:
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        split = [(r["item_id"], words_of(r["text"])) for r in part.select("item_id", "text").distinct().collect()]
        return [(i, words) for i, words in split if words]

    hits = F.array().cast(HITS)
    vocabulary = {w for block in range(blocks) for _, words in items(block) for w in words}
    if not vocabulary:
        return hits
    n, seen = document_frequencies(docs, vocabulary)
    for block in range(blocks):
        if part := items(block):
            index = build_index(docs.sparkSession, part, n, seen)
            hits = F.concat(hits, _search(docs.sparkSession.sparkContext.broadcast(index), min_cosine, min_coverage))
    return hits


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row (doc_id, item_id, coverage, cosine) for every benchmark item that a document holds."""
    return docs.select("doc_id", F.explode(benchmark_hits(docs, benchmark)).alias("hit")).select("doc_id", "hit.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    hits, = private_names(docs, "hits")
    return docs.withColumn(hits, benchmark_hits(docs, benchmark)).filter(F.size(hits) == 0).drop(hits)
