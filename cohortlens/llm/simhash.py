"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's word
shingles; texts that share most shingles get fingerprints that differ in few
bits.  Two fingerprints at most ``d`` bits apart agree in at least two of
``d + 2`` blocks of bits, so each pair of blocks deals the fingerprints to
shards within which all links lie.  A shard's BK-tree has children keyed by
their distance from the parent; a search follows only edges within the radius.
A tree stays in the task that builds it: broadcasting all trees would grow with
the corpus.

Only distinct fingerprints are compared, so exact copies cost nothing, and a
shard reports a spanning forest, not its pairs.  Null and empty texts have no
words and the fingerprint zero, which links like any other.  A text with fewer
words than a shingle has one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import private_names, saved
from cohortlens.llm.components import connected_components, key_runs, merge_labels

SEED = 42
_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + _AT_ONCE].tolist(), ends[at:at + _AT_ONCE].tolist())][:n - at], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column, as a long."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def tree_labels(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct code the index of the first one in its class of linked codes.

    Builds the BK-tree from the top and passes to every subtree the codes whose
    search reaches it, so each node is compared with all of its visitors at once.
    """
    labels = np.arange(len(codes))
    stack = [(labels, labels)]
    while stack:
        nodes, visitors = stack.pop()
        parent, rest = nodes[0], nodes[1:]
        visitors = visitors[visitors > parent]
        if not len(visitors):
            continue
        away = np.bitwise_count(codes[visitors] ^ codes[parent]).astype(np.int16)
        near = visitors[away <= radius]
        if len(near):
            labels = merge_labels(labels, np.full(len(near), parent), near)
        below = np.bitwise_count(codes[rest] ^ codes[parent])
        for distance in np.unique(below).tolist():
            stack.append((rest[below == distance], visitors[np.abs(away - distance) <= radius]))
    return labels


def _shard_links(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_runs(batches, "shard"):
            # Unsigned, as numpy counts the bits of a signed number's magnitude.
            shard, codes = rows["shard"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(shard)) + 1
            first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(shard)]])
            two = first[last - first == 2]
            two = two[np.bitwise_count(codes[two] ^ codes[two + 1]) <= radius]
            a, b = [codes[two]], [codes[two + 1]]
            for x, y in zip(first[last - first > 2].tolist(), last[last - first > 2].tolist()):
                own = codes[x:y]
                labels = tree_labels(own, radius)
                linked = labels != np.arange(len(own))
                a.append(own[linked])
                b.append(own[labels[linked]])
            yield pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return links


def linked_fingerprints(codes: DataFrame, max_distance: int) -> DataFrame:
    """(code, root) for each code of ``codes`` that links to another; linked codes have the same root."""
    n = max_distance + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [F.shiftrightunsigned("code", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
              for lo, hi in zip(edges, edges[1:])]
    shards = F.array(*[F.xxhash64(F.lit(i), F.lit(j), blocks[i], blocks[j]) for i, j in combinations(range(n), 2)])
    dealt = (codes.select("code").distinct().select(F.explode(shards).alias("shard"), "code")
             .repartition("shard").sortWithinPartitions("shard"))
    links = dealt.mapInPandas(_shard_links(max_distance), "a long, b long")
    return connected_components(links).select(F.col("node").alias("code"), F.col("component").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """For every row of ``docs`` doc_id, fingerprint (long) and component_id, and the columns ``keep``.

    component_id is the smallest doc_id reachable over links; null only if no
    document of the component has an id.
    """
    rows = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"), *keep))
    codes = rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least"))
    roots = linked_fingerprints(codes, max_distance).withColumnRenamed("code", "c")
    rooted = codes.join(roots, F.col("code") == F.col("c"), "left").withColumn("root", F.coalesce("root", "code"))
    ids = saved(rooted.groupBy(F.col("root").alias("r")).agg(F.min("least").alias("component_id"))
                .join(rooted, F.col("r") == F.col("root")).select("code", "root", "component_id"))
    return rows.join(ids, F.col("fingerprint") == F.col("code")).select(
        "doc_id", "fingerprint", "component_id", F.col("root").alias("group_code"), *keep)


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without all but one of each group: that of the smallest doc_id, null last."""
    row, kept, turn = private_names(docs, "row", "kept", "turn")
    marked = docs.withColumn(row, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    groups = near_duplicates(marked, shingle, max_distance, keep=(row,))
    best = groups.groupBy("group_code").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("best")).select(F.col(f"best.{row}").alias(kept))
    # Rows that are equal in every column share the mark; the window keeps one of them.
    equal = Window.partitionBy(kept).orderBy(F.lit(0))
    return (marked.join(best, F.col(row) == F.col(kept)).withColumn(turn, F.row_number().over(equal))
            .filter(F.col(turn) == 1).drop(row, kept, turn))
