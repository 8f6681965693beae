"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); component is the least node reachable.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones.  Both take the
    least neighbour with a map-side minimum, so that a node with very many links
    gathers nowhere, and each round is saved.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod("b", F.lit(1_000_003)))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.first("a"), F.min("b")).alias("m"))
        larger = (both.filter("b > a").join(least, F.col("a") == F.col("u"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("u")).select("b", "m").filter("b <> m")
        edges = saved(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("u", "m")).distinct())


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` after joining the classes of each pair ``(i, j)``; a class has its least label."""
    a, b = labels[i], labels[j]
    apart = a != b
    if not apart.any():
        return labels
    pairs = np.unique(np.stack([np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])], 1), axis=0)
    parent = np.arange(len(labels))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in pairs.tolist():
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    for x in np.unique(pairs).tolist():
        parent[x] = root(x)
    return parent[labels]


def key_runs(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``key``, cut anew so that all rows of a key stand in one."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        first = int(np.searchsorted(keys, keys[-1]))
        if first or held and held[-1][key].iloc[-1] != keys[-1]:
            yield pd.concat([*held, batch.iloc[:first]], ignore_index=True)
            held = []
        held.append(batch.iloc[first:])
    if held:
        yield pd.concat(held, ignore_index=True)
