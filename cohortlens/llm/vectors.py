"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by the order of its ``VIEW`` nearest reference points
(pivots).  Vectors with a high cosine have nearly the same view of the pivots.
The first ``NEAREST`` of the order place a vector in the inverted lists of these
pivots.  Two vectors of a list are candidates if their whole views share at least
``SHARED`` pivots, the list's own included.  Candidates are then compared by
their cosine in double precision.

So that few others are compared, a long list is read by second pivots: only
vectors that also have another pivot in common meet.  Where this saves nothing,
the cosines of the whole list come from one matrix product, and the shared pivots
are counted for those that are high enough; the links are the same.

Equal vectors are indexed once.  A pair counts only in the first list that holds
both, and a list returns sums and a spanning forest, never its pairs.  Lists
longer than ``BLOCK`` are compared block by block in tasks of their own.  The
pivots are a bounded sample of the vectors; every vector is indexed.  No two
pivots are close, so a large group of near copies has one pivot in common
instead of many that each member ranks differently.

Vectors that are null, empty or zero, or hold a null, infinite or NaN component,
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import broadcast_if_small, saved
from cohortlens.llm.components import connected_components, key_runs, merge_labels

NEAREST, VIEW, SHARED = 6, 12, 2
BLOCK = 4096
# Reading one more part of a list takes about as long as this many comparisons.
PART_COST = 1000
PIVOTS = (64, 16384)


def _directions(vectors: pd.Series) -> np.ndarray:
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    m /= np.abs(m).max(1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def apart(unit: np.ndarray, max_cosine: float) -> np.ndarray:
    """The unit vectors without those whose cosine to an earlier one that stays is above ``max_cosine``."""
    free, kept = np.ones(len(unit), bool), []
    for k in range(len(unit)):
        if free[k]:
            kept.append(k)
            free &= unit @ unit[k] <= max_cosine
    return unit[kept]


def nearest_pivots(vectors: pd.Series, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` pivots nearest to each vector, nearest first."""
    seen = _directions(vectors) @ pivots.T
    return np.argsort(-seen, axis=1, kind="stable")[:, :count].astype(np.int32)


def _post(pivots: np.ndarray):
    """Rows (list, code, weight, view, vector) for the inverted lists of each batch."""
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, rows in rows.groupby(rows["vector"].str.len()):
                size = len(rows["vector"].iloc[0])
                if size != pivots.shape[1]:
                    # No pivot has so many components: one list takes all of that size.
                    yield rows.assign(list=-size, view=[np.zeros(0, np.int32)] * len(rows))
                    continue
                view = nearest_pivots(rows["vector"], pivots, VIEW)
                for pivot in view[:, :NEAREST].T:
                    yield rows.assign(list=pivot.astype(np.int64), view=list(view))

    return post


def shared_pivots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` which of its pivots stand in the same row of ``b``."""
    shared = np.zeros(a.shape, bool)
    for column in b.T:
        shared |= a == column[:, None]
    return shared


def list_parts(view: np.ndarray, key: int) -> list[tuple[int | None, np.ndarray]]:
    """The members of the list ``key`` by each second pivot in their views, or all at once as (None, members)."""
    whole = [(None, np.arange(len(view)))]
    if view.shape[1] < SHARED:
        return whole
    member, second = np.repeat(whole[0][1], view.shape[1]), view.ravel()
    member, second = member[second != key], second[second != key]
    by = np.argsort(second, kind="stable")
    cuts = np.flatnonzero(np.diff(second[by])) + 1
    sizes = np.diff([0, *cuts, len(by)])
    if (sizes[sizes > 1] ** 2 + PART_COST).sum() >= len(view) ** 2:
        return whole
    return [(int(second[part[0]]), member[part]) for part in np.split(by, cuts) if len(part) > 1]


def _compare(min_cosine: float):
    def high_cosines(unit: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        there = unit[members].T
        for at in range(0, len(members), 256):
            i, j = np.nonzero(unit[members[at:at + 256]] @ there >= min_cosine)
            later = i + at < j
            for k in range(0, int(later.sum()), 1 << 18):
                yield members[i[later][k:k + (1 << 18)] + at], members[j[later][k:k + (1 << 18)]]

    def linked(rows: pd.DataFrame) -> pd.DataFrame | None:
        unit, weight, part = _directions(rows["vector"]), rows["weight"].to_numpy(), rows["part"].to_numpy()
        view, key = np.stack(rows["view"].to_numpy()), rows["list"].iloc[0]
        across = rows["other"].iloc[0] != rows["block"].iloc[0]
        labels, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for second, members in list_parts(view, key):
            for i, j in high_cosines(unit, members):
                if across:
                    apart = part[i] != part[j]
                    i, j = i[apart], j[apart]
                if key >= 0 and len(i):
                    # Vectors that also meet in the list of a smaller pivot are counted there.
                    near = view[i, :NEAREST]
                    new = ~(shared_pivots(near, view[j, :NEAREST]) & (near < key)).any(1)
                    i, j = i[new], j[new]
                    shared = shared_pivots(view[i], view[j])
                    if second is None:
                        ok = shared.sum(1) >= min(SHARED, view.shape[1])
                    else:
                        ok = ~(shared & (view[i] != key) & (view[i] < second)).any(1)
                    i, j = i[ok], j[ok]
                if len(i):
                    np.add.at(links, i, weight[j])
                    np.add.at(links, j, weight[i])
                    labels = merge_labels(labels, i, j)
        found = links > 0
        if not found.any():
            return None
        code = rows["code"].to_numpy()
        return pd.DataFrame({"code": code[found], "links": links[found], "root": code[labels[found]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in key_runs(batches, "run"):
            cuts = np.flatnonzero(np.diff(rows["run"].to_numpy())) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                if b - a > 1 and (out := linked(rows.iloc[a:b])) is not None:
                    yield out

    return compare


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """For every row of ``rows`` (vec_id, embedding) vec_id, n_links, component_id and kept."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Adding zero turns a negative zero into a positive one.
    plain = F.when(usable, F.transform(vector, lambda x: x + F.lit(0.0)))
    marked = rows.select("vec_id", plain.alias("vector")).withColumn("code", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = saved(marked.filter("code is not null").groupBy("code", "vector").agg(
        F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least")))

    # Finding the nearest of more pivots costs about what comparing longer lists would.
    n_pivots = int(np.clip(2 * classes.count() ** 0.5, *PIVOTS))
    sample = pd.DataFrame(classes.orderBy(F.xxhash64(F.lit(1), "code")).limit(n_pivots).select("vector").collect(), columns=["vector"])
    if len(sample):
        sizes = sample["vector"].str.len()
        # Twice the angle of a link, so that one pivot serves all vectors that link with it.
        pivots = apart(_directions(sample["vector"][sizes == sizes.mode()[0]]), max(2 * min_cosine ** 2 - 1, 0.5))
    else:
        pivots = np.zeros((0, 0))
    posted = saved(classes.select("code", "vector", "weight").mapInPandas(
        _post(pivots), "code long, vector array<double>, weight long, list long, view array<int>"))
    long = (posted.groupBy(F.col("list").alias("l")).count().filter(F.col("count") > BLOCK)
            .select("l", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    part = F.pmod("code", F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (posted.join(broadcast_if_small(saved(long)), F.col("list") == F.col("l"), "left")
             .withColumn("part", part)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .withColumn("block", F.least("part", "with")).withColumn("other", F.greatest("part", "with"))
             .withColumn("run", F.xxhash64("list", "block", "other")).drop("l", "blocks", "with")
             .repartition("run").sortWithinPartitions("run"))
    found = saved(dealt.mapInPandas(_compare(min_cosine), "code long, links long, root long"))

    roots = connected_components(found.select(F.col("code").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("code").alias("lc")).agg(F.sum("links").alias("links"))
    rooted = (classes.select("code", "weight", "least").join(links, F.col("code") == F.col("lc"), "left")
              .join(roots, F.col("code") == F.col("node"), "left")
              .select(F.col("code").alias("c"), "least", F.coalesce("component", "code").alias("root"),
                      (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    least = rooted.groupBy(F.col("root").alias("r")).agg(F.min("least").alias("component_id"))
    known = saved(rooted.join(least, F.col("root") == F.col("r")).select("c", "n_links", "component_id"))
    return (marked.select("vec_id", "code").join(known, F.col("code") == F.col("c"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
