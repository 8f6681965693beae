"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source gets a target number of words: a share of the whole by its weight,
but at most ``max_repeats`` times what it holds; what it cannot use goes to the
others by weight.  A source's documents lie in blocks by a hash, and the blocks
in a pseudo-random order.  The target takes the whole source as often as it
fits, then blocks in that order, of the last block as many documents as fit, and
one more whose length comes nearest to what is still missing.

The block draws of all sources are then split among the output shards by a
binary tree: at each node a random half of the draws goes left, so that the
number from each source follows the multivariate hypergeometric distribution
and the quotas stay exact.  A shard gets the next blocks of each source's order
and shuffles its rows locally.

All of it is DataFrame work.  Only tables with a fixed number of rows a source
are ranked; documents are never gathered by source.  A null text has no words, a
null source is a source like any other and comes last, repeated rows are taken
together, and an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD_PATTERN, broadcast_if_small, saved

BLOCKS = 64
SLICES = 16  # of each block


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float) -> DataFrame:
    """Targets of ``sizes`` (source, source_size), which has one row a source.

    Sources get ``weights`` in turn, by code point, null last.  All together
    aim at ``share`` times the words there are.  In order of the level at which
    a source is used up, the level of the first one that holds out is the one
    at which all targets together meet the aim.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(in_turn) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("aim", F.sum("source_size").over(all_rows) * F.lit(float(share)))
        .withColumn("used", F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("aim") - F.col("used")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_rows))
        .select("source", "source_size",
                F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target")))


def _block_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each (source, block) of ``draws`` the output shards that get it, one for each draw."""
    levels = max(0, (shards - 1).bit_length())
    if shards != 1 << levels:
        raise ValueError("the number of shards must be a power of two")
    tickets = (draws.groupBy("source").agg(F.sum("n_draws").cast("int").alias("quota"))
               .filter("quota > 0")
               .select("source", F.explode(F.sequence(F.lit(1), "quota")).alias("ticket"),
                       F.lit(0).alias("node")))
    for level in range(levels):
        node = Window.partitionBy("node")
        shuffled = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "ticket"), "source", "ticket")
        right = (F.row_number().over(shuffled) * 2 > F.count(F.lit(1)).over(node) + 1).cast("int")
        tickets = tickets.withColumn("node", F.col("node") * 2 + right)
    by_shard = Window.partitionBy("source").orderBy("node", "ticket")
    quotas = tickets.select("source", F.col("node").alias("out_shard"),
                            F.row_number().over(by_shard).alias("turn"))
    in_order = Window.partitionBy("source").orderBy("round", "block_order", "block")
    blocks = (draws.filter("n_draws > 0")
              .withColumn("round", F.explode(F.sequence(F.lit(1), F.col("n_draws").cast("int"))))
              .select(F.col("source").alias("s"), "block", F.row_number().over(in_order).alias("t")))
    return (blocks.join(quotas, F.col("s").eqNullSafe(F.col("source")) & (F.col("t") == F.col("turn")))
            .groupBy("source", "block").agg(F.sort_array(F.collect_list("out_shard")).alias("out_shards")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_repeats: float = 2.0, shards: int = 16, seed: int = 17) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, source and any other columns), as ``doc``.

    Beside the struct ``doc`` stand size (words of the text), source_size and
    target (words of its source), copies (how often the mix takes the document)
    and out_shards (the shard of each copy).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    pick = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), size.alias("size"),
                       pick.alias("pick"), F.pmod(pick, F.lit(BLOCKS * SLICES)).cast("int").alias("slice"))
    narrow = saved(rows.select(F.col("doc.source").alias("source"), "slice", "pick", "size"))

    slices = narrow.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_repeats)
    targets = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .withColumnRenamed("source", "ts"))
    block = F.floor(F.col("slice") / SLICES).cast("int")
    order = Window.partitionBy("source").orderBy("block_order", "slice").rowsBetween(Window.unboundedPreceding, 0)
    plan = saved(
        slices.withColumn("block", block)
        .withColumn("block_order", F.xxhash64(F.lit(seed), F.lit("block"), "source", "block"))
        .withColumn("upto", F.sum("words").over(order))
        .join(targets, F.col("source").eqNullSafe(F.col("ts"))).drop("ts")
        # What the last, partial pass still wants when it comes to this slice.
        .withColumn("wanted", F.col("rest") - (F.col("upto") - F.col("words"))))

    # The slice in which the last pass ends takes documents up to a pick.
    border = (plan.filter("wanted > 0 and wanted < words")
              .select(F.col("source").alias("bs"), F.col("slice").alias("bslice"), "wanted"))
    by_pick = Window.partitionBy("source").orderBy("pick").rowsBetween(Window.unboundedPreceding, -1)
    fitting = (narrow.join(broadcast_if_small(border), F.col("source").eqNullSafe(F.col("bs")) & (F.col("slice") == F.col("bslice")))
               .groupBy("source", "pick", "wanted").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(by_pick), F.lit(0)))
               .withColumn("fits", F.col("before") + F.col("words") <= F.col("wanted"))
               .groupBy(F.col("source").alias("ls")).agg(
                   F.max(F.when(F.col("fits"), F.col("pick"))).alias("last_pick"),
                   (F.first("wanted") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))), F.lit(0))).alias("gap")))
    # One more document, of all that the last pass leaves, fills the gap that remains.
    plan = saved(plan.join(fitting, F.col("source").eqNullSafe(F.col("ls")), "left").drop("ls"))
    left_over = plan.filter("wanted < words and gap > 0").select(
        F.col("source").alias("rs"), F.col("slice").alias("rslice"), "wanted", "last_pick", "gap")
    filler = (narrow.filter("size > 0")
              .join(broadcast_if_small(left_over), F.col("source").eqNullSafe(F.col("rs")) & (F.col("slice") == F.col("rslice")))
              .filter("size < 2 * gap and (wanted <= 0 or last_pick is null or pick > last_pick)")
              .groupBy("source", "slice", "pick", "gap").agg(F.sum("size").alias("words"))
              .filter("words < 2 * gap")
              .groupBy(F.col("source").alias("fs")).agg(F.min(F.struct(F.abs(F.col("words") - F.col("gap")), "pick", "slice")).alias("filler"))
              .select("fs", F.col("filler.slice").alias("fslice"), F.col("filler.pick").alias("filler")))
    plan = plan.join(filler, F.col("source").eqNullSafe(F.col("fs")) & (F.col("slice") == F.col("fslice")), "left").drop("fs", "fslice")
    # Slices without words go with the documents around them.
    plan = plan.withColumn("last_pick", F.when(F.col("wanted") <= 0, F.lit(None).cast("long"))
                           .when(F.col("wanted") >= F.col("words"), F.lit((1 << 63) - 1))
                           .otherwise(F.col("last_pick")))
    draws = plan.groupBy("source", "block", "block_order").agg(
        (F.max("passes") + F.max((F.col("last_pick").isNotNull() | F.col("filler").isNotNull()).cast("int"))).alias("n_draws"))
    placed = _block_shards(draws, shards, seed).select(F.col("source").alias("os"), F.col("block").alias("ob"), "out_shards")
    decided = saved(
        plan.join(placed, F.col("source").eqNullSafe(F.col("os")) & (F.col("block") == F.col("ob")), "left")
        .select(F.col("source").alias("ds"), F.col("slice").alias("dslice"), "source_size", "target", "passes", "last_pick", "filler", "out_shards"))
    taken = (F.coalesce(F.col("pick") <= F.col("last_pick"), F.lit(False))
             | F.coalesce(F.col("pick") == F.col("filler"), F.lit(False)))
    copies = (F.col("passes") + taken.cast("int")).cast("int")
    return (rows.join(broadcast_if_small(decided), F.col("doc.source").eqNullSafe(F.col("ds")) & (F.col("slice") == F.col("dslice")))
            .select("doc", "size", "source_size", "target", copies.alias("copies"),
                    F.when(copies > 0, F.slice("out_shards", F.lit(1), copies)).otherwise(F.array().cast("array<int>")).alias("out_shards")))


def mixed_rows(mix: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of a mix, one row a copy, in their shards' order and shuffled within them."""
    copies = mix.select("doc", F.posexplode("out_shards").alias("copy", "out_shard"))
    by = [F.col("out_shard"), F.xxhash64(F.lit(seed), "copy", "doc.doc_id", "doc.text")]
    return copies.repartitionByRange(*by).sortWithinPartitions(*by).select("doc.*")
