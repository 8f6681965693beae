"""URL filtering: rules for known hosts, and a path-template tree for the rest.

Per host, paths form a tree of segments.  A segment with digits is reduced to
its shape.  A branch whose labelled pages fare like its siblings' is merged with
them, and so is one without labelled pages, whose segment is taken for variable;
both become the wildcard ``*``.  Labelled pages alone decide which branches stay
apart, so the verdict on a section is the same however many others a host has.
What remains are templates such as ``/shop/*``, each with the labelled pages of all
paths that it covers.  A template is rejected if its purity, smoothed towards
that of all labelled pages, is too low.

The tree is built level by level with grouped sums over distinct path shapes,
so a host with a third of all pages is summed like any other.  Segments beyond
``DEPTH`` count as one.  Without any labels every page that no rule fits passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import broadcast_if_small, private_names, saved

DEPTH = 4


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host and path, as ``example.net/en/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path's first ``DEPTH`` segments with ``#`` for digits; the last takes the rest."""
    segments = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "#"), "/"), lambda s: s != "")
    head = F.slice(segments, 1, DEPTH - 1)
    rest = F.array_join(F.slice(segments, DEPTH, F.greatest(F.size(segments), F.lit(1))), "/")
    return F.when(F.size(segments) < DEPTH, segments).otherwise(F.concat(head, F.array(rest)))


def template_purity(pages: DataFrame, min_gap: float = 3.0, smoothing: float = 10.0) -> DataFrame:
    """(host, shape, template, purity) for the pages' distinct paths.

    ``pages`` has host, shape and good (1.0, 0.0, or null without a label).  A
    branch keeps its own name if its share of good pages is at least ``min_gap``
    standard errors from that of its parent.
    """
    tree = saved(pages.groupBy("host", "shape").agg(F.count("good").alias("known"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
                 .withColumn("template", F.lit("")))
    for level in range(DEPTH):
        segment = F.get("shape", F.lit(level))
        branches = (tree.filter(segment.isNotNull()).groupBy("host", "template", segment.alias("segment"))
                    .agg(F.sum("known").alias("k"), F.sum("good").alias("g")))
        parents = branches.groupBy(F.col("host").alias("ph"), F.col("template").alias("pt")).agg(
            F.sum("k").alias("pk"), F.sum("g").alias("pg"))
        share = F.col("pg") / F.col("pk")
        error = F.sqrt(F.greatest(share * (1 - share), 1 / F.col("pk")) / F.col("k"))
        own = (branches.join(parents, (F.col("host") == F.col("ph")) & (F.col("template") == F.col("pt")))
               .filter((F.col("k") > 0) & (F.abs(F.col("g") / F.col("k") - share) >= F.lit(min_gap) * error))
               .select(F.col("host").alias("oh"), F.col("template").alias("ot"), F.col("segment").alias("own")))
        tree = saved(
            tree.join(broadcast_if_small(saved(own)), (F.col("host") == F.col("oh")) & (F.col("template") == F.col("ot")) & (segment == F.col("own")), "left")
            .withColumn("template", F.when(segment.isNull(), F.col("template"))
                        .otherwise(F.concat("template", F.lit("/"), F.coalesce("own", F.lit("*")))))
            .drop("oh", "ot", "own"))
    total = tree.agg(F.sum("good") / F.sum("known")).first()[0]
    prior = 1.0 if total is None else float(total)
    sums = tree.groupBy(F.col("host").alias("sh"), F.col("template").alias("st")).agg(
        ((F.sum("good") + smoothing * prior) / (F.sum("known") + smoothing)).alias("purity"))
    return tree.join(sums, (F.col("host") == F.col("sh")) & (F.col("template") == F.col("st"))).select(
        "host", "shape", "template", "purity")


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], good: str,
                min_purity: float = 0.5) -> DataFrame:
    """``pages`` (url, and ``good``: 1.0, 0.0 or null) with host, path, rule, verdict, template and purity.

    Columns of these six names are replaced.
    """
    shape, th, ts = private_names(pages, "shape", "host", "shapes")
    judged = (pages.drop("host", "path", "rule", "verdict", "template", "purity")
              .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
              .withColumn(shape, path_shape(F.col("path"))))
    templates = saved(template_purity(judged.select("host", F.col(shape).alias("shape"), F.col(good).alias("good")))
                      .select(F.col("host").alias(th), F.col("shape").alias(ts), "template", "purity"))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block)))
    return (judged.join(broadcast_if_small(templates), (F.col("host") == F.col(th)) & (F.col(shape) == F.col(ts)))
            .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("verdict", F.when(F.coalesce(blocked, F.col("purity") < min_purity), "block").otherwise("allow"))
            .drop(shape, th, ts))
