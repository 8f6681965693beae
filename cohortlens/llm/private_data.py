"""Finding personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what passes their checks always counts.  Looser generators propose
spans that the patterns miss, such as phone numbers without a country code or
addresses written with ``(at)``.  Gradient-boosted trees learn from format and
context which candidates are like those that the strict patterns confirm, and a
threshold on their score, set so that it would pass nearly all confirmed ones,
selects the others that count too.

All of it is DataFrame work and Spark's own tree learner.  A text is searched
where it lies; only spans with their features travel.  The trees see one row for
each distinct set of features, with its count, so training does not grow with
the corpus.  Null is the empty text.  Positions are in characters, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

# A match starts where its leftmost one would: after the last match, or after a
# character that could not belong to it.  Repeats never give characters back,
# which keeps the search linear in very long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
STRICT = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}

# What every match of a looser form holds, as that is quicker to look for, and its pattern.
LOOSE = {
    "email": (r"(?i)@|[(\[]at[)\]]",
              r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[a-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]{1,63}+)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9.]*[0-9])"),
    "card": (r"[0-9][ .-]?[0-9]", r"(?<![0-9A-Za-z.])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9A-Za-z])"),
    "phone": (r"[0-9]{3}[ .-][0-9]{3,4}", r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3} ?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z])"),
}
_HINTS = r"(?i)(?:mail|contact|call|phone|tel|fax|mobile|card|visa|pay|host|server|ip|addr)"

FEATURES = ("kind_number", "digits", "marks", "valid", "hint", "open_left", "open_right")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it, also inside functions of arrays."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column, part: int = 256) -> Column:
    """For each of an array of numbers its sum with all before it.

    Appending copies an array, so sums are taken within parts and then over
    parts; the time stays in proportion to the length.
    """
    def summed(some: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(some, start, lambda s, x: F.struct(
            (s["total"] + x).alias("total"), F.array_append(s["sums"], s["total"] + x).alias("sums")))["sums"]

    def joined(parts: Column) -> Column:
        ends = summed(F.transform(parts, lambda p: F.coalesce(F.get(p, F.size(p) - 1), F.lit(0))))
        return once(ends, lambda e: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda x: x + F.when(i > 0, F.get(e, i - 1)).otherwise(0)))))

    cut = once(numbers, lambda n: F.transform(F.sequence(F.lit(0), F.floor(F.size(n) / part).cast("int")),
                                              lambda k: summed(F.slice(n, k * part + 1, F.lit(part)))))
    return once(cut, joined)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, as structs of start, end, value, and the texts before and after."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,left:string,right:string>>")
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def spans(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        lengths = F.transform(values, lambda v, i: F.length(v) + F.length(F.get(gaps, i)))
        return F.transform(F.arrays_zip(running_sums(lengths).alias("end"), values.alias("value")), lambda s, i: F.struct(
            (s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.right(F.get(gaps, i), F.lit(24)).alias("left"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("right")))

    return F.when(text.rlike(pattern), once(parts, spans)).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check of a kind on a matched value."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _strict(text: Column, kind: str) -> Column:
    needed = F.when(text.contains("@"), text).otherwise("") if kind == "email" else text
    valid = F.filter(located(needed, STRICT[kind]), lambda s: is_valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _candidates(text: Column, kind: str) -> Column:
    needs, pattern = LOOSE[kind]
    plain = F.when(text.rlike(needs), text).otherwise("")
    return F.transform(located(plain, pattern), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lit(float(KINDS.index(kind))).alias("kind_number"),
        F.length(F.regexp_replace(s["value"], r"[^0-9]", "")).cast("double").alias("digits"),
        F.least(F.length(F.regexp_replace(s["value"], r"[A-Za-z0-9+]", "")), F.lit(9)).cast("double").alias("marks"),
        is_valid(kind, s["value"]).cast("double").alias("valid"),
        s["left"].rlike(_HINTS).cast("double").alias("hint"),
        F.coalesce(s["left"].rlike(r"\s$") | (s["left"] == ""), F.lit(True)).cast("double").alias("open_left"),
        F.coalesce(s["right"].rlike(r"[\s.,;:!?]") | (s["right"] == ""), F.lit(True)).cast("double").alias("open_right")))


def _marked(rows: DataFrame) -> DataFrame:
    """Every candidate of ``rows`` with ``confirmed``: 1.0 if it overlaps a strict span of its kind, else 0.0.

    Strict spans and candidates of a text are sorted together, so the time does
    not grow with their product.
    """
    strict = F.transform("strict", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                      *[F.lit(None).cast("double").alias(f) for f in FEATURES]))
    spans = (rows.filter(F.size("candidates") > 0).select("row", F.explode(F.concat(strict, "candidates")).alias("c"))
             .select("row", "c.*").withColumn("known", F.col("kind_number").isNull()))
    in_order = Window.partitionBy("row", "kind").orderBy("start", F.col("known").desc())
    reached = F.max(F.when(F.col("known"), F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.expr("lead(if(known, start, null)) IGNORE NULLS OVER (PARTITION BY row, kind ORDER BY start, known DESC)")
    overlaps = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return spans.withColumn("confirmed", overlaps.cast("double")).filter(~F.col("known")).drop("known")


def _selected(candidates: DataFrame, passed: float) -> DataFrame | None:
    """The unconfirmed of ``candidates`` that score as ``passed`` of their kind's confirmed ones do; None if there are none."""
    seen = saved(candidates.groupBy(*FEATURES, "confirmed").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    if {r["confirmed"] for r in seen.select("confirmed").distinct().collect()} != {0.0, 1.0}:
        return None
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="confirmed", weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.3,
                          seed=7).fit(gather.transform(seen))
    chance = vector_to_array("probability")[1]
    scored = saved(trees.transform(gather.transform(seen)).select(*FEATURES, "confirmed", "weight", chance.alias("chance")))
    kind = Window.partitionBy("kind_number")
    upto = kind.orderBy("chance").rowsBetween(Window.unboundedPreceding, 0)
    bars = (scored.filter("confirmed = 1").withColumn("share", F.sum("weight").over(upto) / F.sum("weight").over(kind))
            .filter(F.col("share") > 1 - passed).groupBy(F.col("kind_number").alias("of")).agg(F.min("chance").alias("bar")))
    good = (scored.filter((F.col("confirmed") == 0) & (F.col("valid") == 1))
            .join(bars, (F.col("kind_number") == F.col("of")) & (F.col("chance") >= F.col("bar"))).select(*FEATURES))
    return candidates.filter("confirmed = 0").join(F.broadcast(good), list(FEATURES)).select("row", "kind", "start", "end")


def find_private_data(docs: DataFrame, passed: float = 0.95) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the strict and the selected spans.

    ``strict`` and ``spans`` are arrays of (kind, start, end), in the order of
    ``KINDS`` and then by start; ``spans`` has the strict ones too.  A kind
    without any confirmed candidate adds none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", F.concat(*[_strict(text, k) for k in KINDS]).alias("strict"),
                             F.concat(*[_candidates(text, k) for k in KINDS]).alias("candidates"))
                 .withColumn("row", F.monotonically_increasing_id()))
    more = _selected(_marked(rows), passed)
    if more is None:
        return rows.select("doc_id", "strict", F.col("strict").alias("spans"))
    more = more.distinct().groupBy(F.col("row").alias("r")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    both = F.concat("strict", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    order = F.array(*[F.lit(k) for k in KINDS])
    in_order = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("turn"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(more, F.col("row") == F.col("r"), "left").select("doc_id", "strict", in_order.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
