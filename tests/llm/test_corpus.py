"""Classifying, searching, mixing, sharding and counting on rows made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, mixing, private_data, quality, sharding, token_counts, urls

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def strict_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_private_data_strict_spans_match_the_patterns(spark):
    # Numbers and addresses are made up for the test.
    texts = ["a@b.c_d@e.f g@h", "a@b.com@c.d.e x@y", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (579) 555-7709 or (579) 555-7709",
             "é😀 x@y.zz 4493759588808516", "4493-7595-8880-8516 44937595888085161234567", "", None, "1..2@a.b..c",
             "4493759588808516 1", "+12 +1234567890- ", "a." * 3000 + "@" + "b." * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = private_data.find_private_data(docs).select("doc_id", private_data.spans_text(F.col("strict")), private_data.spans_text(F.col("spans")))
    for i, strict, spans in got.collect():
        assert strict == strict_spans(texts[i])
        assert set(strict.split(",")) <= set(spans.split(","))
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_private_data_in_a_text_of_very_many_matches(spark):
    # Addresses and numbers are made up for the test.
    text = " ".join(f"u{i}@mail.example or +1 579 555 {i % 10000:04d}, 10.1.{i % 300}.7" for i in range(12_000))
    docs = spark.createDataFrame([(1, text), (2, "579 555 0001 to call")], "doc_id long, text string")
    got = {r[0]: r[1:] for r in private_data.find_private_data(docs).select(
        "doc_id", private_data.spans_text(F.col("strict")), F.size("spans")).collect()}
    assert got[1][0] == strict_spans(text)
    assert got[1][1] == got[1][0].count(",") + 1


def test_every_looser_form_is_a_candidate(spark):
    # Addresses and numbers are made up for the test.
    texts = {"email": ["ann @ mail.example", "ann(at)mail(dot)example", "ann @ " + "a." * 11 + "example"],
             "ip": ["10.1.2.3"], "card": ["44.93.75.95.88.80.85.16", "449 375 958 880 851 6"], "phone": ["579 555 0001", "(579) 555-0001"]}
    for kind, values in texts.items():
        docs = spark.createDataFrame([(v,) for v in values], "text string")
        found = docs.select("text", F.transform(private_data._candidates(F.col("text"), kind), lambda s: F.struct(s["start"], s["end"])))
        assert [[tuple(s) for s in spans] for _, spans in found.collect()] == [[(0, len(v))] for v in values]


def test_sums_of_arrays(spark):
    from itertools import accumulate
    rows = [(list(range(n)),) for n in (0, 1, 255, 256, 257, 1000)]
    got = spark.createDataFrame(rows, "x array<int>").select("x", private_data.running_sums(F.col("x"))).collect()
    assert all(sums == list(accumulate(x)) for x, sums in got)


def test_quality_separates_held_out_documents(spark):
    from numpy.random import default_rng
    draw = default_rng(1)
    words = [f"{a}{b}ing" for a in "bcdfglmnprst" for b in ("a", "e", "or", "ain")]
    good = [" ".join(draw.choice(words, 80)) + "." for _ in range(120)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:60]]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    taught = docs.filter("doc_id % 3 > 0").select("doc_id", "quality")
    kept = {r.doc_id for r in quality.drop_low_quality(docs, taught, 0.3).collect()}
    assert {i for i in range(180) if i in kept} == set(range(120))
    assert quality.drop_low_quality(docs.limit(0), taught.limit(0), 0.3).count() == 0


def test_url_rules_and_templates(spark):
    pages = [("https://Shop.Example.net/en/1?x", None), ("http://net/x", None), ("no host", None), (None, None), ("a://b.org/fr/2", None)]
    pages += [(f"http://q.com/bad/{i}", 0.0) for i in range(60)] + [(f"http://q.com/fine/{i}", 1.0) for i in range(60)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "url string, good double, shape string")
    got = {r.url: r for r in urls.filter_urls(table, ["example.net/en/", "org/fr/"], ["net/"], "good").collect()}
    first = got["https://Shop.Example.net/en/1?x"]
    assert (first.host, first.path, first.rule, first.verdict) == ("shop.example.net", "/en/1", "example.net/en/", "allow")
    assert got["http://net/x"].verdict == "block" and got["a://b.org/fr/2"].rule == "org/fr/"
    assert (got[None].host, got["no host"].path, got[None].rule) == ("", "", None)
    assert {got[f"http://q.com/bad/{i}"].verdict for i in range(60)} == {"block"}
    assert {got[f"http://q.com/fine/{i}"].verdict for i in range(60)} == {"allow"}


def test_a_bad_section_among_very_many_is_blocked(spark):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    pages = [(f"http://q.com/{name}/{i}", float(name != "cc" and i % 20 > 0)) for name in names for i in range(100)]
    got = urls.filter_urls(spark.createDataFrame(pages, "url string, good double"), ["org/fr/"], ["net/"], "good")
    assert {r.path.split("/")[1] for r in got.filter("verdict = 'block'").collect()} == {"cc"}
    assert got.filter("verdict = 'block'").count() == 100


@pytest.mark.parametrize("others", [0, 1, 10, 3000])
def test_unlabelled_pages_change_no_verdict_on_labelled_sections(spark, others):
    pages = [(f"http://q.com/bad/{i}", 0.0) for i in range(20)] + [(f"http://q.com/s{k}/{i}", 1.0) for k in range(49) for i in range(20)]
    pages += [(f"http://q.com/new{k}/1", None) for k in range(others)]
    got = urls.filter_urls(spark.createDataFrame(pages, "url string, good double"), [], [], "good")
    assert {r.path.split("/")[1] for r in got.filter("verdict = 'block'").collect()} == {"bad"}
    assert urls.filter_urls(spark.createDataFrame([], "url string, good double"), [], [], "good").count() == 0


def test_sharding_moves_rows_only_to_the_new_shard(spark):
    docs = spark.createDataFrame([(i if i % 3 else 7,) for i in range(3000)] + [(None,)], "doc_id long")
    old = sharding.assign_shards(docs, "doc_id", [1, 1, 2])
    rows = sharding.number_slots(sharding.assign_shards(old, "doc_id", [1, 1, 2, 1], "grown")).collect()
    assert all(r.grown in (r.shard, 3) for r in rows)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), ["a", "b", None, "c"][i % 4]) for i in range(2000)] + [(None, None, "d"), (3, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).select("doc.*", "size", "source_size", "target", "copies", "out_shards").toPandas()
    assert len(mix) == len(rows) and mix.copies.max() <= 2 and (mix.out_shards.str.len() == mix.copies).all()
    sums = mix.assign(taken=mix["size"] * mix.copies).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"), words=("size", "sum"))
    assert ((sums.taken - sums.target).abs() <= 5).all() and (sums["size"] == sums.words).all()
    assert abs(sums.target.sum() - 1.5 * sums.words.sum()) < 1e-6
    assert mixing.mixed_rows(mixing.mix_sources(docs)).count() == mix.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_also_when_a_word_changes(spark):
    item = " ".join(f"term{i}" for i in range(30))
    changed = item.replace("term7 ", "other ").replace("term20", "TERM20,")
    noise = " ".join(f"plain{i}" for i in range(400))
    rows = [(1, f"{noise} {item} {noise}"), (2, f"{noise} {changed}"), (3, noise), (4, None), (5, ""), (None, item), (6, item[:60])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    assert sorted((str(r.doc_id), r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [("1", 9), ("2", 9), ("None", 9)]
    assert decontamination.drop_contaminated(docs, items).count() == 4
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 7


def test_items_of_common_words_are_found_and_so_is_every_exact_copy(spark, monkeypatch):
    draw = random.Random(8)
    common = [f"common{k}" for k in range(40)]
    texts = [" ".join(draw.sample(common, 30) + [f"rare{i}x{k}" for k in range(30)]) for i in range(200)]
    # Every word of these stands in more than half of all documents; other items have rare words nearby.
    items = [(i, " ".join(draw.choices(common, k=size))) for i, size in enumerate([3, 5, 8, 9, 20, 40, 64, 65, 150])]
    items += [(100 + i, " ".join(f"rare{i}x{k}" for k in range(25))) for i in range(20)]
    for i, text in items:
        texts[i] = texts[i][:150] + " " + text + " " + texts[i][150:]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    held = {(d, i) for d, t in enumerate(texts) for i, x in items if f" {x} " in f" {t} "}
    assert held >= {(i, i) for i, _ in items}
    for size in (decontamination.ITEM_BYTES, 1500):
        monkeypatch.setattr(decontamination, "ITEM_BYTES", size)
        found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(table, asked).collect()}
        assert all(found.get(pair) == 1 for pair in held)


def test_short_benchmark_items_are_found_amid_words_of_others(spark):
    draw = random.Random(3)
    docs, items = [], []
    for i in range(40):
        rare = [f"rare{i}x{k}" for k in range(120)]
        short = draw.sample([f"common{k}" for k in range(80)], 8)
        docs.append((i, " ".join(rare[:60] + short + rare[60:])))
        items += [(i, " ".join(short)), (100 + i, " ".join(rare[:60])), (200 + i, " ".join(rare[60:]))]
    hits = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert hits.filter("doc_id = item_id and coverage = 1").count() == 40


def test_one_whole_passage_of_a_long_benchmark_item_counts(spark):
    item = [f"term{i}" for i in range(300)]
    noise = " ".join(f"plain{i}" for i in range(400))
    rows = [(1, f"{noise} {' '.join(item[70:220])} {noise}"), (2, f"{noise} {' '.join(item[70:90])}"), (3, noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(1, 9)]


def test_benchmark_items_without_an_id_count(spark):
    item = " ".join(f"term{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (4, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(1, 4), (1, None)]
    assert decontamination.drop_contaminated(docs, items.filter("item_id is null")).count() == 1


@pytest.mark.parametrize("text", ["plain words and more " * 300, "a" * 5000, " " * 900 + "b" * 10, "ab <|endoftext|>cd ef" * 300,
                                  "日本 " * 900 + "hello you " * 200, "don't we've\n\n  x" * 200])
def test_spliced_token_counts_are_the_whole_texts(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    for tokens in token_counts.load_tokens(path):
        assert token_counts.count_spliced(text, tokens, 300, 20) == want
        assert token_counts.count_spliced(text, tokens) == want
