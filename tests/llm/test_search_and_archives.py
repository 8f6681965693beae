"""Ranked search, whitening and web archives against brute force and round trips, on rows made up for the tests."""

import base64
import gzip
import hashlib
import io
import math
import random
import zipfile
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import lexical_search, queries, warc, whitening
from cohortlens.llm.common import words_of


def ranked(docs, items, count=10):
    """Every item's best documents by scoring all of them."""
    held = [(i, Counter(words_of(t))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    n, length = len(held), sum(s for *_, s in held)
    holding = Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items:
        hits = []
        for i, c, size in held:
            m = 25 + 75 * size * n // length
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w, k in Counter(words_of(text)).items() if w in c)
            hits += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(hits)[:count], 1)]
    return sorted(out)


def test_search_ranks_like_scoring_every_document(spark, monkeypatch):
    draw = random.Random(4)
    words = ["the", "The", "ÄRA", "ära", *[f"w{k}" for k in range(60)]]

    def text(size):
        return " ".join(words[min(int(draw.expovariate(0.1)), len(words) - 1)] for _ in range(size))

    docs = [(i, text(draw.randint(1, 40))) for i in range(900)]
    docs += [(1000 + i, "the same words w3 w3 w9") for i in range(300)]
    docs += [(2000, None), (2001, ""), (2002, " .,;"), (2003, "w5 " * 5000)]
    items = [(i, text(12)) for i in range(20)] + [(30, "w3 w9 w9"), (31, ""), (32, None), (33, "unheard-of"), (34, "THE the the")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    want = ranked(docs, items)
    for size in (lexical_search.QUERY_BYTES, 200):
        # Small blocks of queries, lists and cells take the same way as large ones.
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", size)
        assert sorted(map(tuple, lexical_search.search_documents(rows, asked).collect())) == want
    assert lexical_search.search_documents(rows.limit(0), asked).count() == 0
    assert lexical_search.search_documents(rows, asked.limit(0)).count() == 0


def test_search_ranks_documents_without_an_id_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (3, "a b"), (1, "c")], "doc_id long, text string")
    got = lexical_search.search_documents(docs, spark.createDataFrame([(None, "a")], "item_id long, text string"))
    assert [r.doc_id for r in got.orderBy("rank").collect()] == [3, 7, None]


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 1, 0.2], [1, 1, 1, 1], [9, 4, 3.9999999, 3.9999998, 1e-3, 0, 0], [2], [3, 1], [0, 0, 0]])
def test_leading_components(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2))[0]
    matrix = (turn * np.array(spectrum, float)) @ turn.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2, 5)
    want = sorted((v for v in spectrum if v > 0), reverse=True)[:5]
    assert np.allclose(values, want, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors_have_unit_covariance_and_exact_distances(spark):
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)))]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [None] * 6), (906, [1e300] * 6)]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>").repartition(3)
    got = whitening.whiten(vectors.withColumn("component", F.lit("clash")), 4).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows + rows[:3]])).astype(int) + 1_000_000
    assert len(got) == 403 * 4 and set(got["n"]) == {403} and got["identity_error"].max() < 1e-9
    far = dict(zip(range(400), ((403 * x - x.sum(0)) ** 2).sum(1)))
    assert all(far[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    spread = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    share = got.groupby("component")["explained"].first()
    assert np.allclose(share, spread[:4] / spread.sum()) and list(share.index) == [1, 2, 3, 4]
    whole = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(whole), np.abs((x[:400] - x.mean(0)) @ np.linalg.eigh(np.cov(x.T, bias=True))[1][:, ::-1][:, :4] / np.sqrt(spread[:4])))
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.filter("vec_id = 1").limit(1)).count() == 0


def test_distances_beyond_64_bits_are_null():
    x = np.array([[1 << 40, 1], [3, 4]])
    assert whitening.squared_deviation(x, 2, x.sum(0)) == [None, None]
    n = 1 << 33
    assert whitening.squared_deviation(np.array([[2]]), n, np.array([2 * n - 5])) == [25]


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    contents = [f"<p>{i}é\r\n\r\nWARC/1.1</p>" * (i % 7) for i in range(60)]
    pages = [(i, f"https://a.example/{i}%20é", c) for i, c in enumerate(contents)]
    pages += [(100, None, None), (101, "a b\r\nWARC-Type: x", ""), (None, "http://n", contents[1]), (None, "http://m", "alone"), (5, "http://twice", "again"), (5, "http://twice", "again")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(table.withColumn("payload", F.lit("clash")), str(tmp_path / "archives"))
    assert archives.count() > 2 and archives.agg(F.sum("records")).first()[0] == len(pages)
    got = warc.read_archives(archives).collect()
    largest = {}
    for i, _, html in pages:
        if i is not None:
            largest[html or ""] = max(i, largest.get(html or "", i))
    want = []
    for i, url, html in pages:
        raw, to = (html or "").encode(), largest.get(html or "")
        revisit = to is not None and to != i
        want.append((f"<urn:page:{'none' if i is None else i}>", {"a b\r\nWARC-Type: x": "a%20b%0D%0AWARC-Type:%20x"}.get(url, url),
                     "revisit" if revisit else "response", f"<urn:page:{to}>" if revisit else None,
                     base64.b32encode(hashlib.sha1(raw).digest()).decode(), len(raw), None if revisit else raw))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert warc.read_archives(warc.write_archives(table.limit(0), str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_in_place(monkeypatch, wide):
    if wide:
        # Any file then needs the 64-bit directory.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = io.BytesIO()
    parts = {"archive/a.warc.gz": b"x" * 500, "indexes/é.cdxj": b"y" * 30, "pages/packed": b"z" * 900}
    with zipfile.ZipFile(held, "w") as out:
        for name, raw in parts.items():
            out.writestr(name, raw, zipfile.ZIP_DEFLATED if "packed" in name else zipfile.ZIP_STORED)
        out.comment = b"a note at the end"
    source = pa.BufferReader(held.getvalue())
    found = warc.find_members(source)
    assert {n: source.read_at(size, start) for n, (start, size) in found.items()} == {n: r for n, r in parts.items() if "packed" not in n}
    with pytest.raises(ValueError):
        warc.find_members(pa.BufferReader(b"no archive"))


def test_records_of_one_member_and_of_an_archive_without_index():
    records = [warc.write_record(f"<urn:page:{i}>", "http://x", b"abc" * i, "2001-01-01T00:00:00Z") for i in range(3)]
    together = gzip.compress(b"".join(map(gzip.decompress, records)))
    for members in (b"".join(records), together, gzip.decompress(together)):
        assert [r["payload"] for r in warc.read_records(members)] == [b"", b"abc", b"abcabc"]
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as out:
        out.writestr("archive/a.warc.gz", b"".join(records))
    source = pa.BufferReader(held.getvalue())
    (start, length), = warc.record_ranges(source)
    assert len(list(warc.read_records(source.read_at(length, start)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(records[2][:-9]))


def test_ranges_hold_whole_records_once(tmp_path):
    pages = pd.DataFrame({"record_id": [f"<urn:page:{i}>" for i in range(50)], "url": "http://x", "payload": [b"%d" % i for i in range(50)], "holder": None})
    path, = next(warc._archive(str(tmp_path), "2001-01-01T00:00:00Z")([pages]))["path"]
    with open(path, "rb") as file:
        source = pa.BufferReader(file.read())
    ranges = list(warc.record_ranges(source, 2000))
    assert len(ranges) > 5
    assert [r["payload"] for start, size in ranges for r in warc.read_records(source.read_at(size, start))] == list(pages["payload"])


def test_queries_give_whole_tables(spark, odd_dir):
    pages = queries.run_warc(spark, odd_dir).collect()
    table = {r.page_id: r for r in queries.corpus_table(spark, odd_dir, "pages").collect()}
    assert len(pages) == len(table)
    assert all(p.payload_bytes == len((table[p.page_id].html or "").encode()) for p in pages)
    docs, items = (queries.corpus_table(spark, odd_dir, t).collect() for t in ("documents", "benchmark"))
    assert sorted(map(tuple, queries.run_lexical_search(spark, odd_dir).collect())) == ranked(
        [(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
