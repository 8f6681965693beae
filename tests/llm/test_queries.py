"""The corpus queries over whole tables with odd rows, column by column against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import queries
from tests.llm.test_corpus import strict_spans
from tests.llm.test_duplicates import plain_fingerprint


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return {r.doc_id: r for r in queries.corpus_table(spark, odd_dir, "documents").collect()}


def raw(row):
    return (row.text or "").encode()


def test_private_data(spark, odd_dir, docs):
    got = queries.run_private_data(spark, odd_dir).collect()
    assert len(got) == len(docs)
    for r in got:
        want = strict_spans(docs[r.doc_id].text)
        kinds = Counter(s.split(":")[0] for s in want.split(",") if s)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))


def test_fingerprints_and_groups(spark, odd_dir, docs):
    got = {r.doc_id: r for r in queries.run_simhash(spark, odd_dir).collect()}
    assert len(got) == len(docs)
    codes = {i: plain_fingerprint(d.text) for i, d in docs.items()}
    assert all(r.fingerprint == f"{codes[i]:016x}" for i, r in got.items())
    members = defaultdict(list)
    for i, r in got.items():
        members[r.component_id].append(i)
    assert all(min(ids) == component for component, ids in members.items())
    distinct = sorted({(codes[i], r.component_id) for i, r in got.items()})
    assert all(a[1] == b[1] for k, a in enumerate(distinct) for b in distinct[k + 1:] if (a[0] ^ b[0]).bit_count() <= 4)


def test_quality(spark, odd_dir, docs):
    got = queries.run_quality(spark, odd_dir).collect()
    labels = {r.doc_id: r.quality for r in queries.corpus_table(spark, odd_dir, "labels").collect()}
    assert {r.doc_id for r in got} == set(docs) and len(got) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    held = [(r.predicted, labels[r.doc_id]) for r in got if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held) > 5 and sum(p == q for p, q in held) >= 0.9 * len(held)


def test_sharding(spark, odd_dir, docs):
    got = queries.run_sharding(spark, odd_dir).collect()
    assert len(got) == len(docs)
    slots = defaultdict(list)
    for r in got:
        text = raw(docs[r.doc_id])
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeat_removal(spark, odd_dir, docs):
    first = {}
    for i in sorted(docs):
        text = raw(docs[i])
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    got = {r.doc_id: r for r in queries.run_repeat_removal(spark, odd_dir).collect()}
    assert len(got) == len(docs)
    for i, d in docs.items():
        text = raw(d)
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, x in zip(text, gone) if not x)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_mixing(spark, odd_dir, docs):
    got = queries.run_mixing(spark, odd_dir).collect()
    sizes = {i: len(re.findall(rb"[^\x20\x09-\x0D]+", raw(d))) for i, d in docs.items()}
    sources = defaultdict(int)
    for i, d in docs.items():
        sources[d.source] += sizes[i]
    taken, targets = defaultdict(int), {}
    for r in got:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (sizes[r.doc_id], sources[source]) and r.taken <= 2 * r.size
        taken[source] += r.taken
        targets[source] = r.target
    # Each source's share by weight; what goes beyond twice its size is shared again.
    names = sorted(sources, key=lambda s: (s is None, s))
    weights, rest, want = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}, 1.5 * sum(sources.values()), {}
    while weights:
        unit = rest / sum(weights.values())
        full = [s for s, w in weights.items() if unit * w > 2 * sources[s]]
        want |= {s: 2 * sources[s] for s in full} if full else {s: unit * w for s, w in weights.items()}
        rest -= sum(want[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full} if full else {}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 50 for s in want)


def test_token_counts(spark, odd_dir, docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = queries.run_token_counts(spark, odd_dir).collect()
    assert len(got) == len(docs)
    for r in got:
        n = len(library.encode(docs[r.doc_id].text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(raw(docs[r.doc_id])), n, n > 512)


def test_url_filter(spark, odd_dir):
    pages = {r.page_id: r.url for r in queries.corpus_table(spark, odd_dir, "pages").collect()}
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = queries.run_url_filter(spark, odd_dir).collect()
    assert len(got) == len(pages)
    for r in got:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [x for x in rules if ("." + host).endswith("." + x.partition("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_decontamination_finds_every_exact_copy(spark, odd_dir, docs):
    got = {(r.doc_id, r.item_id) for r in queries.run_decontamination(spark, odd_dir).collect()}
    items = queries.corpus_table(spark, odd_dir, "benchmark").collect()
    copies = {(i, b.item_id) for b in items for i, d in docs.items() if b.text and b.text in (d.text or "")}
    assert copies and copies <= got
