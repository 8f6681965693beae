"""Near-duplicates and repeats against brute force on rows made up for the tests."""

import hashlib

import numpy as np
import pandas as pd
import pytest
import xxhash

from cohortlens.llm import components, repeats, simhash, vectors


def classes(n, pairs):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(int(a)), root(int(b))
        parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(n)])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["A b\tC d e É", "one", "x y", "", None, "a\u00a0b c", "the " * 5000 + "end", "a b c d"]
    assert [simhash.fingerprint_text(t, 4) & (1 << 64) - 1 for t in texts] == list(map(plain_fingerprint, texts))


def test_linked_fingerprints_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    codes = {int(c) ^ sum(1 << int(b) for b in set(draw.integers(0, 64, draw.integers(0, 5))))
             for c in draw.integers(0, 2**63, 12) for _ in range(40)}
    codes = np.array(sorted(codes), np.uint64).view(np.int64)
    bits = codes.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    np.fill_diagonal(near, False)
    label = classes(len(codes), np.argwhere(near))
    got = simhash.linked_fingerprints(spark.createDataFrame(pd.DataFrame({"code": codes})), 4).toPandas()
    want = pd.Series(codes).groupby(label).transform("min")[near.any(1)]
    assert sorted(zip(got.code, got.root)) == sorted(zip(codes[near.any(1)], want))


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(3, long, "s", 1), (1, long, "t", 1), (1, long, "t", 1), (None, long, "s", 1), (5, "quite another text here", None, 2),
            (None, None, None, None), (8, "", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string, code int")
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.root) for r in got.collect()) == [(1, "t"), (5, None), (8, "s")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(700, 32))
    rows = np.concatenate([base, base[:150] + draw.normal(size=(150, 32)) * 0.2, base[:1].repeat(60, 0)]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*map(lambda r: r.tolist(), rows), *odd])], "vec_id long, embedding array<float>")
    got = vectors.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = got.n_links.to_numpy()[:len(rows)]
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum()
    assert (got.n_links[len(rows):] == 0).all() and got.kept[len(rows):].all()
    assert (got.component_id[850:910] == 0).all()
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_most_links_in_a_large_group_of_near_copies_are_found(spark):
    draw = np.random.default_rng(7)
    rows = draw.normal(size=(9000, 64))
    rows[:3000] = draw.normal(size=64) + draw.normal(size=(3000, 64)) * 0.3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    links = vectors.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index().n_links
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    assert (links <= near).all() and links.sum() >= 0.95 * near.sum()


@pytest.mark.parametrize("pivots, least", [(1024, 0.95), (16384, 0.9)])
def test_links_near_the_threshold_are_found_with_many_pivots(spark, monkeypatch, pivots, least):
    monkeypatch.setattr(vectors, "PIVOTS", (pivots, pivots))
    draw = np.random.default_rng(9)
    a, b = np.linalg.qr(draw.normal(size=(3000, 64, 2)))[0].transpose(2, 0, 1)
    rows = np.concatenate([a, 0.901 * a + (1 - 0.901 ** 2) ** 0.5 * b, draw.normal(size=(pivots - 1000, 64))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert vectors.near_duplicate_vectors(table).filter("vec_id < 6000 and n_links > 0").count() >= least * 6000


def test_a_list_read_by_second_pivots_has_the_same_links(monkeypatch):
    draw = np.random.default_rng(11)
    rows = draw.normal(size=(1500, 64))
    rows[500:900] = rows[:400] + draw.normal(size=(400, 64)) * 0.2
    rows[900:1000] = rows[0] + draw.normal(size=(100, 64)) * 0.2
    pivots = rows[1000:1200] / np.linalg.norm(rows[1000:1200], axis=1)[:, None]
    table = pd.DataFrame({"vector": list(rows), "code": np.arange(len(rows)), "weight": 1 + np.arange(len(rows)) % 3})
    posted = pd.concat(vectors._post(pivots)([table])).assign(part=0, block=0, other=0)
    posted = posted.assign(run=posted["list"]).sort_values(["run", "code"], ignore_index=True)
    results, parts = [], []
    for cost in (0, 10 ** 12):
        monkeypatch.setattr(vectors, "PART_COST", cost)
        results.append(pd.concat(vectors._compare(0.9)([posted])).groupby("code")["links"].sum())
        parts.append(sum(len(vectors.list_parts(np.stack(one["view"]), key)) for key, one in posted.groupby("run")))
    assert results[0].equals(results[1]) and len(results[0]) > 500 and parts[0] > parts[1]


@pytest.mark.parametrize("clashing", [False, True])
def test_previous_factors_match_brute_force(monkeypatch, clashing):
    if clashing:
        monkeypatch.setattr(repeats, "_hashes", lambda eights, at, size, length: np.full(size, 7, np.uint64))
    draw = np.random.default_rng(13)
    docs = [bytes(draw.choice([97, 98, 255], 60).astype(np.uint8)) * 3 for _ in range(6)]
    docs += [docs[0][20:90] + docs[1], docs[3], b"a" * 200, b"a" * 90]
    raw, length = b"".join(docs), 30
    order = np.repeat([5, 0, 8, 1, 7, 3, 2, 4, 4, 6], [len(d) for d in docs])
    ends = np.cumsum([len(d) for d in docs])
    at = np.concatenate([np.arange(end - len(d), end - length + 1) for d, end in zip(docs, ends)])
    want = [any(raw[i:i + length] == raw[j:j + length] and order[j] < order[i] for j in at) for i in at]
    assert repeats.earlier_matches(raw, at, order[at], length).tolist() == want and 0 < sum(want) < len(want)


def brute_repeats(rows, length=50):
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, raw in texts:
        for j in range(len(raw) - length + 1):
            first[raw[j:j + length]] = min(i, first.get(raw[j:j + length], i))
    out = []
    for (doc, _), (i, raw) in zip(rows, texts):
        gone = np.zeros(len(raw), bool)
        for j in range(len(raw) - length + 1):
            if first[raw[j:j + length]] < i:
                gone[j:j + length] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((str(doc), len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("rows", [
    [(1, "a" * 300), (2, "a" * 120 + "b"), (3, "b" * 49), (4, "b" * 49), (5, None), (5, "c" * 100), (5, "c" * 100), (None, "c" * 80),
     (6, "xy" * 3000), (7, "yx" * 40)],
    [(i, "é%d " % i * 9 + "a passage that many of these documents have in common, word for word " + "z%d " % i * 9) for i in range(30)],
    [],
])
def test_repeats_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.remove_repeats(docs).drop("kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == brute_repeats(rows)
