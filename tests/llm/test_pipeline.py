"""Every stage of the corpus pipeline on odd documents made up for the test."""

import pytest

import corpus_pipeline

# Columns named like those that the operators work with.
CLASHING = ("row", "code", "root", "size", "copies", "source_size", "target", "statistics", "score", "shard", "place", "doc", "p",
            "fingerprint", "component_id", "item_id", "quality", "k", "a", "b", "id", "n", "words", "block", "passage")
PROSE = "The committee met in spring and wrote a long report about the harbour, its ships and the people who work there. "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", " ", "x", "!!! $$$ 111 " * 40, PROSE * 3, PROSE * 3, PROSE * 2000]
    texts += [PROSE.replace("harbour", f"town number {i}") + " ".join(f"word{i * 7 + j}" for j in range(60)) for i in range(30)]
    texts += ["BUY NOW $$$ " * (5 + i) for i in range(12)]
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "web", "books"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    rows += [rows[9], (None, PROSE, None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 38), 0) for i in range(5, 50)] + [(None, 1, None), (7, None, None), (9, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[10]), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_clashing_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wide = docs.selectExpr("*", *[f"concat('{c}', doc_id) AS {c}" for c in CLASHING])
    plain, got = stage(spark, docs, folder), stage(spark, wide, folder)
    last = name == corpus_pipeline.STAGES[-1][0]
    if not last:
        assert plain.columns == docs.columns and got.columns == wide.columns
    ids = sorted(str(r.doc_id) for r in plain.collect())
    kept = got.collect()
    assert sorted(str(r.doc_id) for r in kept) == ids and ids
    assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in kept for c in CLASHING if c != "shard" or not last)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_runs_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows}.isdisjoint({10}) and all(0 <= r.shard < 40 for r in rows)
    assert len({r.doc_id for r in rows} & {5, 6}) <= 1
