"""The corpus pipeline on odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, left int, kept string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, labels and benchmark items: two copies, a passage that two share, one item's text, and odd rows."""
    path, shared, item = str(tmp_path_factory.mktemp("corpus")), prose(90, 20), prose(91, 14)
    texts = [(i, prose(i)) for i in range(1, 30)]
    texts += [(40, prose(1)), (41, prose(41) + " " + shared), (42, shared + " " + prose(42)), (43, shared), (44, prose(44) + " " + item)]
    texts += [(50, None), (51, ""), (None, prose(52)), (53, prose(53)), (53, prose(53)), (54, prose(54)), (54, prose(55))]
    rows = [(i, t, "en", "s", len(t or ""), 7, "x") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(1, 30)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame) -> list[int]:
    return sorted(r.doc_id for r in frame.select("doc_id").collect() if r.doc_id is not None)


def test_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = [*range(1, 30), 40, 41, 42, 43, 44, 50, 51, 53, 53, 54, 54]
    good = corpus_pipeline.keep_good_text(spark, docs, folder)
    assert set(range(1, 30)) <= set(ids(good)) <= set(everything) and good.columns == docs.columns
    one = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert ids(one) == [*range(1, 30), 41, 42, 43, 44, 50, 51, 53, 54, 54] and one.columns == docs.columns
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    texts = {r.doc_id: r for r in cut.collect()}
    assert ids(cut) == [*range(1, 30), 41, 42, 44, 50, 51, 53, 53, 54, 54] and cut.columns == docs.columns
    assert texts[41].text == prose(41) + " " + prose(90, 20) and prose(42).endswith(texts[42].text.strip()[-100:])
    assert len(texts[42].text) == texts[42].n_chars < 10 + len(prose(42)) and texts[50].text is None and texts[41].left == 7
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, folder)
    assert 44 not in ids(clean) and {41, 50, 51} <= set(ids(clean)) and clean.columns == docs.columns


def test_cutting_passages_needs_no_join_for_the_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
    assert {r.left for r in cut.collect()} == {7}


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_whole_run(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    kept = ids(encoded)
    assert set(range(1, 30)) <= set(kept) and not {40, 43, 44} & set(kept)
