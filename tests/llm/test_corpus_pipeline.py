"""Every stage of the corpus pipeline and the whole of it, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from tideflow.llm.common import stored

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
rng = random.Random(8)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]


def _text(words=120):
    return " ".join(rng.choices(VOCABULARY, k=words))


SHARED = "é" + _text(60) + "é"  # a passage of more than 200 bytes
INSULTS = ["zounds", "zurgle", "zippo"]  # stand-ins for insults
CLEAN = {i: _text() for i in range(200)}
TOXIC = {i: _text(40) + " " + " ".join(rng.sample(INSULTS, 2)) for i in range(200, 280)}
COPY = _text(200)
COPIES = {300: COPY, 301: COPY, 302: COPY + " end", 303: COPY.replace(COPY.split()[50], "other")}
SHARING = {310: f"� {_text(200)} {SHARED} tail", 311: f"{_text(200)} {SHARED} other"}
ODD = {320: None, 321: "", 322: " \n", 323: "one"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN | TOXIC | COPIES | SHARING | ODD
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in texts]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")], name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean, single, cut = kept
    assert clean == CLEAN | COPIES | SHARING | ODD
    assert clean.keys() - single.keys() == {301, 302, 303}
    assert cut.keys() == single.keys() and all(cut[i] == CLEAN[i] for i in CLEAN)
    before, _, after = SHARING[310].partition(f" {SHARED} ")
    assert cut[310] == before + after  # the replacement character was in the text before
    assert SHARED[1:-1] not in cut[311] and "�" not in cut[311]
    assert [cut[i] or "" for i in ODD] == ["", "", " \n", "one"]


def test_passages_are_cut_out_with_one_python_worker_for_each_task(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = corpus_pipeline.without_shared_passages(spark, docs, folder)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan  # the latter would start a worker of its own


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    places = corpus_pipeline.run(spark, folder).collect()
    packed = {}
    for p in places:
        packed[p.doc_id] = packed.get(p.doc_id, 0) + p.length
    assert packed.keys() == (CLEAN | SHARING | ODD).keys() | {300}
    assert all(packed[i] == len(t.encode()) for i, t in CLEAN.items())


def test_no_documents_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
