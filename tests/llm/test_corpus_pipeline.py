"""The stages that prepare a corpus, one by one and together, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_duplicates import some_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)
    passage, notice = " ".join(some_words(rng, 20)), " ".join(some_words(rng, 12))
    texts = {i: "\n".join(" ".join(some_words(rng, 15)) for _ in range(6)) for i in range(300)}
    texts |= {300 + i: "".join(rng.choices("#%&*$!XQZ", k=300)) for i in range(5)}
    texts |= {400: texts[10].upper(), 401: f"{texts[11]}\n{passage}\n{texts[12][:200]}", 402: f"{notice}\n{' '.join(some_words(rng, 60))}"}
    texts |= {403: f"{' '.join(some_words(rng, 60))}\n{notice}", 500: None, 501: "", 502: " \n"}
    rows = [(i, t, "en", "web", len(t or ""), None) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[20]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, notice


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_drops_only_what_it_is_for(spark, tables):
    folder, texts, notice = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = set(texts)

    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert not ids(good) & set(range(300, 305)) and len(everything - ids(good)) <= 10 and {500, 501} <= ids(good)

    lines = {r.doc_id: r for r in corpus_pipeline.drop_lines(spark, docs, folder).collect()}
    assert set(lines) == everything and notice in lines[402].text and notice not in lines[403].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines.values())

    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert everything - ids(single) == {400, 501, 502} and single.where("doc_id = 20").count() == 2

    assert everything - ids(corpus_pipeline.drop_test_passages(spark, docs, folder)) == {401}

    coded = corpus_pipeline.to_tokens(spark, docs, folder).collect()
    assert len(coded) == docs.count() and all(r.text == (texts[r.doc_id] or "") and r.n_tokens == len(r.ids) for r in coded)

    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs.limit(0), folder)
        assert result.count() == 0 and (name == "tokens" or result.columns == docs.columns)


def test_stages_build_on_each_other(spark, tables):
    folder, texts, _ = tables
    left = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(left) & {401, *range(300, 305)}
    clean = [i for i in range(300) if i not in (10, 11, 12, 20)]
    assert sum(left.get(i) == texts[i] for i in clean) >= len(clean) - 5
