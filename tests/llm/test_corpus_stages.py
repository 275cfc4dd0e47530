"""Each stage of the corpus pipeline on a small corpus of made-up texts."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(k, 70) for k in range(240)]
    junk = [prose(k, 70).replace(" ", "*** ") for k in range(500, 620)]
    # The mail address is made up.
    texts = [*good, *junk, good[0], good[1] + " more", f"{prose(900, 60)} write to jo@example.com today", None, "", " "]
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(k, int(k < 240)) for k in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, spark.read.parquet(os.path.join(folder, "documents.parquet"))


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_junk_goes_and_good_texts_stay(spark, corpus):
    folder, docs = corpus
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert [k for k in ids(kept) if k < 363] == [*range(240), 360, 361, 362]


def test_one_of_each_group_stays(spark, corpus):
    folder, docs = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [k for k in range(366) if k not in (360, 361)]


def test_addresses_are_masked(spark, corpus):
    folder, docs = corpus
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == 366
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert after.pop(362) == before.pop(362).replace("jo@example.com", "[EMAIL]") and after == before


def test_the_run_ends_with_token_ids(spark, corpus):
    folder, docs = corpus
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(range(363))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} <= {*range(240), 362} and len(rows) > 200
    assert all(len(r["token_ids"]) > 0 for r in rows)
