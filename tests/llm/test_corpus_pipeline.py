"""Each stage of the corpus pipeline on small made-up tables whose columns have
names that the stages could use themselves."""

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, score string, Matches string, _gone int, _score int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own", 1, 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Stored tables: labels for the documents below and one test item."""
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(5, prose(900, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(docs, result):
    assert result.columns == docs.columns and result.where("score <> 'own' OR Matches <> 'own' OR _gone <> 1 OR _score <> 2").isEmpty()
    return sorted(r.doc_id for r in result.collect())


def test_quality_stage_rejects_noise(spark, folder):
    texts = [(i, prose(i, 40).replace(" ", "### ") if i % 3 == 0 else prose(i, 40)) for i in range(300)]
    docs = documents(spark, texts)
    left = kept(docs, corpus_pipeline.keep_good_texts(spark, docs, folder))
    assert len(set(left) ^ {i for i, _ in texts if i % 3}) <= 6


def test_one_of_each_group_stays(spark, folder):
    copied = prose(50, 200)
    docs = documents(spark, [(1, prose(1)), (4, copied), (3, copied), (9, copied + " end"), (7, None), (8, "")])
    assert kept(docs, corpus_pipeline.keep_one_of_each_group(spark, docs, folder)) == [1, 3, 7]


def test_documents_with_a_test_item_go(spark, folder):
    words = prose(900, 30).split()
    edited = " ".join("changed" if i % 4 == 3 else w for i, w in enumerate(words))
    docs = documents(spark, [(1, prose(1)), (2, prose(2) + " " + " ".join(words) + " " + prose(3)), (3, f"{prose(4)} {edited}"), (4, None)])
    assert kept(docs, corpus_pipeline.keep_unleaked(spark, docs, folder)) == [1, 4]


def test_encoding_stage_returns_every_document(spark, folder):
    docs = documents(spark, [(1, prose(1)), (2, ""), (3, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.encode_documents(spark, docs, folder).collect()}
    assert [rows[i].n_tokens for i in (2, 3)] == [0, 0] and rows[1].n_tokens == len(rows[1].ids) > 50
