"""Which documents each stage of the corpus pipeline keeps, and what becomes of texts that are NULL, empty or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"
TIDE = "the harbour lies quiet while the tide runs out and small boats rest on the sand until the evening brings them home"
MARKET = "on saturday the market fills with farmers who sell bread and honey and tell each other what the week has brought"
HAFEN = "der hafen liegt still und die kleinen boote ruhen auf dem sand bis der abend sie wieder nach hause bringt"


def _docs(spark, texts, lang="en"):
    rows = [(i, text, lang, "web", None if text is None else len(text), "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.fixture(scope="module")
def data_dir(spark, scratch):
    """A data folder with one benchmark passage, made up for these tests."""
    spark.createDataFrame([(1, MARKET), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{scratch}/pipeline/benchmark.parquet")
    return f"{scratch}/pipeline"


def test_documents_in_no_known_language_go(spark, data_dir):
    english, german = _docs(spark, [TIDE, MARKET] * 10), _docs(spark, [HAFEN] * 20, "de").withColumn("doc_id", F.col("doc_id") + 20)
    odd = _docs(spark, [None, "", "12 + 30 = 42", TIDE]).withColumn("doc_id", F.col("doc_id") + 100)
    kept = pipeline.known_languages(spark, english.unionByName(german).unionByName(odd), data_dir)
    assert _ids(kept) == [*range(40), 103] and kept.columns == english.columns


def test_one_document_of_each_group_stays(spark, data_dir):
    docs = _docs(spark, [TIDE, None, TIDE, MARKET, "", TIDE.upper(), HAFEN, " "])
    kept = pipeline.one_of_each_group(spark, docs, data_dir)
    assert _ids(kept) == [0, 1, 3, 6] and sorted(kept.columns) == sorted(docs.columns)
    assert pipeline.one_of_each_group(spark, docs.limit(0), data_dir).count() == 0


def test_documents_with_benchmark_passages_go(spark, data_dir):
    docs = _docs(spark, [TIDE, f"{TIDE} {MARKET} {TIDE}", None, "", MARKET.replace("honey", "cheese"), TIDE])
    assert _ids(pipeline.without_benchmark(spark, docs, data_dir)) == [0, 2, 3, 5]


def test_secrets_go_and_documents_stay(spark, data_dir):
    # The key is made up for this test.
    key = "9f2c7be01d5a4c3388e6f0b1a2d4c6e8f0a1b3c5"
    docs = _docs(spark, [TIDE, None, "", f'{TIDE}\ntoken = "{key}"\n{TIDE}', TIDE])
    kept = {r.doc_id: r for r in pipeline.without_secrets(spark, docs, data_dir).collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert [kept[i] for i in (0, 1, 2, 4)] == [before[i] for i in (0, 1, 2, 4)]
    assert key not in kept[3].text and kept[3].text.count(TIDE) == 2
    assert kept[3].n_chars == len(kept[3].text) and kept[3].found == "kept"


def test_every_document_is_packed_whole(spark, data_dir):
    docs = _docs(spark, [TIDE, None, "", TIDE, f"{MARKET} " * 300])
    pieces = {}
    for r in pipeline.packed(spark, docs, data_dir).collect():
        pieces.setdefault(r.doc_id, []).append(r.length)
    assert sorted(pieces) == [0, 1, 2, 3, 4] and pieces[1] == pieces[2] == [1]
    assert pieces[0] == pieces[3] and len(pieces[4]) > 1 and max(pieces[4]) == 2048
