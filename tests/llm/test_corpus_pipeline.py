"""Stages of the corpus pipeline on unusual tables."""

import corpus_pipeline
from quotelake.llm.set_join import Similarity, _verified


def test_no_labels_drop_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "A clean text"), (2, "Another one")], "doc_id long, text string")
    for rows in ([], [(7, True)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic boolean")
        monkeypatch.setattr(corpus_pipeline, "corpus_table", lambda *_, labels=labels: labels)
        assert corpus_pipeline.drop_toxic(spark, docs, "").count() == 2


def test_comparison_takes_only_the_texts_of_its_pairs(spark):
    texts = spark.createDataFrame([(n, f"some words that make text number {n // 2} of all") for n in range(6)], "id long, text string")
    pairs = spark.createDataFrame([(0, 1), (1, 2)], "leader long, id long")
    links = _verified(pairs, texts, Similarity())
    assert [tuple(row) for row in links.collect()] == [(0, 1)]
    assert "LeftSemi" in links._jdf.queryExecution().executedPlan().toString()


def test_one_row_of_each_id_and_all_without_id_stay(spark):
    # invented texts: 1 and 2 are alike, 3 comes twice, two have no id
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "h i j k l m"), (3, "n o p q r s"), (None, "t u v w x"), (None, "t u v w x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [row.doc_id for row in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]
