"""Text statistics against a plain version, and learned rules on documents
that they were not learned from."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quotelake.llm import quality_rules as rules
from quotelake.llm.queries import corpus_table, in_training_part, rule_checked_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c a b c", "A b c a b c", "x\nx\n x\nx", "é ß # <b>\n\n#", "one", "a a a a", "\n\n", "a b " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string")
    found = rules.add_statistics(docs.withColumn("id", F.col("n_words"))).select("id", *rules.COUNTS).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == dict(enumerate(map(plain_counts, texts)))


def test_query_over_all_documents(spark, odd_dir, mid_dir):
    docs = {r.doc_id: plain_counts(r.text) for r in corpus_table(spark, odd_dir, "documents").collect()}
    found = rule_checked_documents(spark, odd_dir).collect()
    assert len(found) == corpus_table(spark, odd_dir, "documents").count()
    for row in found:
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == failed and not (failed and row.kept)
    assert {row.doc_id: tuple(row[c] for c in rules.COUNTS) for row in found}.keys() == docs.keys()

    held_out = (rule_checked_documents(spark, mid_dir).join(corpus_table(spark, mid_dir, "labels"), "doc_id")
                .where(~in_training_part(F.col("doc_id")) & ~F.col("base_failed")).toPandas())
    good = held_out["quality"] == 1
    assert held_out["kept"][good].mean() >= 0.98
    assert held_out["kept"][~good].mean() <= 0.2


def test_learning_finds_a_conjunction_and_ignores_noise():
    random = np.random.default_rng(5)
    rows = pd.DataFrame({name: random.random(3000) for name in rules.STATISTICS})
    bad = ((rows["repeat_share"] > 0.7) & (rows["capital_share"] <= 0.4)).to_numpy()
    learned = rules.learn_rules(rows, bad)
    covered = np.any([rule.covers(rows) for rule in learned], axis=0)
    assert (covered == bad).mean() > 0.98
    assert rules.learn_rules(rows, random.random(3000) < 0.1) == []


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.train(docs, labels) == []
    assert rules.add_statistics(docs).select(rules.rule_number([])).first()[0] is None
