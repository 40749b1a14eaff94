"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

from quotelake.llm import search
from quotelake.llm.queries import benchmark_search, corpus_table
from quotelake.sources.workspace import Workspace

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs: list[tuple], queries: list[tuple]) -> Counter:
    docs = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    having = Counter(word for _, c in docs for word in c)
    found: Counter = Counter()
    for item, text in queries:
        asked = [(w, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1)))) for w in words(text)]
        scores = []
        for doc_id, c in docs:
            if doc_id is not None and c:
                norm = 75 + 25 * c.total() * n_docs // n_words
                scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, w in asked), doc_id))
        best = [s for s in sorted(scores) if s[0] < 0][:20]
        found.update((item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(best))
    return found


def test_whole_table_with_nulls_and_repeats(spark, odd_dir):
    docs = corpus_table(spark, odd_dir, "documents").select("doc_id", "text").collect()
    queries = corpus_table(spark, odd_dir, "benchmark").select("item_id", "text").collect()
    assert Counter(map(tuple, benchmark_search(spark, odd_dir).collect())) == plain_search(docs, queries)


def test_ties_segments_and_passes(spark, monkeypatch):
    rows = [(i, f"alpha word{i % 7} " * (1 + i % 3)) for i in range(400)] + [(1000, None), (None, "alpha"), (1001, ""), (1, "alpha")]
    rows += [(2000, "alpha omega " * 40_000)]
    asked = [(1, "alpha ALPHA word3"), (2, "word1 omega"), (3, None), (4, "unknown"), (4, "alpha"), (None, "word5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(asked, "item_id long, text string")
    for query_bytes in (search.QUERY_BYTES, 40):
        monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
        found = search.search(docs, queries, Workspace.create(spark, "search"))
        assert Counter(map(tuple, found.collect())) == plain_search(rows, asked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs, queries, Workspace.create(spark, "search")).isEmpty()
    assert search.search(queries.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id"),
                         Workspace.create(spark, "search")).isEmpty()
