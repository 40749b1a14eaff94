"""The source audit against a plain version with Python integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from quotelake.llm import divergence
from quotelake.llm.queries import corpus_table, source_divergence
from quotelake.sources.workspace import Workspace

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(word: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


def plain_audit(rows: list[tuple]) -> Counter:
    having, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        key, words = (lang or "", source or ""), [lower(w) for w in WORD.findall(text or "")]
        counts[key].update(words)
        having[key[0]].update(set(words))
    found: Counter = Counter()
    for lang in having:
        kept = [word for word, docs in having[lang].items() if docs >= 3]
        own = {s: [counts[lang, s][w] for w in kept] for l, s in counts if l == lang}
        all_counts = [sum(column) for column in zip(*own.values())]
        share = lambda c, total: [1 + 10**9 * (n + 1) // total for n in c]
        shares = {source: share(c, sum(c) + len(kept)) for source, c in own.items()}
        lang_share = share(all_counts, sum(all_counts) + len(kept))
        apart = lambda p, q: (p - q) ** 2 // q
        for source, mine in own.items():
            pairs = [(-sum(map(apart, shares[source], shares[peer])), peer.encode()) for peer in own if peer != source]
            terms = [(-apart(p, q), word.encode())
                     for word, n, p, q in zip(kept, mine, shares[source], lang_share) if n and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found.update((lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(ranked))
    return found


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = divergence.audit_sources(docs, Workspace.create(spark, "divergence"))
    assert Counter(map(tuple, found.collect())) == plain_audit(rows)


def test_small_and_odd_sources(spark):
    check(spark, [("en", "a", "the Cat the end")] * 3 + [
        ("en", "b", "the dog é ÉÉ x1y"), ("en", "b", "é ends"), ("en", "c", None), ("en", None, "é the"), (None, "a", "é é"),
        ("de", "a", "allein"), ("en", "d", "the " * 30_000)])


def test_no_documents(spark):
    check(spark, [])


def test_whole_table_with_nulls_and_repeats(spark, odd_dir):
    rows = corpus_table(spark, odd_dir, "documents").select("lang", "source", "text").collect()
    assert Counter(map(tuple, source_divergence(spark, odd_dir).collect())) == plain_audit(rows)


def test_blocks_add_up_to_the_whole(spark):
    docs = spark.createDataFrame([("en", s, " ".join("abcdefgh"[i % k] * 3 for i in range(40)))
                                  for k, s in enumerate("pqrstu", start=2)], "lang string, source string, text string")
    index = divergence.term_index(divergence.term_counts(docs))
    flat = index.selectExpr("lang", "term", "inline(postings)")
    sources = divergence.numbered_sources(docs, flat)
    whole, cut = (Counter(map(tuple, divergence.source_distances(index, sources, n).collect())) for n in (1, 5))
    assert whole == cut and len(whole) == 36


def test_shares_of_very_large_counts():
    counts, total = np.array([0, 10**12, 10**15]), 4 * 10**15
    assert divergence.shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
