"""The word n-gram model against one that counts in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import perplexity
from quotelake.sources.workspace import Workspace

DOCS = "doc_id long, text string"


def ring(text):
    words = (text or "").lower().split()
    return [*words, None] if words else []


def pairs_of(text):
    words = ring(text)
    return [(words[i - 1], words[i]) for i in range(len(words))]


def plain_costs(trusted, texts):
    """Number of words and cost of each text, straight from the formulas."""
    words = Counter(w for t in trusted for w in ring(t))
    pairs = Counter(p for t in trusted for p in pairs_of(t))
    kinds = Counter(after for _, after in pairs)
    frequency = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    taken, taken_kinds = perplexity.discounts(frequency(pairs)), perplexity.discounts(frequency(kinds))
    unknown = sum(taken_kinds[min(n, 3)] for n in kinds.values()) / (len(words) + 1) / len(pairs)
    single = lambda w: unknown + ((kinds[w] - taken_kinds[min(kinds[w], 3)]) / len(pairs) if w in words else 0)
    kept = {p: (n - taken[min(n, 3)]) / words[p[0]] for p, n in pairs.items()}
    spare = {w: 1 - sum(v for (before, _), v in kept.items() if before == w) for w in words}

    def chance(before, after):
        return kept.get((before, after), 0) + spare.get(before, 1) * single(after)

    for before in words:
        assert sum(chance(before, w) for w in words) + spare[before] * unknown == pytest.approx(1)
    return [(len(ring(t)), -sum(math.log(chance(*p)) for p in pairs_of(t))) for t in texts]


@pytest.mark.parametrize("frequent", [1, 1 << 20])
def test_costs_equal_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(perplexity, "FREQUENT_WORDS", 10 * frequent)
    monkeypatch.setattr(perplexity, "COUNTED_AT_ONCE", 20)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    prose = lambda: " ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(40)], k=draw.randrange(1, 60)))
    trusted = [prose() for _ in range(60)] + [None, "", "once only"]
    texts = [*trusted[:5], prose(), "new words w0 w1", "W0 w0 w0 w0", None, " ", "w1 " * 3000]
    model = perplexity.train(spark.createDataFrame(list(enumerate(trusted)), DOCS), Workspace.create(spark, "words"))
    found = {r.doc_id: (r.words, r.cost) for r in
             perplexity.add_costs(spark.createDataFrame(list(enumerate(texts)), DOCS), model).collect()}
    for i, (words, cost) in enumerate(plain_costs(trusted, texts)):
        assert found[i] == (words, pytest.approx(cost, rel=1e-4))


def test_rows_of_one_id_and_no_trusted_text(spark):
    nothing = spark.createDataFrame([], DOCS)
    model = perplexity.train(nothing, Workspace.create(spark, "no-words"))
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "d e f"), (None, None)], DOCS)
    found = {r.doc_id: r for r in perplexity.add_costs(docs, model).collect()}
    assert (found[1].words, found[None].words) == (5, 4)
    assert found[1].cost / 5 == pytest.approx(found[None].cost / 4, rel=0.5)
    assert perplexity.add_costs(nothing, model).count() == 0


def test_pairs_are_told_apart_by_all_bits():
    words = np.array([1, 1 + (1 << 32), 2, 7], np.int64)
    keys = perplexity.keys_of(np.repeat(words, 4), np.tile(words, 4))
    assert len({*keys.tolist(), *perplexity.keys_of(words).tolist()}) == 20
    low = np.array([5, 5 + (1 << 40)], np.int64)
    found, values = perplexity.look_up(low, np.array([1, 2], np.float32), np.array([5 + (1 << 40), 5 + (1 << 50)]))
    assert (found.tolist(), values.tolist()) == ([True, False], [2, 0])
