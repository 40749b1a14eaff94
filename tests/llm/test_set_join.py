"""Components of similar documents against comparing all pairs."""

import random
import re

import pytest

from quotelake.llm.set_join import Similarity, link_sets


def word_sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, like):
    sets = {key: word_sets(text, like.words) for key, text in rows}
    parent = {key: key for key in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= like.percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {key: (len(sets[key]), top(key)) for key in sets}


def made_up_texts():
    """Texts made up of a few words: chains of edited copies, texts that
    share a passage, short ones and odd ones."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = draw.choices(vocabulary, k=60)
    texts = [None, "", "  \n", "One", "one", "one two", "ONE\ttwo", "é é", "a b c d", "a b c d e", "b c d e"]
    for length in (6, 9, 12, 20, 35, 60, 120, 400):
        for _ in range(3):
            words = draw.choices(vocabulary, k=length)
            for _ in range(8):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(draw.randrange(0, 2 + length // 60)):
                    words[draw.randrange(len(words))] = draw.choice(vocabulary)
    texts += [" ".join([*passage, *draw.choices(vocabulary, k=n)]) for n in range(0, 60, 2)]
    texts += [texts[40]] * 30 + ["x " * 3000, "x " * 3001]
    draw.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("like", [Similarity(3, 90), Similarity(5, 80), Similarity(2, 50)])
def test_equals_all_pairs(spark, like):
    rows = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component string")
    out = {r.doc_id: (r.n_grams, r.component) for r in link_sets(docs, like).collect()}
    assert out == expected(rows, like)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert link_sets(spark.createDataFrame([], schema), Similarity()).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None), (None, None)]
    out = [(r.doc_id, r.n_grams, r.component) for r in link_sets(spark.createDataFrame(rows, schema), Similarity()).collect()]
    assert sorted(out, key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (2, 0, 2), (None, 0, None)], key=str)
