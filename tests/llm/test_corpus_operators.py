"""Small cases and brute-force versions of the corpus operators."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import decontaminate, extraction, merkle, sharding, toxicity

DOCS = "doc_id long, text string, lang string"


def numbered(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)


def test_shards_only_grow_into_the_new_one(spark):
    keys = spark.range(20_000)
    weights = [1.0, 1.0, 2.0]
    rows = keys.select(sharding.shard_of(F.col("id"), weights).alias("a"),
                       sharding.shard_of(F.col("id"), [*weights, 4.0]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in rows)
    sizes = np.bincount([r.b for r in rows]) / len(rows)
    assert np.allclose(sizes, [1 / 8, 1 / 8, 2 / 8, 4 / 8], atol=0.02)


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 50)
    rows = [(i % 3, i // 7) for i in range(500)] + [(1, None)] * 300 + [(None, 1)]
    out = sharding.number_slots(spark.createDataFrame(rows, "shard int, key int"), "shard", ["key"]).collect()
    assert sorted((r.shard, r.key) for r in out if r.shard is not None and r.key is not None) == sorted(
        (s, k) for s, k in rows if s is not None and k is not None)
    for shard in (0, 1, 2):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints_locate_edits(spark):
    text = "One two.\nThree four.\n\nFive six seven.\nEight."
    edited = text.replace("six", "SIX")
    rows = [(text, text), (text, edited), (None, ""), ("", " "), ("a b", "a  b"), ("a\n\nb", "a\nb")]
    out = (spark.createDataFrame(rows, "a string, b string")
           .select(merkle.tree(F.col("a")).alias("a"), merkle.tree(F.col("b")).alias("b"))
           .select((merkle.fingerprint(F.col("a")) == merkle.fingerprint(F.col("b"))).alias("same"),
                   merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                   merkle.edited_paragraphs(merkle.branches(F.col("a")), merkle.branches(F.col("b"))).alias("where"))).collect()
    assert [r.same for r in out] == [True, False, True, False, False, False]
    assert out[0].near == 1 and out[1].near == 0.75 and out[2].near == 1
    assert [tuple(w) for w in out[1]["where"]] == [(1, 0)] and out[0]["where"] == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_benchmark_passages_equal_a_plain_search(spark, block_bytes):
    draw = random.Random(4)
    words = lambda n: [draw.choice("ab cd ef gh ij kl É8 x7".split()) for _ in range(n)]
    items = [words(n) for n in (0, 1, 3, 9, 10, 11, 30, 40, 40, 25, 60)]
    texts = [words(5) + item[:draw.randrange(1, 61)] + words(20) for item in items for _ in range(6)]
    joined = [", ".join(t).upper() for t in texts] + [None, "", "...", "ab " * 50]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None)], "item_id int, text string")
    found = decontaminate.find_benchmark_passages(numbered(spark, joined), benchmark, block_bytes=block_bytes).collect()
    assert len(found) == len(joined)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for row in found:
        have, hit, ids = split(row.text), set(), set()
        for i, item in enumerate(split(" ".join(t)) for t in items):
            size = min(10, len(item))
            for start in range(len(item) - size + 1 if size else 0):
                for at in range(len(have) - size + 1):
                    if have[at:at + size] == item[start:start + size]:
                        hit.update(range(at, at + size))
                        ids.add(str(i))
        spans = [(h.start, h.stop) for h in row.hits]
        assert row.n_words == len(have) and row["items"] == sorted(ids)
        assert sorted(hit) == [i for a, b in spans for i in range(a, b)]


def test_toxicity_on_texts_it_has_not_seen(spark):
    """Learns a few invented slurs from invented texts."""
    draw = random.Random(2)
    texts = [" ".join([*draw.choices([f"w{i}" for i in range(400)], k=60), *(["Grobnik!"] if i % 4 == 0 else [])]) for i in range(800)]
    docs = numbered(spark, [*texts, None, "", "grobnik"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == 803 and all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800))
    assert scores[800] == scores[801] < 0.5 < scores[802]
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0


def test_main_text_of_pages(spark):
    article = "<article class='post'><h1>A &amp; B</h1><p>First <b>bo</b>ld\n  words, quite a few of them here.<p>Second one&nbsp;too, with a comma.</article>"
    extras = ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>",
              "<div class='cookie-notice'>We use cookies.</div>", "<section id='comments'><p>Nice article, thank you so much for it!</p></section>",
              "<footer>Copyright us</footer><script>var a = '<p>';</script>")
    page = f"<html><body>{extras[0]}{extras[1]}{article}{extras[2]}{extras[3]}</body></html>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "page_id long, html string")
    texts = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    main = "A & B First bold words, quite a few of them here. Second one too, with a comma."
    assert texts == {1: main, 2: "", 3: "", 4: main}
