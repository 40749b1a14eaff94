"""Repeated passages in texts made up of random words."""

import random

import numpy as np

from quotelake.llm.passages import partings, repeated_passages, shared_words, without_repeats

DRAW = random.Random(9)


def words(n):
    return [f"v{DRAW.randrange(5000)}" for _ in range(n)]


def test_planted_passages(spark):
    exact, edited, short = words(52), words(150), words(40)
    other = list(edited)
    other[70], other[110] = "new", "words"
    texts = {1: words(90) + exact + words(300), 2: words(7) + exact, 3: edited + words(30), 4: words(200) + other,
             5: short + words(100), 6: words(30) + short, 7: words(500), 8: exact + ["tail"], 9: ["Same"] * 200,
             10: None, 11: "", 12: words(50)}
    rows = [(k, t if isinstance(t, (str, type(None))) else " ".join(t), "en") for k, t in texts.items()]
    rows += [(None, " ".join(exact), "en"), (13, rows[6][1], "en"), (13, rows[6][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = {(r.doc_id, r.first_id, r.start, r.stop, r.first_start) for r in repeated_passages(docs).collect()}
    assert found == {(2, 1, 7, 59, 90), (8, 1, 0, 52, 90), (4, 3, 200, 350, 0), (13, 7, 0, 500, 0)}

    left = [(r.doc_id, r.text, r.start) for r in without_repeats(docs).collect()]
    assert len(left) == len(rows) - 2  # nothing is left of the two copies
    texts = dict(r[:2] for r in left)
    assert texts[8].strip() == "tail" and 13 not in texts and len(texts[2].split()) == 7
    assert all(texts[k] == t for k, t, _ in rows if k not in (2, 4, 8, 13))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0 and without_repeats(docs).count() == 0


def as_docs(spark, texts):
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")


def test_earliest_document_has_only_part(spark):
    texts = []
    for _ in range(60):
        shared = words(55)
        texts += [words(60) + shared[:49] + words(60), words(30) + shared + words(20), words(80) + shared]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(as_docs(spark, texts)).collect()}
    assert found == {(i + 2, i + 1) for i in range(0, len(texts), 3)}


def test_near_copies_are_found(spark):
    texts = []
    for i in range(300):
        shared = words(50 + i % 11)
        copy = list(shared)
        copy[len(copy) // 2] = "changed"
        texts += [words(40) + shared + words(40), words(70) + copy + words(10)]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(as_docs(spark, texts)).collect()}
    assert found <= {(i + 1, i) for i in range(0, len(texts), 2)} and len(found) >= 0.98 * 300


def test_edits_do_not_split_a_passage():
    def spans(one, other, shift):
        return shared_words(*(np.array([hash(w) for w in t]).view(np.uint64) for t in (one, other)), np.array([shift]))

    before, shared, after = words(20), words(60), words(20)
    longer = shared[:30] + ["more"] + shared[30:]
    assert spans(before + longer + after, shared, 20) == [(20, 81, 0)]
    assert spans(before + shared + after, longer, 20) == [(20, 80, 0)]
    assert spans(before + shared + after, longer, 19) == [(20, 80, 0)]
    near_end = shared[:2] + ["other"] + shared[3:50]
    assert spans(before + near_end + after, shared[:50], 20) == [(20, 70, 0)]
    assert spans(before + shared[:48] + after, shared[:48], 20) == []
    assert spans(before + shared[:30] + words(12) + shared[30:], shared, 20) == []


def test_a_common_line_costs_linear_work(spark, tmp_path, monkeypatch):
    line, texts = words(30), [words(60) + words(60) for _ in range(400)]
    texts = [t[:60] + line + t[60:] for t in texts]
    compared = []
    for count in (200, 400):
        folder = tmp_path / str(count)
        monkeypatch.setattr("quotelake.sources.workspace.run_folder", lambda spark, job: str(folder))
        assert repeated_passages(as_docs(spark, texts[:count])).count() == 0
        compared.append(sum(spark.read.parquet(str(p)).count() for p in folder.glob("_work/pairs-*")))
    assert compared[1] <= 2.5 * compared[0] and compared[1] < 5 * 400


def test_members_of_a_common_line_still_find_each_other(spark):
    line, shared = words(30), words(40)
    texts = [words(60) + line + words(60) for _ in range(50)]
    texts += [words(60) + line + shared + words(9), words(40) + line + shared + words(60)]
    found = [(r.doc_id, r.first_id, r.stop - r.start) for r in repeated_passages(as_docs(spark, texts)).collect()]
    assert found == [(51, 50, 70)]


def test_partings_meet_for_every_passage_the_first_text_lacks():
    draw = np.random.default_rng(4)
    words_of = lambda n: draw.integers(1, 1 << 62, n).astype(np.uint64)
    for _ in range(500):
        passage = words_of(50)
        start = int(draw.integers(0, 46))
        stop = int(draw.integers(start + 5, 51))
        if stop - start == 50:
            continue
        first = np.concatenate([words_of(60), passage[start:stop], words_of(60)])
        anchor, groups = int(draw.integers(start, stop - 4)), np.array([7])
        made = []
        for before in (3, 41):
            text = np.concatenate([words_of(before), passage, words_of(20)])
            made.append(set(partings(text, first, groups, np.array([before + anchor]), np.array([60 + anchor - start]))[1]))
        assert made[0] & made[1]
