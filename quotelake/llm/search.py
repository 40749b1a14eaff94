"""Ranked search of whole texts by the words of given queries.

Documents are scored by word weights and by how often a document has a word
for its length (``impact``).  The index is cut into segments of documents.  In
a segment, every word has a posting list with a range-maximum sparse table:
the largest impact between any two documents takes two look-ups.

A query starts with one interval, all documents of a segment.  The sum of its
words' range maxima bounds every score in an interval.  The intervals with the
highest bounds are taken first, split at the document with the largest
weighted impact, which is scored, and both sides are bounded anew.  Intervals
that cannot reach the best documents found so far are never opened.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from quotelake.llm.shipping import ship_package
from quotelake.llm.words import NOT_ALPHANUMERIC, add_text_columns, batch_words
from quotelake.sources.workspace import Workspace

#: Documents returned for each query.
TOP = 20
#: Postings of one segment, about.
SEGMENT_POSTINGS = 1_000_000
#: Intervals opened at once.
WIDTH = 48
#: Bytes of queries that are sent to every task at once; more take several passes.
QUERY_BYTES = 4_000_000

#: Scale of word weights and impacts, and how much a document's length counts, in percent.
WEIGHT_SCALE, IMPACT_SCALE, LENGTH_PERCENT = 1000, 1_000_000_000, 25


@dataclass
class Queries:
    """The distinct words of all queries, and each query's words with their
    number of repetitions there."""
    words: np.ndarray
    of_query: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, texts: pa.Array) -> "Queries":
        found = batch_words(texts, NOT_ALPHANUMERIC)
        words, number = np.unique(found.hashes, return_inverse=True)
        return cls(words, [np.unique(number[a:b], return_counts=True) for a, b in zip(found.first, found.first[1:])])


def add_postings(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` (all words of the text) and, of the given words
    that it has, their numbers (``found``) and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def compute(texts: pa.Array) -> list:
        known, batch = shared.value, batch_words(texts, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(known, batch.hashes), max(len(known) - 1, 0))
        hit = np.flatnonzero(known[at] == batch.hashes) if len(known) else at[:0]
        each, counts = np.unique(batch.document_of_word()[hit] * (len(known) + 1) + at[hit], return_counts=True)
        offsets = np.searchsorted(each, np.arange(len(texts) + 1) * (len(known) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
                 for values in (each % (len(known) + 1), counts)]
        return [np.diff(batch.first), *lists]

    numbers = ArrayType(IntegerType())
    return add_text_columns(docs, "text", [StructField("length", LongType()), StructField("found", numbers),
                                           StructField("counts", numbers)], compute, keep=["doc_id"])


def word_weights(postings: DataFrame, n_docs: int, n_words: int) -> np.ndarray:
    """The weight of every query word by the number of documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("found").flatten().to_numpy(), minlength=n_words)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "docs"])

    having = np.zeros(n_words)
    found = postings.select("found").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    table = found.toPandas()
    having[table["word"].to_numpy(int)] = table["docs"]
    return np.floor(WEIGHT_SCALE * np.log((2 * n_docs + 2) / (2 * having + 1))).astype(np.int64)


@dataclass
class Segment:
    """Posting lists of some documents in ascending order of id, one word
    after the other.  ``keys`` holds word * number of documents + document."""
    ids: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray = field(init=False)
    """Row k: where the largest of 2**k impacts from here on is."""

    def __post_init__(self) -> None:
        rows = [np.arange(len(self.keys), dtype=np.int32)]
        longest = np.diff(np.flatnonzero(np.diff(self.keys // len(self.ids), prepend=-1, append=-1))).max(initial=1)
        while 2 << (len(rows) - 1) <= longest:
            half, last = 1 << (len(rows) - 1), rows[-1]
            further = np.concatenate([last[half:], last[-half:]])
            rows.append(np.where(self.impacts[last] >= self.impacts[further], last, further))
        self.maxima = np.stack(rows)

    @classmethod
    def build(cls, ids: np.ndarray, norms: np.ndarray, owner: np.ndarray, words: np.ndarray, counts: np.ndarray) -> "Segment":
        place = np.empty(len(ids), np.int64)
        by_id = np.argsort(ids, kind="stable")
        place[by_id] = np.arange(len(ids))
        keys = words.astype(np.int64) * len(ids) + place[owner]
        order = np.argsort(keys, kind="stable")
        impacts = IMPACT_SCALE * counts // (1000 * counts + 12 * norms[owner])
        return cls(ids[by_id], keys[order], impacts[order])

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest impact of each non-empty range of postings is."""
        level = np.frexp((high - low).astype(float))[1] - 1
        a, b = self.maxima[level, low], self.maxima[level, high - (1 << level)]
        return np.where(self.impacts[a] >= self.impacts[b], a, b)


@dataclass
class Best:
    """The best documents so far, best first; equal scores by ascending id."""
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:TOP]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def can_enter(self, bounds: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        if len(self.scores) < TOP:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (first_ids < self.ids[-1]))


def search_segment(segment: Segment, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds the segment's best documents for one query.  ``weights`` are those
    of its ``words``, times their repetitions."""
    n = len(segment.ids)
    ends = np.searchsorted(segment.keys, np.stack([words, words + 1]) * n)
    kept = (ends[1] > ends[0]) & (weights > 0)
    words, weights, ends = words[kept], weights[kept], ends[:, kept]

    def bounded(start: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals with their bounds and the documents to split them at."""
        filled = high > low
        top = np.zeros_like(low)
        top[filled] = segment.largest(low[filled], high[filled])
        value = np.where(filled, segment.impacts[top] * weights, 0)
        split = segment.keys[top[np.arange(len(top)), value.argmax(1)]] % n
        bound = value.sum(1)
        useful = best.can_enter(bound, segment.ids[np.minimum(start, n - 1)])
        return tuple(part[useful] for part in (start, low, high, bound, split))

    if not len(words):
        return
    waiting = bounded(np.zeros(1, np.int64), ends[:1], ends[1:])
    while len(waiting[0]):
        order = np.argsort(-waiting[3], kind="stable")
        start, low, high, _, split = (part[order[:WIDTH]] for part in waiting)
        wanted = words * n + split[:, None]
        at = np.searchsorted(segment.keys, wanted)
        has = segment.keys[np.minimum(at, len(segment.keys) - 1)] == wanted
        scores = np.where(has, segment.impacts[np.minimum(at, len(segment.keys) - 1)] * weights, 0).sum(1)
        best.add(scores, segment.ids[split])
        sides = bounded(np.concatenate([start, split + 1]), np.concatenate([low, at + has]), np.concatenate([at, high]))
        rest = order[WIDTH:]
        rest = rest[best.can_enter(waiting[3][rest], segment.ids[waiting[0][rest]])]
        waiting = tuple(np.concatenate([old[rest], new]) for old, new in zip(waiting, sides))


def _segments(batches: Iterator[pa.RecordBatch], n_docs: int, n_words: int) -> Iterator[Segment]:
    """Segments of bounded size from rows of ``add_postings``."""
    parts, size = [], 0

    def build() -> Segment:
        column = lambda name: np.concatenate([b.column(name).to_numpy() for b in parts])
        flat = lambda name: np.concatenate([b.column(name).flatten().to_numpy() for b in parts]).astype(np.int64)
        lengths = np.concatenate([b.column("found").value_lengths().to_numpy() for b in parts])
        norms = 100 - LENGTH_PERCENT + LENGTH_PERCENT * column("length") * n_docs // max(n_words, 1)
        return Segment.build(column("doc_id"), norms, np.repeat(np.arange(len(lengths)), lengths), flat("found"), flat("counts"))

    for batch in batches:
        parts.append(batch)
        size += len(batch.column("found").flatten())
        if size >= SEGMENT_POSTINGS:
            yield build()
            parts, size = [], 0
    if size:
        yield build()


def _search_block(docs: DataFrame, block: DataFrame, space: Workspace, name: str) -> DataFrame:
    table = block.toArrow()
    ids, queries = table.column("item_id").combine_chunks(), Queries.read(table.column("text").combine_chunks())
    postings = space.persist(add_postings(docs, queries.words), name)
    n_docs, n_words = postings.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = word_weights(postings, n_docs, len(queries.words))
    shared = docs.sparkSession.sparkContext.broadcast((queries.of_query, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        best = [Best() for _ in asked]
        for segment in _segments(batches, n_docs, n_words):
            for (words, repeats), found in zip(asked, best):
                search_segment(segment, words, weight[words] * repeats, found)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(number):
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), ids.take(pa.array(number)), pa.array(np.concatenate([b.ids for b in best])),
                 pa.array(np.concatenate([b.scores for b in best]))], names=["query", "item_id", "doc_id", "score"])

    kind = block.schema["item_id"].dataType.simpleString()
    found = postings.where("doc_id IS NOT NULL AND size(found) > 0").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        search, f"query long, item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, space: Workspace) -> DataFrame:
    """The ``TOP`` best documents for every query: ``item_id``, ``rank``,
    ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.
    Words are runs of ASCII letters, digits and non-ASCII text, with A-Z
    lower-cased; a null text has none.  Only scores above 0 count, and equal
    ones rank by ascending id.  Repeated queries are answered each on their
    own, repeated documents are found each on their own, and documents without
    an id count in the statistics but are not returned.
    """
    ship_package(docs.sparkSession)
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = None
    for block in range(blocks):
        part = queries if blocks == 1 else queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        answers = _search_block(docs, part, space, f"postings-{block}")
        found = answers if found is None else found.unionByName(answers)
    return found
