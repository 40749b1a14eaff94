"""Finding benchmark passages in documents by winnowing.

Both sides keep the smallest hash of every ``WINDOW - GRAM + 1`` consecutive
``GRAM``-word runs.  Any ``WINDOW`` words that two texts share contain the
same runs, so both keep the same one there: comparing kept hashes misses no
shared window.  Each match is then extended to the windows around it, whose
whole hashes are compared.

An item with fewer words than a window is searched for as a whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quotelake.llm.words import NOT_ALPHANUMERIC, Words, add_text_columns, batch_words, gram_hashes
from quotelake.sources.workspace import Workspace

WINDOW = 10
GRAM = 5
#: Benchmark text that one pass over the documents broadcasts.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22

FOUND = [StructField("n_words", LongType()),
         StructField("hits", ArrayType(StructType([StructField("start", LongType()),
                                                   StructField("stop", LongType())]))),
         StructField("items", ArrayType(StringType()))]


def kept_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the start of its smallest gram (the first of equals),
    and the gram's hash."""
    width = WINDOW - GRAM + 1
    count = max(0, len(grams) - width + 1)
    least, at = grams[:count].copy(), np.arange(count)
    for i in range(1, width):
        other = grams[i:i + count]
        smaller = other < least
        least[smaller] = other[smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    return at, least


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each run of ``size`` words, whether it lies in one document."""
    document = words.document_of_word()
    count = max(0, len(document) - size + 1)
    return document[:count] == document[size - 1:size - 1 + count]


@dataclass
class BenchmarkIndex:
    """Kept grams of the items, sorted by hash, with their places; the hash
    of every item window; and short items by their number of words."""
    ids: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    windows: np.ndarray
    item_of_word: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    seen: np.ndarray

    @classmethod
    def build(cls, ids: list[str], texts: list[str]) -> BenchmarkIndex:
        words = batch_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        whole = whole_windows(words, WINDOW)
        windows = gram_hashes(words.hashes, WINDOW)
        windows[~whole] = 0
        at, least = kept_grams(gram_hashes(words.hashes, GRAM))
        places, first = np.unique(at[whole], return_index=True)
        grams = least[whole][first]
        order = np.argsort(grams, kind="stable")
        short = defaultdict(lambda: ([], []))
        for item, size in enumerate(np.diff(words.first)):
            if 0 < size < WINDOW:
                start = words.first[item]
                short[int(size)][0].append(gram_hashes(words.hashes[start:start + size], size)[0])
                short[int(size)][1].append(item)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array(ids, object), grams[order], places[order], windows, words.document_of_word(),
                   {n: (np.array(h, np.uint64)[o := np.argsort(h, kind="stable")], np.array(i)[o])
                    for n, (h, i) in short.items()}, seen)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of words and item of every window that occurs."""
        starts, sizes, items = [], [], []
        whole = whole_windows(words, WINDOW)
        if len(whole) and len(self.grams):
            at, least = kept_grams(gram_hashes(words.hashes, GRAM))
            likely = whole & self.seen[least >> np.uint64(64 - _FILTER_BITS)]
            places, first = np.unique(at[likely], return_index=True)
            grams = least[likely][first]
            left = np.searchsorted(self.grams, grams, "left")
            count = np.searchsorted(self.grams, grams, "right") - left
            mine = np.repeat(places, count)
            theirs = self.places[np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())]
            windows = gram_hashes(words.hashes, WINDOW)
            for shift in range(WINDOW - GRAM + 1):
                a, b = mine - shift, theirs - shift
                inside = (a >= 0) & (b >= 0) & (a < len(windows)) & (b < len(self.windows))
                a, b = a[inside], b[inside]
                same = whole[a] & (windows[a] == self.windows[b])
                starts.append(a[same])
                sizes.append(np.full(same.sum(), WINDOW))
                items.append(self.item_of_word[b[same]])
        for size, (hashes, of) in self.short.items():
            runs = gram_hashes(words.hashes, size)
            found = np.flatnonzero(np.isin(runs, hashes) & whole_windows(words, size))
            left = np.searchsorted(hashes, runs[found], "left")
            count = np.searchsorted(hashes, runs[found], "right") - left
            starts.append(np.repeat(found, count))
            sizes.append(np.full(count.sum(), size))
            items.append(of[np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())])
        if not starts:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
        return np.concatenate(starts), np.concatenate(sizes), np.concatenate(items)


def _search_block(docs: DataFrame, index: BenchmarkIndex, text: str, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(texts: pa.Array) -> list:
        words = batch_words(texts, NOT_ALPHANUMERIC)
        starts, sizes, items = shared.value.search(words)
        total = len(words.hashes)
        edges = (np.bincount(starts, minlength=total + 1)
                 - np.bincount(starts + sizes, minlength=total + 1))
        covered = np.concatenate([[False], np.cumsum(edges)[:total] > 0, [False]])
        hits, found = [[] for _ in texts], [set() for _ in texts]
        if len(starts):
            # spans end where coverage ends or the document does
            breaks = np.zeros(total + 1, bool)
            breaks[words.first] = True
            begins = np.flatnonzero(covered[1:-1] & (~covered[:-2] | breaks[:-1]))
            stops = np.flatnonzero(covered[1:-1] & (~covered[2:] | breaks[1:])) + 1
            documents = np.searchsorted(words.first, begins, "right") - 1
            for d, a, b in zip(documents.tolist(), begins.tolist(), stops.tolist()):
                base = int(words.first[d])
                hits[d].append({"start": a - base, "stop": b - base})
            for d, i in set(zip((np.searchsorted(words.first, starts, "right") - 1).tolist(), items.tolist())):
                found[d].add(shared.value.ids[i])
        return [np.diff(words.first), hits, [sorted(f) for f in found]]

    return add_text_columns(docs, text, FOUND, compute, keep)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds to each document ``n_words``, ``hits`` (spans of words covered by
    benchmark windows, in order and apart) and ``items`` (ids, as sorted
    strings, of the items those windows belong to).

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  Null texts have no words; items without words are ignored.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text.
    Beyond one block, each further block is another pass over the documents,
    which are written to the shared folder in between.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    space, result = None, docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex.build([r[0] for r in rows], [r[1] for r in rows])
        if block == 0:
            carried = None if keep is None or blocks == 1 else [*keep, text]
            result = _search_block(docs, index, text, keep if blocks == 1 else carried)
            continue
        space = space or Workspace.create(docs.sparkSession, "benchmark-passages")
        before = space.persist(result.withColumnsRenamed({"hits": "_hits", "items": "_items"}), f"pass-{block}")
        result = _search_block(before, index, text, None)
        result = (result.withColumn("hits", merged_spans(F.concat("_hits", "hits")))
                  .withColumn("items", F.array_sort(F.array_union("_items", "items"))).drop("_hits", "_items"))
    if blocks > 1 and keep is not None:
        result = result.select(*[c for c in keep if c in docs.columns], *[f.name for f in FOUND])
    return result


def merged_spans(spans):
    """Joins spans that overlap or touch."""
    empty = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["start"].alias("start"),
                                           F.greatest(last["stop"], span["stop"]).alias("stop"))))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["stop"], joined).otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), empty, add)
