"""Text quality by the perplexity of a word n-gram model.

The model is an interpolated Kneser-Ney model of word pairs with three
discounts for each order, trained on trusted text.  A text is read as a ring
that one end mark closes, so that every word both follows and precedes one.
All words and pairs of the trusted text count, also those seen once; all
words outside it share the probability of one unknown word.

The logarithm of a text's probability is a sum: one value for each word, and
one more for each pair that the model knows.  The values of the most frequent
words and pairs, a fixed number of each, go to every task.  All others, whose
number grows with the corpus, are divided into shards.  A batch of texts sends
each shard one block of what it looks for and gets one block of sums back.

Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shipping import ship_package
from quotelake.llm.words import batch_words, mix, slices
from quotelake.sources.workspace import Workspace

#: How many words and pairs every task holds; the shards answer for the rest.
FREQUENT_WORDS = 1 << 20
FREQUENT_PAIRS = 1 << 20
#: Different items that a task counts before it passes them on.
COUNTED_AT_ONCE = 1 << 22
#: Bytes of text that ask the shards together; each shard answers with one row.
ASKED_AT_ONCE = 2 << 20
#: Values that one shard of the model holds on average, and the fewest shards.
SHARD_VALUES, LEAST_SHARDS = 1 << 22, 16

_END = np.uint64(0)
_PAIR_BASE = np.uint64(0x9FB21C651E98DF25)
_BLOCK = "shard int, kind int, batch long, docs array<long>, keys array<long>, numbers array<float>"
_NAMES = ["shard", "kind", "batch", "docs", "keys", "numbers"]
_MODEL, _TEXTS, _WANTED = range(3)


def rings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and end marks, the place of the one before each,
    and the text each belongs to.  A text without words has none."""
    words = batch_words(texts)
    filled = np.flatnonzero(np.diff(words.first))
    stops = words.first[filled + 1]
    hashes = np.insert(words.hashes, stops, _END)
    owner = np.insert(words.document_of_word(), stops, filled)
    marks = stops + np.arange(len(stops))
    before = np.arange(len(hashes)) - 1
    before[np.concatenate([[0], marks[:-1] + 1])[:len(marks)]] = marks
    return hashes, before, owner


def tally(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different rows of the parts and their counts; a row comes again only
    if there are more than ``COUNTED_AT_ONCE``."""
    held, size = [], 0

    def merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        rows, n = (np.concatenate(c) for c in zip(*counted, strict=True))
        _, first, place = np.unique(keys_of(*rows.T), return_index=True, return_inverse=True)
        return rows[first], np.bincount(place, weights=n, minlength=len(first)).astype(np.int64)

    for part in parts:
        held.append(merged([(part, np.ones(len(part)))]))
        size += len(held[-1][0])
        if size > COUNTED_AT_ONCE:
            held = [merged(held)]
            size = len(held[0][0])
            if size > COUNTED_AT_ONCE // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield merged(held)


def keys_of(words: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The key of each word, or of each word with the one before it."""
    keys = mix(words.astype(np.int64).view(np.uint64))
    return keys if before is None else mix(keys * _PAIR_BASE + before.astype(np.int64).view(np.uint64))


@dataclass
class Vocabulary:
    """Sorted hashes of the frequent words.  The code of such a word is its
    place plus one, that of any other word its hash, so that most codes are
    small numbers."""
    hashes: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, hashes.view(np.int64))

    def is_frequent(self, codes: np.ndarray | Column) -> np.ndarray | Column:
        return (codes >= 1) & (codes <= len(self.hashes))


def discounts(frequencies: list[float]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, given how many
    items have the counts 1 to 4.  Something is taken from every count, as
    unknown words live on it."""
    n1, n2, n3, n4 = np.maximum(1.0, frequencies)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0, 0.01, 0.01, 0.01], [0, 0.95, 1.95, 2.95])


def _taken(n: Column, taken: np.ndarray) -> Column:
    return F.when(n == 1, float(taken[1])).when(n == 2, float(taken[2])).otherwise(float(taken[3]))


def _frequencies(n: Column) -> list[Column]:
    return [F.count_if(n == i).alias(f"n{i}") for i in (1, 2, 3, 4)]


@dataclass
class WordModel:
    """``values``: what each known word adds to the value ``unknown`` of an
    unknown one, and what each known pair adds to that of its word, a table of
    ``word, before, value`` with a null ``before`` for words.  The frequent
    words' values are also in ``word_values``, by code, and the frequent
    pairs' in ``pair_values``, by key."""
    vocabulary: Vocabulary
    unknown: float
    word_values: np.ndarray
    pair_values: tuple[np.ndarray, np.ndarray]
    values: DataFrame
    n_values: int


def train(trusted: DataFrame, space: Workspace, text: str = "text") -> WordModel:
    """The model of a table of trusted texts.  Without any words in them, all
    texts cost nothing."""
    ship_package(trusted.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (rings(p.column(text))[0].view(np.int64) for b in batches for p in slices(b, text))
        for rows, n in tally(np.column_stack([words, np.zeros_like(words)]) for words in found):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(n)], names=["word", "n"])

    top = (trusted.select(text).mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word").toArrow())
    vocabulary = Vocabulary(np.sort(top["word"].to_numpy().view(np.uint64)) if len(top) else np.zeros(1, np.uint64))
    shared = trusted.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (rings(p.column(text))[:2] for b in batches for p in slices(b, text))
        coded = ((shared.value.codes(hashes), before) for hashes, before in found)
        for rows, n in tally(np.column_stack([codes, codes[before]]) for codes, before in coded):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(n)],
                                             names=["word", "before", "n"])

    pairs = space.persist(trusted.select(text).mapInArrow(count_pairs, "word long, before long, n long")
                          .groupBy("word", "before").agg(F.sum("n").alias("n")), "pairs")
    # the pairs seen at least this often are at most FREQUENT_PAIRS
    by_count = pairs.groupBy("n").agg(F.count("*").alias("pairs")).toArrow().to_pandas().sort_values("n", ascending=False)
    least = by_count.n[by_count.pairs.cumsum() <= FREQUENT_PAIRS].min() if len(by_count) else 1
    number = dict(zip(by_count.n, by_count.pairs))
    taken = discounts([number.get(n, 0) for n in (1, 2, 3, 4)])
    followed = pairs.groupBy(F.col("before").alias("code")).agg(
        F.sum("n").alias("n"), F.sum(_taken(F.col("n"), taken)).alias("spare"))
    words = space.persist(pairs.groupBy(F.col("word").alias("code")).agg(F.count("*").alias("kinds"))
                          .join(followed, "code"), "words")
    *counts, n_words, n_kinds = words.agg(*_frequencies(F.col("kinds")), F.count("*"), F.sum("kinds")).first()
    taken_kinds = discounts(counts)
    rest = words.agg(F.sum(_taken(F.col("kinds"), taken_kinds))).first()[0]
    unknown = rest / (n_words + 1) / n_kinds if n_words else 1.0
    # "spare" is what the discounts leave of a word's count for other words after it
    words = words.select("code", "spare", ((F.col("kinds") - _taken(F.col("kinds"), taken_kinds)) / F.lit(n_kinds or 1)
                                           + F.lit(unknown)).alias("chance"), "n")

    def with_word(rows: DataFrame, side: str, column: str) -> DataFrame:
        """Frequent words go to every task, so that only pairs with rare ones are shuffled."""
        known = words.select(F.col("code").alias(side), column)
        often = vocabulary.is_frequent(F.col(side))
        return (rows.where(often).join(F.broadcast(known.where(often)), side)
                .unionByName(rows.where(~often).join(known.where(~often), side)))

    def valued(rows: DataFrame) -> DataFrame:
        gain = (F.col("n") - _taken(F.col("n"), taken)) / (F.col("spare") * F.col("chance"))
        return with_word(with_word(rows, "before", "spare"), "word", "chance").select(
            "word", "before", F.log1p(gain).cast("float").alias("value"))

    word_value = (F.log("chance") + F.log(F.col("spare") / F.col("n")) - F.log(F.lit(unknown))).cast("float")
    of_words = words.select(F.col("code").alias("word"), F.lit(None).cast("long").alias("before"), word_value.alias("value"))
    held = of_words.where(vocabulary.is_frequent(F.col("word"))).toArrow()
    word_values = np.zeros(len(vocabulary.hashes) + 1, np.float32)
    word_values[held["word"].to_numpy()] = held["value"].to_numpy()
    often = valued(pairs.where(F.lit(None if np.isnan(least) else int(least)) <= F.col("n"))).toArrow()
    keys = keys_of(often["word"].to_numpy(), often["before"].to_numpy()).view(np.int64)
    order = np.argsort(keys)
    return WordModel(vocabulary, float(np.log(unknown)), word_values, (keys[order], often["value"].to_numpy()[order]),
                     valued(pairs).unionByName(of_words.where(~vocabulary.is_frequent(F.col("word")))), sum(number.values()) + n_words)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted keys, and their values."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.float32)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return found, np.where(found, values[place], 0)


def _lists(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def _by_shard(shard: np.ndarray, kind: int, batch: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One block for each shard, of columns that are sorted by shard."""
    shards, starts = np.unique(shard, return_index=True)
    cuts = np.append(starts, len(shard))
    return pa.RecordBatch.from_arrays(
        [pa.array(shards.astype(np.int32)), pa.array(np.full(len(shards), kind, np.int32)),
         pa.array(np.full(len(shards), batch, np.int64)), *(_lists(pa.array(c), cuts) for c in columns)], names=_NAMES)


def add_costs(docs: DataFrame, model: WordModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each id, the number of ``words`` of its text, end mark included,
    and their ``cost``: the negative logarithm of the text's probability.
    Rows of one id count as parts of one text; texts without words have no
    words and no cost."""
    ship_package(docs.sparkSession)
    bits = max(LEAST_SHARDS, model.n_values // SHARD_VALUES).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.unknown, model.word_values, model.pair_values))

    def shard_of(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unknown, word_values, pair_values = shared.value
        first = TaskContext.get().partitionId() << 32
        for number, piece in enumerate((p for b in batches for p in slices(b, text, ASKED_AT_ONCE)), first):
            ids = piece.column("id")
            hashes, before, owner = rings(piece.column(text))
            codes = vocabulary.codes(hashes)
            often = vocabulary.is_frequent(codes)
            pairs = keys_of(codes, codes[before]).view(np.int64)
            found, values = look_up(*pair_values, pairs)
            values = values + unknown + np.where(often, word_values[np.where(often, codes, 0)], 0)
            ends = np.array([0, len(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number % (1 << bits)], pa.int32()), pa.array([_TEXTS], pa.int32()), pa.array([number]),
                 _lists(ids, ends), _lists(pa.array(np.bincount(owner, minlength=len(ids))), ends),
                 _lists(pa.array(-np.bincount(owner, values, len(ids)).astype(np.float32)), ends)], names=_NAMES)
            wanted = np.concatenate([pairs[~found], keys_of(codes[~often]).view(np.int64)])
            places = np.concatenate([owner[~found], owner[~often]])
            order = np.lexsort((wanted, places, shard_of(wanted)))
            wanted, places = wanted[order], places[order]
            new = np.ones(len(wanted), bool)
            new[1:] = (np.diff(wanted) != 0) | (np.diff(places) != 0)
            once = np.flatnonzero(new)
            times = np.diff(np.append(once, len(wanted))).astype(np.float32)
            yield _by_shard(shard_of(wanted[once]), _WANTED, number, [places[once], wanted[once], times])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, before = batch.column("word").to_numpy(), batch.column("before")
            single = before.is_null().to_numpy(zero_copy_only=False)
            keys = np.where(single, keys_of(word), keys_of(word, before.fill_null(0).to_numpy())).view(np.int64)
            order = np.argsort(shard_of(keys), kind="stable")
            yield _by_shard(shard_of(keys[order]), _MODEL, 0, [
                np.zeros(len(order), np.int64), keys[order], batch.column("value").to_numpy()[order]])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, keys, values = None, [], None, None
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            shard, kind = row.column("shard")[0].as_py(), row.column("kind")[0].as_py()
            if shard != current:
                current, parts, keys = shard, [], None
            if kind == _TEXTS:
                yield row
                continue
            places, asked, numbers = (row.column(c).flatten().to_numpy() for c in ("docs", "keys", "numbers"))
            if kind == _MODEL:
                parts.append((asked, numbers))
                continue
            if keys is None:
                keys, values = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in (0, 1))
                order = np.argsort(keys)
                keys, values, parts = keys[order], values[order], []
            found, value = look_up(keys, values, asked)
            sums = np.bincount(places[found], (value * numbers)[found])
            known = np.flatnonzero(sums)
            yield _by_shard(np.full(len(known), shard), _WANTED, row.column("batch")[0].as_py(), [
                known, np.zeros(len(known), np.int64), -sums[known].astype(np.float32)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = words = costs = None
        done = lambda: pa.RecordBatch.from_arrays([ids, words, pa.array(costs)], names=[key, "words", "cost"])
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            places, numbers = row.column("docs").flatten(), row.column("numbers").flatten().to_numpy()
            if row.column("kind")[0].as_py() == _TEXTS:
                if ids is not None:
                    yield done()
                ids, words, costs = places, row.column("keys").flatten(), numbers.astype(float)
            else:
                costs[places.to_numpy()] += numbers
        if ids is not None:
            yield done()

    asked = docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(ask, _BLOCK)
    stored = model.values.mapInArrow(pack, _BLOCK)
    answers = stored.union(asked).repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(answer, _BLOCK)
    return (answers.repartition("batch").sortWithinPartitions("batch", "kind")
            .mapInArrow(add_up, f"`{key}` long, words long, cost double")
            .groupBy(key).agg(F.sum("words").alias("words"), F.sum("cost").alias("cost")))


def language_limits(scored: DataFrame, quantile: float, lang: str = "lang") -> DataFrame:
    """``limit`` for each language: the perplexity below which this share of
    its texts lie."""
    return scored.groupBy(lang).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
