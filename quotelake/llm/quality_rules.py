"""A readable quality filter: ordered rules learned from labelled documents.

Every text is described by a few counts and shares (``STATISTICS``).  A
decision list is learned from labelled ones by sequential covering: grow a
conjunction of thresholds that singles out bad texts, prune it on rows it was
not grown on, set aside the texts that it covers, and go on until no rule is
good enough.  The list becomes one Spark expression, ``CASE WHEN`` rule by
rule, so that it can be read, stored and run without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from quotelake.llm.words import AS_WRITTEN, SPACES, add_text_columns, batch_words, gram_hashes, mix, text_bytes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["chars_per_word", "symbols_per_word", "marks_per_word", "capital_share", "distinct_share",
          "repeat_share", "dup_line_share"]
STATISTICS = COUNTS + SHARES

#: Characters that prose rarely holds.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Punctuation that prose does hold.
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
CAPITALS = np.isin(np.arange(256), list(range(0x41, 0x5B)))
LINE_BREAK = np.arange(256) == 0x0A
#: Bytes that go on with a character begun before.
CONTINUED = (np.arange(256) & 0xC0) == 0x80

#: Labelled documents that rules are learned from at most (about; chosen by hash).
TRAINING_ROWS = 20_000
#: Share of the texts a rule covers that must be bad, on rows it was not grown on.
LEAST_PRECISION = 0.9
#: Bad texts that a rule must cover there.
LEAST_COVERED = 3
MOST_CONDITIONS = 4


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal a later one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    before[order[:-1][same]] = True
    return again, before


def _within(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Keys that are equal for equal hashes of one document only."""
    return mix(hashes + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """One array for each of ``STATISTICS``.  Words are runs of anything but
    ASCII white space, with case kept; all shares of a text without words are 0."""
    data, offsets = text_bytes(texts)
    words = batch_words(texts, SPACES, AS_WRITTEN)
    document, n = words.document_of_word(), len(texts)

    def total(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def among(owners: np.ndarray, marked: np.ndarray) -> np.ndarray:
        return np.bincount(owners[marked], minlength=n)

    n_words = np.diff(words.first)
    word_chars = total(~SPACES[data] & ~CONTINUED[data])
    n_symbols = total(SYMBOLS[data])

    lines = batch_words(texts, LINE_BREAK, AS_WRITTEN)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owner = lines.document_of_word()[filled]
    line_again, _ = _repeated(_within(lines.hashes[filled], line_owner))
    n_dup_lines = among(line_owner, line_again)

    covered = np.zeros(len(document), bool)
    if len(document) > 2:
        start = np.flatnonzero(document[2:] == document[:-2])
        again, before = _repeated(_within(gram_hashes(words.hashes, 3)[start], document[start]))
        found = start[again | before]
        for step in range(3):
            covered[found + step] = True
    n_repeat_words = among(document, covered)
    word_again, _ = _repeated(_within(words.hashes, document))

    per_word = np.maximum(n_words, 1)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
            word_chars / per_word, n_symbols / per_word, total(MARKS[data]) / per_word,
            total(CAPITALS[data]) / np.maximum(word_chars, 1), among(document, ~word_again) / per_word,
            n_repeat_words / per_word, n_dup_lines / np.maximum(among(line_owner, np.ones(len(line_owner), bool)), 1)]


def add_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``STATISTICS`` of whole texts, without a shuffle; a null
    text counts as empty.  An input column with the name of a statistic is
    replaced."""
    fields = [StructField(name, LongType() if name in COUNTS else DoubleType()) for name in STATISTICS]
    return add_text_columns(docs, text, fields, text_statistics, keep)


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.statistic].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:g}"


@dataclass(frozen=True)
class Rule:
    """Texts for which all thresholds hold are bad."""
    thresholds: tuple[Threshold, ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        covered = np.ones(len(rows), bool)
        for threshold in self.thresholds:
            covered &= threshold.holds(rows)
        return covered

    def column(self) -> Column:
        column = F.lit(True)
        for threshold in self.thresholds:
            column = column & threshold.column()
        return column

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def _best_threshold(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the largest information gain for the bad texts, of
    all cuts between two neighbouring values."""
    best, chosen = 0.0, None
    prior = np.log2(bad.mean())
    for name in STATISTICS:
        values = rows[name].to_numpy()
        order = np.argsort(values, kind="stable")
        values, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            found = hits[-1] - hits[cuts] if above else hits[cuts]
            size = len(values) - 1 - cuts if above else cuts + 1
            gain = found * (np.log2(np.maximum(found, 1e-9) / size) - prior)
            if len(gain) and gain.max() > best + 1e-9:
                at = cuts[gain.argmax()]
                best, chosen = gain.max(), Threshold(name, above, float((values[at] + values[at + 1]) / 2))
    return best, chosen


def grow_rule(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Adds the most telling threshold until only bad texts are covered."""
    thresholds: list[Threshold] = []
    while len(thresholds) < MOST_CONDITIONS and bad.any() and not bad.all():
        _, threshold = _best_threshold(rows, bad)
        if threshold is None:
            break
        thresholds.append(threshold)
        covered = threshold.holds(rows)
        rows, bad = rows[covered], bad[covered]
    return Rule(tuple(thresholds))


def prune_rule(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of the rule that tells bad texts from good ones best on
    other rows, with its precision and the bad texts it covers there."""
    best = (-1.0, 0.0, 0, Rule(()))
    for length in range(1, len(rule.thresholds) + 1):
        short = Rule(rule.thresholds[:length])
        covered = short.covers(rows)
        hits, size = int(bad[covered].sum()), int(covered.sum())
        worth = (2 * hits - size) / (size + 1)
        if worth > best[0]:
            best = (worth, hits / max(size, 1), hits, short)
    return best[3], best[1], best[2]


def learn_rules(rows: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Sequential covering over ``STATISTICS`` of labelled texts.  Every third
    row is kept for pruning.  Without bad or without good texts, no rule."""
    rules: list[Rule] = []
    held = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while bad[left & ~held].any() and not bad[left & ~held].all():
        grown = grow_rule(rows[left & ~held], bad[left & ~held])
        rule, precision, hits = prune_rule(grown, rows[left & held], bad[left & held])
        if not rule.thresholds or precision < LEAST_PRECISION or hits < LEAST_COVERED:
            break
        rules.append(rule)
        left &= ~rule.covers(rows)
    return rules


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learns from ``docs`` (doc_id, text) joined with ``labels`` (doc_id,
    quality: 1 good, 0 bad).

    About ``max_rows`` labelled documents are used, chosen by a hash of their
    id; only their statistics come to the driver.  Rows without id or label are
    left out; of several labels of one id, the highest counts.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("_quality"))
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    rows = docs.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id")
    table = add_statistics(rows, keep=["doc_id", "_quality"]).toPandas()
    table = table.sort_values(["doc_id", *STATISTICS], ignore_index=True)
    return learn_rules(table, table["_quality"].to_numpy() == 0)


def rule_number(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a text, from 1; null if none
    does.  Expects ``STATISTICS`` as columns."""
    column = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        column = F.when(rules[number - 1].column(), F.lit(number)).otherwise(column)
    return column
