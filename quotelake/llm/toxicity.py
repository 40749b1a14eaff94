"""Toxicity scores from sparse logistic regression over hashed word features.

A document's features are its words, pairs of neighbouring words, pairs with
one word between them (skip-grams) and word beginnings, which cover the
inflections of a stem.  Features are hashed to ``1 << FEATURE_BITS`` weights.

The weights are learned by FTRL-proximal steps: every weight has its own
learning rate, which falls with the gradients it has seen, and an L1 term
keeps those that never matter at exactly zero.  What remains is small enough
to broadcast whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from quotelake.llm.words import NOT_ALPHANUMERIC, add_text_columns, batch_words, gram_hashes
from quotelake.llm.shipping import ship_package

FEATURE_BITS = 22
#: Lengths in bytes of the word beginnings that stand for stems.
STEM_BYTES = (5, 6, 8)
#: Labelled documents that training uses at most (about; chosen by hash).
TRAINING_ROWS = 20_000
EPOCHS = 4
LEARNING_RATE, SMOOTHING, L1 = 0.3, 1.0, 8.0


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text each belongs to, with
    repetitions."""
    words = batch_words(texts, NOT_ALPHANUMERIC)
    document = words.document_of_word()
    stems, stemmed = [], []
    for size in STEM_BYTES:
        long = words.ends - words.starts >= size
        stems.append(words.span_hashes(words.starts[long], words.starts[long] + size) + np.uint64(1))
        stemmed.append(document[long])
    pair = document[1:] == document[:-1]
    pairs = gram_hashes(words.hashes, 2)[pair]
    skip = document[2:] == document[:-2]
    skips = gram_hashes(words.hashes, 3)[:0]
    if len(document) > 2:
        skips = gram_hashes(np.stack([words.hashes[:-2], words.hashes[2:]], 1).ravel(), 2)[::2][skip] + np.uint64(2)
    hashes = np.concatenate([words.hashes, *stems, pairs, skips])
    owners = np.concatenate([document, *stemmed, document[1:][pair], document[2:][skip]])
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), owners


@dataclass
class ToxicityModel:
    """The weights that are not zero, and the intercept."""
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def ftrl(rows: Iterator[tuple[np.ndarray, int]]) -> ToxicityModel:
    """One pass of FTRL-proximal over (distinct features, label) rows for
    each epoch; the last feature number is the intercept's."""
    rows = list(rows)
    bias = 1 << FEATURE_BITS
    z, n, w = (np.zeros(bias + 1) for _ in range(3))
    for _ in range(EPOCHS):
        for features, label in rows:
            at = np.append(features, bias)
            slope = 1 / (1 + np.exp(-np.clip(w[at].sum(), -35, 35))) - label
            seen = n[at]
            grown = seen + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(seen)) / LEARNING_RATE * w[at]
            n[at] = grown
            limit = np.where(at == bias, 0, L1)
            pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - limit, 0)
            w[at] = -pull * LEARNING_RATE / (SMOOTHING + np.sqrt(grown))
    kept = np.flatnonzero(w[:bias])
    return ToxicityModel(kept, w[kept].astype(np.float32), float(w[bias]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) joined with ``labels`` (doc_id,
    toxic).

    Uses about ``max_rows`` labelled documents, chosen by a hash of their id;
    whole texts are turned into features by all tasks, and one task learns
    from the features.  Rows without id or label are left out.  Without any
    label the model scores every text 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("_toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    chosen = known.where(draw < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features_of(texts: pa.Array) -> list:
        features, owners = document_features(texts)
        each = np.unique(owners.astype(np.int64) << 32 | features)
        offsets = np.searchsorted(each, np.arange(len(texts) + 1) << 32).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, (each & 0xFFFFFFFF).astype(np.int32))]

    found = add_text_columns(rows, "text", [StructField("features", ArrayType(IntegerType()))],
                             features_of, keep=["doc_id", "_toxic"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[np.ndarray, int]]:
            for batch in batches:
                lists = batch.column("features")
                for i, label in enumerate(batch.column("_toxic").to_pylist()):
                    yield lists[i].values.to_numpy(), label
        model = ftrl(each())
        yield pa.RecordBatch.from_arrays([
            pa.array([*model.features.tolist(), -1], pa.int32()),
            pa.array([*model.weights.tolist(), model.intercept], pa.float64())], names=["feature", "weight"])

    weights = (found.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), F.hash("features"))
               .mapInArrow(learn, "feature int, weight double")).toPandas()
    kept = weights[weights.feature >= 0]
    return ToxicityModel(kept.feature.to_numpy(), kept.weight.to_numpy(np.float32),
                         float(weights.weight[weights.feature < 0].sum()))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score",
          keep: list[str] | None = None) -> DataFrame:
    """Adds the probability that a text is toxic.  A null, empty or wordless
    text gets the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    table: list[np.ndarray] = []

    def compute(texts: pa.Array) -> list:
        if not table:
            table.append(shared.value.dense())
        features, owners = document_features(texts)
        telling = np.flatnonzero(table[0][features])
        each = np.unique(owners[telling].astype(np.int64) << 32 | features[telling])
        sums = np.bincount(each >> 32, weights=table[0][each & 0xFFFFFFFF], minlength=len(texts))
        return [1 / (1 + np.exp(-np.clip(sums + shared.value.intercept, -35, 35)))]

    return add_text_columns(docs, text, [StructField(column, DoubleType())], compute, keep)
