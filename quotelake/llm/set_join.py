"""Exact joins of documents by the Jaccard similarity of their word n-grams.

Two sets of similar size and high similarity differ in few elements.  The
elements are dealt to more partitions than twice-spoilt ones can fill, so
the sets agree on all but one element in some partition; cut into three, it
has two parts on which they agree entirely.  So each set emits, for every
partition, a signature of each two of its three parts, and similar sets
share one for certain.  Sets are compared within bands of size; one emits
signatures for its own band and for the next.

Sets that share a signature are compared with the smallest id among them.
If that leaves a group in several components, its other members meet in
blocks of bounded size.  There a sketch of each set, one bit of parity for
every part of the hash range, tells how much two sets differ at least, and
only pairs that may still be similar are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from quotelake.llm.components import components
from quotelake.llm.shipping import ship_package
from quotelake.llm.words import SPACES, add_text_columns, batch_words, gram_hashes, mix, slices
from quotelake.sources.workspace import Workspace

#: Members of a group that meet the members of another block at a time.
BLOCK_SETS = 1000
SKETCH_WORDS = 16
#: Hash values that tell which texts a comparison may need; bounds what is broadcast.
NEEDED_VALUES = 1 << 20
_PARTS = 3


@dataclass(frozen=True)
class Similarity:
    """Word n-gram sets with Jaccard similarity of at least ``percent``."""
    words: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-gram hashes of all texts, the text each belongs to, and
        the sizes of the sets.  A text of fewer words is one n-gram; one
        without words has none."""
        found = batch_words(texts, SPACES)
        owner = found.document_of_word()
        grams = gram_hashes(found.hashes, self.words)
        whole = owner[:len(grams)] == owner[self.words - 1:self.words - 1 + len(grams)]
        hashes, owners = [grams[whole]], [owner[:len(grams)][whole]]
        counts = np.diff(found.first)
        for document in np.flatnonzero((counts > 0) & (counts < self.words)):
            start = found.first[document]
            hashes.append(gram_hashes(found.hashes[start:start + counts[document]], counts[document]))
            owners.append([document])
        hashes, owners = np.concatenate(hashes), np.concatenate(owners).astype(np.int64)
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[fresh], owners[fresh]
        return hashes, owners, np.bincount(owners, minlength=len(texts))

    def bands(self, largest: int) -> np.ndarray:
        """The smallest size of each band, up to some beyond ``largest``."""
        lows = [1]
        while len(lows) < 4 or lows[-4] <= largest:
            lows.append(lows[-1] * 100 // self.percent + 1)
        return np.array(lows)

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Most elements that only one of two similar sets up to ``size`` has."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Signatures of all sets, the text each belongs to, and whether they
        are those of its own band."""
        hashes, owners, sizes = self.sets(texts)
        lows = self.bands(int(sizes.max(initial=1)))
        own = np.searchsorted(lows, sizes, "right") - 1
        made, of, at_home = [], [], []
        for band in (own, own + 1):
            most = self.differences(lows[band + 1] - 1)
            spoilt = most // 2
            # the spare ones make up for partitions without elements
            partitions = np.where(spoilt > 0, spoilt + 2 + spoilt // 16, 1)
            first = np.concatenate([[0], np.cumsum(partitions * _PARTS)])
            place = ((hashes >> np.uint64(33)) % partitions[owners].astype(np.uint64)).astype(np.int64)
            part = ((hashes & np.uint64(0xFFFFFF)) % np.uint64(_PARTS)).astype(np.int64)
            cell = first[owners] + place * _PARTS + part
            order = np.argsort(cell, kind="stable")
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes[order]))])
            ends = np.searchsorted(cell[order], np.arange(first[-1] + 1))
            cells = (sums[ends[1:]] - sums[ends[:-1]]).reshape(-1, _PARTS)
            filled = (ends[1:] > ends[:-1]).reshape(-1, _PARTS)
            document = np.repeat(np.arange(len(texts)), partitions)
            number = np.arange(len(document)) - np.repeat(np.cumsum(partitions) - partitions, partitions)
            solid = np.bincount(document, weights=filled.sum(axis=1) > 1, minlength=len(texts))
            # with this many, similar sets agree on two parts that are not both empty
            enough = (solid > spoilt)[document]
            label = mix((band[document].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64) + np.uint64(1))
            # sets that may not differ at all are equal, and joined already
            present = ((sizes > 0) & (most > 0))[document]
            for left_out in range(_PARTS):
                rest = cells.sum(axis=1, dtype=np.uint64) - cells[:, left_out]
                emit = present & (filled.sum(axis=1) > filled[:, left_out]) | present & ~enough
                made.append(mix(rest + label * np.uint64(2 * left_out + 3))[emit])
                of.append(document[emit])
                at_home.append(np.full(emit.sum(), band is own))
        return np.concatenate(made), np.concatenate(of), np.concatenate(at_home)

    def similar(self, one: pa.Array, other: pa.Array) -> np.ndarray:
        """Whether the texts at each place have similar sets."""
        (a, row_a, size_a), (b, row_b, size_b) = self.sets(one), self.sets(other)
        spread = lambda h, row: mix(h + mix(row.astype(np.uint64)))
        common = np.bincount(row_a[np.isin(spread(a, row_a), spread(b, row_b))], minlength=len(one))
        return (common > 0) & (100 * common >= self.percent * (size_a + size_b - common))


def link_sets(docs: DataFrame, like: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_grams`` (the size of its set) and
    ``component``, the smallest key that links of similar sets lead to.

    Equal sets are joined first, so copies cost one row each.  A document
    without words is alone.  Rows that share a key count as one document in
    links.  A row without a key gets the component of texts equal to its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Workspace.create(spark, "set-join")

    def identity(texts: pa.Array) -> list:
        hashes, owners, sizes = like.sets(texts)
        total, other = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
        np.add.at(total, owners, mix(hashes))
        np.add.at(other, owners, mix(hashes + np.uint64(7)))
        bits = np.bincount(owners * 64 * SKETCH_WORDS + (mix(hashes + np.uint64(9)) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
                           minlength=len(texts) * 64 * SKETCH_WORDS) % 2
        sketches = np.packbits(bits.astype(bool).reshape(len(texts), -1), axis=1)
        return [sizes, total.view(np.int64), other.view(np.int64), [row.tobytes() for row in sketches]]

    known = space.persist(add_text_columns(
        docs, text, [*(StructField(n, LongType()) for n in ("n_grams", "set_a", "set_b")), StructField("sketch", BinaryType())],
        identity, keep=[key]), "sets")
    same = ["set_a", "set_b", "n_grams"]
    classes = space.persist(known.where("n_grams > 0").groupBy(*same).agg(F.min(key).alias("first")), "classes")
    copies = known.join(classes, same).where(F.col(key) != F.col("first")).select(key)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    different = texts.join(copies.withColumnRenamed(key, "id"), "id", "left_anti")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                signature, owner, own = like.signatures(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), piece.column("id").take(pa.array(owner)), pa.array(own)],
                    names=["signature", "id", "own"])

    id_type = docs.schema[key].dataType.simpleString()
    signed = different.where("id IS NOT NULL").mapInArrow(sign, f"signature long, id {id_type}, own boolean")
    group = Window.partitionBy("signature")
    # two sets of one band meet there; the next band's groups are for pairs across bands
    shared = space.persist(signed.withColumns({"leader": F.min("id").over(group), "_home": F.max("own").over(group)})
                           .where("id <> leader AND _home").select("signature", "leader", "id"), "shared")

    links = space.persist(_verified(shared.select("leader", "id").distinct(), texts, like), "links")
    sketches = known.select(F.col(key).alias("id"), "n_grams", "sketch")
    found = components(links, space, "components-0")
    # first the closest pairs, which join most groups, and then all that are left
    for step, closest in enumerate((True, False), start=1):
        left = space.persist(_open_groups(shared, found), f"open-{step}")
        if left.isEmpty():
            break
        pairs = space.persist(_pairs_in_blocks(left, sketches, like, id_type, closest).distinct(), f"pairs-{step}")
        links = links.union(space.persist(_verified(pairs, texts, like), f"links-{step}"))
        found = components(links, space, f"components-{step}")
    return (known.join(classes, same, "left").join(found, F.col("first") == F.col("node"), "left")
            .select(F.col(key), "n_grams", F.coalesce("component", "first", key).alias("component")))


def _verified(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (leader, id) whose texts have similar sets.  Of ``texts``, hardly
    more than those of the pairs are shuffled."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                kept = like.similar(piece.column("text"), piece.column("other"))
                yield piece.select(["leader", "id"]).filter(pa.array(kept))

    value = lambda: F.pmod(F.xxhash64("id"), F.lit(NEEDED_VALUES)).alias("value")
    needed = pairs.select(F.explode(F.array("leader", "id")).alias("id")).select(value()).distinct()
    texts = texts.select("*", value()).join(F.broadcast(needed), "value", "left_semi").drop("value")
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("leader"), F.col("text").alias("other")), "leader")
    return both.select("leader", "id", "text", "other").mapInArrow(compare, pairs.schema)


def _open_groups(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the groups whose members, but for the leader, which has met
    them all, are in several components.  Equal groups are returned once."""
    labelled = (shared.join(found, shared.id == found.node, "left")
                .select("signature", "id", F.coalesce("component", "id").alias("label")).distinct())
    unsettled = (labelled.groupBy("signature").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("members"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .where("low <> high").dropDuplicates(["who", "members"]).select("signature", "members"))
    return labelled.join(unsettled, "signature")


def _pairs_in_blocks(members: DataFrame, sketches: DataFrame, like: Similarity, id_type: str,
                     closest: bool) -> DataFrame:
    """Pairs of one group with different labels that may be similar; with
    ``closest``, for each set only the likeliest one of every label.

    A group is cut into blocks, and every two blocks meet in one task, whose
    memory does not depend on the group's size.
    """
    blocks = F.ceil(F.col("members") / BLOCK_SETS)
    placed = (members.join(sketches, "id").withColumn("mine", F.pmod(F.xxhash64("id"), blocks))
              .withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("signature", "id", "label", "n_grams", "sketch", "mine", F.least("mine", "theirs").alias("low"),
                      F.greatest("mine", "theirs").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.frombuffer(b"".join(group.sketch), np.uint64).reshape(-1, SKETCH_WORDS)
        ids, labels, mine, sizes = (group[c].to_numpy() for c in ("id", "label", "mine", "n_grams"))
        crossing = group.low.iloc[0] != group.high.iloc[0]
        found = []
        for i in range(1, len(ids)):
            apart = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1)
            may = ((apart * (100 + like.percent) <= (sizes[:i] + sizes[i]) * (100 - like.percent))
                   & (labels[:i] != labels[i]) & ((mine[:i] != mine[i]) | (not crossing)))
            others = np.flatnonzero(may)
            if closest and len(others):
                others = others[np.argsort(apart[others], kind="stable")]
                others = others[np.unique(labels[others], return_index=True)[1]]
            found += [(ids[i], ids[j]) for j in others]
        return pd.DataFrame(found, columns=["leader", "id"])

    return placed.groupBy("signature", "low", "high").applyInPandas(compare, f"leader {id_type}, id {id_type}")
