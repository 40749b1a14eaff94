"""Passages that documents share, found through compact windows.

Under a hash function, the smallest of its word n-grams stands for a passage.
All passages of one length that have the same smallest n-gram form one
compact window: a node of the text's Cartesian tree that spans at least this
length.  The windows of several hash functions are intersected, and each
intersection is one row: passages in it have the same smallest n-gram under
all of them.  Nearly equal passages do so too in some of the ``BANDS``.

Rows that agree form a group.  Its members are compared with the earliest
document in it: both texts are laid side by side, to find exactly which words
they share.  Members that share less than a passage may share more with each
other.  They are grouped anew by the first words, to the right and to the left,
at which they part from the earliest document: two that have a passage in
common part from it together on one side at least.  Documents that share no
more than a line fall apart at once, so the work is linear in their number.

Texts with the same words throughout are found first, by one hash of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.shipping import ship_package
from quotelake.llm.words import batch_words, gram_hashes, mix, slices, text_bytes
from quotelake.sources.workspace import Workspace

#: Shortest passage, in words; n-gram size; share of n-grams that must agree.
PASSAGE_WORDS, GRAM_WORDS, SIMILARITY = 50, 5, 0.8
#: Hash functions of each band; passages of the least similarity agree in both
#: of a band with probability 0.64, and in some band with 0.994.
BANDS = tuple((i, i + 1) for i in range(1, 11, 2))
#: Words by which two parts of a passage may be shifted against each other.
REACH = PASSAGE_WORDS // 2
#: Words after which texts that part from another one are still alike, if they
#: have a passage in common.
PARTING_WORDS = 3
#: Windows that a task gathers before it sends them on, in one block for each
#: shard; shards for each partition of a shuffle.
WINDOWS_AT_ONCE, SHARDS_PER_PARTITION = 1 << 20, 16
_GRAMS = PASSAGE_WORDS - GRAM_WORDS + 1


def _smallest(values: np.ndarray) -> np.ndarray:
    """The minimum of every ``_GRAMS`` consecutive values."""
    width = 1
    while 2 * width <= _GRAMS:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = _GRAMS - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def compact_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, text and anchor of all windows; the anchor is the number of
    the word at which the first function's smallest n-gram begins."""
    words = batch_words(texts)
    document = words.document_of_word()
    count = len(document) - PASSAGE_WORDS + 1
    none = np.zeros(0, np.int64)
    if count < 1:
        return none.view(np.uint64), none, none
    starts = np.flatnonzero(document[:count] == document[PASSAGE_WORDS - 1:])
    grams = gram_hashes(words.hashes, GRAM_WORDS)
    signatures, owners, anchors = [], [], []
    for band in BANDS:
        hashed = [mix(grams ^ mix(np.full(1, seed, np.uint64))) for seed in band]
        least = [_smallest(h)[starts] for h in hashed]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = np.any([v[1:] != v[:-1] for v in least], axis=0) | (document[starts[1:]] != document[starts[:-1]])
        first = starts[fresh]
        signature = np.full(len(first), band[0], np.uint64)
        for value in least:
            signature = mix(signature + value[fresh])
        signatures.append(signature)
        owners.append(document[first])
        inside = np.lib.stride_tricks.sliding_window_view(hashed[0], _GRAMS)
        at = np.concatenate([np.argmin(inside[part], axis=1) for part in np.array_split(first, len(first) // 4096 + 1)])
        anchors.append(first + at - words.first[document[first]])
    return np.concatenate(signatures), np.concatenate(owners), np.concatenate(anchors)


def _equal_stretches(one: np.ndarray, other: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """Rows (start, stop, shift) of the n-grams of ``one`` that ``other`` has,
    each in the longest equal stretch it is part of, in order."""
    longest, shift_of = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
    for shift in shifts:
        low, high = max(0, shift), min(len(one), len(other) + shift)
        if high <= low:
            continue
        at = low + np.flatnonzero(one[low:high] == other[low - shift:high - shift])
        if len(at):
            edges = np.concatenate([[0], np.flatnonzero(np.diff(at) > 1) + 1, [len(at)]])
            sizes = np.repeat(np.diff(edges), np.diff(edges))
            better = sizes > longest[at]
            longest[at[better]], shift_of[at[better]] = sizes[better], shift
    at = np.flatnonzero(longest)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(shift_of[at]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return np.stack([at[first], at[last] + 1, shift_of[at[first]]], axis=1) if len(at) else np.zeros((0, 3), np.int64)


def _beyond_edit(one: np.ndarray, other: np.ndarray) -> int:
    """Words at the start of ``one`` up to the end of a run, too short for an
    n-gram, that follows one changed, added or missing word."""
    reached = 0
    for skip, skip_other in ((1, 1), (1, 0), (0, 1)):
        a, b = one[skip:skip + GRAM_WORDS - 1], other[skip_other:skip_other + GRAM_WORDS - 1]
        size = min(len(a), len(b))
        run = int(np.argmin(np.append(a[:size] == b[:size], False)))
        reached = max(reached, skip + run if run else 0)
    return reached


def shared_words(one: np.ndarray, other: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (start, stop, start in the other) of ``one`` that ``other`` has
    about ``shifts`` words earlier.

    Equal stretches are joined if no more words lie between them than the
    shorter one has, and the n-grams of the whole are similar enough; only
    then must it have ``PASSAGE_WORDS``.
    """
    if min(len(one), len(other)) < GRAM_WORDS:
        return []
    grams, others = gram_hashes(one, GRAM_WORDS), gram_hashes(other, GRAM_WORDS)
    n_common = np.count_nonzero(np.isin(grams, others))
    if n_common < SIMILARITY * (_GRAMS - 1):
        return []
    spans = []
    shifts = np.unique(shifts)
    for near in np.split(shifts, np.flatnonzero(np.diff(shifts) > REACH) + 1):
        stretches = _equal_stretches(grams, others, near)
        if np.sum(stretches[:, 1] - stretches[:, 0]) < n_common:
            stretches = _equal_stretches(grams, others, range(near[0] - REACH, near[-1] + REACH + 1))
        start, stop, shift = stretches.T
        size = stop - start + GRAM_WORDS - 1
        between = start[1:] - stop[:-1] - GRAM_WORDS + 1
        between_other = between - np.diff(shift)
        joined = (np.maximum(between, between_other) <= np.minimum(size[1:], size[:-1])) & (between_other > -GRAM_WORDS)
        found: list[tuple[int, int, int]] = []
        for part in np.split(np.arange(len(start)), np.flatnonzero(~joined) + 1):
            if not len(part):
                continue
            # similar from i to j if the equal n-grams up to j outweigh those before i
            equal = np.cumsum(stop[part] - start[part])
            weight = SIMILARITY / (1 + SIMILARITY)
            upto = equal - weight * (2 * stop[part] - shift[part])
            before = equal - (stop[part] - start[part]) - weight * (2 * start[part] - shift[part])
            best = np.maximum.accumulate(upto[::-1])[::-1]
            furthest = np.searchsorted(-best, -before + 1e-6, side="right") - 1
            for i, j in zip(part, part[furthest]):
                low, high, there = int(start[i]), int(stop[j]) + GRAM_WORDS - 1, int(start[i] - shift[i])
                if high - low < PASSAGE_WORDS:
                    high += _beyond_edit(one[high:], other[high - shift[j]:])
                    more = _beyond_edit(one[:low][::-1], other[:there][::-1])
                    low, there = low - more, max(0, there - more)
                if high - low < PASSAGE_WORDS:
                    continue
                if found and low < found[-1][1]:
                    found[-1] = (found[-1][0], max(high, found[-1][1]), found[-1][2])
                else:
                    found.append((low, high, there))
        spans += found
    return spans


def partings(one: np.ndarray, other: np.ndarray, groups: np.ndarray, anchors: np.ndarray,
             others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``one`` parts from ``other``, laid with each anchor on the other's:
    the rows that do so within a passage's length, and a new group for each,
    which also depends on the next words of ``one`` there and on the old group.

    Two texts with a passage in common have ``PARTING_WORDS`` more words in
    common on one side, unless ``other`` has nearly all of the passage; then
    the next word alone makes a second group.
    """
    rows, made = [], []
    for shift in np.unique(anchors - others):
        low, high = max(0, shift), min(len(one), len(other) + shift)
        apart = np.concatenate([[low - 1], low + np.flatnonzero(one[low:high] != other[low - shift:high - shift]), [high]])
        at = np.flatnonzero(anchors - others == shift)
        after = np.clip(np.searchsorted(apart, anchors[at]), 1, len(apart) - 1)
        nearly = apart[after] - apart[after - 1] - 1 > PASSAGE_WORDS - 2 * PARTING_WORDS + 1
        for place, side in ((apart[after], 1), (apart[after - 1], -1)):
            away = place - anchors[at]
            step = away.astype(np.uint64)
            for count in range(1, PARTING_WORDS + 1):
                end = place + side * (count - 1)
                inside = (end >= 0) & (end < len(one)) & (np.abs(away) < PASSAGE_WORDS) & (away != 0)
                step = mix(step + one[np.clip(end, 0, len(one) - 1)])
                if count in (1, PARTING_WORDS):
                    chosen = inside & (nearly | (count > 1))
                    rows.append(at[chosen])
                    made.append(mix(groups[at[chosen]].view(np.uint64) + step[chosen]).view(np.int64))
    return np.concatenate(rows), np.concatenate(made)


def _same_words(texts: DataFrame, space: Workspace) -> DataFrame:
    """Documents whose words are, from first to last, those of an earlier one:
    ``id``, ``first_id`` and the number of words, at least a passage's.  Ids
    of several such texts are left out."""
    id_type = texts.schema["id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in slices(batch, "text")):
            words = batch_words(piece.column("text"))
            owner, sizes = words.document_of_word(), np.diff(words.first)
            placed = mix(words.hashes + mix((np.arange(len(owner)) - words.first[owner]).astype(np.uint64)))
            sums = np.append(np.uint64(0), np.cumsum(placed, dtype=np.uint64))
            long = np.flatnonzero(sizes >= PASSAGE_WORDS)
            total = sums[words.first[long + 1]] - sums[words.first[long]]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(long)), pa.array(total.view(np.int64)), pa.array(sizes[long])],
                names=["id", "digest", "size"])

    whole = space.persist(texts.mapInArrow(digest, f"id {id_type}, digest long, size long"), "digests")
    first = whole.groupBy("digest", "size").agg(F.min("id").alias("first_id"), F.max("id").alias("last")).where("first_id < last")
    single = whole.groupBy("id").count().where("count = 1").select("id")
    return space.persist(whole.join(first, ["digest", "size"]).where("first_id < id").join(single, "id", "left_semi")
                         .select("id", "first_id", "size"), "same-words")


def _windows(texts: DataFrame) -> DataFrame:
    """``shard``, ``group`` (the signature), ``id`` and ``anchor`` of all compact
    windows, partitioned by shard.  They are sent in blocks, which take about
    half the space of single rows."""
    id_type = texts.schema["id"].dataType.simpleString()
    shards = np.uint64(SHARDS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def blocks(held: list[tuple[np.ndarray, pa.Array, np.ndarray]]) -> pa.RecordBatch:
        signature, anchor = (np.concatenate([part[i] for part in held]) for i in (0, 2))
        shard = (signature % shards).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        found, starts = np.unique(shard[order], return_index=True)
        cuts, order_of = pa.array(np.append(starts, len(order)), pa.int32()), pa.array(order)
        columns = [pa.array(signature.view(np.int64)), pa.chunked_array([part[1] for part in held]).combine_chunks(),
                   pa.array(anchor.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(found), *[pa.ListArray.from_arrays(cuts, c.take(order_of)) for c in columns]],
            names=["shard", "group", "id", "anchor"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in (p for batch in batches for p in slices(batch, "text")):
            signature, owner, anchor = compact_windows(piece.column("text"))
            if len(signature):
                held.append((signature, piece.column("id").take(pa.array(owner)), anchor))
                size += len(signature)
            if size >= WINDOWS_AT_ONCE:
                yield blocks(held)
                held, size = [], 0
        if held:
            yield blocks(held)

    sent = texts.mapInArrow(sign, f"shard int, group array<long>, id array<{id_type}>, anchor array<int>")
    return sent.repartition("shard").select("shard", F.inline(F.arrays_zip("group", "id", "anchor"))).withColumn("found", F.lit(False))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``PASSAGE_WORDS`` words that an earlier document
    (by key) has too: ``doc_id``, ``start`` and ``stop`` (word numbers),
    ``first_id`` and ``first_start``.

    Words are runs of anything but white space, A-Z lower-cased.  The
    earliest document that has a passage is not reported for it.  Documents
    without key or text have no passages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    id_type = texts.schema["id"].dataType.simpleString()
    space = Workspace.create(spark, "passages")
    same = _same_words(texts, space)
    texts = texts.join(same.select("id"), "id", "left_anti")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shared spans, and after them the new groups of the pair's windows."""
        for piece in (p for batch in batches for p in slices(batch, "text")):
            one, other = batch_words(piece.column("text")), batch_words(piece.column("other"))
            spans, parted = [np.zeros((0, 4), np.int64)], [np.zeros((0, 4), np.int64)]
            for i, windows in enumerate(piece.column("windows")):
                a, b = (w.hashes[w.first[i]:w.first[i + 1]] for w in (one, other))
                groups, anchors, others, found = (c.to_numpy(zero_copy_only=False) for c in windows.values.flatten())
                anchors, others = anchors.astype(np.int64), others.astype(np.int64)
                shared = np.array(shared_words(a, b, anchors - others), np.int64).reshape(-1, 3)
                spans.append(np.insert(shared, 0, i, axis=1))
                for start, stop, _ in shared:
                    found = found | (start <= anchors) & (anchors < stop)
                rows, made = partings(a, b, groups, anchors, others)
                parted.append(np.stack([np.full(len(rows), i), made, anchors[rows], found[rows]], axis=1))
            (at, start, stop, there), (owner, group, anchor, found) = np.concatenate(spans).T, np.concatenate(parted).T
            none = lambda rows, kind: pa.nulls(len(rows), kind)
            ids, first_ids = piece.column("id"), piece.column("first_id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at)), pa.array(start), pa.array(stop), first_ids.take(pa.array(at)), pa.array(there),
                 none(at, pa.int64()), none(at, pa.int32()), none(at, pa.bool_())], names=names)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), *[none(owner, pa.int64())] * 2, none(owner, first_ids.type), none(owner, pa.int64()),
                 pa.array(group), pa.array(anchor.astype(np.int32)), pa.array(found.astype(bool))], names=names)

    names = ["doc_id", "start", "stop", "first_id", "first_start", "group", "anchor", "found"]
    compared = (f"doc_id {id_type}, start long, stop long, first_id {id_type}, first_start long, "
                "group long, anchor int, found boolean")
    members, group = _windows(texts), Window.partitionBy("shard", "group")
    results = [same.select(F.col("id").alias("doc_id"), F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"),
                           "first_id", F.lit(0).cast("long").alias("first_start"))]
    while True:
        # a found member needs no other document, but those still open may need it
        pairs = space.persist(
            members.withColumns({"first": F.min(F.struct("id", "anchor")).over(group),
                                 "open": F.max(F.when(~F.col("found"), F.col("id"))).over(group)})
            .where("first.id < open AND first.id < id")
            .groupBy("id", F.col("first.id").alias("first_id"))
            .agg(F.collect_list(F.struct("group", "anchor", F.col("first.anchor").alias("other"), "found")).alias("windows")),
            f"pairs-{len(results)}")
        if pairs.isEmpty():
            return reduce(DataFrame.union, results).distinct()
        others = (texts.join(pairs.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
                  .select(F.col("id").alias("first_id"), F.col("text").alias("other")))
        both = pairs.join(texts, "id").join(others, "first_id").select("id", "first_id", "windows", "text", "other")
        outcome = space.persist(both.mapInArrow(compare, compared), f"compared-{len(results)}")
        results.append(outcome.where("group IS NULL").select(*names[:5]))
        members = outcome.where("group IS NOT NULL").select("group", F.col("doc_id").alias("id"), "anchor", "found").distinct()
        group = Window.partitionBy("group")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of all documents but the first
    that has each; texts without any are returned as they are.  A document of
    which no word is left goes."""
    spans = repeated_passages(docs, key, text).groupBy(F.col("doc_id").alias("_key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_spans"))

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                spans = piece.column("_spans").to_pylist()
                texts = piece.column(text).to_pylist()
                if any(spans):
                    words = batch_words(piece.column(text))
                    data, offsets = text_bytes(piece.column(text))
                    for i, found in enumerate(spans):
                        kept, at = [], offsets[i]
                        for span in sorted(found or [], key=lambda s: (s["start"], s["stop"])):
                            first = words.first[i]
                            kept.append(data[at:max(at, words.starts[first + span["start"]])].tobytes())
                            at = max(at, words.ends[first + span["stop"] - 1])
                        if found:
                            texts[i] = b"".join([*kept, data[at:offsets[i + 1]].tobytes()]).decode()
                left = pa.array([not found or not text.isspace() and text != "" for found, text in zip(spans, texts)])
                columns = [pa.array(texts, f.type) if f.name == text else c
                           for f, c in zip(piece.schema, piece.columns) if f.name != "_spans"]
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(left)

    return docs.join(spans, F.col(key) == F.col("_key"), "left").drop("_key").mapInArrow(cut, docs.schema)
