"""How far the wording of the sources of a language lies apart.

The audit counts terms by language and source, turns counts into smoothed
shares of a billion, and compares the shares of every two sources of a
language over all kept terms.

Comparing goes row by row, as in Gustavson's sparse matrix product.  The
counts are stored term by term (the *index*: a term with the sources that have
it).  For one source, a dense accumulator holds one sum for each peer.  It
starts as if no source had any term, is corrected for the terms that either
side has, and each term of the source then scatters through the index into the
sums of the peers that share it.  So pairs of postings are never written out:
a block of terms yields one accumulator per source.

A block's memory is bounded by its number of postings, and an accumulator by
the number of sources in a language.  All arithmetic is on integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.shipping import ship_package
from quotelake.llm.words import LOWER, batch_words, mix, slices, text_bytes
from quotelake.sources.workspace import Workspace

_BYTES = np.arange(256)
#: Bytes between terms, which are runs of letters and non-ASCII text.
NOT_LETTERS = ~((_BYTES >= 0x80) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)))

#: A term is kept if this many documents of the language have it.
LEAST_DOCUMENTS = 3
#: Shares are counted in units of one billionth.
UNITS = 1_000_000_000
#: Terms reported for each source.
TOP_TERMS = 200
#: Rows that a task adds up before it passes them on.
TALLY_ROWS = 2_000_000
#: Postings that one task compares, about.
BLOCK_POSTINGS = 2_000_000
#: Postings looked up in the index at once.
GATHERED = 1 << 20


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    picked = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


@dataclass
class Tally:
    """Occurrences of terms by owner (a language and source), and the texts
    that have them; ``keys`` are hashes of both."""
    keys: np.ndarray
    owners: np.ndarray
    terms: pa.Array
    counts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, owner: np.ndarray) -> "Tally":
        """Counts some texts; ``owner`` has one number for each."""
        words, (data, _) = batch_words(texts, NOT_LETTERS), text_bytes(texts)
        text = words.document_of_word()
        spread = np.uint64(0x9E3779B97F4A7C15)
        _, first_in_text = np.unique(mix(words.hashes + text.astype(np.uint64) * spread), return_index=True)
        keys, first, group, counts = np.unique(mix(words.hashes + owner[text].astype(np.uint64) * spread),
                                               return_index=True, return_inverse=True, return_counts=True)
        return cls(keys, owner[text[first]], _spans(LOWER[data], words.starts[first], words.ends[first]), counts,
                   np.bincount(group[first_in_text], minlength=len(first)))

    @classmethod
    def sum(cls, parts: list["Tally"]) -> "Tally":
        joined = lambda name: np.concatenate([getattr(part, name) for part in parts])
        keys, first, group = np.unique(joined("keys"), return_index=True, return_inverse=True)
        counts, texts = np.zeros((2, len(keys)), np.int64)
        np.add.at(counts, group, joined("counts"))
        np.add.at(texts, group, joined("texts"))
        return cls(keys, joined("owners")[first], pa.concat_arrays([p.terms for p in parts]).take(pa.array(first)), counts, texts)


def _tallies(batches: Iterator[pa.RecordBatch], numbers: dict[tuple[str, str], int]) -> Iterator[Tally]:
    """Few large tallies of all texts.  ``numbers`` is filled with the owners."""
    parts: list[Tally] = []
    for batch in batches:
        for piece in slices(batch, "text"):
            lang, source = (piece.column(name).dictionary_encode() for name in ("lang", "source"))
            pairs, pair = np.unique(np.stack([lang.indices.to_numpy(), source.indices.to_numpy()]), axis=1, return_inverse=True)
            owners = [numbers.setdefault((lang.dictionary[i].as_py(), source.dictionary[j].as_py()), len(numbers))
                      for i, j in pairs.T.tolist()]
            parts.append(Tally.of(piece.column("text"), np.array(owners, np.int64)[pair.ravel()]))
            if sum(len(part.keys) for part in parts) > TALLY_ROWS:
                parts = [Tally.sum(parts)]
                if len(parts[0].keys) > TALLY_ROWS // 2:
                    yield parts.pop()
    if parts:
        yield Tally.sum(parts)


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with '' for an unknown language, source or text."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (documents that
    have the term) of whole texts, A-Z lower-cased; nulls count as ''.

    Tasks add up the counts of their own texts before the shuffle, so a busy
    source costs no more than a vocabulary for each task.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        for tally in _tallies(batches, numbers):
            lang, source = (pa.array(names).take(pa.array(tally.owners)) for names in zip(*numbers))
            yield pa.RecordBatch.from_arrays([lang, source, tally.terms, pa.array(tally.counts), pa.array(tally.texts)],
                                             names=["lang", "source", "term", "count", "docs"])

    found = named(docs).select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def term_index(counts: DataFrame) -> DataFrame:
    """The kept terms of every language, each with the sources that have it."""
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("postings"))
            .where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "postings"))


def numbered_sources(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Every source of a language with its number there (``peer``, from 0),
    its kept terms' occurrences plus the number of kept terms (``total``), the
    same of the language (``lang_total``), and ``n_terms``, the kept terms."""
    sizes = postings.groupBy("lang", "source").agg(F.sum("count").alias("occurrences"))
    terms = postings.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("count").alias("all"))
    known = named(docs).select("lang", "source").distinct()
    n_terms = F.coalesce("n_terms", F.lit(0))
    return known.join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").select(
        "lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("peer"),
        (F.coalesce("occurrences", F.lit(0)) + n_terms).alias("total"),
        (F.coalesce("all", F.lit(0)) + n_terms).alias("lang_total"), n_terms.alias("n_terms"))


def share_column(count: Column, total: Column) -> Column:
    """``count`` + 1 in ``total``, in billionths, rounded down, plus one."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * UNITS, total.cast("decimal(20,0)")) + 1


def distance_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As ``share_column``, by long division in steps of a thousand, which 64
    bits hold up to 9 * 10**15 occurrences."""
    share, rest = np.zeros(len(counts), np.int64), counts + 1
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_block(terms: np.ndarray, peers: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Iterator[np.ndarray]:
    """For each source in turn, its distances to all peers, added up over the
    terms of this block.  ``terms``, ``peers`` and ``counts`` are the block's
    postings, term by term; terms are numbered from 0."""
    n_terms = int(terms[-1]) + 1 if len(terms) else 0
    starts = np.searchsorted(terms, np.arange(n_terms + 1))
    q, absent = shares(counts, totals[peers]), shares(np.zeros_like(totals), totals)
    levels, level = np.unique(np.stack([peers, q]), axis=1, return_counts=True)
    by_source = np.argsort(peers, kind="stable")
    own = np.searchsorted(peers[by_source], np.arange(len(totals) + 1))
    for source, p0 in enumerate(absent):
        nothing = distance(p0, absent)
        sums = n_terms * nothing
        mine = by_source[own[source]:own[source + 1]]
        for p, times in zip(*np.unique(q[mine], return_counts=True)):
            sums += times * (distance(p, absent) - nothing)
        np.add.at(sums, levels[0], level * (distance(p0, levels[1]) - nothing[levels[0]]))
        sizes = starts[terms[mine] + 1] - starts[terms[mine]]
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(mine):
            gone = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, gone + GATHERED, side="right")))
            size = sizes[begin:stop]
            first = starts[terms[mine[begin:stop]]]
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            p, peer = np.repeat(q[mine[begin:stop]], size), peers[at]
            np.add.at(sums, peer, distance(p, q[at]) - distance(p, absent[peer]) - distance(p0, q[at]) + nothing[peer])
            begin = stop
        yield sums


def source_distances(index: DataFrame, sources: DataFrame, blocks: int) -> DataFrame:
    """``lang``, ``peer``, ``other`` and ``value``: the distance of every
    source to every peer in its language, itself included."""
    ship_package(index.sparkSession)
    number = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    flat = index.select("lang", "term", F.inline("postings")).join(
        sources.select("lang", "source", "peer"), ["lang", "source"])
    rows = flat.select("lang", number.alias("block"), "term", "peer", "count").unionByName(
        sources.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                       F.lit(None).cast("string").alias("term"), "peer", F.col("total").alias("count")))

    def compare(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(table)
        lang, term = parts[0].column("lang")[0], pa.chunked_array([b.column("term") for b in parts]).combine_chunks()
        peers, counts = (np.concatenate([b.column(c).to_numpy() for b in parts]) for c in ("peer", "count"))
        is_total = term.is_null().to_numpy(zero_copy_only=False)
        totals = np.zeros(is_total.sum(), np.int64)
        totals[peers[is_total]] = counts[is_total]
        codes = term.filter(pa.array(~is_total)).dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        found = compare_block(codes[order].astype(np.int64), peers[~is_total][order], counts[~is_total][order], totals)
        for source, sums in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(sums)), pa.array(np.full(len(sums), source), pa.int32()),
                 pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums)], names=["lang", "peer", "other", "value"])

    return (rows.groupBy("lang", "block").applyInArrow(compare, "lang string, peer int, other int, value long")
            .groupBy("lang", "peer", "other").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, space: Workspace) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the language by their distance,
    part ``term`` the terms that the source uses more than its language does,
    at most ``TOP_TERMS``.  Equal values rank by item.  ``docs`` has ``lang``,
    ``source`` and ``text``, nulls counting as ''; repeated rows are documents
    of their own.  A source without terms is compared as well, and one alone in
    its language has no rows of part ``pair``.
    """
    index = space.persist(term_index(term_counts(docs)), "term-index")
    flat = index.select("lang", "term", F.inline("postings"))
    sources = space.persist(numbered_sources(docs, flat), "sources")
    blocks = 1 + flat.count() // BLOCK_POSTINGS

    found = source_distances(index, sources, blocks).where("peer <> other")
    names = sources.select("lang", "peer", "source")
    pairs = (found.join(names, ["lang", "peer"])
             .join(names.select("lang", F.col("peer").alias("other"), F.col("source").alias("item")), ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    in_lang = index.select("lang", "term", F.inline("postings"),
                           F.aggregate("postings", F.lit(0).cast("long"), lambda n, p: n + p["count"]).alias("lang_count"))
    p = share_column(F.col("count"), F.col("total"))
    q = share_column(F.col("lang_count"), F.col("lang_total"))
    terms = (in_lang.join(sources, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    distance_column(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)))
