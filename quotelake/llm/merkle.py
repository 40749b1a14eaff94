r"""Merkle fingerprints of texts, from built-in column functions alone.

A text is a tree: sections are parted by empty lines, paragraphs by line
breaks, and a paragraph is cut into pieces of up to ``PIECE_WORDS`` words.
A piece's hash covers its characters, white space included; a paragraph's
covers its pieces, a section's its paragraphs, and the root all sections.
Equal roots mean equal texts.  Where roots differ, the branches that differ
lead to the edited places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_WORDS = 6
_PIECES = rf"(?:\S++\s*+|\s++){{1,{PIECE_WORDS}}}"


def tree(text: Column) -> Column:
    """Piece hashes by section and paragraph; a null text is empty."""
    pieces = lambda paragraph: F.transform(
        F.regexp_extract_all(paragraph, F.lit(_PIECES), F.lit(0)), lambda piece: F.xxhash64(piece))
    paragraphs = lambda section: F.transform(F.split(section, "\n", -1), pieces)
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), paragraphs)


def branches(leaves: Column) -> Column:
    """``hash`` of every section and, below it, of its ``paragraphs``."""
    paragraphs = lambda section: F.transform(section, lambda pieces: F.xxhash64(pieces, F.size(pieces)))
    return F.transform(leaves, lambda section: F.struct(
        F.xxhash64(paragraphs(section), F.size(section)).alias("hash"), paragraphs(section).alias("paragraphs")))


def fingerprint(leaves: Column) -> Column:
    """The root, as 64 hexadecimal digits."""
    section = lambda s: F.array_join(F.transform(s, lambda p: F.array_join(p.cast("array<string>"), ",")), ";")
    return F.sha2(F.array_join(F.transform(leaves, section), "|"), 256)


def likeness(one: Column, other: Column) -> Column:
    """Share of different pieces that two trees have in common, from 0 to 1:
    twice the common ones by the sum of both.  Two empty texts are alike."""
    a, b = (F.array_distinct(F.flatten(F.flatten(t))) for t in (one, other))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the sections and paragraphs of ``other`` that
    ``one`` does not have at the same place; equal sections are skipped
    without a look at their paragraphs."""
    def compare(section: Column, i: Column) -> Column:
        before = F.get(one, i)
        return F.when(section["hash"].eqNullSafe(before["hash"]), F.array().cast("array<struct<section:int,paragraph:int>>")) \
            .otherwise(F.filter(F.transform(section["paragraphs"], lambda p, j: F.when(
                ~p.eqNullSafe(F.get(before["paragraphs"], j)),
                F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull()))
    return F.flatten(F.transform(other, compare))


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``fingerprint`` and the ``branches`` below it."""
    return (docs.withColumn("_leaves", tree(F.col(text)))
            .withColumns({"fingerprint": fingerprint(F.col("_leaves")), "branches": branches(F.col("_leaves"))})
            .drop("_leaves"))
