"""Words of many texts at once, as numpy arrays.

Operators that compare texts by their words work on 64-bit word hashes.
``batch_words`` finds and hashes all words of an Arrow string array with a
fixed number of array operations, so its cost is a few nanoseconds a byte
and no Python object is made per word.

``add_text_columns`` runs such a function over a DataFrame in slices of
bounded size, whatever the size of the Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from quotelake.llm.shipping import ship_package

#: Bytes of text handled at a time; one longer text is handled on its own.
#: Arrays over them take up to a hundred times as much memory, and are several
#: times faster while they fit the processor's cache.
SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: All bytes unchanged.
AS_WRITTEN = _BYTES.astype(np.uint8)
#: Bytes between words that are runs of anything but ASCII white space.
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes between words that are runs of letters, digits and non-ASCII text.
NOT_ALPHANUMERIC = ~((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
                     | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)))

_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; grows by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.ones(1, np.uint64)
        while len(table) < size:
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """All words of a batch: document ``d`` has words first[d]:first[d + 1]."""
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefix_sums: np.ndarray

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of the batch."""
        inverse = _power_table(_BASE_INVERSE, len(self.prefix_sums))
        return mix((self.prefix_sums[ends] - self.prefix_sums[starts]) * inverse[starts]
                   + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends in
    them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def batch_words(texts: pa.Array, between: np.ndarray = SPACES, letters: np.ndarray = LOWER) -> Words:
    """Words of every text with A-Z lower-cased, or as the table ``letters``
    maps bytes; ``between`` marks the byte values that separate words."""
    data, offsets = text_bytes(texts)
    data = letters[data]
    gap = between[data]
    before, after = np.ones(len(gap), bool), np.ones(len(gap), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    words = Words(np.zeros(0, np.uint64), np.searchsorted(starts, offsets), starts, ends, sums)
    words.hashes = words.span_hashes(starts, ends)
    return words


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive items, one per start; runs
    that cross a document's end are the caller's to leave out."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _GRAM_BASE + hashes[i:i + count]
    return mix(total)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with at most ``limit`` bytes of text."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def add_text_columns(docs: DataFrame, text: str, fields: list[StructField],
                     compute: Callable[[pa.Array], list], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from its text, without a shuffle.

    ``compute`` gets the texts of a slice and returns one Arrow-compatible
    column per field.  ``keep`` names the input columns to carry along (all
    by default); one that has the name of a new column is replaced.
    """
    ship_package(docs.sparkSession)
    new = {f.name for f in fields}
    kept = [f for f in docs.schema if f.name not in new and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                made = [c if isinstance(c, pa.Array) else pa.array(c, type=t)
                        for c, t in zip(compute(piece.column(text)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in names), *made],
                                                 names=[*names, *(f.name for f in fields)])

    needed = dict.fromkeys([*names, text])
    return docs.select(*needed).mapInArrow(run, StructType([*kept, *fields]))
