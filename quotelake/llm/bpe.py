"""Byte-pair encoding with forced boundaries, and decoding.

Reads a tokenizer description (JSON) of the kind that lower-cases text,
splits it into words by a pattern and merges byte symbols within a word,
marking the word's end.  A merge can only join two symbols if their touching
bytes stand side by side inside some vocabulary token.  Byte pairs that do
so nowhere are certain cuts: the pieces between them are encoded on their
own and their ids concatenated, which gives the ids of the whole word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from quotelake.llm.words import add_text_columns

#: Words after which a worker's cache starts anew, which bounds its memory.
CACHE_WORDS = 400_000
_NEVER = np.int64(1 << 40)
#: Texts of these characters only are split by a faster, equal pattern.
_LATIN = "a-zà-öø-ɏ"
_NOT_LATIN = re.compile(rf"[^\x00-\x7f{_LATIN}]")
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\t-\r {_LATIN}0-9]+")
#: The Unicode characters with the White_Space property.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value: itself if it
    is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts with one vocabulary, remembering the words it has met."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary: dict[str, int] = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if len({a + b for a, b in merges}) != len(merges):
            raise ValueError("a token that two merges make is not supported")
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols])
        self.last = np.array([vocabulary[s + end] for s in symbols])
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self.rank_of_pair = np.argsort(pairs)
        self.pairs = pairs[self.rank_of_pair]
        self.made = np.array([vocabulary[a + b] for a, b in merges])

        self.joined = np.zeros((256, 256), bool)
        value = {s: b for b, s in enumerate(symbols)}
        for token in vocabulary:
            held = [value[s] for s in token.removesuffix(end)]
            self.joined[held[:-1], held[1:]] = True

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"[^\s", "[^" + SPACE[1:-1]))
        self.tokens = np.full(1 + max([*vocabulary.values(), *self.special.values()]), "", object)
        for token, i in chain(vocabulary.items(), self.special.items()):
            self.tokens[i] = token
        self.known: dict[str, tuple[int, ...]] = {s: (i,) for s, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair of tokens is merged; _NEVER if it is not."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of_pair[at], _NEVER)

    def learn(self, words: list[str]) -> None:
        """Encodes many words at once and remembers them.

        Words are cut at the byte pairs that no token holds.  In every round
        each piece merges its earliest pair wherever that occurs, and pieces
        without one are done.
        """
        coded = [w.encode() for w in words]
        stops = np.cumsum([len(c) for c in coded])
        data = np.frombuffer(b"".join(coded), np.uint8)
        done = self.inner[data]
        done[stops - 1] = self.last[data[stops - 1]]
        ends = np.ones(len(data), bool)
        ends[:-1] = ~self.joined[data[:-1], data[1:]]
        ends[stops - 1] = True
        left_over = np.ones(len(data), bool)

        place, ids = np.arange(len(data)), done.copy()
        rank = np.full(len(data), _NEVER)
        inside = np.flatnonzero(~ends)
        rank[inside] = self.ranks(ids[inside], ids[inside + 1])
        while len(ids):
            lengths = np.diff(np.flatnonzero(ends), prepend=-1)
            least = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            least = np.repeat(least, lengths)
            going = least < _NEVER
            done[place[~going]] = ids[~going]
            place, ids, rank, ends, least = (x[going] for x in (place, ids, rank, ends, least))
            hits = np.flatnonzero(rank == least)
            if not len(hits):
                break
            # of overlapping pairs (a a a) the first, third, ... are merged
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            ids[hits] = self.made[rank[hits]]
            ends[hits] = ends[hits + 1]
            left_over[place[hits + 1]] = False
            stay = np.ones(len(ids), bool)
            stay[hits + 1] = False
            place, ids, rank, ends = (x[stay] for x in (place, ids, rank, ends))
            changed = hits - np.arange(len(hits))
            changed = np.union1d(changed, changed[changed > 0] - 1)
            rank[changed] = _NEVER
            changed = changed[~ends[changed]]
            rank[changed] = self.ranks(ids[changed], ids[changed + 1])

        counts = np.add.reduceat(left_over, stops - np.diff(stops, prepend=0), dtype=np.int64)
        flat, start = done[left_over].tolist(), 0
        for word, count in zip(words, counts.tolist()):
            self.known[word] = tuple(flat[start:start + count])
            start += count

    def split(self, text: str) -> list[str]:
        """The text's words and special tokens in order."""
        words: list[str] = []
        for part in self.special_split.split(text) if "<|" in text else [text]:
            if part in self.special:
                words.append(part)
            else:
                # the sigma that ends a word is lower-cased like any other
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += (self.words if _NOT_LATIN.search(plain) else _LATIN_WORDS).findall(plain)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.split(t) for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known = {s: (i,) for s, i in self.special.items()}
        new = set().union(*words).difference(self.known)
        if new:
            self.learn(list(new))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, w)), np.int32) for w in words]


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    return WordEncoder(description)


def read_description(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text, from any storage that Spark can read."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_texts(docs: DataFrame, description: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids`` and ``decoded`` to each document.

    ``decoded`` is the tokens' own text joined by single spaces, word ends
    included.  A null or empty text has no tokens and decodes to "".
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def compute(texts: pa.Array) -> list:
        encoder = _encoder(shared.value)
        ids = encoder.encode(texts.fill_null("").to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(offsets, flat), [" ".join(encoder.tokens[i]) for i in ids]]

    return add_text_columns(docs, text, [
        StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())],
        compute, keep)
