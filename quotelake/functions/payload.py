"""Decoding landed ticker documents.

A landed payload is JSON text.  Silver needs, per top-level key, whether the
key is present, whether its value is JSON null, and its text: a JSON string
gives its unescaped content and a number its literal digits as written.  Of a
key that a document repeats, the last value counts.

``from_json`` into ``map<string,string>`` answers the first three in one pass
(absent keys are missing from the map, JSON null maps to NULL, strings are
unescaped).  It re-renders numbers through a double, so a number's literal
text is taken from the document's ``outline``: the raw text without the
content of strings and of nested values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_OF_TEXT = "map<string,string>"

_JSON_SPACE = " \t\r\n"
_STRING = r'"(?:[^"\\]|\\.)*+"'
_INNERMOST = r"[{\[][^{}\[\]]*+[}\]]"
_NESTED = "#"


def last_values(doc: Column) -> Column:
    """The map with each key once, with its last value.  ``from_json`` keeps
    repeated keys, which map functions refuse."""
    def once(entries: Column) -> Column:
        keys = F.transform(entries, lambda e: e["key"])
        return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), e["key"])))
    bound = F.transform(F.array(doc), lambda m: F.when(
        F.size(F.array_distinct(F.map_keys(m))) < F.size(m), once(F.map_entries(m))).otherwise(m))
    return F.get(bound, F.lit(0))


def decode(payload: Column) -> Column:
    """The payload's top-level keys and values as a string map.

    NULL unless the payload is exactly one JSON object: truncated text,
    arrays, scalars and trailing text after the closing brace all give NULL.
    """
    enclosed = lambda text: text.startswith("{") & text.endswith("}")
    # nearly all payloads have no white space around them, and trimming costs more than looking
    shaped = enclosed(payload) | enclosed(F.btrim(payload, F.lit(_JSON_SPACE)))
    return F.when(shaped, last_values(F.from_json(payload, MAP_OF_TEXT)))


def has_key(doc: Column, key: str) -> Column:
    return F.map_contains_key(doc, F.lit(key))


def outline(payload: Column) -> Column:
    """The inside of a JSON object with its keys and literals as written,
    nothing for a string value and ``#`` for a nested one."""
    bare = F.regexp_replace(F.btrim(payload, F.lit(_JSON_SPACE)), rf"({_STRING}\s*:)|{_STRING}", "$1")
    inside = F.substring(bare, F.lit(2), F.char_length(bare) - 2)
    # every pass takes away one level of nesting
    passes = F.array_repeat(F.lit(0), F.regexp_count(inside, F.lit(r"[{\[]")))
    return F.aggregate(passes, inside, lambda text, _: F.regexp_replace(text, _INNERMOST, _NESTED))


def literal(outline: Column, key: str) -> Column:
    """What the outline has for the last value of a top-level key; empty for
    a string and for an absent key."""
    return F.btrim(F.regexp_extract(outline, rf'(?s).*"{key}"\s*:([^,]*)', 1), F.lit(_JSON_SPACE))


def key_text(doc: Column, outline: Column, key: str) -> Column:
    """Text of a top-level value: unescaped string content, a number's
    literal digits, ``true``/``false`` for booleans, NULL for JSON null or an
    absent key."""
    written = literal(outline, key)
    value = doc.getItem(key)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        written.rlike("^-?[0-9]"), written).otherwise(value)
