"""Memory that a task needs for the words of many texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from quotelake.llm import toxicity
from quotelake.llm.words import slices


def test_features_of_many_texts_take_little_memory():
    # invented texts, 4 MB in all
    texts = pa.record_batch({"text": [f"text {i} says " + "one or two words " * 60 for i in range(4000)]})
    tracemalloc.start()
    try:
        for piece in slices(texts, "text"):
            toxicity.document_features(piece.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 48 << 20
