"""The main text of web pages.

Boosted trees judge every element of a page: how likely is all text below it
something other than the article?  The most likely consistent set of choices
is then taken from the whole tree, so that nothing is kept below an element
that is dropped, and no element is kept for the sake of dropped ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from quotelake.llm.boosting import BoostedTrees, fit
from quotelake.llm.page_layouts import KEPT, PageMaker
from quotelake.llm.pages import INLINE, Element, block_text, element_features, parse_page
from quotelake.llm.words import add_text_columns

TRAINING_PAGES = 1500


@dataclass
class PageModel:
    """``weights`` tell which names and attribute words go with articles
    (above zero) or with other parts."""
    weights: dict[str, float]
    trees: BoostedTrees


def train(pages: int = TRAINING_PAGES, seed: int = 1) -> PageModel:
    """Learns from composed pages; see ``page_layouts``."""
    maker = PageMaker(seed)
    trees = [parse_page(maker.page()) for _ in range(pages)]
    labelled = [[(e, t.startswith(KEPT) or f" {KEPT}" in t) for e in tree if e.tag not in INLINE and (t := block_text(e, set()))]
                for tree in trees]
    counts: dict[str, list[int]] = {}
    for page in labelled:
        for element, kept in page:
            for token in element.tokens:
                counts.setdefault(token, [1, 1])[kept] += 1
    weights = {token: math.log(kept / other) for token, (other, kept) in counts.items()}
    rows, labels = [], []
    for tree, page in zip(trees, labelled):
        features = element_features(tree, weights)
        rows += [features[e.number] for e, _ in page]
        labels += [not kept for _, kept in page]
    return PageModel(weights, fit(np.array(rows, float), np.array(labels, float)))


def dropped_elements(elements: list[Element], chances: np.ndarray) -> set[int]:
    """The topmost elements to drop, given each one's chance of holding
    nothing of the article."""
    count = len(elements)
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    drop, keep, own = np.log(chances), np.log(1 - chances), np.zeros(count, bool)
    for e in elements:
        if e.tag in INLINE:
            drop[e.number] = keep[e.number] = 0
    all_dropped, best_kept = drop.copy(), keep.copy()
    for e in reversed(elements):
        i = e.number
        own[i] = any(isinstance(c, str) and c.strip() for c in e.content)
        children = [c.number for c in e.children()]
        own[i] |= any(own[c] for c in children if elements[c].tag in INLINE)
        all_dropped[i] += sum(all_dropped[c] for c in children)
        gains = [best_kept[c] - all_dropped[c] for c in children]
        best_kept[i] += sum(max(best_kept[c], all_dropped[c]) for c in children)
        if not own[i] and gains and max(gains) < 0:
            # an element is kept for something in it: the child that costs least
            best_kept[i] += max(gains)
    dropped, waiting = set(), [(elements[0], False)]
    while waiting:
        element, forced = waiting.pop()
        i = element.number
        if not forced and all_dropped[i] > best_kept[i]:
            dropped.add(i)
            continue
        children = element.children()
        gains = [best_kept[c.number] - all_dropped[c.number] for c in children]
        needed = int(np.argmax(gains)) if gains and not own[i] and max(gains) < 0 else -1
        waiting += [(c, n == needed) for n, c in enumerate(children)]
    return dropped


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train()


def extract_text(pages: DataFrame, html: str = "html", column: str = "text", model: PageModel | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Adds the main text of each page: character references decoded, one
    space for white space within blocks and between them.  A page without
    main text, or a null one, gets an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def compute(batch: pa.Array) -> list:
        pages = [parse_page(h or "") for h in batch.to_pylist()]
        rows = np.array([r for p in pages for r in element_features(p, shared.value.weights)], float)
        chances, texts, start = shared.value.trees.probability(rows), [], 0
        for page in pages:
            texts.append(block_text(page[0], dropped_elements(page, chances[start:start + len(page)])))
            start += len(page)
        return [texts]

    return add_text_columns(pages, html, [StructField(column, StringType())], compute, keep)
