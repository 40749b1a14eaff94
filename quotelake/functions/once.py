"""Evaluating derived columns exactly once.

When a filter on a derived column sits above a projection, the optimizer may
push the filter down and substitute the column's defining expression into
it; an expensive expression (JSON decoding, regular expressions) is then
evaluated again in the filter, once per reference.  Columns computed inside
a generator are attributes of the generator's output, so filters above it
refer to them instead of recomputing them.  The values themselves come from a
projection below it, which evaluates parts that several of them share once; a
generator would evaluate such a part again for each use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, computed once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", row.alias("_once")).select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array("_once")))
