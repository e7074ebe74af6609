"""Evaluate expensive derived columns once per row.

Catalyst pushes a filter on a derived column below the projection that
computes it by copying the column's expression into the filter. For JSON
parsing or regular-expression extraction that means evaluating the work twice,
and compiling it twice. Emitting the columns from a one-row generator keeps
later filters on the generator's output, above the single evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, names: list) -> DataFrame:
    """``df`` with the columns ``names`` computed once per row, whatever filters follow."""
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))
