"""Combining one-row aggregates without a cartesian join.

Several reports put global figures from different tables side by side (days
from the joined table, trade counts from the trade table).  Rather than a cross
join, each aggregate is padded with typed nulls for the other's columns, the
parts are stacked, and one global ``max`` folds them into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*parts: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row DataFrames (names must differ)."""
    fields = [(f.name, f.dataType) for p in parts for f in p.schema.fields]
    names = [n for n, _ in fields]
    if len(set(names)) != len(names):
        raise ValueError("column names of the parts must be distinct")
    stacked = None
    for p in parts:
        own = set(p.columns)
        padded = p.select(
            *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]
        )
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.agg(*[F.max(n).alias(n) for n in names])
