"""Evaluate an expensive column expression once per row.

Catalyst pushes filters below projections by substituting each projected
expression into the filter, so an expensive expression (parsing JSON,
splitting a line with a regular expression) that feeds both a filter and
the output is evaluated again inside every such filter. A generated column
is not substituted: producing the value through a one-element ``inline``
makes later filters and projections read the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` computed from ``expr`` exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
