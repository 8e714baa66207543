"""Adding a derived column that is evaluated once per row.

Catalyst pushes filters below projections and substitutes each projected
expression into the filter, so a costly expression (a regular-expression
normalisation, a split and parse) tested by several predicates would run once
per predicate.  Producing the value from a one-element ``explode`` makes it the
output of a generator: later filters and projections refer to the computed
column instead of repeating its expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, computed once however often it is used."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
