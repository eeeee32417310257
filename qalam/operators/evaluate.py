"""Evaluating costly expressions once per row.

Catalyst pushes a filter below the projection that defines the filtered columns by
substituting their defining expressions, so a filter on a regular-expression or
CSV-parsing result would run that expression again for every reference. Generator
outputs are never substituted: producing the values through a one-element ``inline``
makes them plain columns, computed exactly once per row, while filters on the other
columns can still move below it towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep, **values: Column) -> DataFrame:
    """``keep`` columns plus one column per keyword argument, each value computed once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in values.items()])
    return df.select(*keep, F.inline(F.array(row)))
