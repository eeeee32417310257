"""Every analysis that has reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from qalam.plans import reference_sql, reference_sql_names
from qalam.plans.catalog import analyses
from tests.helpers import duckdb_rows, rows_of

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = data_dir / folder
    df = analyses()[name](spark, str(base))
    columns, expected = duckdb_rows(base, reference_sql(name))
    assert df.columns == columns
    assert rows_of(df) == expected


def test_every_reference_sql_has_an_analysis():
    assert set(reference_sql_names()) <= set(analyses())
