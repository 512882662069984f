"""Every job that has reference SQL returns the same rows as DuckDB."""

import pytest

from starling.plans.reference import reference_names, reference_sql
from starling.registry import JOBS
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, sf01, name):
    df = JOBS[name](spark, sf01)
    expected = duck_rows(sf01, reference_sql(name))
    actual = spark_rows(df)
    assert_same_rows(actual, expected)
