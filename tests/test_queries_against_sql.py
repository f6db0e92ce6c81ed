"""Compare each built-in query that has a SQL equivalent with DuckDB on sample, edge-case and empty tables."""

import sys

import pytest

from clipledger import plans
from tests.helpers import assert_matches_sql


def statement_of(name):
    return getattr(
        sys.modules[getattr(plans, name).__module__], f"{name.upper()}_SQL", None
    )


@pytest.mark.parametrize("name", list(filter(statement_of, plans.__all__)))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(plans, name)(spark, data_dir), data_dir, statement_of(name)
    )
