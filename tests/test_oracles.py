"""Every query with a SQL restatement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from loanwright.plans import catalog
from loanwright.plans.oracles import oracle_statements
from tests.compare import assert_same, duck

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    result = getattr(catalog, name)(spark, tables)
    assert_same(result, duck(tables), STATEMENTS[name])
