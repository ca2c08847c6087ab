"""Check that every query with a reference SQL implementation matches its result exactly."""

import pytest

from eventlens import catalog
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in catalog.queries().items() if catalog.plain_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_shop_logs(spark, shop_dir, name):
    assert_matches_sql(QUERIES[name](spark, shop_dir), name, shop_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_logs_with_split_hot_keys(
    spark, small_parts, tangled_dir, name
):
    assert_matches_sql(QUERIES[name](spark, tangled_dir), name, tangled_dir)
