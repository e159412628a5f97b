"""Each query with a SQL statement of its result is compared, row for row, with DuckDB
running that SQL over the same input tables: the smallest scale and the copy with nulls,
repeated rows and repeated keys."""

import os

import pytest

from compare import diff
from larder import entrypoints as E
from larder.plans.warehouse_sql import QUERY_SQL


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql_smallest(spark, smallest, name):
    missing, extra = diff(getattr(E, name)(spark, smallest), smallest, QUERY_SQL[name])
    assert not missing and not extra, (missing[:3], extra[:3])


@pytest.mark.parametrize("name", ["quarantine_messages", "s_order_status", "user_category_counters", "user_product_counters"])
def test_matches_sql_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    missing, extra = diff(getattr(E, name)(spark, odd), odd, QUERY_SQL[name])
    assert not missing and not extra, (missing[:3], extra[:3])
