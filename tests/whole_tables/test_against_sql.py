import pytest

from civicframe.cli import discover_entry_points
from civicframe.sql_statements import load_sql_statements
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "name", sorted(discover_entry_points().keys() & load_sql_statements().keys())
)
def test_query_matches_reference_sql(spark, data, name):
    assert_rows_equal(
        discover_entry_points()[name](spark, data.path), data.stated(name)
    )
