import pytest

from civicframe.cli import discover_entry_points
from civicframe.sources.tables import SCHEMAS


@pytest.mark.parametrize("name", sorted(discover_entry_points()))
def test_entry_point_handles_empty_tables(spark, tables, name):
    tables.put(**{table_name: [] for table_name in SCHEMAS})
    if name in ("refetch_manifest", "report_label_check"):
        # These entry points look up a preset by name and raise an error if it is missing.
        tables.put(request_presets=[("incivilidades y robos", 1, [], [])])
    result_df = discover_entry_points()[name](spark, tables.path)
    assert len(result_df.collect()) == (5 if name == "refresh_all" else 0)
