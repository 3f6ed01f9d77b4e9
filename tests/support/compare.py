"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter, defaultdict
from operator import itemgetter


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows (tuples or dicts), in any order, with a 1e-9 float tolerance."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [row.values() for row in expected]
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, rows)) for rows in (collect_rows(df), expected)
    )
    unexpected, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def group_rows_by(rows, *keys):
    """Group rows by one or more fields, preserving order. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def sum_or_none(values):
    """Sum with SQL semantics: ignore nulls and return None if no values remain."""
    non_null_values = [value for value in values if value is not None]
    return math.fsum(non_null_values) if non_null_values else None


def read_csv_output(folder):
    """Concatenate the contents of a folder's CSV files in file name order."""
    return "".join(path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))


def get_file_mtimes(folder):
    """Map every file under a folder, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_hashable(row):
    return tuple(
        _to_hashable(value) if isinstance(value, list) else value for value in row
    )


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
