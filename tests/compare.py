"""Helpers for comparing results regardless of row order."""

import math


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, within a floating-point tolerance. Key columns must come first."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    return [repr(value) for value in row]


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        # Comparing reprs distinguishes 0.0 from -0.0 and treats NaN as equal to itself.
        return repr(found) == repr(float(wanted)) or (
            found != 0 and math.isclose(found, wanted, rel_tol=1e-11)
        )
    return wanted == found and isinstance(found, bool) == isinstance(wanted, bool)
