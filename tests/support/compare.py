"""Order-insensitive row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from typing import Any


def assert_same_rows(
    actual: Iterable[Any], expected: Iterable[Any], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.timestamp() == expected.timestamp()
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    return actual == expected


def _sort_key(row: Any) -> tuple[list[str], list[float]]:
    """Build a sort key with non-float values first, so rounding errors cannot change which rows are compared."""
    leaves = list(_flatten_values(row))
    exact_values = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return exact_values, [round(leaf, 6) for leaf in leaves if isinstance(leaf, float)]


def _flatten_values(value: Any) -> Iterable[Any]:
    if isinstance(value, dict):
        value = [value[key] for key in sorted(value)]
    if isinstance(value, list | tuple):
        for item in value:
            yield from _flatten_values(item)
    else:
        yield round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
