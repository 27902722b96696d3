"""Array expressions that keep query plans small regardless of array length."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal as a single expression; ``lit`` creates one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per array element."""
    return F.transform(F.array(value), func)[0]


def collect_by_index(
    index_col: str, value: Column, size: int, default: Column
) -> Column:
    """Aggregate values by index into an array of length ``size``, filling gaps with ``default``.

    Rows with a null index are skipped, and indices must be unique within a group, so at most
    ``size`` values are collected.
    """
    entries = F.collect_list(
        F.when(F.col(index_col).isNotNull(), F.struct(index_col, value))
    )
    indices = constant_array(range(size), "int")
    return bind_once(
        F.map_from_entries(entries),
        lambda values_by_index: F.transform(
            indices,
            lambda index: F.coalesce(F.try_element_at(values_by_index, index), default),
        ),
    )


def select_elements(values: Column, indices: Iterable[int]) -> Column:
    """Return the array elements at the given indices."""
    return F.transform(constant_array(indices, "int"), lambda index: values[index])


def round_elements(values: Column, decimals: int) -> Column:
    """Round an array of doubles, using ``rint`` where precision allows, as ``round`` is slow."""
    scale = 10.0**decimals

    def round_value(value: Column) -> Column:
        in_safe_range = F.abs(value) < 2**52 / scale
        return F.when(in_safe_range, F.rint(value * scale) / scale).otherwise(
            F.round(value, decimals)
        )

    return F.transform(values, round_value)
