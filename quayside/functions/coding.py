"""Expressions that encode raw values as small integer codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_token(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the first match of ``pattern``: empty if there is none, null if ``text`` is null."""
    return F.regexp_extract(text, pattern, group)


def encode(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map ``value`` to its code by exact match, using ``default`` for null and unknown values.

    A map lookup evaluates ``value`` once, whereas chained comparisons would re-evaluate it.
    """
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    code = F.try_element_at(lookup_map, value)
    return code if default is None else F.coalesce(code, F.lit(default))


def bucketize(
    value: Column, edges: Sequence[float | None], null_code: int | None = None
) -> Column:
    """Return the 1-based bucket index of ``value``, given ``edges`` in ascending order.

    Upper bounds are inclusive. Returns ``null_code`` if the value or the edges are null.
    """
    code = F.when(value > edges[-1], len(edges) + 1)
    for bucket, edge in enumerate(edges, start=1):
        code = code.when(value <= edge, bucket)
    return code.otherwise(null_code)


def sum_as_long(*columns: Column) -> Column:
    """Sum integer columns as ``bigint`` so that 32-bit inputs cannot overflow."""
    return reduce(add, (column.cast("bigint") for column in columns))


def zero_sum_flag(*columns: Column) -> Column:
    """Return 1 if the columns sum to zero, 0 if their sum is positive, and null otherwise."""
    total = sum_as_long(*columns)
    return F.when(total == 0, 1).when(total > 0, 0)


def toward_zero(value: Column) -> Column:
    """Truncate a double toward zero."""
    return value - value % 1
