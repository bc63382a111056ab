"""Expressions for validation rules defined as named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, split, when


def get_matching_rule_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the matching rule names, or null if none match. Names must not contain spaces."""
    # concat_ws and split support whole-stage codegen, whereas filtering an array does not.
    joined_names = concat_ws(
        " ", *(when(condition, name) for name, condition in conditions.items())
    )
    return split(nullif(joined_names, lit("")), " ")
