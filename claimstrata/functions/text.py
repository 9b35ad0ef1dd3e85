"""Normalization of free-text feed columns. Only the space character counts as padding or a word separator."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, initcap, lit, trim, upper, when


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a string. Used for states, statuses and diagnosis codes."""
    return upper(trim(text))


def to_title_case(text: Column | str) -> Column:
    """Trim a string and capitalize each word. Used for cities and specialties."""
    return initcap(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return true if a string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, preserving their order."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
