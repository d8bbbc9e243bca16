"""Array predicates and sizes for unnesting decisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: Column | str) -> Column:
    """True when an array is neither null nor empty. Never null itself."""
    return F.coalesce(F.size(as_col(c)) > 0, F.lit(False))


def all_non_empty(cols) -> Column:
    """True when every array in ``cols`` holds at least one element."""
    return reduce(lambda a, b: a & b, [non_empty(c) for c in cols])


def safe_size(c: Column | str) -> Column:
    """Element count as bigint with null arrays counted as 0."""
    return F.coalesce(F.size(as_col(c)), F.lit(0)).cast("bigint")


def fanout(cols) -> Column:
    """Rows an inner unnest of all ``cols`` yields: the product of their sizes."""
    return reduce(lambda a, b: a * b, [safe_size(c) for c in cols])


def has_id(array: Column | str, value) -> Column:
    """True when an array of structs holds an element whose ``id`` equals ``value``."""
    return F.coalesce(F.exists(as_col(array), lambda e: e["id"] == F.lit(value)), F.lit(False))


def distinct_ids(array: Column | str, keep=None) -> Column:
    """Distinct non-null ``id`` values of an array of structs, optionally only those in ``keep``."""
    ids = F.transform(as_col(array), lambda e: e["id"])
    ids = F.filter(ids, lambda x: x.isNotNull())
    if keep is not None:
        ids = F.filter(ids, lambda x: x.isin(list(keep)))
    return F.array_distinct(ids)
