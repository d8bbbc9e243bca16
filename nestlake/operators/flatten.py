"""Declarative unnesting of nested documents.

A wide table is a chain of ``Generate`` nodes, one per array. They pipeline in one
stage with no shuffle, and each document yields the product of its array sizes.
``Unnest`` entries say which array to open and which element fields to keep. An
entry with no fields still multiplies rows, as the series language arrays do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import all_non_empty


@dataclass(frozen=True)
class Unnest:
    """One array to open.

    path: column or dotted path of the array, e.g. ``credits.cast``.
    fields: element field -> output column. For an array of scalars use
        ``{"": name}``. Leave it empty to multiply rows without keeping anything.
    outer: keep one all-null element when the array is null or empty.
    """

    path: str
    fields: dict = field(default_factory=dict)
    outer: bool = False


def _element_columns(tmp: str, spec: Unnest) -> list[Column]:
    cols = []
    for source, alias in spec.fields.items():
        c = F.col(tmp) if source == "" else F.col(tmp).getField(source)
        cols.append(c.alias(alias))
    return cols


def unnest(df: DataFrame, specs, keep: list[Column | str], outer: bool | None = None,
           prefilter: bool = True) -> DataFrame:
    """Open every array in ``specs`` in turn and keep ``keep`` plus the element fields.

    ``outer`` overrides each spec's own flag when given. With inner unnesting,
    ``prefilter`` first drops documents with any null or empty array. Explode would
    drop them anyway, but the explicit filter runs once, below the whole chain of
    generators, instead of producing partial rows that a later explode discards.
    """
    specs = [Unnest(s.path, s.fields, s.outer if outer is None else outer) for s in specs]
    inner_paths = [s.path for s in specs if not s.outer]
    base_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    if prefilter and inner_paths:
        df = df.where(all_non_empty(inner_paths))
    arrays = {f"__arr{i}": F.col(s.path) for i, s in enumerate(specs)}
    current = df.select(*base_cols, *[c.alias(n) for n, c in arrays.items()])
    kept_names = [c for c in current.columns if not c.startswith("__arr")]
    done: list[str] = []
    for i, spec in enumerate(specs):
        tmp = f"__el{i}"
        gen = F.explode_outer if spec.outer else F.explode
        remaining = [f"__arr{j}" for j in range(i + 1, len(specs))]
        current = current.select(*kept_names, *done, *remaining, gen(F.col(f"__arr{i}")).alias(tmp))
        elems = _element_columns(tmp, spec)
        current = current.select(*kept_names, *done, *remaining, *elems)
        done += [c for c in spec.fields.values()]
    return current
