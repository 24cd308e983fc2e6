"""Keeping the columns of a caller's table apart from those that an operator adds for itself."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame


def keeps_private_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Rename columns that begin with "_" while ``operator`` runs, since it gives such names to columns of its own.

    Arguments that name such a column, alone, in a list or as keys, are renamed alike.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = {c: f"private_{i}{c}" for i, c in enumerate(docs.columns) if c.startswith("_")}

        def renamed(value):
            if isinstance(value, str):
                return names.get(value, value)
            if isinstance(value, list):
                return [renamed(v) for v in value]
            return {renamed(k): v for k, v in value.items()} if isinstance(value, Mapping) else value

        out = operator(docs.withColumnsRenamed(names), *map(renamed, args), **{k: renamed(v) for k, v in options.items()})
        return out.withColumnsRenamed({new: old for old, new in names.items()})

    return run
