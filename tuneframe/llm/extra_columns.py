"""Carrying further columns of a table through an operator, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def carries_extra_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator that returns rows of its first argument, a table of documents:
    columns that documents don't have travel in one struct, so that no name of theirs
    can clash with one that the operator uses."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        extra = [name for name in docs.columns if name not in DOCUMENT]
        if not extra:
            return operator(docs, *args, **options)
        own = [name for name in docs.columns if name in DOCUMENT]
        packed = docs.select(*own, F.struct(*[docs[f"`{name}`"] for name in extra]).alias("extra_columns"))
        done = operator(packed, *args, **options)
        return done.select(*[F.col(name) if name in DOCUMENT else F.col(f"extra_columns.`{name}`").alias(name) for name in docs.columns])

    return run
