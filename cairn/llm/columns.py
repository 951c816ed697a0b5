"""Keep a table's other columns out of the way of an operator's own."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OTHERS = "columns_set_aside"


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all but the ``used`` columns in one struct, and the way back.

    The second value selects the columns of ``docs``, in their order, and then
    ``more`` from any table that still has the used ones and the struct.
    """
    names = docs.columns
    others = [c for c in names if c not in used]
    packed = [F.struct(*(F.col(f"`{c}`") for c in others)).alias(_OTHERS)] if others else []
    return docs.select(*(c for c in names if c in used), *packed), lambda out, *more: out.select(
        *(F.col(c) if c in used else F.col(_OTHERS).getField(c).alias(c) for c in names), *more)
