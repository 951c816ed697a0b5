"""Column expressions shared by the jobs.  All stay inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Trim spaces and tabs at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"^[ \t]+|[ \t]+$", "")


def norm_upper(c: Column | str) -> Column:
    return F.upper(strip_blanks(c))


def norm_lower(c: Column | str) -> Column:
    return F.lower(strip_blanks(c))


def bool_label(c: Column | str) -> Column:
    """'TRUE'/'FALSE' in any case and padding -> true/false, else null."""
    u = norm_upper(c)
    return F.when(u == "TRUE", F.lit(True)).when(u == "FALSE", F.lit(False))


def flag_label(c: Column | str) -> Column:
    """'TRUE' -> 1, 'FALSE' -> 0, anything else (null included) -> null."""
    u = norm_upper(c)
    return F.when(u == "TRUE", F.lit(1)).when(u == "FALSE", F.lit(0))


def placeholder_to_null(c: Column | str, placeholder: str = '""') -> Column:
    """Exactly ``placeholder`` becomes null; every other value is kept."""
    c = col_of(c)
    return F.when(c != placeholder, c)


def missing_token(c: Column | str, placeholder: str = '""', token: str = "missing") -> Column:
    """Null and the placeholder both become one explicit category."""
    c = col_of(c)
    return F.when(c.isNull() | (c == placeholder), F.lit(token)).otherwise(c)


def seeded_hash(cols: Sequence[Column | str], seed: int) -> Column:
    """A 60-bit non-negative pseudo-random number from ``cols`` and ``seed``.

    It is the first 15 hex digits of the MD5 of ``seed|c1|c2...``, so it is
    the same on every run, on any partitioning, and in any engine with MD5.
    """
    parts = [F.lit(str(seed))] + [col_of(c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("long")


def seeded_hash_sql(cols: Sequence[str], seed: int) -> str:
    """The same number as :func:`seeded_hash`, in DuckDB's SQL dialect."""
    inner = " || '|' || ".join([f"'{seed}'"] + [f"CAST({c} AS VARCHAR)" for c in cols])
    return f"('0x' || substr(md5({inner}), 1, 15))::BIGINT"


def banded(c: Column | str, edges: Sequence[float], closed: Sequence[str]) -> Column:
    """Band index for ``c`` with a closure per edge.

    ``edges`` are ascending cut points and ``closed[i]`` says on which side
    edge ``i`` belongs: ``"right"`` puts a value equal to the edge in the
    lower band, ``"left"`` in the upper one.  Null stays null.
    """
    c = col_of(c)
    expr = None
    for i, (edge, side) in enumerate(zip(edges, closed)):
        cond = c <= edge if side == "right" else c < edge
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        expr.otherwise(F.lit(len(edges)))
    )


def weekday_mon0(c: Column | str) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(col_of(c))


def round_half_up(c: Column | str, digits: int) -> Column:
    return F.round(col_of(c), digits)
