"""Parquet table scans with projection and filter pushed into the reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cairn.session import prepare, table_path


def read_table(
    spark: SparkSession,
    source: str,
    name: str | None = None,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan one table.

    ``source`` is either a folder holding ``<name>.parquet`` files (with
    ``name`` given) or a full path.  ``columns`` and ``where`` are applied
    straight after the scan so that Catalyst pushes them into the Parquet
    reader (``ReadSchema`` and ``PushedFilters`` in the plan).
    """
    prepare(spark)
    path = table_path(source, name) if name else source
    df = spark.read.parquet(path)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return df
