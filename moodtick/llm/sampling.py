"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, *by: str | Column) -> DataFrame:
    """About ``size`` rows at most, picked by a hash of ``by`` that is the same in every run."""
    count = rows.count()
    return rows if count <= size else rows.where(F.pmod(F.xxhash64(*by), F.lit(count)) < size)
