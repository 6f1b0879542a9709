"""Ranks over groups of any size, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to, not including, 1."""
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def slices_for(rows: int) -> int:
    """So many slices that neither a slice nor the list of slices is long."""
    return max(1, math.isqrt(rows))


def with_rank(df: DataFrame, group: list[str], position: str, ties: list[str], name: str,
              slices: Column) -> DataFrame:
    """Adds ``name``: each row's rank from 1 within ``group`` by ``position``.

    ``position`` lies between 0 and 1 and is spread about evenly, so equal
    slices of that range hold about equally many rows. Rows are ranked inside
    their slice, and the sizes of the earlier slices are added. Group columns
    hold no NULL. ``df`` is evaluated twice and must give the same rows.
    """
    cut = df.withColumn("_slice", F.least(F.floor(F.col(position) * slices), slices - 1)
                        .cast("long"))
    keys = [*group, "_slice"]
    sizes = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                           .alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(position, *ties))
    return (cut.join(offsets, keys).withColumn(name, F.col("_before") + inside)
            .drop("_slice", "_before"))
