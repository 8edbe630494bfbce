"""Joins in which one key may belong to a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows has them spread over several tasks.
# No more than 1 / HOT_SHARE keys can have it, which bounds what is broadcast.
HOT_SHARE = 1 / 1000


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], copies: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key.

    ``copies`` is the column of ``table`` that says how many of ``rows`` have the key. It
    isn't part of the result.
    """
    total = table.agg(F.sum(copies)).first()[0] or 1
    slices = F.ceil(F.col(copies) / F.lit(total * HOT_SHARE)).cast("int")
    hot = table.where(slices > 1).select(*keys, slices.alias("_slices"))
    place = F.pmod(F.monotonically_increasing_id(), F.coalesce("_slices", F.lit(1))).cast("int")
    placed = rows.join(F.broadcast(hot), keys, "left").withColumn("_slice", place).drop("_slices")
    spread = table.withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop(copies)
    return placed.join(spread, [*keys, "_slice"]).drop("_slice")
