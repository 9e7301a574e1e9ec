"""Number the rows of a table in sorted order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gwaspark.session import materialize

ROW_BITS = 33


def numbered(table: DataFrame, order: list[Column], name: str = "at") -> DataFrame:
    """``table`` with its rows' places, from 0, in the given order.

    Rows are dealt by ranges of the order, so a value that many rows share spreads as soon
    as a later column of the order tells them apart. Each range counts its own rows; the
    ranges before it give its first place. The ranges are found from a sample, for which
    ``table`` is read once more: store it first if it is costly.
    """
    ranged = table.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", ROW_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    # One row for each range.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    placed = ranged.withColumn("_part", part).join(F.broadcast(firsts), "_part")
    at = F.col("_first") + F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.select(*table.columns, at.alias(name))
