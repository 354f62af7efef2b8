"""Global positions without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead the rows are
range-partitioned and sorted, each row gets its partition index and offset inside the
partition, and a small table of per-partition counts (one row per partition, so its size is
bounded by the partition count, not the data) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskframe.session import checkpoint_root

_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def _number_in_order(ordered: DataFrame, name: str) -> DataFrame:
    # The tagged rows feed both the per-partition counts and the numbering. They are written
    # once to the shared checkpoint folder, so the input is computed once, the ids cannot
    # change if a partition is recomputed after an executor loss, and lineage is cut.
    checkpoint_root(ordered.sparkSession)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright("_mid", _SHIFT)
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = F.col("_off") + (F.col("_mid") - F.shiftleft("_pid", _SHIFT)) + 1
    return numbered.withColumn(name, position.cast("bigint")).drop("_mid", "_pid", "_off")


def with_global_row_number(df: DataFrame, order_by: list, name: str = "row_number") -> DataFrame:
    """Add 1-based positions in the total order ``order_by`` (which must be unique per row)."""
    return _number_in_order(df.sort(*order_by), name)


def with_file_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add 1-based positions in scan order (file order for a single text file)."""
    return _number_in_order(df, name)
