"""Pixel overlap of interval sets by a sweep over run boundaries.

Each set is a list of disjoint intervals. Every interval becomes a +1 event at its start
and a -1 event after its end; a running sum per set over the events of one key tells which
sets cover the stretch up to the next event. No pair of intervals is ever formed, so the
work is linear in the number of runs even for masks with many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_by_sets(intervals: DataFrame, key: list, set_col: str, sets: list, pairs: list) -> DataFrame:
    """Per key: area of each set and overlap of each requested pair of sets.

    ``intervals`` has the key columns, ``set_col``, ``start`` and ``end`` (inclusive);
    intervals of one (key, set) must be disjoint. Output columns: key, ``area_<s>`` for each
    set and ``overlap_<a>_<b>`` for each pair.
    """
    events = intervals.select(
        *key,
        F.col(set_col).alias("_set"),
        F.explode(
            F.array(
                F.struct(F.col("start").alias("pos"), F.lit(1).alias("d"), (F.col("end") - F.col("start") + 1).alias("len")),
                F.struct((F.col("end") + 1).alias("pos"), F.lit(-1).alias("d"), F.lit(0).alias("len")),
            )
        ).alias("e"),
    ).select(*key, "_set", "e.pos", "e.d", "e.len")
    ordered = Window.partitionBy(*key).orderBy("pos")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    covered = [
        (F.sum(F.when(F.col("_set") == s, F.col("d")).otherwise(0)).over(running) > 0).alias(f"_c{i}")
        for i, s in enumerate(sets)
    ]
    stretch = F.coalesce(F.lead("pos").over(ordered) - F.col("pos"), F.lit(0)).alias("_len")
    swept = events.select(*key, "_set", "len", stretch, *covered)
    index = {s: i for i, s in enumerate(sets)}
    aggs = [
        F.sum(F.when(F.col("_set") == s, F.col("len")).otherwise(0)).cast("bigint").alias(f"area_{s}")
        for s in sets
    ]
    aggs += [
        F.sum(F.when(F.col(f"_c{index[a]}") & F.col(f"_c{index[b]}"), F.col("_len")).otherwise(0))
        .cast("bigint")
        .alias(f"overlap_{a}_{b}")
        for a, b in pairs
    ]
    return swept.groupBy(*key).agg(*aggs)


def dice(overlap, area_a, area_b, smooth: float = 1.0):
    """``(2 * overlap + smooth) / (area_a + area_b + smooth)``."""
    return (F.lit(2.0) * overlap + F.lit(smooth)) / (area_a + area_b + F.lit(smooth))
