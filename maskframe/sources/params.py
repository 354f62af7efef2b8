"""Per-class parameter tables with fallback defaults.

The result always has exactly one row per class index 0..3, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import (
    CLASS_INDICES,
    DEFAULT_CLS_THRESHOLD,
    DEFAULT_MIN_SIZES,
    DEFAULT_SEG_THRESHOLD,
)


def default_params(spark: SparkSession) -> DataFrame:
    rows = [
        (c, DEFAULT_SEG_THRESHOLD, DEFAULT_MIN_SIZES[c], DEFAULT_CLS_THRESHOLD) for c in CLASS_INDICES
    ]
    return spark.createDataFrame(
        rows, "class_idx int, default_threshold double, default_min_size int, default_cls_threshold double"
    )


def _one_per_class(params: DataFrame, cols) -> DataFrame:
    # At most one row per class index 0..3: the tables promise unique keys, this enforces it.
    known = params.where(F.col("class_idx").between(0, 3))
    return known.groupBy("class_idx").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def load_class_params(spark: SparkSession, seg_params: DataFrame, cls_params: DataFrame) -> DataFrame:
    """class_idx, threshold, min_size, cls_threshold for class_idx 0..3, defaults where missing."""
    seg = _one_per_class(seg_params, ["threshold", "min_size"])
    cls = _one_per_class(cls_params, ["threshold"]).withColumnRenamed("threshold", "cls_threshold")
    out = default_params(spark).join(seg, "class_idx", "left").join(cls, "class_idx", "left")
    return out.select(
        "class_idx",
        F.coalesce("threshold", "default_threshold").cast("double").alias("threshold"),
        F.coalesce("min_size", "default_min_size").cast("int").alias("min_size"),
        F.coalesce("cls_threshold", "default_cls_threshold").cast("double").alias("cls_threshold"),
    )
