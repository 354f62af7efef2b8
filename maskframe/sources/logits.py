"""Model outputs: validation and de-duplication of segmentation maps and class logits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskframe.operators.raster import cells_nan

MAP_KEY = ["image_id", "class_idx"]
KEPT_MAP_COLUMNS = ["image_id", "class_idx", "height", "width", "logits", "run_id", "produced_at", "n_nan", "n_rows"]


def map_reason(class_idx: Column, height: Column, width: Column, logits: Column) -> Column:
    """Why a segmentation map is unusable, or null when it is valid."""
    return (
        F.when(class_idx.isNull() | ~class_idx.between(0, 3), F.lit("bad_class"))
        .when(height.isNull() | width.isNull() | (height < 1) | (width < 1), F.lit("bad_size"))
        .when(logits.isNull() | (F.size(logits) != height.cast("bigint") * width), F.lit("bad_length"))
    )


def with_map_reason(maps: DataFrame) -> DataFrame:
    return maps.withColumn("reason", map_reason(F.col("class_idx"), F.col("height"), F.col("width"), F.col("logits")))


def quarantined_maps(maps: DataFrame) -> DataFrame:
    return with_map_reason(maps).where(F.col("reason").isNotNull())


def newest_valid_maps(maps: DataFrame) -> DataFrame:
    """Per (image_id, class_idx) the valid map with the newest produced_at, then greatest
    run_id, then greatest logits in element-wise order (NaN greatest); n_rows counts the
    key's valid rows, repeats included. max/count aggregate partially before the shuffle.
    """
    valid = with_map_reason(maps).where(F.col("reason").isNull())
    agg = valid.groupBy(*MAP_KEY).agg(
        F.max(F.struct("produced_at", "run_id", "logits", "height", "width")).alias("m"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "image_id",
        "class_idx",
        F.col("m.height").alias("height"),
        F.col("m.width").alias("width"),
        F.col("m.logits").alias("logits"),
        F.col("m.run_id").alias("run_id"),
        F.col("m.produced_at").alias("produced_at"),
        cells_nan(F.col("m.logits")).alias("n_nan"),
        "n_rows",
    )


def newest_class_logits(cls_logits: DataFrame) -> DataFrame:
    """Per (image_id, class_idx): the newest row, ties by the greatest logit with NaN lowest."""
    usable = (F.col("logit").isNotNull() & ~F.isnan("logit")).alias("usable")
    agg = cls_logits.groupBy(*MAP_KEY).agg(
        F.max(F.struct("produced_at", usable, "logit")).alias("m")
    )
    return agg.select(
        "image_id",
        "class_idx",
        F.when(F.col("m.usable"), F.col("m.logit")).alias("logit"),
        F.col("m.produced_at").alias("produced_at"),
    )


def write_map_tables(maps: DataFrame, kept_path: str, quarantine_path: str) -> None:
    """Write the newest valid map per key, and the invalid maps with their reason."""
    newest_valid_maps(maps).select(*KEPT_MAP_COLUMNS).write.parquet(kept_path)
    quarantined_maps(maps).write.parquet(quarantine_path)
