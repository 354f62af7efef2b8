"""Encoder features: concat pooling per image and a linear multi-label head."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.constants import N_FEATURES, N_POOLED
from maskframe.operators.raster import sigmoid


def concat_pool(tiles: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Per image: element-wise maxima then element-wise means of its tiles' vectors.

    Copies of one (image_id, tile) count once. Images with any vector not of length
    ``n_features`` give no row. One aggregation with ``2 * n_features`` algebraic
    aggregates, combined map-side, replaces exploding every vector into elements.
    """
    one_per_tile = tiles.groupBy("image_id", "tile").agg(F.first("features").alias("features"))
    bad = F.when(F.col("features").isNull() | (F.size("features") != n_features), 1).otherwise(0)
    aggs = [F.max(F.get("features", i)).alias(f"mx{i}") for i in range(n_features)]
    aggs += [F.avg(F.get("features", i)).alias(f"av{i}") for i in range(n_features)]
    per_image = one_per_tile.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_tiles"), F.max(bad).alias("bad"), *aggs
    )
    pooled = F.array(
        *[F.col(f"mx{i}").cast("double") for i in range(n_features)],
        *[F.col(f"av{i}").cast("double") for i in range(n_features)],
    )
    return per_image.where(F.col("bad") == 0).select(
        "image_id", F.col("n_tiles").cast("int").alias("n_tiles"), pooled.alias("pooled")
    )


def usable_head(weights: DataFrame, n_pooled: int = N_POOLED) -> DataFrame:
    """Head rows with a full weight vector, one per class."""
    ok = weights.where(F.size("weights") == n_pooled)
    return ok.groupBy("class_idx").agg(F.first("bias").alias("bias"), F.first("weights").alias("weights"))


def linear_scores(pooled: DataFrame, head: DataFrame) -> DataFrame:
    """score = bias + weights . pooled and its sigmoid, per (image_id, class_idx).

    Each image is paired with the head's class indices by a generator and then equi-joined with
    the head, so no cross join is planned. The head's classes (a model's outputs) are read first.
    """
    classes = sorted(r[0] for r in head.select("class_idx").collect())
    listed = F.array(*map(F.lit, classes)).cast("array<int>")
    joined = pooled.select("image_id", "pooled", F.explode(listed).alias("class_idx")).join(head, "class_idx")
    dot = F.aggregate(
        F.zip_with("weights", "pooled", lambda w, v: w * v), F.lit(0.0).cast("double"), lambda acc, x: acc + x
    )
    score = F.col("bias") + dot
    return joined.select("image_id", "class_idx", score.alias("score")).select(
        "image_id", "class_idx", "score", sigmoid(F.col("score")).alias("probability")
    )
