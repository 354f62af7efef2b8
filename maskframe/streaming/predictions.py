"""Segmentation maps as a stream: keep the newest valid map per image and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.operators.raster import cells_nan
from maskframe.plans.prediction import SEG_LOGITS_INGEST_SQL
from maskframe.session import fresh_folder
from maskframe.sources.logits import KEPT_MAP_COLUMNS, with_map_reason
from maskframe.sources.tables import SEG_LOGITS
from maskframe.streaming.snapshots import SnapshotTable

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
        T.StructField("run_id", T.StringType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("n_nan", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def map_feed(spark: SparkSession, folder: str, glob: str = "seg_logits.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEG_LOGITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{glob}}}")


def run_map_upsert(feed: DataFrame, folder: str) -> SnapshotTable:
    """Newest valid map per key (produced_at, then run_id, then logits) and its valid-row count.

    max and count are plain streaming aggregates, so the state is one row per key; changed
    keys are merged into ``folder/maps`` and invalid maps go to ``folder/quarantine``.
    """
    spark = feed.sparkSession
    checked = with_map_reason(feed)
    quarantine = (
        checked.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    newest = checked.where(F.col("reason").isNull()).groupBy("image_id", "class_idx").agg(
        F.max(F.struct("produced_at", "run_id", "logits", "height", "width")).alias("m"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "image_id",
        "class_idx",
        F.col("m.height").alias("height"),
        F.col("m.width").alias("width"),
        F.col("m.logits").alias("logits"),
        F.col("m.run_id").alias("run_id"),
        F.col("m.produced_at").alias("produced_at"),
        cells_nan(F.col("m.logits")).cast("int").alias("n_nan"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    table = SnapshotTable(spark, f"{folder}/maps", ["image_id", "class_idx"], KEPT_SCHEMA)
    query = (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoints/maps")
        .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quarantine.awaitTermination()
    return table


def prediction_stream_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "map-upsert")
    return run_map_upsert(map_feed(spark, root), folder).read().select(*KEPT_MAP_COLUMNS)


# ---- reference SQL (DuckDB) -------------------------------------------------------------
# Once every map has arrived, the streamed table equals the batch ingest of the same maps.

PREDICTION_STREAM_UPSERT_SQL = SEG_LOGITS_INGEST_SQL
