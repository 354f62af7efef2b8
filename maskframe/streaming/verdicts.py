"""Both models' outputs as streams: one verdict per image on the defects that both confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.constants import CLASS_INDICES
from maskframe.operators.raster import kept_area, sigmoid
from maskframe.plans.prediction import class_params
from maskframe.session import fresh_folder, ship_package, spread_for_python
from maskframe.sources.logits import with_map_reason
from maskframe.sources.tables import CLS_LOGITS
from maskframe.streaming.predictions import map_feed
from maskframe.streaming.snapshots import SnapshotTable

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("n_ready", T.IntegerType()),
        T.StructField("defects", T.ArrayType(T.IntegerType())),
        T.StructField("defect_area", T.LongType()),
    ]
)


def score_feed(spark: SparkSession, folder: str, glob: str = "cls_logits.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Class logits read as a stream from what matches ``glob`` in ``folder``."""
    reader = spark.readStream.schema(CLS_LOGITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{glob}}}")


def _measured_maps(valid: DataFrame, params: DataFrame) -> DataFrame:
    """``map`` orders the maps of a key as the newest-map table does; the area of its kept components comes last."""
    maps = spread_for_python(valid.join(F.broadcast(params), "class_idx"), ["image_id", "class_idx"])
    area = kept_area("logits", "height", "width", "threshold", "min_size")
    return maps.select("image_id", "class_idx", F.struct("produced_at", "run_id", "logits", "height", "width", area.alias("area")).alias("map"))


def _flagged_scores(scores: DataFrame, params: DataFrame) -> DataFrame:
    """``score`` orders the logits of a key, newest first and NaN below all others; the presence flag comes last."""
    usable = F.col("logit").isNotNull() & ~F.isnan("logit")
    flag = usable & (sigmoid(F.col("logit")) > F.col("cls_threshold"))
    rows = scores.join(F.broadcast(params), "class_idx")
    return rows.select("image_id", "class_idx", F.struct("produced_at", usable.alias("usable"), "logit", flag.alias("flag")).alias("score"))


def _verdict() -> list[Column]:
    """Columns of the verdict from ``map_0`` .. ``map_3`` and ``score_0`` .. ``score_3``."""
    ready = [F.col(f"map_{c}").isNotNull() & F.col(f"score_{c}").isNotNull() for c in CLASS_INDICES]
    confirmed = [F.coalesce(F.col(f"score_{c}.flag") & (F.col(f"map_{c}.area") > 0), F.lit(False)) for c in CLASS_INDICES]
    areas = [F.when(yes, F.col(f"map_{c}.area")).otherwise(0) for c, yes in zip(CLASS_INDICES, confirmed)]
    defects = F.array_compact(F.array(*[F.when(yes, F.lit(c + 1)) for c, yes in zip(CLASS_INDICES, confirmed)]))
    return [sum(r.cast("int") for r in ready).alias("n_ready"), defects.alias("defects"), sum(areas).cast("bigint").alias("defect_area")]


def run_image_verdicts(maps: DataFrame, scores: DataFrame, params: DataFrame, folder: str) -> SnapshotTable:
    """Keep ``folder/verdicts`` equal to the verdict on everything that has arrived from both feeds.

    A class is ready when it has a valid map and a logit, and a defect when its newest logit passes the class threshold
    and its newest map keeps a component; ``defect_area`` sums the pixels of those components. Both feeds run into
    one aggregate per image, so either may be ahead, and a newer row may withdraw a defect. Each map is
    measured once, when it arrives. Invalid maps go to ``folder/quarantine``. ``params`` has one row per class index 0..3.
    """
    spark = maps.sparkSession
    ship_package(spark)
    checked = with_map_reason(maps)
    quarantine = (
        checked.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    measured = _measured_maps(checked.where(F.col("reason").isNull()), params)
    rows = measured.unionByName(_flagged_scores(scores, params), allowMissingColumns=True)
    newest = [F.max(F.when(F.col("class_idx") == c, F.col(kind))).alias(f"{kind}_{c}") for kind in ("map", "score") for c in CLASS_INDICES]
    verdicts = rows.groupBy("image_id").agg(*newest).select("image_id", *_verdict())
    table = SnapshotTable(spark, f"{folder}/verdicts", ["image_id"], VERDICT_SCHEMA)
    query = (
        verdicts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoints/verdicts")
        .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quarantine.awaitTermination()
    return table


def image_verdict_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "image-verdicts")
    return run_image_verdicts(map_feed(spark, root), score_feed(spark, root), class_params(spark, root), folder).read()
