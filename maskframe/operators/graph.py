"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.session import fresh_folder
from maskframe.sources.storage import delete_own_folder


def _written(df: DataFrame, purpose: str, compression: str = "snappy") -> tuple[str, DataFrame]:
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=compression)
    return folder, df.sparkSession.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What follows no longer depends on executors that hold parts of its inputs.
    """
    return _written(df, purpose, compression)[1]


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for all nodes of ``links`` (``a``, ``b``).

    Alternates two steps that keep the components and at last turn each into a star around its
    smallest node: every node hands its larger neighbours, then its smaller ones, to the
    smallest node that it knows. Each step is a grouped minimum and a join, so a node with very many links
    is combined before the shuffle and its join is split. Links may repeat and point either way;
    an empty table gives an empty result.
    """
    spark: SparkSession = links.sparkSession
    folder, links = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        last, (folder, links) = folder, _written(smaller.where("a != b").distinct(), "links")
        delete_own_folder(spark, last)  # made by the step before, and no longer read
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
