"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of all tables.
Its result is written as Parquet and read again before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskframe.llm.language import fit_languages, keep_identified, typical_scores
from maskframe.llm.mixing import mixed_documents
from maskframe.llm.near_duplicates import drop_near_duplicates
from maskframe.llm.packing import pack_in_file_order
from maskframe.llm.secret_scan import redact_secrets
from maskframe.llm.token_counts import default_vocabulary
from maskframe.operators.graph import stored
from maskframe.session import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are in no language that the labelled documents show."""
    model = fit_languages(docs)
    return keep_identified(docs, model, typical_scores(docs, model))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside the texts; every document stays."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources give words by their weights, in shuffled order."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document of the mix into training sequences, which keep to the order of its shards."""
    return pack_in_file_order(docs, default_vocabulary())


STAGES = [
    ("language", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
