"""All stages of the corpus pipeline, one after another."""

import os

import corpus_pipeline


def test_the_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert set(packed["doc_id"]) <= {r.doc_id for r in docs.select("doc_id").collect()}
    placed = packed[packed["n_tokens"] > 0]
    assert len(placed) and (placed["offset"] + placed["n_tokens"] <= placed["sequence_length"]).all()
    assert not placed.duplicated(["doc_id", "part", "sequence"]).any()

    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
