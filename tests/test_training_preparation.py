"""Training data prepared from a native label file. The lines are made up for the test."""

from maskframe.__main__ import main


def test_label_file_with_odd_texts(spark, tmp_path):
    lines = [
        "ImageId_ClassId,EncodedPixels",
        "a.jpg_1,1 3",
        "a.jpg_2,",
        "b.jpg_4,5 2 1 2",
        "c.jpg_1,",
        'd.jpg_1,"1 ,2"',
        '"e\n""x"".jpg_9",1 1',
        "f.jpg_2 ,1 1",
        "g.jpg_3,1 2 3",
    ]
    (tmp_path / "train.csv").write_text("\n".join(lines) + "\n")
    report = main(["training", "--labels", str(tmp_path / "train.csv"), "--out", str(tmp_path / "out")])
    assert report == {"n_labels": 4, "n_quarantined": 4, "n_images": 2}
    rejected = {r.image_class_id: r.status for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert rejected == {"d.jpg_1": "bad_token", 'e\n"x".jpg_9': "bad_key", "f.jpg_2 ": "bad_key", "g.jpg_3": "odd_tokens"}
    table = {r.image_id: r for r in spark.read.parquet(f"{tmp_path}/out/training").collect()}
    assert (table["a.jpg"].rle_1, table["a.jpg"].rle_2, table["b.jpg"].rle_4) == ("1 3", None, "1 2 5 2")
    assert table["b.jpg"].label == [0.0, 0.0, 0.0, 1.0]
    assert sorted(r.split for r in table.values()) == ["train", "valid"]
