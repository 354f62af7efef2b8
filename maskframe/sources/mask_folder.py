"""Masks as image files: one greyscale PNG per mask, which training finds by class and image id.

Every run fills a new folder and then names it in a small pointer file, in one rename. Who follows the pointer sees
exactly the masks of one run: no half-written folder, and no file of a mask that was withdrawn since. Folders of earlier runs
stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import HEIGHT, N_PIXELS, WIDTH
from maskframe.functions.rle import decoded_runs
from maskframe.operators.geometry import binary_to_runs, runs_text
from maskframe.operators.png import read_png, write_grey_png
from maskframe.session import ship_package, spread_for_python
from maskframe.sources.storage import delete_own_folder, read_small_text, replace_file, task_store, write_small_text

_POINTER = "_CURRENT"

#: File systems take names of up to so many bytes.
LONGEST_NAME = 255

_FILE = pa.schema([
    ("file_name", pa.string()), ("image_id", pa.string()), ("class_id", pa.int32()),
    ("height", pa.int32()), ("width", pa.int32()), ("encoded_pixels", pa.string()), ("area", pa.int64()),
])


def mask_file_name(class_id: Column, image_id: Column) -> Column:
    """The class digit and the unchanged image id; null if that can't name a file."""
    name = F.concat(class_id.cast("string"), image_id)
    return F.when(~image_id.rlike(r"[/:\p{Cc}]") & (F.octet_length(name) <= LONGEST_NAME), name)


def mask_pixels(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The full raster in bytes, 255 where any of the runs (1-based, column-major, ends included) lies."""
    change = np.bincount(starts - 1, minlength=N_PIXELS + 1) - np.bincount(ends, minlength=N_PIXELS + 1)
    on = np.cumsum(change[:N_PIXELS]) > 0
    return on.reshape(WIDTH, HEIGHT).T * np.uint8(255)


def write_mask_files(masks: DataFrame, folder: str) -> None:
    """Write the masks of ``image_id``, ``class_id`` and ``encoded_pixels`` as files, and make them the current ones of ``folder``.

    Rows with a null mask get no file: a missing file means an empty mask. Keys whose image id can't be a file name are
    listed in the run's table ``unnamed`` (see ``keys_without_file``). ``folder`` lies on storage that all executors reach.
    """
    spark = masks.sparkSession
    ship_package(spark)
    run = f"run-{uuid.uuid4().hex}"
    out, drafts = f"{folder}/{run}/masks", f"{folder}/{run}/drafts"
    for new in (out, drafts):
        system, at = task_store(new)
        system.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, place), (_, draft_place) = task_store(out), task_store(drafts)
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            for name, runs in zip(names, batch.column("runs")):
                # Files appear when they are complete, so one that exists is from an earlier attempt at this task.
                if system.get_file_info(f"{place}/{name}").is_file:
                    continue
                starts, ends = (runs.values.field(part).to_numpy() for part in ("start", "end"))
                draft = f"{draft_place}/{uuid.uuid4().hex}"
                with system.open_output_stream(draft) as file:
                    file.write(write_grey_png(mask_pixels(starts, ends)))
                system.move(draft, f"{place}/{name}")
            yield pa.RecordBatch.from_arrays([batch.column("file_name")], names=["file_name"])

    name = mask_file_name(F.col("class_id"), F.col("image_id"))
    drawn = masks.where("encoded_pixels is not null").withColumn("file_name", name)
    drawn.where("file_name is null").select("image_id", "class_id").write.parquet(f"{folder}/{run}/unnamed")
    named = spread_for_python(drawn.where("file_name is not null"), ["file_name"])
    named = named.select("file_name", decoded_runs(F.col("encoded_pixels")).alias("runs"))
    named.mapInArrow(write, "file_name string").write.parquet(f"{folder}/{run}/names")
    delete_own_folder(spark, drafts)
    write_small_text(spark, f"{folder}/{run}/pointer", run)
    replace_file(spark, f"{folder}/{run}/pointer", f"{folder}/{_POINTER}")


def current_run(spark: SparkSession, folder: str) -> str:
    """The folder of the last complete run; its files lie in ``masks``."""
    run = read_small_text(spark, f"{folder}/{_POINTER}")
    if run is None:
        raise FileNotFoundError(f"no mask files have been written to {folder}")
    return f"{folder}/{run}"


def keys_without_file(spark: SparkSession, folder: str) -> DataFrame:
    """Masks that the last run could not write, since their image id can't be a file name."""
    return spark.read.schema("image_id string, class_id int").parquet(f"{current_run(spark, folder)}/unnamed")


def read_mask_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current files, one row each: name, image id and class, size, and the canonical RLE and number of the bytes that are 255."""
    ship_package(spark)
    run = current_run(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = task_store(f"{run}/masks")
        for batch in batches:
            rows = []
            for name in batch.column("file_name").to_pylist():
                with system.open_input_stream(f"{place}/{name}") as file:
                    on = read_png(file.read())[:, :, 0] == 255
                starts, lens = binary_to_runs(on.T.ravel())
                rows.append((name, name[1:], int(name[0]), *on.shape, runs_text(starts, lens), int(lens.sum())))
            yield pa.RecordBatch.from_pylist([dict(zip(_FILE.names, row)) for row in rows], _FILE)

    names = spark.read.schema("file_name string").parquet(f"{run}/names")
    schema = "file_name string, image_id string, class_id int, height int, width int, encoded_pixels string, area long"
    return spread_for_python(names, ["file_name"]).mapInArrow(read, schema)
