"""8-connected components of label masks: a mask at a time, or tile by tile for masks that no task can hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.constants import HEIGHT
from maskframe.operators.geometry import component_roots, component_table, runs_to_segments
from maskframe.operators.graph import connected_components, stored
from maskframe.operators.runs import flat_runs
from maskframe.session import python_tasks, ship_package, spread_for_python

COMPONENT_SCHEMA = (
    "image_id string, class_id int, component_id int, size bigint, "
    "x_min int, x_max int, y_min int, y_max int"
)
#: Tiles have so many columns.
TILE_COLUMNS = 4096
#: So many masks or tiles are labelled in one pass.
MASKS_AT_ONCE = 500


def _side_by_side(runs: pa.ListArray, first_column: np.ndarray, height: int) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """Components of many masks at once, which are laid side by side with a gap between.

    Gives the components with the mask that each is in (``row``), and all column segments: component, x, y0 and y1. ``first_column``
    is a column up to which each mask is empty.
    """
    row, start, length = flat_runs(runs)
    local = start - first_column[row] * height
    span = int((local + length).max(initial=0)) // height + 2
    x, y0, y1 = runs_to_segments(local + row * span * height, length, height)
    table = component_table(x, y0, y1, height)
    inverse = table.pop("inverse")
    table["row"] = table["x_min"] // span
    back = first_column[table["row"]] - table["row"] * span
    table["component_id"] += back * height
    table["x_min"] += back
    table["x_max"] += back
    return table, (inverse, x + back[inverse], y0, y1)


def _keyed(batch: pa.RecordBatch, row: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    keys = {c: batch.column(c).take(pa.array(row)) for c in ("image_id", "class_id")}
    return pa.RecordBatch.from_pydict(keys | {c: pa.array(columns[c], kind) for c, kind in kinds.items()})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, MASKS_AT_ONCE):
            yield batch.slice(at, MASKS_AT_ONCE)


def mask_components(masks: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Components of canonical masks (``runs`` array of struct(start, len) per key).

    component_id is the smallest flat position of the component; size its pixel count.
    """
    ship_package(masks.sparkSession)
    kinds = {c: pa.int64() if c == "size" else pa.int32() for c in ("component_id", "size", "x_min", "x_max", "y_min", "y_max")}

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            table, _ = _side_by_side(part.column("runs"), np.zeros(part.num_rows, np.int64), height)
            yield _keyed(part, table["row"], table, kinds)

    return spread_for_python(masks.select("image_id", "class_id", "runs"), ["image_id", "class_id"]).mapInArrow(label, COMPONENT_SCHEMA)


def _tile_pieces(intervals: DataFrame, tile_pixels: int) -> DataFrame:
    """Intervals cut at tile borders, with the number of their tile."""
    tile_of = lambda position: F.floor((position - 1) / F.lit(tile_pixels))
    cut = intervals.select("image_id", "class_id", "start", "end", F.explode(F.sequence(tile_of(F.col("start")), tile_of(F.col("end")))).alias("tile"))
    first = F.greatest(F.col("start"), F.col("tile") * tile_pixels + 1)
    last = F.least(F.col("end"), (F.col("tile") + 1) * tile_pixels)
    return cut.select("image_id", "class_id", "tile", first.alias("start"), (last - first + 1).alias("len"))


def tiled_components(intervals: DataFrame, height: int = HEIGHT, tile_columns: int = TILE_COLUMNS) -> DataFrame:
    """``mask_components`` for masks of any width, from one row per canonical run (``start``, ``end``); ids are long here.

    Each tile of ``tile_columns`` columns is labelled by itself. Where two tiles meet, the outermost columns on both
    sides tell which of their components touch, and components that are linked that way, over any number of tiles, become one.
    A task holds the runs of one tile, or of two columns. Keys are not null; an empty table gives an empty result.
    """
    ship_package(intervals.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            tile = part.column("tile").to_numpy()
            table, (component, x, y0, y1) = _side_by_side(part.column("runs"), tile * tile_columns, height)
            yield _keyed(part, table["row"], table | {"border": pa.nulls(len(table["row"]), pa.int64())}, kinds)
            row = table["row"][component]
            for border, column in ((tile, tile * tile_columns), (tile + 1, (tile + 1) * tile_columns - 1)):
                at = np.flatnonzero(x == column[row])
                beside = {"component_id": table["component_id"][component[at]], "x_min": x[at], "y_min": y0[at], "y_max": y1[at], "border": border[row[at]]}
                yield _keyed(part, row[at], {c: pa.nulls(len(at), pa.int64()) for c in kinds} | beside, kinds)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            row, found = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("beside")).to_numpy()), part.column("beside").flatten()
            x, y0, y1, component = (found.field(c).to_numpy(zero_copy_only=False) for c in ("x_min", "y_min", "y_max", "component_id"))
            # Each border has two columns: the last of one tile and the first of the next.
            x = x - part.column("border").to_numpy()[row] * tile_columns + 1 + 3 * row
            other = component[component_roots(x, y0, y1)]
            at = np.flatnonzero(component != other)
            yield _keyed(part, row[at], {"component_id": component[at], "other": other[at]}, {"component_id": pa.int64(), "other": pa.int64()})

    kinds = {c: pa.int64() for c in ("component_id", "size", "x_min", "x_max", "y_min", "y_max", "border")}
    schema = "image_id string, class_id int, " + ", ".join(f"{c} long" for c in kinds)
    key = ["image_id", "class_id"]
    # Dealt over a fixed number of tasks, as adaptive execution would join these small rows into a few large tasks.
    pieces = _tile_pieces(intervals, tile_columns * height).repartition(python_tasks(intervals.sparkSession), *key, "tile")
    tiles = pieces.groupBy(*key, "tile").agg(F.array_sort(F.collect_list(F.struct("start", "len"))).alias("runs"))
    # Rows with a border are segments beside it; the others are components.
    labelled = stored(tiles.mapInArrow(label, schema), "tiles")
    beside = labelled.where("border is not null").groupBy(*key, "border").agg(F.array_sort(F.collect_list(F.struct("x_min", "y_min", "y_max", "component_id"))).alias("beside"))
    links = beside.mapInArrow(meet, "image_id string, class_id int, component_id long, other long")
    node = lambda c: F.struct("image_id", "class_id", F.col(c).alias("id"))
    whole = connected_components(links.select(node("component_id").alias("a"), node("other").alias("b")))
    parts = labelled.where("border is null").withColumn("node", node("component_id")).join(whole, "node", "left")
    parts = parts.withColumn("component_id", F.coalesce("component.id", "component_id"))
    return parts.groupBy("image_id", "class_id", "component_id").agg(
        F.sum("size").alias("size"), *(f(c).cast("int").alias(c) for c, f in (("x_min", F.min), ("x_max", F.max), ("y_min", F.min), ("y_max", F.max)))
    )
