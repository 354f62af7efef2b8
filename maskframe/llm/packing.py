"""Packing documents into training sequences of several permitted lengths.

Pieces are placed largest first, each into the open sequence that it fills best. If none has room, a
new sequence is opened at the permitted length that costs least per token it is expected to hold, given the
pieces still to come. In the end every sequence shrinks to the shortest permitted length that
holds its contents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.llm.token_counts import count_tokens, default_vocabulary
from maskframe.operators.graph import stored
from maskframe.session import ship_package, table_path

LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_PIECES = 50_000

#: So many copies of a document never meet in one sequence.
APART = 4

#: Cost of a sequence: its tokens, plus attention, which costs as much again at this length.
EQUAL_COST_LENGTH = 16_384


def sequence_cost(length: int) -> float:
    return length * (1 + length / EQUAL_COST_LENGTH)


def _length_to_open(sizes: np.ndarray, at: int, lengths: tuple[int, ...]) -> int:
    """The permitted length with the least cost per token, if the piece ``at`` and then the largest fitting later ones go in.

    ``sizes`` are negated piece sizes in ascending order.
    """
    best, best_cost = lengths[-1], float("inf")
    for length in lengths:
        room = length + sizes[at]
        if room < 0:
            continue
        after = at + 1
        for _ in range(8):
            after = max(after, int(np.searchsorted(sizes, -room)))
            if room == 0 or after >= len(sizes):
                break
            room += sizes[after]
            after += 1
        cost = sequence_cost(length) / (length - room)
        if cost < best_cost:
            best, best_cost = length, cost
    return best


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and offset in it, and for each sequence its final length.

    Sizes are from 1 to the largest permitted length.
    """
    order = np.argsort(-sizes, kind="stable")
    falling = -sizes[order].astype(np.int64)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room for exactly r tokens is open
    for at, piece in enumerate(order):
        size = int(-falling[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = _length_to_open(falling, at, lengths), len(used)
            used.append(0)
        bins[piece], offsets[piece] = own, used[own]
        used[own] += size
        if room > size:
            rooms |= 1 << (room - size)
            by_room.setdefault(room - size, []).append(own)
    allowed = np.asarray(lengths)
    return bins, offsets, allowed[np.searchsorted(allowed, used)] if used else allowed[:0]


def pack_apart(sizes: np.ndarray, turn: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pack_sizes`` for the pieces of each turn on their own, so that no sequence holds pieces of two turns."""
    bins, offsets, final = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.zeros(0, np.int64)
    for own in (np.flatnonzero(turn == k) for k in np.unique(turn)):
        packed, offsets[own], made = pack_sizes(sizes[own], lengths)
        bins[own], final = packed + len(final), np.concatenate([final, made])
    return bins, offsets, final


def pack_documents(counted: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_pieces: int = GROUP_PIECES, position: str | None = None) -> DataFrame:
    """Where every part of every document goes, from ``doc_id`` and ``n_tokens``.

    A document longer than the longest permitted length is cut into parts of that length and a rest. One row
    per part: ``doc_id``, ``part`` (from 0), ``first_token``, ``n_tokens``, ``sequence`` (a name that is unique in the
    result), ``offset`` in it and ``sequence_length``. Groups of about ``group_pieces`` parts are packed side by side.

    ``position`` names a column with the place of every row in a wanted order, from 0 without gaps. Then a group
    holds neighbours, and the names of sequences ascend with the first of their documents within a group and
    from group to group. Without it, documents are dealt and ordered by hash.

    Up to ``APART`` rows with one ``doc_id``, such as the repeats of a mix, come into different sequences.

    A document without tokens (or with a null count) gives one row with a null sequence. Rows that repeat a
    ``doc_id`` are packed one by one. An empty table gives an empty result.
    """
    ship_package(counted.sparkSession)
    lengths = tuple(sorted(lengths))
    most = lengths[-1]
    tokens = F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(0)).cast("long")
    place = F.col(position).cast("long") if position else F.lit(None).cast("long")
    rows = counted.select(F.col("doc_id").cast("long").alias("doc_id"), tokens.alias("total"), place.alias("place"))
    rows = rows.select("doc_id", "place", "total", F.posexplode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(most).cast("long"))).alias("part", "first_token"))
    rows = rows.withColumn("n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(most)).cast("long")).drop("total")
    rows = stored(rows, "parts")
    parts, last = rows.agg(F.count("*"), F.max("place")).first()
    groups = max(1, -(-parts // group_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "part", "n_tokens", "place"], kind="stable").reset_index(drop=True)
        full = frame["n_tokens"].to_numpy() > 0
        turn = (frame.groupby(["doc_id", "part"], dropna=False).cumcount() % APART).to_numpy()[full]
        bins, offsets, final = pack_apart(frame["n_tokens"].to_numpy()[full], turn, lengths)
        first = np.full(len(final), np.iinfo(np.int64).max)
        np.minimum.at(first, bins, frame["place"].to_numpy(np.int64)[full])
        number = np.empty(len(final), np.int64)
        number[np.argsort(first, kind="stable")] = np.arange(len(final))
        names = pd.Series(pd.NA, index=frame.index, dtype="Int64")
        offset, sizes = names.copy(), names.copy()
        names[full], offset[full], sizes[full] = (int(frame["bucket"].iloc[0]) << 32) + number[bins], offsets, final[bins]
        return frame.drop(columns=["bucket", "place"]).assign(sequence=names, offset=offset, sequence_length=sizes)

    if position:
        dealt = rows.withColumn("bucket", F.floor(F.col("place") / F.lit(-(-((last or 0) + 1) // groups))))
    else:
        dealt = rows.withColumn("place", F.xxhash64("doc_id", "part")).withColumn("bucket", F.pmod("place", F.lit(groups)))
    return dealt.groupBy("bucket").applyInPandas(pack, "doc_id long, part int, first_token long, n_tokens long, sequence long, offset long, sequence_length long")


def pack_in_file_order(docs: DataFrame, vocabulary: str, lengths: tuple[int, ...] = LENGTHS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pack_documents`` for texts read from files whose order matters, such as the shards of a mix.

    A row's position is the number of rows in earlier files plus its number in its own file, so nothing is sorted.
    """
    name = F.col("_metadata.file_name")
    files = docs.groupBy(name.alias("of")).count()
    # One row per file; part numbers of more than five digits sort after shorter ones.
    earlier = Window.orderBy(F.length("of"), "of").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("of", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    marked = docs.select("doc_id", "text", name.alias("file"), F.col("_metadata.row_index").alias("row"))
    counted = count_tokens(marked, vocabulary, keep=("file", "row")).join(starts, F.col("file") == F.col("of"))
    return pack_documents(counted.withColumn("position", F.col("start") + F.col("row")), lengths, group_pieces, "position")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences for every text of the documents table, measured in tokens of the 50k vocabulary."""
    return pack_documents(count_tokens(spark.read.parquet(table_path(root, "documents")), default_vocabulary()))
