"""Token sequences written in training order.

Texts become token ids, run together with an end mark after each, and are cut into sequences of equal length.
A keyed permutation gives every sequence a slot in one global random order. Shards
hold ranges of slots at a fixed stride, so training reads files from front to back, and a run that
stopped at a slot goes on at a known byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.llm.token_counts import default_vocabulary, encode_by_chunks, load_encoder
from maskframe.operators.graph import stored
from maskframe.session import fresh_folder, ship_package, spread_for_python, table_path
from maskframe.sources.storage import task_store

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 16_384
KEY = 20_240_601
FEISTEL_ROUNDS = 6

#: Sequences that are read from a shard at a time.
READ_SEQUENCES = 256


def permuted(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """A keyed permutation of 0..n-1, computed for each number on its own.

    A balanced Feistel network permutes the smallest even number of bits that holds ``n``; results of ``n``
    and more go through it again until they fall below (cycle-walking).
    """
    half = max(1, -(-max(n - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 2**63, FEISTEL_ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            h = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        return left << shift | right

    out = once(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= n)).size:
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` token ids (``tokens``: 16-bit, 32-bit for vocabularies over 65,536, little-endian).

    ``part`` and ``place`` tell where a sequence was made. Texts of a partition are run together in order, each
    with an end mark; end marks fill up the partition's last sequence.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        kind = np.dtype("<u2" if len(encoder.token_bytes) <= 1 << 16 else "<u4")
        end, part, place = np.array([encoder.end_id], kind), TaskContext.get().partitionId(), 0
        waiting, held = [], 0

        def full(ids: np.ndarray) -> pa.RecordBatch:
            rows = [own.tobytes() for own in ids.reshape(-1, length)]
            places = np.arange(place, place + len(rows))
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(places, pa.int64()), pa.array(rows, pa.binary())], names=["part", "place", "tokens"])

        for batch in batches:
            for text in batch.column("text"):
                if not (text := text.as_py()):
                    continue
                for ids in (*encode_by_chunks(encoder, text), end):
                    waiting.append(ids.astype(kind))
                    held += len(ids)
                if held >= 256 * length:
                    ids = np.concatenate(waiting)
                    cut = held // length * length
                    yield full(ids[:cut])
                    waiting, held, place = [ids[cut:]], held - cut, place + cut // length
        if held:
            yield full(np.concatenate([*waiting, np.repeat(end, -held % length)]))

    return docs.select("text").mapInArrow(run, "part int, place long, tokens binary")


def numbered_sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """All sequences of a corpus with their place in training order: ``slot``, ``shard``, ``place`` in the shard, ``tokens``.

    Slots run from 0 without gaps; rows come in any order. ``docs`` needs ``text``; further columns are ignored.
    Null and empty texts give no tokens, repeated rows count each. An empty table gives an empty result.
    """
    made = stored(token_sequences(docs, vocabulary, length), "sequences", "zstd")
    parts = made.groupBy("part").agg(F.count("*").alias("n"))
    # One row per input partition, whatever the number of sequences.
    offsets = stored(parts.select(F.col("part").alias("own"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"), "n"), "offsets")
    total = offsets.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    numbered = made.join(offsets.hint("broadcast") if offsets.count() <= 1_000_000 else offsets, F.col("part") == F.col("own"))
    placed = numbered.select(slot(F.col("before") + F.col("place")).alias("slot"), "tokens")
    return placed.select("slot", F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"), (F.col("slot") % shard_sequences).alias("place"), "tokens")


def training_order(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """``numbered_sequences`` with rows in slot order."""
    return numbered_sequences(docs, vocabulary, length, shard_sequences, key).repartitionByRange("slot").sortWithinPartitions("slot")


@F.arrow_udf(T.BinaryType())
def packed(tokens: pa.Array) -> pa.Array:
    """Compressed sequences, which take less disk on their way to a shard."""
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.compress(row.as_buffer(), asbytes=True) for row in tokens], pa.binary())


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(numbered: DataFrame, folder: str) -> DataFrame:
    """Write one file per shard: the sequences' bytes in slot order, nothing else. Returns a row per file.

    ``folder`` is an absolute path or a URI on storage that all executors share. A file appears under its name when it is
    complete; a task that runs again replaces it with the same bytes.
    """
    ship_package(numbered.sparkSession)
    store, path = task_store(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out, rows, size, first = None, None, 0, 0, 0
        draft = f"{path}/.{uuid.uuid4().hex}"
        codec = pa.Codec("zstd")

        def finish() -> pa.RecordBatch:
            out.close()
            store.move(draft, f"{path}/{shard_name(now)}")
            return pa.RecordBatch.from_pydict({"shard": pa.array([now], pa.int32()), "first_slot": [first], "n_sequences": [rows], "n_bytes": [size]})

        for batch in batches:
            for shard, slot, length, tokens in zip(*(batch.column(c).to_pylist() for c in ("shard", "slot", "length", "packed"))):
                if shard != now:
                    if out:
                        yield finish()
                    now, out, rows, size, first = shard, store.open_output_stream(draft), 0, 0, slot
                out.write(codec.decompress(tokens, length))
                rows, size = rows + 1, size + length
        if out:
            yield finish()

    whole = numbered.select("shard", "slot", F.octet_length("tokens").alias("length"), packed("tokens").alias("packed")).repartitionByRange("shard").sortWithinPartitions("slot")
    return stored(whole.mapInArrow(run, "shard int, first_slot long, n_sequences long, n_bytes long"), "shards")


def read_sequences(folder: str, slot: int, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, kind: str = "<u2") -> Iterator[np.ndarray]:
    """Sequences from ``slot`` on, in training order, as a training run reads them."""
    store, path = task_store(folder)
    stride = length * np.dtype(kind).itemsize
    shard, skip = divmod(slot, shard_sequences)
    while store.get_file_info(name := f"{path}/{shard_name(shard)}").type == fs.FileType.File:
        with store.open_input_file(name) as file:
            file.seek(skip * stride)
            while row := file.read(stride):
                yield np.frombuffer(row, kind)
        shard, skip = shard + 1, 0


def read_shards(files: DataFrame, folder: str) -> DataFrame:
    """The rows of ``numbered_sequences`` from the shards that ``write_shards`` wrote to ``folder`` and listed in ``files``."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = task_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                stride = row["n_bytes"] // row["n_sequences"]
                with store.open_input_file(f"{path}/{shard_name(row['shard'])}") as file:
                    for place in range(0, row["n_sequences"], READ_SEQUENCES):
                        data = file.read(stride * READ_SEQUENCES)
                        tokens = [data[at : at + stride] for at in range(0, len(data), stride)]
                        places = np.arange(place, place + len(tokens))
                        shards = pa.array(np.full(len(tokens), row["shard"], np.int32))
                        yield pa.RecordBatch.from_arrays([pa.array(row["first_slot"] + places), shards, pa.array(places), pa.array(tokens, pa.binary())], names=["slot", "shard", "place", "tokens"])

    return spread_for_python(files, ["shard"]).mapInArrow(run, "slot long, shard int, place long, tokens binary")


def document_training_order(spark: SparkSession, root: str) -> DataFrame:
    """All texts of the documents table as token sequences in training order, written as shards and read from them."""
    folder = fresh_folder(spark, "training-order")
    numbered = numbered_sequences(spark.read.parquet(table_path(root, "documents")), default_vocabulary())
    return read_shards(write_shards(numbered, folder), folder)
