"""Exact token counts of texts of any length.

A huge text is not encoded in one piece: it is cut into chunks that overlap, each chunk is
encoded with the offsets of its tokens, and neighbouring chunks are spliced at a boundary where
both are proven to agree with the encoding of the whole text. Memory stays bounded by the chunk size
and the cost of very long texts stays linear.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.session import ship_package, table_path

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
TOKEN_LIMIT = 512

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write bytes that are not printable as characters from 256 on, in byte order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class ByteLevelEncoder:
    """Token ids and byte offsets by a byte-level BPE vocabulary stored as ``tokenizer.json``.

    Ids of such vocabularies follow merge order, which is all that the encoder needs. Special strings
    of the file (such as an end-of-text mark) are one token each wherever a text holds them, as
    the file's own library has it by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.end_id = max(special.values()) if special else max(ranks.values())
        self.token_bytes = np.zeros(self.encoding.n_vocab, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        for token, i in special.items():
            self.token_bytes[i] = len(token.encode())

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if self.special and self.special.search(text) else self.encoding.encode_ordinary(text)


def _stable_boundary(text: str, lo: int, hi: int) -> int:
    """The first offset in [lo, hi) where a space follows a character that is not white space, else -1.

    No piece of the split pattern holds a white-space character after another kind of
    character, and bytes merge only inside a piece. So the encoding of the whole text has a boundary
    there, and what follows is encoded as if the text began there.
    """
    found = re.compile(r"(?<=\S) ").search(text, lo, hi)
    return found.start() if found else -1


def encode_by_chunks(encoder: ByteLevelEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
    """Token ids of ``text``, in parts whose concatenation equals the encoding of the whole text.

    Each chunk reaches ``overlap`` characters into the next. The two encodings are spliced at a
    stable boundary inside the overlap, which both must have among their token offsets; if there is
    none, the overlap is doubled, at last up to the end of the text.
    """
    start = 0
    while len(text) - start > chunk + overlap:
        reach = overlap
        while True:
            stop = min(start + chunk + reach, len(text))
            if stop == len(text):
                yield np.asarray(encoder.encode(text[start:]), np.int32)
                return
            # The chunk's last piece may be cut off, so the boundary must lie before the final character.
            at = _stable_boundary(text, start + chunk, stop - 1)
            if at > 0 and not _inside_special(encoder, text, at):
                ids = np.asarray(encoder.encode(text[start:stop]), np.int32)
                offsets = np.cumsum(encoder.token_bytes[ids])
                size = len(text[start:at].encode())
                k = int(np.searchsorted(offsets, size))
                if k < len(ids) and offsets[k] == size:
                    yield ids[: k + 1]
                    start = at
                    break
            reach *= 2
    yield np.asarray(encoder.encode(text[start:]), np.int32)


def _inside_special(encoder: ByteLevelEncoder, text: str, at: int) -> bool:
    """Whether a special string with a space in it spans the offset."""
    if encoder.special is None:
        return False
    reach = 256
    return any(m.start() < at - max(0, at - reach) < m.end() for m in encoder.special.finditer(text[max(0, at - reach) : at + reach]))


_encoders: dict[str, ByteLevelEncoder] = {}


def load_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python process."""
    if path not in _encoders:
        _encoders[path] = ByteLevelEncoder(path)
    return _encoders[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, chunk: int = CHUNK_CHARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """UTF-8 size and token count of every text; one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; of further columns, those in ``keep`` stay. ``vocabulary`` is a
    file path that every executor can read. ``over_limit`` says whether a text has more than ``limit``
    tokens. A null text counts as empty: 0 bytes, 0 tokens. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            counts = [sum(len(ids) for ids in encode_by_chunks(encoder, t.as_py() or "", chunk)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=[*kept, "n_bytes", "n_tokens"])

    kept = ["doc_id", *keep]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    source = docs.select(*kept, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = source.mapInArrow(run, f"{kinds}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every text of the documents table, by the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(table_path(root, "documents")), default_vocabulary())
