"""Nearest vectors by multi-index hashing over learned binary codes.

Vectors are turned by learned rotations so that the signs of their components lose as little as
possible; the signs are the code. Codes are cut into substrings. If two codes differ in at most ``r`` of
their bits, at least one of their ``m`` substrings differs in at most ``r // m`` bits (pigeonhole), so
probing each substring's index with that radius finds every code within ``r``. The vectors found are
ranked by their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.operators.graph import stored
from maskframe.session import ship_package, table_path

#: The codes are learned on about so many vectors, with so many rotations of one bit per component each.
SAMPLE_ROWS = 10_000
ROTATIONS = 4
ROUNDS = 15
#: Share of true neighbours that the radius must cover in the sample.
COVERAGE = 0.98
SUBSTRING_BITS = 8

BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 5_000
TOP = 20

_VALUES = np.arange(256, dtype=np.uint8)
_BIT_DISTANCE = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


@dataclass
class Codes:
    """Learned codes: the centre and directions whose signs are the bits, and the search radius in bits."""

    centre: np.ndarray
    directions: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.centre) @ self.directions > 0, axis=1)


def _rotation(data: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A rotation that brings the vectors near the corners of a cube, by alternating signs and Procrustes fits."""
    turn = np.linalg.qr(rng.standard_normal((data.shape[1], data.shape[1])))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(data.T @ np.sign(data @ turn))
        turn = left @ right
    return turn


def learn_codes(sample: np.ndarray, n_vectors: int, top: int = TOP, seed: int = 5) -> Codes:
    """Codes for a table of ``n_vectors`` from a sample of its vectors."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(0)
    codes = Codes(centre, np.concatenate([_rotation(sample - centre, rng) for _ in range(ROTATIONS)], axis=1))
    bits = codes.encode(sample)
    # In the whole table the nearest `top` are as near as the nearest few of the sample.
    near = int(min(len(sample) - 1, max(1, np.ceil(top * len(sample) / max(n_vectors, 1)))))
    distances = []
    for at in rng.permutation(len(sample))[:500]:
        product = sample @ sample[at]
        product[at] = -np.inf
        nearest = np.argpartition(-product, near - 1)[:near] if near else np.zeros(0, int)
        distances.append(np.bitwise_count(bits[nearest] ^ bits[at]).sum(1))
    found = np.concatenate(distances) if distances else np.zeros(0)
    codes.radius = int(np.ceil(np.quantile(found, COVERAGE))) if len(found) else bits.shape[1] * 8
    return codes


class CodeIndex:
    """The codes of a block of vectors, with an index of each substring."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
        self.long = np.ascontiguousarray(padded).view(np.uint64)
        self.order = [np.argsort(column, kind="stable") for column in bits.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(bits.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of every code that differs from ``code`` in at most ``radius`` bits."""
        near = radius // len(code)
        probes = [np.flatnonzero(_BIT_DISTANCE[value] <= near) for value in code]
        rows = None
        if sum(len(p) for p in probes) < 256:  # else the probes reach each code about once or more: compare all
            parts = [order[starts[v] : starts[v + 1]] for order, starts, own in zip(self.order, self.starts, probes) for v in own]
            rows = np.unique(np.concatenate(parts))
        long = np.pad(code, (0, -len(code) % 8)).view(np.uint64)
        table = self.long if rows is None else self.long[rows]
        differ = np.zeros(len(table), np.uint16)
        for k, part in enumerate(long):
            differ += np.bitwise_count(table[:, k] ^ part)
        hit = np.flatnonzero(differ <= radius)
        return hit if rows is None else rows[hit]


def _search_block(codes: Codes, top: int, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """The nearest ``top`` of the block's vectors for each query."""
    found = []
    if len(queries) and len(block):
        block = block.sort_values("vec_id", kind="stable")
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
        index = CodeIndex(codes.encode(vectors))
        asked = np.stack(queries["vector"].to_numpy())
        for query, vector, code in zip(queries["vec_id"], asked, codes.encode(asked)):
            radius, limit = codes.radius, 8 * len(code)
            while True:
                rows = index.within(code, radius)
                rows = rows[ids[rows] != query]
                if len(rows) >= top or radius >= limit:
                    break
                radius = min(limit, radius + max(4, limit // 16))
            score = (vectors[rows] * vector).sum(1)
            best = np.lexsort((ids[rows], -score))[:top]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: Column) -> Column:
    """Whether a vector is there, not zero, and has only finite components."""
    bad = F.exists(vectors, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.isNotNull() & ~bad & F.exists(vectors, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For each row that ``is_query`` selects, the ``top`` other rows with the largest inner products.

    ``vectors`` needs ``vec_id`` and ``embedding`` (vectors of one length); further columns are ignored. One row
    per query and neighbour: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, with ties in favour of the
    smaller ``vec_id``. Vectors that are null, zero, or hold null or non-finite components take no part.
    With fewer than ``top`` other rows, all are returned. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col("embedding").cast("array<double>")
    rows = stored(vectors.select("vec_id", whole.alias("vector"), is_query.alias("asks")).where(usable(F.col("vector"))), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1.0, SAMPLE_ROWS / n) * (1 << 30)))
    sample = drawn.select("vector").toArrow()["vector"].combine_chunks()
    width = rows.select(F.size("vector")).first()[0]
    codes = learn_codes(sample.flatten().to_numpy().reshape(-1, width), n, top) if len(sample) else Codes(np.zeros(width), np.eye(width), width)

    blocks, groups = -(-n // BLOCK_VECTORS), max(1, -(-asked // BLOCK_QUERIES))
    of_block, of_group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    def every(k: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long")))

    held = rows.select("vec_id", "vector", of_block.alias("block"), every(groups).alias("asking"))
    queries = rows.where("asks").select("vec_id", "vector", every(blocks).alias("block"), of_group.alias("asking"))
    found = queries.groupBy("block", "asking").cogroup(held.groupBy("block", "asking")).applyInPandas(
        lambda own, block: _search_block(codes, top, own, block), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth row of the embeddings table."""
    return nearest_vectors(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
