"""Exact duplicates of new documents among all texts seen before, by a minimal perfect hash.

The history keeps one digest per distinct text. It is dealt into shards, and each shard numbers its
digests without gaps or collisions. The slot of that number holds the full digest, the document that stays for this text
and how many copies there are. A new text is looked up by computing its slot and comparing the digest in it:
equal digests are repeats, and texts without a slot of their own are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.words import mix
from maskframe.operators.graph import stored
from maskframe.session import ship_package, table_path

#: Digests that one shard holds on average, and new ones that one task looks up there: some megabytes each.
SHARD_DIGESTS = 100_000
#: Stands for a missing document id inside the slots.
NO_ID = -(1 << 63)

INDEX_SCHEMA = "shard long, n_shards long, levels array<long>, taken binary, digests binary, keep_ids binary, copies binary"
FOUND_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text, with every stretch of white space replaced by one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per text: ``digest``, the smallest ``doc_id`` as ``keep_id``, and the number of ``copies``."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _as_words(digests: pa.Array) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    factors = np.random.default_rng(level).integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (mix((words * factors).sum(1, dtype=np.uint64)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the levels, their places that are taken, and the digest in each slot.

    A level offers two places per digest that is left. Whoever has a place alone takes it; the others go on to the next
    level. The slot of a digest is the number of places taken before its own.
    """
    left, levels, taken, order = np.arange(len(words)), [], [], []
    while len(left):
        size = 2 * len(left)
        place = _places(words[left], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        settled = alone[place]
        order.append(left[settled][np.argsort(place[settled])])
        left = left[~settled]
        levels.append(size)
        taken.append(alone)
    return levels, np.concatenate([np.zeros(0, bool), *taken]), np.concatenate([np.zeros(0, np.int64), *order])


def slots_of(words: np.ndarray, levels: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot of each digest; one that the hash was not built from gets any slot or -1."""
    slot, left, first = np.full(len(words), -1), np.arange(len(words)), 0
    rank = np.cumsum(taken) - 1
    for level, size in enumerate(levels):
        place = first + _places(words[left], level, size)
        slot[left[taken[place]]] = rank[place[taken[place]]]
        left = left[~taken[place]]
        first += size
    return slot


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def build_index(history: DataFrame) -> DataFrame:
    """The lookup table of a history (``digest``, ``keep_id``, ``copies``, no digest twice), one row per shard."""
    ship_package(history.sparkSession)
    n_shards = history.count() // SHARD_DIGESTS + 1

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        words = _as_words(shard["digest"])
        levels, taken, order = perfect_hash(words)
        held = [words[order], *(shard[c].fill_null(NO_ID).to_numpy()[order] for c in ("keep_id", "copies"))]
        row = {"shard": shard["shard"][0].as_py(), "n_shards": n_shards, "levels": levels, "taken": np.packbits(taken).tobytes()}
        row |= {name: values.tobytes() for name, values in zip(("digests", "keep_ids", "copies"), held)}
        return pa.Table.from_pylist([row], pa.schema([(n, t) for n, t in zip(row, (pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4))]))

    return history.select(_shard(n_shards), "digest", "keep_id", "copies").groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def look_up(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``texts`` (``digest``, ``keep_id``, ``copies``) with the document that stays and the size of the whole group.

    A text of the history joins the group there; any other is a group of its own.
    """
    ship_package(texts.sparkSession)
    n_shards = (index.select("n_shards").first() or [1])[0]
    pieces = texts.count() // (SHARD_DIGESTS * n_shards) + 1
    new = texts.select(_shard(n_shards), F.pmod(F.hash("digest"), F.lit(pieces)).alias("piece"), "digest", "keep_id", "copies")
    known = index.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))

    def match(own: pa.Table, shard: pa.Table) -> pa.Table:
        keep, size = own["keep_id"].fill_null(NO_ID).to_numpy().copy(), own["copies"].to_numpy().copy()
        blank = own["keep_id"].is_null().to_numpy().copy()
        if own.num_rows and shard.num_rows:
            row = shard.to_pylist()[0]
            taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["levels"])).astype(bool)
            held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
            words = _as_words(own["digest"])
            slot = slots_of(words, row["levels"], taken)
            same = (slot >= 0) & (held[slot] == words).all(1)
            before = np.frombuffer(row["keep_ids"], np.int64)[slot[same]]
            blank[same] &= before == NO_ID
            keep[same] = np.where(before == NO_ID, keep[same], before)
            size[same] += np.frombuffer(row["copies"], np.int64)[slot[same]]
        return pa.table({"digest": own["digest"], "keep_id": pa.array(keep, mask=blank), "group_size": size})

    return new.groupBy("shard", "piece").cogroup(known.groupBy("shard", "piece")).applyInArrow(match, FOUND_SCHEMA)


def exact_duplicates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of equal texts over two deliveries, one row per row of both (tables as of ``text_digests``).

    ``keep_id`` is the document that stays: the smallest ``doc_id`` of the old rows with this text or, if there are none, of the new ones.
    ``group_size`` counts all rows with the text, and ``kept`` marks the one that stays.

    White space counts as one space, and a null text as empty. Rows without a ``doc_id`` stay only if no row of their group has one;
    rows that repeat a ``doc_id`` and its text stay or go together. Either delivery may be empty.
    """
    history = stored(distinct_texts(old), "history")
    texts = stored(distinct_texts(new), "texts")
    found = look_up(texts, stored(build_index(history), "index"))
    # A text found again is listed twice; the larger group is the whole one.
    groups = history.select("digest", "keep_id", F.col("copies").alias("group_size")).unionByName(found).where("group_size > 1")
    groups = groups.groupBy("digest").agg(F.max(F.struct("group_size", "keep_id")).alias("g")).select("digest", "g.*")
    rows = old.unionByName(new).join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over the documents table, whose older half (by ``doc_id``) is the history of the newer one."""
    digests = stored(text_digests(spark.read.parquet(table_path(root, "documents"))), "digests")
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    return exact_duplicates(digests.where(old), digests.where(~old))
