"""Mixing sources to target weights by exact block quotas.

Every source is dealt into blocks by a hash of its documents, which permutes it. A source that should
give more words than it has is taken in whole passes; the last pass takes blocks in order until the
target is reached. The blocks of all sources are then spread over output shards by a splitting tree: each
node divides its exact block quotas between its two halves by a multivariate hypergeometric draw, so
that every shard holds a random sample of the mix without any block being used twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.llm.words import map_slices
from maskframe.operators.graph import stored
from maskframe.session import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Every source has at least ``2 ** LEAST_BLOCK_BITS`` blocks, and so many for each shard of the mix.
LEAST_BLOCK_BITS = 10
BLOCKS_PER_SHARD = 16
SHARD_WORDS = 50_000_000
SEED = 17

#: Tables of one row per source or block are broadcast up to this many rows (tens of megabytes), else joined.
BROADCAST_ROWS = 200_000


def _small(table: DataFrame) -> DataFrame:
    """Broadcast hint for a table that was counted and found small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _place(seed: int) -> Column:
    """Where the permutation of its source puts a document, in [0, 2**62)."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 62))


def _block(place: Column, bits: int) -> Column:
    """The leading bits of a place: a source has ``2 ** bits`` blocks."""
    return F.shiftright(place, 62 - bits).cast("int")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The words each source should give, from ``source`` and its ``source_size``.

    Sources in code-point order, null last, get the weights in turn, and share the sum of all sizes.
    A target stops at ``most_repeats`` times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    table = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources fill up in the order of most / weight. The level is right where the first one does not fill.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    table = table.withColumn("level", (F.sum("source_size").over(everything) - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    open_ = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct((F.col("most") / F.col("weight")).alias("at"), "level"))
    table = table.withColumn("level", F.coalesce(F.min(open_).over(everything)["level"], F.lit(float("inf"))))
    return table.select("source", "source_size", "weight", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def plan_sources(sized: DataFrame, bits: int, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: target, whole ``passes``, and up to which ``place`` the last pass goes (``cut``)."""
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("passes", F.least(passes, F.lit(most_repeats)).cast("int"))
    targets = targets.withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    targets = stored(targets, "targets")

    # The block in which the last pass ends, and the documents of only that block, in order.
    named = targets.select(F.col("source").alias("own"), "rest")
    in_source = Window.partitionBy("own").orderBy("block")
    ends = blocks.join(named, F.col("source").eqNullSafe(F.col("own"))).withColumn("before", F.sum("words").over(in_source) - F.col("words"))
    ends = ends.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    ends = stored(ends.select("own", F.col("block").alias("last"), (F.col("rest") - F.col("before")).alias("left")), "ends")
    edge = sized.join(_small(ends), F.col("source").eqNullSafe(F.col("own")) & (F.col("block") == F.col("last")))
    before = F.sum("size").over(Window.partitionBy("own").orderBy("place", "doc_id")) - F.col("size")
    taken = edge.withColumn("before", before).where(F.col("before") + F.col("size") / 2 <= F.col("left"))
    reached = taken.groupBy("own").agg(F.max("place").alias("reached"))
    width = 1 << (62 - bits)
    cuts = ends.join(reached.withColumnRenamed("own", "of"), F.col("own").eqNullSafe(F.col("of")), "left")
    cuts = cuts.select("own", F.coalesce("reached", F.col("last") * F.lit(width) - 1).alias("cut"))
    planned = targets.join(cuts, F.col("source").eqNullSafe(F.col("own")), "left")
    return stored(planned.select("source", "source_size", "target", "passes", F.coalesce("cut", F.lit(-1)).alias("cut")), "plan")


def sized_documents(docs: DataFrame, shard_words: int = SHARD_WORDS, seed: int = SEED) -> tuple[DataFrame, int]:
    """``doc_id``, ``source``, ``size`` in words, ``place`` and ``block``; and the bits that number the blocks of a source."""
    words = map_slices(docs, ["doc_id", "source"], lambda part: {"size": np.bincount(part.text_of(part.words()[0]), minlength=part.n_texts)}, "size long")
    sized = stored(words.withColumn("place", _place(seed)), "sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    bits = min(30, max(LEAST_BLOCK_BITS, (BLOCKS_PER_SHARD * total // shard_words).bit_length()))
    return sized.withColumn("block", _block(F.col("place"), bits)), bits


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, shard_words: int = SHARD_WORDS, seed: int = SEED
) -> DataFrame:
    """What the mix takes of every document, one row per row of ``docs``, from the blocks dealt to its shards.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; further columns are ignored. ``size`` is the number of
    words, ``taken`` the words that the mix takes with repeats counted, ``target`` what its source should give.
    The same rows and seed give the same result.

    A null text has size 0 and gives nothing. Null is a source of its own. Rows that repeat a
    ``doc_id`` are taken together. An empty table gives an empty result.
    """
    sized, bits = sized_documents(docs, shard_words, seed)
    plan = plan_sources(sized, bits, weights, most_repeats)
    dealt = _deal_blocks(sized.where("size > 0"), plan, shard_words, seed)
    dealt = _small(dealt.groupBy("unit_source", "unit_block").agg(F.collect_list("pass").alias("dealt")))
    found = sized.join(_small(plan.withColumnRenamed("source", "own")), F.col("source").eqNullSafe(F.col("own")))
    found = found.join(dealt, F.col("source").eqNullSafe(F.col("unit_source")) & (F.col("block") == F.col("unit_block")), "left")
    # Of the block in which the last pass ends, that pass has only the documents up to the cut.
    times = F.size(F.filter(F.coalesce("dealt", F.array().cast("array<int>")), lambda turn: (turn <= F.col("passes")) | (F.col("place") <= F.col("cut"))))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide whole block quotas over shards: rows are shards, columns sources; columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _deal_blocks(sized: DataFrame, plan: DataFrame, shard_words: int, seed: int) -> DataFrame:
    """The output shard of every block in every pass: ``unit_source``, ``unit_block``, ``pass``, ``shard``."""
    blocks = sized.groupBy("source", "block").agg(F.min("place").alias("lowest"))
    units = blocks.join(_small(plan.withColumnRenamed("source", "own")), F.col("source").eqNullSafe(F.col("own")))
    passes = F.col("passes") + (F.col("lowest") <= F.col("cut")).cast("int")
    units = units.where(passes > 0).select("source", "block", "target", F.explode(F.sequence(F.lit(1), passes)).alias("pass"))
    numbered = units.withColumn("number", F.row_number().over(Window.partitionBy("source").orderBy("pass", "block")) - 1)
    numbered = stored(numbered, "units")
    quotas = numbered.groupBy("source").agg(F.count("*").alias("quota"), F.max("target").alias("target"))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(frames)
        if not len(table):
            return
        table = table.sort_values("source", na_position="last", kind="stable")
        quota = table["quota"].to_numpy(np.int64)
        shards = int(min(max(1, np.ceil(table["target"].sum() / shard_words)), quota.sum()))
        dealt = split_quotas(quota, shards, np.random.default_rng(seed))
        first = np.cumsum(dealt, axis=0) - dealt
        for shard in range(shards):
            yield pd.DataFrame({"own": table["source"], "shard": shard, "first": first[shard], "n": dealt[shard]})

    # One row per source: small enough for one task whatever the number of documents.
    shares = quotas.coalesce(1).mapInPandas(deal, "own string, shard int, first long, n long").where("n > 0")
    shares = shares.select("own", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("at"))
    dealt = numbered.join(shares, F.col("source").eqNullSafe(F.col("own")) & (F.col("number") == F.col("at")))
    return stored(dealt.select(F.col("source").alias("unit_source"), F.col("block").alias("unit_block"), "pass", "shard"), "dealt")


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, shard_words: int = SHARD_WORDS, seed: int = SEED
) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, shard by shard, shuffled inside each.

    Columns are those of ``docs``. Documents without words are not part of a mix.
    """
    sized, bits = sized_documents(docs, shard_words, seed)
    plan = plan_sources(sized, bits, weights, most_repeats)
    filled = sized.where("size > 0")
    units = _small(_deal_blocks(filled, plan, shard_words, seed))
    # Working columns get names that no column of the input has.
    mark = "_" * (1 + max(map(len, docs.columns)))
    chosen = _small(plan.select(F.col("source").alias(mark + "own"), F.col("passes").alias(mark + "passes"), F.col("cut").alias(mark + "cut")))
    units = units.select(*(F.col(c).alias(mark + c) for c in units.columns))
    placed = docs.where(F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).withColumn(mark + "place", _place(seed)).withColumn(mark + "block", _block(F.col(mark + "place"), bits))
    taken = placed.join(chosen, placed["source"].eqNullSafe(F.col(mark + "own")))
    taken = taken.join(units, taken["source"].eqNullSafe(F.col(mark + "unit_source")) & (F.col(mark + "block") == F.col(mark + "unit_block")))
    taken = taken.where((F.col(mark + "pass") <= F.col(mark + "passes")) | (F.col(mark + "place") <= F.col(mark + "cut")))
    order = F.xxhash64("doc_id", F.col(mark + "pass"), F.lit(seed + 1))
    taken = taken.withColumn(mark + "order", order).repartitionByRange(mark + "shard", mark + "order").sortWithinPartitions(mark + "shard", mark + "order")
    return taken.select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a 5 : 2 : 1 mix takes of every document of the documents table."""
    return mix_sources(spark.read.parquet(table_path(root, "documents")))
