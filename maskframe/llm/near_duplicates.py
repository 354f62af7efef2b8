"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Candidates come from several sorted orders of the signatures: in each order, a document is compared
with the neighbours that share the longest prefix with it. Where few documents share a prefix,
three equal hashes are enough to be compared; in crowded regions the nearest neighbours share much longer
prefixes, so the depth adapts to the region. What these comparisons leave apart is finished by an exact
join on the rarest shingles of each text. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.words import TextSlice, hash_segments, map_slices, mix
from maskframe.operators.graph import connected_components, stored
from maskframe.session import ship_package, table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

#: Hashes of a signature, sorted orders over it, and equal leading hashes that make a region.
#: A pair at the threshold shares no region with probability (1 - 0.75 ** 3) ** 24, about 2 in a million.
HASHES = 256
ORDERS = 24
DEPTH = 3

#: Neighbours in an order that a document is compared with, and links it proposes there.
NEIGHBOURS = 2048
FIRST_LINKS = 3
#: Signatures that agree less than this are not worth confirming: a pair at the threshold does so about twice in a million.
LEAST_AGREEMENT = 0.62

#: Least set size of each size class; a class spans about a tenth.
_CLASSES = [1]
while _CLASSES[-1] < 1 << 40:
    _CLASSES.append(max(_CLASSES[-1] + 1, _CLASSES[-1] * 11 // 10))

#: So many document ids are broadcast at most (some tens of megabytes); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text by text, and each text's set size."""
    starts, ends = part.words()
    words = hash_segments(part.data, starts, ends, lower=True)
    n_words = np.bincount(part.text_of(starts), minlength=part.n_texts)
    stops = np.cumsum(n_words)
    sets = []
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        grams += padded[k : k + len(words)] * _ODD[k]
    grams = mix(grams)
    for n, stop in zip(n_words, stops):
        if n >= SHINGLE_WORDS:
            own = np.sort(grams[stop - n : stop - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:  # too short for a shingle: the whole sequence is the only one
            sets.append(mix(np.array([np.uint64(n) + (words[stop - n : stop] * _ODD[:n]).sum(dtype=np.uint64)], np.uint64)))
    sizes = np.zeros(part.n_texts, np.int64)
    sizes[n_words > 0] = [len(s) for s in sets]
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), sizes


def _signatures(part: TextSlice) -> dict[str, np.ndarray | list]:
    shingles, sizes = shingle_sets(part)
    filled = np.flatnonzero(sizes)
    first = (np.cumsum(sizes) - sizes)[filled]
    signature = np.zeros((len(filled), HASHES), np.uint16)
    prints = np.zeros((2, part.n_texts), np.uint64)
    if len(filled):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            least = np.minimum.reduceat(short * _FACTORS[k] + _OFFSETS[k], first)
            signature[:, k] = mix(least.astype(np.uint64)).astype(np.uint16)
        prints[0, filled] = np.add.reduceat(shingles, first)
        prints[1, filled] = np.add.reduceat(mix(shingles), first)
    rows: list = [None] * part.n_texts
    for row, own in zip(filled, signature):
        rows[row] = own.tobytes()
    return {"n_shingles": sizes, "print_a": prints[0].view(np.int64), "print_b": prints[1].view(np.int64), "signature": rows}


def _set_rows(part: TextSlice) -> dict[str, np.ndarray | pa.Array]:
    shingles, sizes = shingle_sets(part)
    filled, total = np.flatnonzero(sizes), np.zeros(part.n_texts, np.uint64)
    if len(filled):
        total[filled] = np.add.reduceat(shingles, (np.cumsum(sizes) - sizes)[filled])
    sets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(shingles.view(np.int64)))
    return {"shingles": sets, "own_print": total.view(np.int64)}


def _prefix(skip: int, length: int) -> Column:
    """``length`` hashes of the signature in the sorted order ``turn``, after the first ``skip``.

    Order ``turn`` reads the signature from its own starting hash on.
    """
    return F.expr(f"substring(signature, {2 * DEPTH} * turn + {2 * skip} + 1, {2 * length})")


def _neighbour_pairs(rows: DataFrame, most: int) -> DataFrame:
    """Pairs of documents near each other in a sorted order whose signatures agree well.

    ``rows`` hold ``region``, ``place`` (the order within the region), ``node``, ``n_shingles`` and
    ``signature``, sorted within partitions. A pair is kept only if it is among the ``most`` best ones of either document.
    """
    ship_package(rows.sparkSession)

    def pairs_of(region: np.ndarray, node: np.ndarray, size: np.ndarray, signature: np.ndarray, old: int) -> pa.RecordBatch:
        found, at = [], np.arange(len(region))
        for ahead in range(1, NEIGHBOURS + 1):
            at = at[at + ahead < len(region)]
            at = at[region[at] == region[at + ahead]]
            if not len(at):
                break
            a, b = at, at + ahead
            fits = (b >= old) & (100 * np.minimum(size[a], size[b]) >= MIN_SIMILARITY_PERCENT * np.maximum(size[a], size[b]))
            a, b = a[fits], b[fits]
            agree = (signature[a] == signature[b]).mean(1) if len(a) else np.zeros(0)
            found.append((a[agree >= LEAST_AGREEMENT], b[agree >= LEAST_AGREEMENT], agree[agree >= LEAST_AGREEMENT]))
        a, b, agree = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))
        if len(a):
            ends, which = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
            order = np.lexsort((which, -np.tile(agree, 2), ends))
            ends = ends[order]
            first = np.searchsorted(ends, ends)
            keep = np.unique(which[order[np.arange(len(ends)) - first < most]])
            a, b = a[keep], b[keep]
        low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
        return pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [batch.column(c).to_numpy() for c in ("region", "node", "n_shingles")]
            own.append(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES))
            old = 0
            if last is not None:
                old = len(last[0])
                own = [np.concatenate(x) for x in zip(last, own)]
            yield pairs_of(*own, old)
            last = [x[-NEIGHBOURS:] for x in own]

    return rows.mapInArrow(run, "a long, b long").distinct()


def _prefixes(n: int) -> Iterator[tuple[int, int, int, bool]]:
    """How many of its rarest shingles a set of size ``n`` must show to meet every partner of a size class.

    Gives the classes of the smaller and the larger set, the number of shingles, and whether this set is the larger one.
    Sets of sizes n and m are linked if they share at least ``needed`` shingles, so they have one in common among
    the first n - needed + 1 and m - needed + 1 in any order that holds for all sets.
    """
    least, most = -(-MIN_SIMILARITY_PERCENT * n // 100), 100 * n // MIN_SIMILARITY_PERCENT
    low, own, high = (bisect_right(_CLASSES, size) - 1 for size in (least, n, most))
    for larger, others, smallest in ((True, range(low, own + 1), least), (False, range(own, high + 1), n)):
        for other in others:
            needed = -(-MIN_SIMILARITY_PERCENT * (n + max(_CLASSES[other], smallest)) // (100 + MIN_SIMILARITY_PERCENT))
            yield min(own, other), max(own, other), n - needed + 1, larger


def _rare_pairs(sets: DataFrame) -> DataFrame:
    """All pairs of different components that can reach the threshold, from ``node``, ``component`` and ``shingles``.

    Only shingles that several components hold can link them, and they count as more frequent than all others. So a text
    mostly of its own words shows none, however much text there is. Texts that share a template meet on its shingles
    only if their sizes allow a link, so pages that are each near the template but not near each other are not
    paired. On each shingle the largest component is joined with the rest only, never with itself.
    """
    ship_package(sets.sparkSession)
    each = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("component") < F.max("component")).alias("mixed")).where("mixed").drop("mixed")
    common = each.select("node", "shingle").join(spread, "shingle").groupBy("node")
    common = common.agg(F.array_sort(F.collect_set(F.struct("n", "shingle")))["shingle"].alias("common"))
    sized = sets.select("node", "component", F.size("shingles").cast("long").alias("size")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, sides, sizes, left = ([np.zeros(0, kind)] for kind in (np.uint64, np.int64, bool, np.int64, np.int64))
            for row, (size, common) in enumerate(zip(batch.column("size").to_pylist(), batch.column("common"))):
                own = common.values.to_numpy()
                before = size - len(own)  # shingles of this component alone come first
                for small, large, length, larger in _prefixes(size):
                    rare = own[: max(0, length - before)].view(np.uint64)
                    keys.append(mix(rare + np.uint64(small * len(_CLASSES) + large) * _ODD[:1]))
                    sizes.append(np.full(len(rare), size))
                    left.append(len(own) - np.arange(len(rare)))
                    rows.append(np.full(len(rare), row))
                    sides.append(np.full(len(rare), larger))
            at = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(keys).view(np.int64)), batch.column("node").take(at), batch.column("component").take(at), *(pa.array(np.concatenate(x)) for x in (sides, sizes, left))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "node", "component", "larger", "size", "left"])

    shown = stored(sized.join(common, "node").mapInArrow(run, "key long, node long, component long, larger boolean, size long, left long"), "rare")
    parts = shown.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.count("*").alias("components"), F.max(F.struct("n", "component"))["component"].alias("main")).where("components > 1")
    met = stored(shown.join(main.select("key", "main"), "key"), "met")
    rest = met.where("component != main").select("key", F.col("node").alias("other"), F.col("component").alias("apart"), F.col("larger").alias("side"), F.col("size").alias("other_size"), F.col("left").alias("other_left"))
    # From the first shingle in common on, both sets must have as many left as a link needs.
    enough = (100 + MIN_SIMILARITY_PERCENT) * F.least("left", "other_left") >= MIN_SIMILARITY_PERCENT * (F.col("size") + F.col("other_size"))
    pairs = met.join(rest, "key").where((F.col("component") != F.col("apart")) & (F.col("larger") != F.col("side")) & enough)
    return stored(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "pairs")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return both.where(100 * F.col("shared") >= MIN_SIMILARITY_PERCENT * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _grouped(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``text_key``, which tells rows of one ``doc_id`` apart by their text."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = map_slices(keyed, ["doc_id", "text_key"], _signatures, "n_shingles long, print_a long, print_b long, signature binary")
    signed = stored(signed.withColumn("node", F.monotonically_increasing_id()), "signatures")

    # Texts with equal sets are one node: the group is combined before the shuffle, however large it is.
    content = ["print_a", "print_b", "n_shingles"]
    nodes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*content).agg(F.min(F.struct("doc_id", "node", "signature")).alias("first"))
    nodes = stored(nodes.select(*content, "first.*"), "nodes")

    placed = nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"))
    placed = placed.select("node", F.xxhash64("turn", _prefix(0, DEPTH)).alias("region"), _prefix(DEPTH, 8).alias("place"))
    shared = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    # A region of few documents stays in one partition; a larger one is dealt by the rest of the order.
    part = F.when(F.col("n") > NEIGHBOURS, F.col("place")).alias("part")
    crowded = stored(placed.join(shared, "region").select("region", "node", "place", part), "regions")

    wanted = stored(nodes.join(crowded.select("node").distinct(), "node", "left_semi").select("doc_id", "node", "print_a"), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)  # the texts then stay where they are
    texts = map_slices(keyed.drop("text_key").join(wanted, "doc_id"), ["node", "print_a"], _set_rows, "shingles array<bigint>, own_print long")
    sets = stored(texts.where("print_a = own_print").select("node", "shingles"), "sets")

    in_order = crowded.join(nodes.select("node", "n_shingles", "signature"), "node")
    in_order = in_order.repartitionByRange("region", "part").sortWithinPartitions("region", "place", "node")
    links = stored(_confirmed(stored(_neighbour_pairs(in_order, FIRST_LINKS), "pairs"), sets), "links")
    groups = connected_components(links)

    # What the neighbours left out can only matter between documents that they did not connect.
    apart = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    late = stored(_confirmed(_rare_pairs(stored(apart, "apart")), sets), "links")
    if not late.isEmpty():
        groups = connected_components(links.unionByName(late))

    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    named = groups.join(nodes.select("node", "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = nodes.join(groups.join(smallest, "component"), "node", "left").select(*content, F.coalesce("component_id", "doc_id").alias("component_id"))
    found = signed.drop("signature", "node").join(member, content, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups, one row per row of ``docs``.

    ``docs`` needs an integer ``doc_id`` and ``text``; further columns are ignored. ``n_shingles`` is the size
    of the text's shingle set, ``component_id`` the smallest ``doc_id`` that links lead to, itself
    included, and ``kept`` marks that document of each group.

    A text of fewer than five words has its whole word sequence as only shingle. A text that is
    null or has no word is linked with nothing. Rows that repeat a ``doc_id`` are grouped each by its own text. An
    empty table gives an empty result.
    """
    return _grouped(docs).drop("text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` of each near-duplicate group.

    Documents without words, and rows without a ``doc_id``, stay. Rows that repeat both ``doc_id`` and text stay or go together.
    """
    surplus = stored(_grouped(docs).where(~F.col("kept")).select(F.col("doc_id").alias("gone"), "text_key").distinct(), "surplus")
    return docs.join(surplus, (docs["doc_id"] == F.col("gone")) & (F.xxhash64(docs["text"]) == surplus["text_key"]), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over every text of the documents table."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
