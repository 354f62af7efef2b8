"""How document filters interact: what each removes at every step of every order, and its fair share.

A document either fails a filter or not, whatever ran before. So the number of documents that a set of filters
removes together, for each of the 32 sets, tells everything: a step removes what its filter adds to the filters before it.
The fair share of a filter (its Shapley value) is found by least squares on the same 32 numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.operators.graph import stored
from maskframe.session import ship_package, table_path

#: Few words; repetitive words; many capitals; markup characters; a text that an earlier document has.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10

ALL = (1 << len(FILTERS)) - 1
ORDERS = factorial(len(FILTERS))
_COPY = 1 << FILTERS.index("E")
_CELL = ["part", "fails", "good", "toxic"]

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(docs: DataFrame) -> DataFrame:
    """Per row the filters A to D that its text fails (bits of ``fails``), a digest of the text, and its language."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1)).alias("words"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        F.char_length(text).alias("length"),
        text.rlike("[#$%&*|]").alias("markup"),
    )
    n_words, n_distinct = F.size("words").cast("long"), F.size(F.array_distinct("words")).cast("long")
    failed = [
        n_words < LEAST_WORDS,
        100 * n_distinct < LEAST_DISTINCT_PERCENT * n_words,
        100 * F.col("capitals").cast("long") > MOST_CAPITALS_PERCENT * F.col("length").cast("long"),
        F.col("markup"),
    ]
    return read.select("doc_id", "part", "digest", sum(f.cast("int") * (1 << k) for k, f in enumerate(failed)).alias("fails"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents (``n``) by language, failed filters, and label.

    Equal texts fail A to D alike, so copies need no join: all rows count as copies at first, and
    then one row of each text, that of the smallest ``doc_id``, is moved to those without this failure.
    Every step combines rows before it shuffles them.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    rows = text_failures(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    rows = stored(rows, "failures")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *_CELL)).alias("first"))
    first = first.select("first.*").groupBy(*_CELL).agg(F.count("*").alias("n"))
    copy = (F.col("fails") + F.lit(_COPY)).alias("fails")
    every = rows.groupBy(*_CELL).agg(F.count("*").alias("n")).withColumn("fails", copy)
    moved = first.unionByName(first.withColumns({"fails": copy, "n": -F.col("n")}))
    return every.unionByName(moved).groupBy(*_CELL).agg(F.sum("n").alias("n"))


def removed_by_sets(counts: DataFrame) -> DataFrame:
    """Per language the documents that each set of filters removes; element ``s`` is for the filters whose bits ``s`` has."""

    def by_set(wanted):
        return F.array(*[F.sum(F.when(wanted & ((F.col("fails").bitwiseAND(s)) != 0), F.col("n")).otherwise(0)) for s in range(ALL + 1)])

    return counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        by_set(F.lit(True)).alias("removed"),
        by_set(F.col("good")).alias("good"),
        by_set(F.col("toxic")).alias("toxic"),
    )


def fair_shares(removed: list[int]) -> list[Fraction]:
    """The Shapley value of each filter, exactly, from the removals of all sets.

    These values are the additive model that fits all sets best, under the weights of the Shapley kernel and the
    condition that the shares add up to what all filters remove. Solved here are the normal
    equations with that condition as last row and its multiplier as last unknown.
    """
    n = len(removed).bit_length() - 1
    weight = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, len(removed) - 1)}
    rows = []
    for i in range(n):
        own = {s: w for s, w in weight.items() if s >> i & 1}
        rows.append([sum(w for s, w in own.items() if s >> j & 1) for j in range(n)] + [Fraction(1), sum(w * removed[s] for s, w in own.items())])
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(removed[-1])])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [v - rows[r][k] * p for v, p in zip(rows[r], rows[k])]
    return [row[-1] for row in rows[:n]]


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per language, order and step; every count is a difference between two sets."""
    for frame in frames:
        for part in frame.itertuples(index=False):
            removed, good, toxic = ([int(v) for v in side] for side in (part.removed, part.good, part.toxic))
            shares = [int(ORDERS * share) for share in fair_shares(removed)]
            rows = []
            for order in permutations(range(len(FILTERS))):
                before, name = 0, "".join(FILTERS[f] for f in order)
                for step, f in enumerate(order, 1):
                    after = before | 1 << f
                    own = removed[after] - removed[before]
                    rows.append((
                        part.part, name, step, part.total - removed[after], own, removed[1 << f] - own,
                        removed[ALL] - removed[ALL ^ 1 << f], good[after] - good[before], toxic[after] - toxic[before], shares[f],
                    ))
                    before = after
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in AUDIT_SCHEMA.split(", ")])


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each place, one row per language, order of the filters and step.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and ``toxic``; further columns are
    ignored. ``shapley`` is the filter's fair share times the number of orders, which is what it removes in all orders together.

    A null text is empty, and a null language is the empty string. A document without labels is neither good nor toxic;
    if it has several, any of them counts. Of rows with equal text and ``doc_id`` one counts as the first and the others as copies,
    and rows without a ``doc_id`` come last. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return removed_by_sets(failure_counts(docs, labels)).mapInPandas(_steps, AUDIT_SCHEMA)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all documents and their labels."""
    return filter_audit(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
