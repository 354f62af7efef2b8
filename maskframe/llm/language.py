"""Language identification by known words, with character n-grams for all others.

A text's score for a language is the sum, over its words, of the log probability that the
language gives the word. Words that the model knows are scored by their frequency per language.
An unseen word is scored from its characters: each character is predicted from the longest known
context, falling back to shorter n-grams step by step.

A text in none of the known languages still scores best in one of them. It is told by its mean score a
character, which lies far below that of texts in the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.words import TextSlice, hash_segments, map_slices, slices
from maskframe.session import ship_package, table_path

#: About so many labelled rows are drawn of each language to fit the model, so that rare languages are learned as well as
#: frequent ones, and so many of the most frequent words and n-grams are kept.
ROWS_PER_LANGUAGE = 5_000
MAX_ENTRIES = 600_000
MIN_COUNT = 3

#: Characters in the longest n-gram, each held in 16 bits; each step to a shorter one costs this much.
LONGEST_GRAM = 4
CHARACTER_BITS = np.uint64(16)
BACKOFF = float(np.log(0.4))
FLOOR = float(np.log(1e-4))

#: Everything in ASCII that is not a letter separates words; other bytes belong to letters beyond ASCII.
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])

UNDETERMINED = "und"

#: A text of at least so many words whose mean score a character is so many times the usual one is in no known language.
#: Texts in a known language stay below 1.6 times, or near 3 times if hardly any of their words is known.
TELLING_WORDS = 20
FARTHEST = 3.5


@dataclass
class Table:
    """Sorted keys with a log score per language for each."""

    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


@dataclass
class LanguageModel:
    """What is known of each language: scores of whole words (at 0) and of n-grams (at n)."""

    languages: list[str]
    tables: dict[int, Table]

    def score_words(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log score of each word per language."""
        found, at = self.tables[0].find(hashes)
        scores = np.zeros((len(hashes), len(self.languages)))
        scores[found] = self.tables[0].scores[at[found]]
        unseen = np.flatnonzero(~found)
        if len(unseen):
            scores[unseen] = self._score_characters(*padded_words(data, starts[unseen], ends[unseen]))
        return scores

    def _score_characters(self, text: np.ndarray, first: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Score of each word as the sum over its characters, each by the longest known n-gram that ends there."""
        total = np.full((len(text), len(self.languages)), FLOOR + LONGEST_GRAM * BACKOFF)
        keys, open_ = dict(gram_keys(text)), np.flatnonzero(inside > 0)
        for step, n in enumerate(range(LONGEST_GRAM, 0, -1)):
            found, at = self.tables[n].find(keys[n][open_])
            hit = found & (inside[open_] >= n - 1)
            total[open_[hit]] = self.tables[n].scores[at[hit]] + step * BACKOFF
            open_ = open_[~hit]
        total[first] = 0
        return np.add.reduceat(total, first, axis=0)


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the offset at which each begins."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[begins].astype(np.uint64)
    length = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & np.array([0, 0x7F, 0x1F, 0x0F, 0x07], np.uint64)[length]
    for k in range(1, 4):
        longer = np.flatnonzero(length > k)
        points[longer] = points[longer] << np.uint64(6) | (data[begins[longer] + k] & 0x3F)
    return points, begins


def padded_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' characters with a space on either side; where each word begins; each character's place in its word."""
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    text = data[np.clip(np.repeat(starts - 1, sizes) + inside, 0, len(data) - 1)]
    text[first] = text[first + sizes - 1] = 0x20
    points, begins = characters(text)
    first = np.searchsorted(begins, first)
    return points, first, np.arange(len(points)) - np.repeat(first, np.diff(np.append(first, len(points))))


def gram_keys(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n, the n characters that end at each position as one number, the last one lowest."""
    value = np.zeros(len(text), np.uint64)
    text = text & np.uint64(0xFFFF)
    for n in range(1, LONGEST_GRAM + 1):
        value = value.copy()
        value[n - 1 :] |= text[: len(text) - n + 1] << (CHARACTER_BITS * np.uint64(n - 1))
        yield n, value


def entries_of(part: TextSlice, lang: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of all words (n = 0), then of all n-grams, each with its text's number in ``lang``.

    They come one n at a time, as the keys of each take ten times the memory of the texts.
    """
    starts, ends = part.words(NOT_LETTERS)
    if not len(starts):
        return
    lang = lang[part.text_of(starts)]
    yield 0, hash_segments(part.data, starts, ends), lang
    text, first, inside = padded_words(part.data, starts, ends)
    lang = np.repeat(lang, np.diff(np.append(first, len(text))))
    for n, keys in gram_keys(text):
        whole = inside >= n - 1
        yield n, keys[whole], lang[whole]


def _count_entries(rows: DataFrame) -> DataFrame:
    """How often each language uses each word (n = 0) and n-gram, from rows of ``lang`` and lower-case ``text``."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for part in slices(batch.column("text")):
                for n, keys, lang in entries_of(part, codes[part.first_row : part.first_row + part.n_texts]):
                    for code in np.unique(lang):
                        values, counts = np.unique(keys[lang == code], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(values), n, np.int32)), pa.array(values.view(np.int64)), pa.array([langs.dictionary[int(code)].as_py()] * len(values)), pa.array(counts)],
                            names=["n", "key", "lang", "count"],
                        )

    return rows.mapInArrow(run, "n int, key long, lang string, count long").groupBy("n", "key", "lang").agg(F.sum("count").alias("count"))


def _drawn_by_language(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """``lang`` and lower-case ``text`` of about ``rows_per_language`` rows of each language, chosen by a hash of ``doc_id``."""
    usable = labelled.select("doc_id", F.lower("text").alias("text"), "lang").where("text is not null and lang is not null")
    share = F.floor(F.least(F.lit(1.0), F.lit(rows_per_language) / F.col("count")) * (1 << 30)).alias("share")
    # The model holds a column of scores for each language, so a row for each is no more.
    shares = usable.groupBy("lang").count().select("lang", share)
    return usable.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share")).select("doc_id", "text", "lang")


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Fit the model on rows of ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    About ``rows_per_language`` rows of each language are drawn by a hash of ``doc_id``, so the same rows give the same model.
    """
    drawn = _drawn_by_language(labelled, rows_per_language)
    counts = _count_entries(drawn)
    entries = (
        counts.groupBy("n", "key")
        .agg(F.sum("count").alias("total"), F.collect_list(F.struct("lang", "count")).alias("by_lang"))
        .where((F.col("total") >= MIN_COUNT) | (F.col("n") == 1))
        .orderBy(F.desc("total"), "n", "key")
        .limit(max_entries)
        .select("n", "key", F.explode("by_lang").alias("use"))
        .select("n", "key", "use.lang", "use.count")
    )
    rows = entries.toArrow()
    n, key, count = (rows[c].to_numpy() for c in ("n", "key", "count"))
    languages, code = np.unique(np.asarray(rows["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    tables: dict[int, Table] = {}
    seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for kind in range(LONGEST_GRAM + 1):
        own = n == kind
        keys, at = np.unique(key[own].view(np.uint64), return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        np.add.at(counts, (at, code[own]), count[own])
        seen[kind] = keys, counts
        given = np.tile(counts.sum(0), (len(keys), 1))
        if kind > 1:  # how often the gram's context was used
            shorter, used = seen[kind - 1]
            place = np.minimum(np.searchsorted(shorter, keys >> CHARACTER_BITS), max(len(shorter) - 1, 0))
            given = np.maximum(used[place], counts)
        tables[kind] = Table(keys, np.log((counts + 0.05) / (given + 0.05 * max(len(keys), 1) if kind < 2 else given + 5)))
    return LanguageModel([str(x) for x in languages], tables)


def _best_languages(model: LanguageModel, part: TextSlice) -> dict[str, np.ndarray | list]:
    """Per text: best language, its probability among all, the mean log score a character and the number of words."""
    if not model.languages:
        nothing = np.zeros(part.n_texts)
        return {"lang": [UNDETERMINED] * part.n_texts, "score": nothing, "mean": nothing, "n_words": nothing.astype(np.int64)}
    starts, ends = part.words(NOT_LETTERS)
    total = np.zeros((part.n_texts, len(model.languages)))
    if len(starts):
        _, once, again = np.unique(hashes := hash_segments(part.data, starts, ends), return_index=True, return_inverse=True)
        scores, text = model.score_words(hashes[once], part.data, starts[once], ends[once])[again], part.text_of(starts)
        total = np.stack([np.bincount(text, weights=s, minlength=part.n_texts) for s in scores.T], axis=1)
    best, most = total.argmax(1), total.max(1)
    odds = np.exp(total - most[:, None])
    text = part.text_of(starts)
    begun = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    n_characters = np.bincount(text, weights=begun[ends] - begun[starts], minlength=part.n_texts)
    return {
        "lang": [model.languages[k] for k in best],
        "score": 1 / odds.sum(1),
        "mean": most / np.maximum(n_characters, 1),
        "n_words": np.bincount(text, minlength=part.n_texts),
    }


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every text, with its probability among the known languages.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. A text that is null or has no
    letter gets ``und`` with score 0; so does every text if the model knows no language. Ties
    go to the language that sorts first. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    source = docs.select("doc_id", lettered.alias("lettered"), F.lower("text").alias("text"))
    found = map_slices(source, ["doc_id", "lettered"], lambda part: _best_languages(shared.value, part), "lang string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered") & (F.col("lang") != UNDETERMINED), F.col("score")).otherwise(0.0).alias("score"),
    )


def typical_scores(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The median of the mean log score a character in each language, over all labelled texts of ``TELLING_WORDS`` or more."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    texts = labelled.select("lang", F.lower("text").alias("text")).where("text is not null and lang is not null")
    scored = map_slices(texts, ["lang"], lambda part: _best_languages(shared.value, part), "mean double, n_words long")
    # Texts with the same rounded score are counted first, so no task holds a score for every text.
    counted = scored.where(F.col("n_words") >= TELLING_WORDS).groupBy("lang", F.round("mean", 4).alias("mean")).count()
    return dict(counted.groupBy("lang").agg(F.percentile("mean", 0.5, F.col("count"))).toPandas().itertuples(index=False, name=None))


def keep_identified(docs: DataFrame, model: LanguageModel, typical: dict[str, float], least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with at least ``least_score``; columns stay as they are.

    Rows without text or without any letter go; so do all rows if the model knows no language. A text in an unknown
    language goes if it has ``TELLING_WORDS``, as its characters are far less likely than is ``typical``. Shorter ones can't be told.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in slices(texts):
            best = _best_languages(shared.value, part)
            lowest = np.array([FARTHEST * typical.get(lang, -np.inf) for lang in best["lang"]])
            found.append(np.where((best["n_words"] >= TELLING_WORDS) & (best["mean"] < lowest), 0.0, best["score"]))
        return pa.array(np.concatenate(found), pa.float64())

    lettered = docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return lettered.where(F.arrow_udf(scores, "double")(F.lower("text")) >= least_score)


def held_out() -> Column:
    """A fifth of all documents, chosen by the CRC-32 of their id, is never used to fit the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of the documents table, learned from the rows that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = fit_languages(docs.where(~held_out()))
    found = predict_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
