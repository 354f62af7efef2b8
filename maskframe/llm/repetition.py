"""Quality rules: base text statistics and repeated passages found with a suffix array.

A text's repeated passages are the maximal repeated substrings of its word sequence. They are read
off the intervals of the longest-common-prefix (LCP) array of the text's suffix array: the longest
passage that starts at a word and occurs elsewhere in the text is the deepest interval over that
suffix. Their spans are united, and a text is rejected when the united spans cover too much of
it, or when one repeat is too long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.llm.words import TextSlice, hash_segments, map_slices, mix
from maskframe.session import table_path

MIN_REPEAT_WORDS = 8
MAX_COVERED = 0.3
MAX_LONGEST = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the rank of its value, and how often the value occurs."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return inverse, counts[inverse]


def longest_repeats(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs again in its text.

    ``words`` are word hashes and ``text`` the ascending text number of each word. Lengths below
    ``least`` count as 0. The suffix array is built by prefix doubling, which goes on only for suffixes
    that are still equal; the ranks kept at each step then give the LCP of neighbours.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    # A suffix's rank is its place in the order so far; suffixes that are equal so far share the first place.
    _, rank, counts = np.unique(mix(words ^ (text.astype(np.uint64) * _ODD[0])), return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(counts) - counts)[rank], -1)
    equal = np.flatnonzero(np.append(counts, 0)[np.searchsorted(np.cumsum(counts), rank[:n], side="right")] > 1)
    levels, step = [rank], 1
    while len(equal):
        after = np.minimum(equal + step, n)
        follow = np.where(text[np.minimum(after, n - 1)] == text[equal], rank[after], -1)
        order = np.lexsort((follow, rank[equal]))
        equal, follow = equal[order], follow[order]
        old = rank[equal]
        place = np.arange(len(equal))
        group = np.append(True, old[1:] != old[:-1])
        part = group | np.append(True, follow[1:] != follow[:-1])
        begins = np.maximum.accumulate(np.where(part, place, 0))
        rank = rank.copy()
        rank[equal] = old + begins - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        equal = equal[~(part & np.append(part[1:], True))]
        step *= 2
    order = np.argsort(rank[:n])
    a, b = order[:-1], order[1:]
    # Only neighbours that agree in the largest power of two up to `least` can reach it.
    near = levels[min(least.bit_length(), len(levels)) - 1]
    a, b = a[near[a] == near[b]], b[near[a] == near[b]]
    lcp = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        lcp += (levels[k][np.minimum(a + lcp, n)] == levels[k][np.minimum(b + lcp, n)]).astype(np.int64) << k
    lcp[lcp < least] = 0
    np.maximum.at(longest, a, lcp)
    np.maximum.at(longest, b, lcp)
    return longest


def _statistics(part: TextSlice, least: int) -> dict[str, np.ndarray]:
    n = part.n_texts
    starts, ends = part.words()
    text = part.text_of(starts)
    words = hash_segments(part.data, starts, ends)
    n_words = np.bincount(text, minlength=n)

    leads = (part.data & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(leads, dtype=np.int64)])
    word_chars = np.bincount(text, weights=points[ends] - points[starts], minlength=n).astype(np.int64)

    # Lines with a word: from the break before the word to the break after it.
    breaks = np.union1d(np.flatnonzero(part.data == 0x0A) + 1, part.bounds)
    line = np.unique(np.searchsorted(breaks, starts, side="right") - 1)
    from_, to = breaks[line], breaks[np.minimum(line + 1, len(breaks) - 1)]
    to = to - (part.data[np.maximum(to - 1, 0)] == 0x0A) if len(line) else to
    line_text = part.text_of(from_)
    # An empty text shares its start with the next one; text_of gives the last such text, which holds the bytes.
    keys = mix(hash_segments(part.data, from_, to) + line_text.astype(np.uint64) * _ODD[1])
    n_lines = np.bincount(line_text, minlength=n)
    distinct = np.unique(keys, return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(line_text[distinct], minlength=n)

    repeated = np.zeros(len(words) + 2, bool)
    if len(words) >= 3:
        whole = np.flatnonzero(text[:-2] == text[2:])
        grams = mix(words[:-2] * _ODD[0] + mix(words[1:-1] * _ODD[1] + mix(words[2:] * _ODD[2])))
        twice = whole[_groups(mix(grams[whole] + text[whole].astype(np.uint64) * _ODD[1]))[1] > 1]
        for k in range(3):
            repeated[twice + k] = True
    n_repeat = np.bincount(text[repeated[: len(words)]], minlength=n)

    length = longest_repeats(words, text, least)
    edges = np.zeros(len(words) + 1, np.int64)
    hits = np.flatnonzero(length)
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + length[hits], -1)
    covered = np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text, length)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": part.sums(_SYMBOLS[part.data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "n_covered_words": covered,
        "longest_repeat": longest,
    }


def repetition_rules(
    docs: DataFrame, min_repeat_words: int = MIN_REPEAT_WORDS, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST
) -> DataFrame:
    """Text statistics and the verdict of the repetition rules, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. ``base_failed`` marks texts of
    fewer than 50 words, and texts where more than half of the words lie in repeated windows of three
    words. ``kept`` is false for those, for texts of which repeats of ``min_repeat_words`` or more cover
    over ``max_covered``, and for texts with a repeat of more than ``max_longest`` words.

    A null or empty text has no words: all counts are 0, ``base_failed`` is true, ``kept`` false.
    Repeated rows are judged one by one. An empty table gives an empty result.
    """
    stats = map_slices(
        docs,
        ["doc_id"],
        lambda part: _statistics(part, min_repeat_words),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_covered_words long, longest_repeat long",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = (F.col("n_covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_longest)
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), "n_covered_words", "longest_repeat",
    )


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition rules over every text of the documents table."""
    return repetition_rules(spark.read.parquet(table_path(root, "documents")))
