"""Secret scans: candidate strings, and a random forest that removes false positives.

Candidates are the values that follow a credential's name, and long unbroken strings that have a digit, mixed case
or a known format. Each is described by its length, how often its
characters change class, how much of it is covered by dictionary words, whether it is part of
a path or address, and the words before it. The forest is trained from labelled findings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.operators.graph import stored
from maskframe.session import ship_package, table_path

#: The forest is fitted on about so many known secrets, and as many other findings, at most.
TRAINING_FINDINGS = 10_000
#: The dictionary holds every word that makes up at least one in so many of all words, so it never has more words than this.
DICTIONARY_SHARE = 200_000
#: Dictionary words have so many letters.
WORD_LETTERS = (3, 12)
TREES = 30
DEPTH = 6
REPLACEMENT = "[SECRET]"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
#: Public formats of credentials, and names that credentials are assigned to.
_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9A-Za-z]{24,}|eyJ[A-Za-z0-9_-]{10,}")
_NAMES = "(?:password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)"
#: A text without any of these has no candidate.
_MAY_HOLD = "[A-Za-z0-9+/_-]{12}|(?i:" + _NAMES + ")"
_ASSIGNED = re.compile(_NAMES + r"[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)
#: A credential's name and its value: all between quotes, or up to a space or bracket without the closing punctuation.
_VALUE = re.compile(_NAMES + r"""["']?\s*[=:]\s*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"'<>,;&()\[\]{}]*[^\s"'<>,;&()\[\]{}.:?]))""", re.IGNORECASE)
_MIXED_CASE = re.compile(r"(?=.*[a-z]).*[A-Za-z][A-Z]")
_NAMED = re.compile(r"password|passwd|secret|token|key|credential|auth", re.IGNORECASE)
FEATURES = ("length", "changes", "digits", "capitals", "dictionary", "path", "assigned", "named", "plain_words")


def _char_class(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, longest first."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(WORD_LETTERS[1], len(low) - at), WORD_LETTERS[0] - 1, -1) if low[at : at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def describe(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """The features of the candidate ``text[start:end]``, in the order of ``FEATURES``."""
    value, before = text[start:end], text[max(0, start - 60) : start]
    classes = [_char_class(c) for c in value]
    neighbours = before.split()[-3:] + text[end : end + 40].split()[:3]
    return [
        float(len(value)),
        sum(a != b for a, b in zip(classes, classes[1:])) / len(value),
        classes.count(2) / len(value),
        classes.count(1) / len(value),
        _covered(value, words),
        float(before[-1:] in ("/", "\\", ".", "@") or text[end : end + 1] in ("/", "\\", "@") or "://" in before[-30:].split(" ")[-1]),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")),
        float(bool(_NAMED.search(before[-30:]))),
        sum(w.strip(".,;:").isalpha() for w in neighbours) / 6,
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text are; they do not overlap."""
    named = [m.span(m.lastindex) for m in _VALUE.finditer(text)]
    spans, at = list(named), 0
    for m in _CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        apart = at == len(named) or named[at][0] >= m.end()
        if apart and (any(c.isdigit() for c in m[0]) or _MIXED_CASE.match(m[0]) or _FORMATS.fullmatch(m[0])):
            spans.append(m.span())
    return sorted(spans)


def known_secret(text: str, start: int, end: int) -> bool:
    """Whether a finding is labelled a secret: a public credential format, or the value of a credential's name.

    After such a name, phrases, bare words and short numbers may be plain prose or code, so they get no label.
    """
    value, before = text[start:end], text[max(0, start - 40) : start]
    if _FORMATS.fullmatch(value):
        return True
    if not _ASSIGNED.search(before) or any(c.isspace() for c in value):
        return False
    digit = any(c.isdigit() for c in value)
    return before[-1] in "\"'" or digit and (len(value) >= 12 or any(c.isalpha() for c in value))


def frequent_words(docs: DataFrame, share: int = DICTIONARY_SHARE) -> frozenset[str]:
    """The words that make up at least one in ``share`` of all words of ``WORD_LETTERS`` letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(*WORD_LETTERS))
    counts = stored(words.groupBy("word").count(), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return frozenset(r[0] for r in counts.where(F.col("count") * share >= total).select("word").collect())


def find_candidates(docs: DataFrame, words: frozenset[str]) -> DataFrame:
    """Every candidate of every text with its features, label (``known``) and a digest of the string.

    ``text_key`` tells rows of one ``doc_id`` apart by their text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for start, end in candidate_spans(text):
                    rows.append(row)
                    digest = hashlib.sha256(text[start:end].encode()).hexdigest()
                    found.append([start, end, digest, float(known_secret(text, start, end)), *describe(text, start, end, shared.value)])
            names = ["start", "end", "digest", "known", *FEATURES]
            columns = list(zip(*found)) if found else [[] for _ in names]
            kinds = [pa.int32(), pa.int32(), pa.string(), *[pa.float64()] * (len(names) - 3)]
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "text_key", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, start int, end int, digest string, " + ", ".join(f"{c} double" for c in ("known", *FEATURES))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(F.col("text").rlike(_MAY_HOLD)).mapInArrow(run, schema)


def judge_findings(findings: DataFrame, labelled: DataFrame, most: int = TRAINING_FINDINGS) -> DataFrame:
    """Add ``score`` and ``is_secret`` to ``findings`` by a forest trained on ``labelled``.

    Known secrets and other findings are drawn apart, about ``most`` of each, so rare secrets are learned from too.
    A known secret always scores 1. If the labelled findings are all of one kind, there is nothing to learn and
    that label is the verdict; without any, every candidate counts as a secret.
    """
    sizes = {r["known"]: r["count"] for r in labelled.groupBy("known").count().collect()}
    if len(sizes) < 2:
        score = F.lit(next(iter(sizes), 1.0))
        judged = findings
    else:
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        share = F.when(F.col("known") == 1, min(1.0, most / sizes[1.0])).otherwise(min(1.0, most / sizes[0.0]))
        drawn = labelled.where(F.pmod(F.xxhash64("doc_id", "digest", "start"), F.lit(1 << 30)) < share * (1 << 30))
        forest = RandomForestClassifier(labelCol="known", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(assemble.transform(drawn))
        judged = forest.transform(assemble.transform(findings))
        # The probability of label 1; a forest that saw only label 0 has none.
        score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    score = F.greatest(score, F.col("known"))
    return judged.withColumn("score", score).withColumn("is_secret", F.col("score") >= 0.5).select(*findings.columns, "score", "is_secret")


def _judged(docs: DataFrame) -> DataFrame:
    findings = stored(find_candidates(docs, frequent_words(docs)), "findings")
    return judge_findings(findings, findings)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per candidate string: ``doc_id``, ``start``, ``end`` (code points), ``digest``, ``score``, ``is_secret``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. ``digest`` is the string's SHA-256: reports do
    not repeat secrets. Null and empty texts have no candidates, repeated rows are scanned one by one.
    An empty table gives an empty result.
    """
    return _judged(docs).select("doc_id", "start", "end", "digest", "score", "is_secret")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a fixed mark, and ``n_chars``, if present, counted anew."""
    secrets = _judged(docs).where("is_secret").select("doc_id", "text_key", "start", "end").distinct()
    spans = F.reverse(F.array_sort(F.collect_list(F.struct("start", "end"))))
    cuts = stored(secrets.groupBy("doc_id", "text_key").agg(spans.alias("spans")), "cuts")
    mark = "_" * (1 + max(map(len, docs.columns)))
    cuts = cuts.select(*(F.col(c).alias(mark + new) for c, new in (("doc_id", "id"), ("text_key", "key"), ("spans", "spans"))))
    joined = docs.join(cuts, (F.col("doc_id") == F.col(mark + "id")) & (F.xxhash64("text") == F.col(mark + "key")), "left")
    clean = F.aggregate(mark + "spans", F.col("text"), lambda text, s: F.overlay(text, F.lit(REPLACEMENT), s["start"] + 1, s["end"] - s["start"]))
    changed = joined.withColumn("text", F.coalesce(clean, "text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col(mark + "id").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return changed.select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of the documents table."""
    return scan_secrets(spark.read.parquet(table_path(root, "documents")))
