"""Personal data: exact patterns, and further mentions found by a skip-chain conditional random field.

E-mail addresses, IP addresses, card and phone numbers are found by fixed patterns with checks. The random
field then labels the tokens that hold a digit or an ``@``. Each token's shape votes for a label;
neighbouring tokens and distant tokens that repeat the same characters influence each other,
so that an entity keeps one label throughout a document. Loopy belief propagation gives every token's
label; tokens that the patterns missed (a known number without its plus sign, say) become mentions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.session import ship_package, table_path

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
N_LABELS = OTHER + 1

#: About so many texts with digits or an @, none longer than this, are drawn to fit the random field.
SAMPLE_TEXTS = 4_000
SAMPLE_CHARACTERS = 50_000
#: A token becomes a mention only with at least this belief.
LEAST_BELIEF = 0.95
ROUNDS = 10

Span = tuple[str, int, int]

# A digit that follows a digit cannot start a match that its predecessor could not; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGITS = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``: as much of a local part as there is, and a domain with a dot."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def base_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns that pass their checks, by start, then kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def token_features(token: str) -> list[float]:
    """The shape of a token."""
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    core = token.strip(".,;:!?\"'#*$%&")
    return [
        1.0,
        "@" in token,
        "@" in token and "." in token.partition("@")[2],
        core.startswith("+"),
        "(" in token or ")" in token,
        core.count(".") == 3 and not letters,
        "-" in core and not letters,
        letters == 0,
        letters > 0,
        digits >= 12,
        9 <= digits < 12,
        5 <= digits < 9,
        digits == 4,
        digits == 3,
        digits < 3,
        "=" in token or "_" in token,
        "/" in token or ":" in token,
    ]


@dataclass
class TokenGraph:
    """The tokens of some texts that hold a digit or an @, and which of them influence each other."""

    text: np.ndarray
    spans: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    near: np.ndarray
    far: np.ndarray


def token_graph(texts: list[str], found: list[list[Span]]) -> TokenGraph:
    """Nodes are tokens; adjacent ones are ``near``; each is linked ``far`` with the next one of equal characters."""
    text, spans, features, labels, near, far = [], [], [], [], [], []
    for number, (body, base) in enumerate(zip(texts, found)):
        last, seen, at, after = None, {}, 0, -1
        for place, m in enumerate(_TOKEN.finditer(body)) if body and (_DIGIT.search(body) or "@" in body) else ():
            token = m[0]
            if "@" not in token and not _DIGIT.search(token):
                continue
            node = len(text)
            while at < len(base) and base[at][2] <= m.start():
                at += 1
            inside = at < len(base) and base[at][1] < m.end()
            text.append(number)
            spans.append(m.span())
            features.append(token_features(token))
            labels.append(KINDS.index(base[at][0]) if inside else OTHER)
            if last is not None and after == place - 1:
                near.append((last, node))
            last, after = node, place
            digits = _NOT_DIGITS.sub("", token)
            key = token.lower().strip(".,;:!?\"'#*$%&()<>") if "@" in token else digits[-7:] if len(digits) >= 6 else None
            if key:
                if key in seen:
                    far.append((seen[key], node))
                seen[key] = node
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return TokenGraph(np.array(text, np.int64), pairs(spans), np.array(features, float).reshape(len(text), len(token_features(""))), np.array(labels, np.int64), pairs(near), pairs(far))


@dataclass
class RandomField:
    """Weights of token shapes per label, and of label pairs of near and of far linked tokens."""

    shape: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Probability of each label per token, by loopy belief propagation."""
        own = graph.features @ self.shape
        source = np.concatenate([graph.near[:, 0], graph.near[:, 1], graph.far[:, 0], graph.far[:, 1]])
        target = np.concatenate([graph.near[:, 1], graph.near[:, 0], graph.far[:, 1], graph.far[:, 0]])
        n, f = len(graph.near), len(graph.far)
        back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(f) + 2 * n + f, np.arange(f) + 2 * n])
        weight = np.concatenate([np.broadcast_to(w, (k, N_LABELS, N_LABELS)) for w, k in ((self.near, n), (self.near.T, n), (self.far, f), (self.far.T, f))])
        messages = np.zeros((len(source), N_LABELS))
        total = own
        for _ in range(ROUNDS if len(source) else 0):
            sent = (total[source] - messages[back])[:, :, None] + weight
            most = sent.max(1, keepdims=True)
            fresh = np.log(np.exp(sent - most).sum(1)) + most[:, 0]
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(1, keepdims=True))
            total = own.copy()
            np.add.at(total, target, messages)
        odds = np.exp(total - total.max(1, keepdims=True)) if len(total) else total
        return odds / odds.sum(1, keepdims=True) if len(total) else total


def fit_field(graph: TokenGraph, steps: int = 400, decay: float = 1e-3) -> RandomField:
    """Fit by pseudo-likelihood: each token's label is predicted from its shape and its neighbours' labels."""
    field = RandomField(np.zeros((graph.features.shape[1], N_LABELS)), np.zeros((N_LABELS, N_LABELS)), np.zeros((N_LABELS, N_LABELS)))
    n = len(graph.labels)
    if not n:
        field.shape = np.zeros((len(token_features("")), N_LABELS))
        field.shape[0, OTHER] = 10.0
        return field
    truth = np.eye(N_LABELS)[graph.labels]
    for step in range(steps):
        score = graph.features @ field.shape
        for pairs, weight in ((graph.near, field.near), (graph.far, field.far)):
            np.add.at(score, pairs[:, 1], truth[pairs[:, 0]] @ weight)
            np.add.at(score, pairs[:, 0], truth[pairs[:, 1]] @ weight.T)
        odds = np.exp(score - score.max(1, keepdims=True))
        wrong = truth - odds / odds.sum(1, keepdims=True)
        rate = 2.0 / (1 + step / 100)
        field.shape += rate * (graph.features.T @ wrong / n - decay * field.shape)
        for pairs, weight in ((graph.near, field.near), (graph.far, field.far)):
            weight += rate * ((truth[pairs[:, 0]].T @ wrong[pairs[:, 1]] + wrong[pairs[:, 0]].T @ truth[pairs[:, 1]]) / n - decay * weight)
    return field


def mentions(field: RandomField, texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
    """What the random field adds to the fixed patterns: runs of adjacent tokens with one label, outside base spans."""
    graph = token_graph(texts, found)
    extra: list[list[Span]] = [[] for _ in texts]
    if not len(graph.labels):
        return extra
    belief = field.beliefs(graph)
    label = belief.argmax(1)
    new = (label != OTHER) & (graph.labels == OTHER) & (belief.max(1) >= LEAST_BELIEF)
    joined = set(graph.near[:, 1][(graph.near[:, 0] == graph.near[:, 1] - 1)].tolist())
    for node in np.flatnonzero(new):
        start, end = map(int, graph.spans[node])
        own, kind = extra[graph.text[node]], f"{KINDS[label[node]]}_mention"
        if own and node in joined and new[node - 1] and own[-1][0] == kind:
            start = own.pop()[1]
        own.append((kind, start, end))
    return extra


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Personal data of every text, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    count what the fixed patterns find; ``base_sha256`` is a digest of those spans. ``spans`` holds them and
    the mentions that the random field adds (kinds ``email_mention`` and so on), as ``kind:start:end`` in code
    points, end exclusive.

    A null text is empty and has no spans. Repeated rows are searched one by one. An empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    # Other texts cannot hold any span; they need not travel to Python.
    told = docs.select("doc_id", F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"))
    holding = told.where("text is not null")
    share = min(1.0, sample_texts / max(holding.count(), 1))
    drawn = holding.where((F.length("text") <= SAMPLE_CHARACTERS) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    sample = drawn.select("text").toArrow()["text"].to_pylist()
    field = fit_field(token_graph(sample, [base_spans(t) for t in sample]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            extra = mentions(field, texts, base)
            counts = [pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(written(own).encode()).hexdigest() for own in base]
            spans = [written(sorted(a + b, key=lambda s: s[1]) if b else a) for a, b in zip(base, extra)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests), pa.array(spans)], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return told.mapInArrow(run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the documents table."""
    return find_personal_data(spark.read.parquet(table_path(root, "documents")))
