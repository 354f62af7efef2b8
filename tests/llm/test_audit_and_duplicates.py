"""Filter interactions, exact duplicates and conversation repair against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from maskframe.llm import conversation_repair, exact_duplicates, filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, digest int, keep_id string"


@pytest.fixture(scope="module")
def rows():
    """Texts that fail every mix of filters, with copies, odd texts and columns whose names clash with those used inside."""
    rng = random.Random(5)
    texts = [None, "", " ", " \n\t", "a b", "a  b", "a\tb ", "A#", "é" * 500, "word " * 100_000]
    for k in range(120):
        own = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([20, 99, 100, 150]))]
        texts.append(" ".join(own).upper() if k % 5 == 0 else " ".join(own) + "$" * (k % 3 == 0))
    texts += [rng.choice(texts) for _ in range(80)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, rng.choice(["en", "de", None, ""]), "x", 1, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def failed_filters(rows):
    """Each row's failed filters by the plain rules, in the order of ``doc_id``."""
    seen = set()
    for doc_id, text, lang, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
        yield doc_id, lang or "", own + "D" * bool(re.search("[#$%&*|]", text)) + "E" * (text in seen)
        seen.add(text)


def test_filter_audit_equals_applying_the_filters(spark, docs, rows):
    labels = [(r[0], k % 2, k % 3 == 0) for k, r in enumerate(rows) if k % 4]
    labelled = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels] + [(-5, 1, 1), (-6, None, None)], "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    found = list(failed_filters(rows))
    expected, total = {}, Counter()
    for part in {p for _, p, _ in found}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, own) for i, p, own in found if p == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [i for i, own in left if f in own]
                redundant = sum(f in own for _, own in gone)
                gone += [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                unique = sum(own == f for _, p, own in found if p == part)
                expected[part, "".join(order), step] = [len(left), len(removed), redundant, unique, len(good & set(removed)), len(toxic & set(removed))]
                total[part, f] += len(removed)
    got = filter_audit.filter_audit(docs, labelled).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:9] for r in got} == expected
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in got)
    assert len(got) == len(expected)
    assert filter_audit.filter_audit(docs.limit(0), labelled).count() == 0


@pytest.mark.parametrize("shard", [100_000, 7])
def test_exact_duplicates_equal_grouping_by_text(docs, rows, monkeypatch, shard):
    monkeypatch.setattr(exact_duplicates, "SHARD_DIGESTS", shard)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    digests = exact_duplicates.text_digests(docs)
    for border in (300, -1, 5000):  # also with an empty history, and with nothing new
        got = exact_duplicates.exact_duplicates(digests.where(f"doc_id <= {border}"), digests.where(f"doc_id > {border}")).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
        assert len(got) == len(rows)


def test_rows_without_an_id_stay_only_alone(spark):
    made = [(None, "a"), (None, "a"), (3, "a"), (None, "b"), (4, "c"), (4, "c")]
    digests = exact_duplicates.text_digests(spark.createDataFrame(made, "doc_id long, text string"))
    got = exact_duplicates.exact_duplicates(digests.where("doc_id IS NULL"), digests.where("doc_id IS NOT NULL"))
    assert sorted(map(str, (tuple(r)[:4] for r in got.collect()))) == sorted(map(str, [
        (None, 3, 3, False), (None, 3, 3, False), (3, 3, 3, True), (None, None, 1, True), (4, 4, 2, True), (4, 4, 2, True),
    ]))


def test_perfect_hash_numbers_all_digests_without_gaps():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    levels, taken, order = exact_duplicates.perfect_hash(words)
    assert sorted(order) == list(range(5000))
    assert (exact_duplicates.slots_of(words, levels, taken)[order] == np.arange(5000)).all()


def repaired_by_hand(turns):
    """Least cost, then least audit, over all edits with up to two inserted turns in each gap."""
    options, seen = [], set()
    for role, text in turns:
        ends = text.rstrip(" \t\n\x0b\f\r")
        extra = ends[-1:] not in (".", "!", "?")
        own = [(3, "D", None)]
        if ends and (role, text) not in seen:
            own += [(extra, "K", (role, text)), (2 + extra, "R", ("user", text)), (2 + extra, "R", ("assistant", text))]
        seen.add((role, text))
        options.append(own)
    gap = [[(2, "I", (r, "")) for r in new] for n in range(3) for new in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for chosen in itertools.product(*options):
        for gaps in itertools.product(gap, repeat=len(turns) + 1):
            edits = [e for k, g in enumerate(gaps) for e in (*g, *chosen[k : k + 1])]
            lines = [e[2] for e in edits if e[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in lines))
                best = min(best or found, found)
    return best


def test_repair_is_the_cheapest(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "cut off", " \n", "Why?  ", ""]
    made = {k: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(k % 4)] for k in range(60)}
    rows = [(k, t * 2, role, text, "extra") for k, own in made.items() for t, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns, spark.createDataFrame([(k,) for k in made], "conv_id long")).collect()}
    assert set(got) == set(made)
    for k, own in made.items():
        cost, audit, text = repaired_by_hand(own)
        assert (got[k].cost, got[k].audit, got[k].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), own
        initials = [r[0] for r, _ in own]
        assert got[k].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[k].gaps == max(0, len(own) - 1)


def test_faults_of_odd_turns(spark):
    """Nulls count as one space, turns without a number come first, and a very long conversation is repaired too."""
    rows = [(1, None, "user", "a."), (1, 3, "user", "a."), (1, 3, None, "b."), (1, 7, "assistant", None), (None, 1, "user", "c")]
    rows += [(2, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(3000) if t != 1500]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns, turns).collect()}
    assert tuple(got[1])[1:7] == (3, 1, 1, 0, 2, 8)
    assert (got[None].truncated, got[None].audit) == (1, "D")
    assert (got[2].gaps, got[2].cost, got[2].audit) == (1, 2, "K" * 1500 + "I" + "K" * 1499)
    assert conversation_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
