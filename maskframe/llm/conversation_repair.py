"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A conversation must read: nothing, or an optional system turn and then user and assistant in turn, assistant last. The
cheapest edits that get there depend only on what kind each turn is. So each conversation is written as a word with one letter
per turn, and all words share an automaton that is built from their ends: conversations that end alike use the same nodes.
A node knows, for every state of the grammar, what the rest costs and which edit to make first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskframe.operators.graph import stored
from maskframe.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Letters of a turn: the speaker's initial (or x), as a capital if the text is cut off; b is blank and d a duplicate.
SPEAKERS = "sua"
MUST_GO = "bd"

#: States of the grammar: at the start, after system, after user, after assistant. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Speaker that an inserted or changed turn must have in each state, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

#: Per grammar state: what the rest costs, and the first edit (empty at the end).
Node = tuple[list[int], list[str]]

_TURN_ORDER = ["conv_id", "turn", "role", "text"]
PLAN_SCHEMA = "conv_id long, word string, gaps long, blank long, duplicate long, truncated long, illegal long"
TURN_SCHEMA = "conv_id long, position long, edit string, role string, text string"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def kept_state(letter: str, state: int) -> int | None:
    """The state after a turn that keeps its speaker, or None where that speaker may not speak."""
    letter = letter.lower()
    if letter == "s":
        return SYSTEM if state == START else None
    speaker, after = NEXT[state]
    return after if letter == speaker[0] else None


def node(letter: str | None, rest: Node | None) -> Node:
    """The node before ``letter``, whose successor is ``rest``; without a letter, the end of all conversations."""
    choices: list[dict[str, int]] = []
    for state in range(4):
        if letter is None or rest is None:
            choices.append({"": 0} if state in ENDS else {})
            continue
        own = {DELETE: DELETE_COST + rest[0][state]}
        if letter not in MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            own[REROLE] = REROLE_COST + extra + rest[0][NEXT[state][1]]
            after = kept_state(letter, state)
            if after is not None:
                own[KEEP] = extra + rest[0][after]
        choices.append(own)
    costs = [min(own.values(), default=1 << 60) for own in choices]
    for _ in range(3):  # an inserted turn leads to another state of the same node, at most three in a row
        costs = [min(cost, INSERT_COST + costs[NEXT[state][1]]) for state, cost in enumerate(costs)]
    for state, own in enumerate(choices):
        own[INSERT] = INSERT_COST + costs[NEXT[state][1]]
    # Each edit leads to one state only, so among equal costs the least first letter gives the least audit.
    return costs, [min(edit for edit, cost in own.items() if cost == costs[state]) for state, own in enumerate(choices)]


def audit_of(word: str, nodes: list[Node]) -> str:
    """The edits of a conversation from its first turn on; ``nodes[k]`` is the node before its last ``k`` turns."""
    state, left, edits = START, len(word), []
    while edit := nodes[left][1][state]:
        edits.append(edit)
        if edit == KEEP:
            state = kept_state(word[len(word) - left], state)
        elif edit != DELETE:
            state = NEXT[state][1]
        left -= edit != INSERT
    return "".join(edits)


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of words that come sorted from their ends: what a word shares with the one before is not built again."""
    nodes, last = [node(None, None)], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column("backwards").to_pylist():
            shared = 0
            while shared < min(len(last), len(backwards)) and last[shared] == backwards[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for letter in backwards[shared:]:
                nodes.append(node(letter, nodes[-1]))
            last = backwards
            costs.append(nodes[-1][0][START])
            audits.append(audit_of(backwards[::-1], nodes))
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["word", "cost", "audit"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and counts of each conversation, from its turns in order."""

    def turns() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "speaker", "letter")))

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 1 else pa.int64()) for k, c in enumerate(zip(*rows))], names=_names(PLAN_SCHEMA))

    rows = []
    for conversation, own in groupby(turns(), key=lambda r: r[0]):
        letters, first, last, distinct, illegal, before = [], None, None, 0, 0, None
        for _, turn, speaker, letter in own:
            letters.append(letter)
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
            illegal += before is not None and before + speaker not in ("su", "ua", "au")
            before = speaker
        word = "".join(letters)
        gaps = 0 if first is None else last - first + 1 - distinct
        rows.append((conversation, word, gaps, word.count("b"), word.count("d"), sum(map(str.isupper, word)), illegal))
        if len(rows) == 1000:
            yield result(rows)
            rows = []
    if rows:
        yield result(rows)


def clean_turns(turns: DataFrame) -> DataFrame:
    """The columns used here; a null role or text is one space."""
    blank = F.lit(" ")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation what is wrong with it, and the cheapest edits (``cost``, ``audit``).

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault, and
    ``illegal`` the neighbours that may not follow each other. See ``repair_conversations`` for the edits.
    """
    ship_package(turns.sparkSession)
    own = clean_turns(turns).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial.isin(*SPEAKERS), initial).otherwise(F.lit("x"))
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    letter = F.when(end == "", "b").when(F.col("again"), "d").when(end.isin(".", "!", "?"), speaker).otherwise(F.upper(speaker))
    read = own.withColumn("again", again).sortWithinPartitions(*_TURN_ORDER).select("conv_id", "turn", speaker.alias("speaker"), letter.alias("letter"))
    words = stored(read.mapInArrow(_words, PLAN_SCHEMA), "words")

    distinct = words.select("word").distinct().withColumn("backwards", F.reverse("word"))
    planned = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(_planned, "word string, cost long, audit string")
    return words.join(planned, "word").drop("word")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: each conversation's audit comes first, then its turns in order."""
    conversation, audit, at, state, position = None, "", 0, START, 0
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while audit[at : at + 1] == INSERT:
                role, state = NEXT[state]
                out.append((conversation, position, INSERT, role, ""))
                at, position = at + 1, position + 1

        for own, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                conversation, audit, at, state, position = own, plan, 0, START, 0
            else:
                edit = audit[at]
                at += 1
                if edit == KEEP:
                    state = kept_state(role[0], state)
                elif edit == REROLE:
                    role, state = NEXT[state]
                if edit != DELETE:
                    out.append((conversation, position, edit, role, text))
                    position += 1
            insert()
        columns = zip(*out) if out else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_names(TURN_SCHEMA))


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: ``position``, ``edit``, ``role`` and ``text``; deleted turns are gone.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ``plans`` comes from ``repair_plans``. A turn is kept (K), given to the
    speaker that must speak (R, cost 2) or deleted (D, cost 3; always if blank or a duplicate), and turns without text may be
    inserted (I, cost 2). Each cut-off turn that stays costs 1 more. Among equal costs, the audit that sorts first is taken.

    Turns go by number, those without one first, equal ones by role and text. A null role or text is one space; rows without a
    ``conv_id`` are one conversation. A conversation's turns are read in order by one task, but never held in memory together.
    """
    ship_package(turns.sparkSession)
    rows = clean_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text").mapInArrow(_edited, TURN_SCHEMA)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest, started = None, None, False
    for batch in batches:
        done = []
        for own, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if started:
                    done.append((last, digest.hexdigest()))
                last, digest, started = own, hashlib.sha256(), True
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.string()))], names=["conv_id", "repaired_sha256"])
    if started:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, the edits, and the SHA-256 of the repaired ``role:text`` lines.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    plans = stored(repair_plans(turns), "plans")
    digests = repair_conversations(turns, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    listed = conversations.select(F.col("conv_id").cast("long")).distinct()
    found = listed.join(plans.withColumnRenamed("conv_id", "planned"), F.col("conv_id").eqNullSafe(F.col("planned")), "left")
    found = found.join(digests.withColumnRenamed("conv_id", "hashed"), F.col("conv_id").eqNullSafe(F.col("hashed")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
