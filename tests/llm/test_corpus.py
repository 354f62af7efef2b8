"""Corpus preparation against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and credentials here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from maskframe.llm import language, mixing, near_duplicates, packing, personal_data, repetition, secret_scan, token_counts, training_order, vector_search
from maskframe.llm.words import TextSlice
from maskframe.operators import graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = token_counts.default_vocabulary()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, place string"


def words(rng, n, of=400):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, exact copies, and odd cases; two columns clash with names used inside."""
    rng = random.Random(3)
    texts = [None, "", "  \n\t ", "one two", "One Two", "...", "é" * 3000 + " " + "x" * 5000]
    for _ in range(12):
        base = words(rng, rng.randrange(20, 120))
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts.append(" ".join(words(rng, 30_000, 5_000)))
    return [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4], 0, "size", "place") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    low = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(low[k : k + 5]) for k in range(max(1, len(low) - 4))} if low else set()


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = {r[0]: shingles(r[1]) for r in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {k: new if v == old else v for k, v in component.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), c, i == c) for i, c in component.items()}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(component.values()))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_pages_of_a_template_beyond_the_window(spark, monkeypatch):
    """Each page is near the bare template but not near another page, and a document is compared with few others."""
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 8)
    rng = random.Random(11)
    template = words(rng, 200, 10**6)
    made = [" ".join(template + words(rng, 20 + k % 41, 10**6)) for k in range(400)]
    made.insert(150, " ".join(template))
    made += [" ".join(template + words(rng, 90, 10**6)) for _ in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i <= 400 else i for i in range(421)}


def test_a_pair_whose_signatures_agree_less_than_its_sets(spark):
    """The sets of this pair are 75% alike, its signatures 64%."""
    rng = random.Random(3819)
    base = words(rng, 200, 10**6)
    made = [" ".join(base + words(rng, n, 10**6)) for n in (33, 32)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [0, 0]


def test_texts_that_share_an_id(spark):
    """Neither duplicates nor secrets of one text touch another text with the same id; the password is made up."""
    rng = random.Random(4)
    copied, alone, clean = (" ".join(words(rng, 60, 10**6)) for _ in range(3))
    rows = [(1, copied), (5, copied), (5, alone), (5, alone), (7, 'password = "kJ8s-dF2q-Lm4x-Zt7w" and more'), (7, clean), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if tuple(r) != (5, copied))
    redacted = {r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert {copied, alone, clean, None} < redacted
    assert not any("kJ8s" in (t or "") for t in redacted)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500 + k, 300) for k in range(50)]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.node != r.component} == {k: 100 for k in range(101, 141)} | {500 + k: 300 for k in range(50)}


def longest_by_hand(own, least):
    out = []
    for i in range(len(own)):
        best = 0
        for j in range(len(own)):
            n = 0
            while i != j and max(i, j) + n < len(own) and own[i + n] == own[j + n]:
                n += 1
            best = max(best, n)
        out.append(best if best >= least else 0)
    return out


def test_repeats_equal_brute_force():
    rng = np.random.default_rng(1)
    for least in (3, 8):
        texts = [rng.integers(0, 3, n) for n in (0, 1, 7, 40, 90)] + [np.zeros(60, int), np.tile(np.arange(13), 6)]
        own = np.concatenate(texts).astype(np.uint64)
        number = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert repetition.longest_repeats(own, number, least).tolist() == [x for t in texts for x in longest_by_hand(t.tolist(), least)]


def test_repetition_verdicts(spark, nothing):
    rng = random.Random(5)
    clean, passage = words(rng, 400, 10**6), words(rng, 60, 10**6)
    texts = [None, "short text", " ".join(clean), " ".join(clean + passage + clean[:5] + passage), " ".join(passage[:10] * 10), "\n".join(["same line here", "# other", "same line here", " ", " "])]
    found = repetition.repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [False, False, True, False, False, False]
    assert [r.base_failed for r in found] == [True, True, False, False, True, True]
    assert found[3].longest_repeat == 60 and found[3].n_covered_words == 120
    assert (found[5].n_dup_lines, found[5].n_symbols, found[5].n_words, found[5].n_repeat_words) == (1, 1, 8, 6)
    assert repetition.repetition_rules(nothing).count() == 0


def test_personal_data(spark, nothing):
    text = "write to ann.lee+x@mail.example.org, from 10.0.0.255 or 10.0.0.256; pay 4111 1111 1111 1111 not 4111 1111 1111 1112; call +44 20 7946 0958."
    spans = personal_data.base_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("email", "ann.lee+x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    assert personal_data.base_spans("@ a@b 1" + "9" * 200_000 + "@x") == []
    numbers = [f"+1 (212) 555-{k:04d}" for k in range(60)]
    made = [f"call {n} soon, or again 1 (212) {n[-8:]} later" for n in numbers] + [None, "", "nothing here"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_phone for r in found] == [1] * 60 + [0] * 3
    assert all(r.spans.startswith("phone:5:") for r in found[:60]) and [r.spans for r in found[60:]] == [""] * 3
    assert personal_data.find_personal_data(nothing).count() == 0


def test_far_tokens_agree_on_their_label():
    """A token that says little by itself takes the label of its distant repetition."""
    graph_ = personal_data.token_graph(["a 5551234 b c 5551234"], [[]])
    assert graph_.far.tolist() == [[0, 1]]
    shape = np.zeros((graph_.features.shape[1], personal_data.N_LABELS))
    field = personal_data.RandomField(shape, np.zeros((5, 5)), 3 * np.eye(5))
    graph_.features[0] = 0
    graph_.features[0, 0] = 1
    graph_.features[1] = 0
    shape[0, 3] = 4.0
    assert field.beliefs(graph_).argmax(1).tolist() == [3, 3]


def test_mix_comes_near_targets_and_repeats_exactly(spark, nothing):
    rng = random.Random(2)
    made = [(i, " ".join(words(rng, rng.randrange(0, 40))), "abc"[(i % 10) // 5 + (i % 10 == 9)] if i % 17 else None, 1) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string, taken int")
    found = mixing.mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    per = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(per["taken"] - per["target"]) <= 40).all() and (found["taken"] <= 3 * found["size"]).all()
    assert abs(per["target"].sum() - per["size"].sum()) < 1e-6 * per["size"].sum() and (per["target"] <= 3 * per["size"] + 1e-6).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas().sort_values("doc_id")
    assert again["taken"].tolist() == found.sort_values("doc_id")["taken"].tolist()
    mixed = mixing.mixed_documents(docs, shard_words=5_000)
    assert mixed.columns == docs.columns
    times = mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    filled = found[found["taken"] > 0].set_index("doc_id")
    assert times.to_dict() == (filled["taken"] // filled["size"]).to_dict()
    assert mixing.mix_sources(nothing).count() == mixing.mixed_documents(nothing).count() == 0


def test_the_mix_takes_what_is_dealt_to_shards(spark, monkeypatch):
    docs = spark.range(200).selectExpr("id AS doc_id", "'one two' AS text", "'a' AS source")
    assert mixing.mix_sources(docs).agg(F.sum("taken")).first()[0] == 400
    deal = mixing._deal_blocks
    monkeypatch.setattr(mixing, "_deal_blocks", lambda *given: deal(*given).where("false"))
    assert mixing.mix_sources(docs).agg(F.sum("taken")).first()[0] == 0


def test_split_quotas_are_exact():
    quotas = np.array([1000, 3, 0, 77])
    dealt = mixing.split_quotas(quotas, 13, np.random.default_rng(0))
    assert dealt.sum(0).tolist() == quotas.tolist() and np.ptp(dealt.sum(1)) <= 1


def test_token_counts_equal_the_vocabularys_library(docs, rows, nothing):
    library = Tokenizer.from_file(VOCABULARY)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, VOCABULARY, chunk=500).collect()}
    assert found == {r[0]: len(library.encode(r[1] or "", add_special_tokens=False)) for r in rows}
    assert token_counts.count_tokens(nothing, VOCABULARY).count() == 0


def test_spliced_chunks_equal_the_whole():
    library, encoder = Tokenizer.from_file(VOCABULARY), token_counts.load_encoder(VOCABULARY)
    rng = random.Random(9)
    parts = ["word", " ", "  ", "\n", "\n\n", " it's", "…", "é", "漢字", "<|endoftext|>", "123", " ", "\x1c", "!?", " x" * 30, "y" * 90]
    for chunk, overlap in ((20, 1), (64, 8), (200, 50)):
        text = "".join(rng.choice(parts) for _ in range(900))
        ids = np.concatenate(list(token_counts.encode_by_chunks(encoder, text, chunk, overlap)))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_secrets_are_told_from_numbers(spark, nothing):
    rng = random.Random(4)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    made = [f"the key {key()} was here" for _ in range(60)] + [f"order number {rng.randrange(10**15, 10**16)} was here" for _ in range(60)] + [None, "", "plain"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(made)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r.is_secret for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {i: i < 60 for i in range(120)}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0] == "the key [SECRET] was here" and clean[60] == made[60] and clean[120] is None and len(clean) == 123
    assert secret_scan.scan_secrets(nothing).count() == secret_scan.redact_secrets(nothing).count() == 0


def test_rare_secrets_are_learned_from(spark):
    """Three known secrets among 40,000 other findings; the features are made up."""
    plain = {c: F.lit(0.0) for c in secret_scan.FEATURES}
    made = spark.range(40_003).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), F.col("id").cast("string").alias("digest"), (F.col("id") < 3).cast("double").alias("known"), *(v.alias(c) for c, v in plain.items()))
    made = made.withColumn("length", F.when(F.col("known") == 1, 40.0).otherwise(12.0))
    judged = secret_scan.judge_findings(made, made, 100)
    assert sorted(r.doc_id for r in judged.where("is_secret").collect()) == [0, 1, 2]


def test_secrets_without_digits_and_short_ones(spark):
    """The credentials are made up."""
    made = ['password = "correct-horse-battery"', "secret: hunter2.", "see kQzXwVbNmLpRtYsD there", "the secret: patience", "order 1234567890123 came"]
    assert [[t[a:b] for a, b in secret_scan.candidate_spans(t)] for t in made] == [["correct-horse-battery"], ["hunter2"], ["kQzXwVbNmLpRtYsD"], ["patience"], ["1234567890123"]]
    docs = spark.createDataFrame(list(enumerate(made[:2] + made[4:] * 40)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert [clean[k] for k in range(3)] == ['password = "[SECRET]"', "secret: [SECRET].", made[4]]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    data = rng.standard_normal((3000, 24))
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0] * 23 + [None]), (5080, data[0].tolist())]
    made = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(found["query_id"]) == {*range(0, 3000, 20), 5080} and set(found.groupby("query_id")["rank"].max()) == {20}
    ids, all_ = np.append(np.arange(3000), 5080), np.vstack([data, data[0]])
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (all_ * all_[ids == query]).sum(1)
        score[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -score))[:20]]) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], np.sort(score[np.isin(ids, own["vec_id"])])[::-1])
    assert hits / len(found) >= 0.9
    few = vector_search.nearest_vectors(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4 and vector_search.nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_index_probes_find_every_near_code():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 256, (4000, 8), dtype=np.uint8)
    bits[100:160] = bits[7] ^ (1 << rng.integers(0, 8, (60, 8), dtype=np.uint8)) * (rng.random((60, 8)) < 0.4)
    index = vector_search.CodeIndex(bits)
    for radius in (0, 3, 7, 20, 64):
        assert index.within(bits[7], radius).tolist() == np.flatnonzero(np.bitwise_count(bits ^ bits[7]).sum(1) <= radius).tolist()


def test_languages_on_held_out_texts(spark, nothing):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, root).join(truth, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98
    model = language.fit_languages(truth.join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), "doc_id"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 7 …"), (4, "the of and")], "doc_id long, text string")
    assert [(r.lang_pred, r.score > 0) for r in language.predict_language(odd, model).orderBy("doc_id").collect()] == [("und", False)] * 3 + [("en", True)]
    assert [r.doc_id for r in language.keep_identified(odd, model, {}).collect()] == [4]
    assert language.predict_language(odd, language.fit_languages(nothing)).where("lang_pred != 'und'").count() == 0


def test_texts_in_unknown_languages_go(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = language.fit_languages(docs)
    typical = language.typical_scores(docs, model)
    assert set(typical) == set(model.languages)
    foreign = [
        "Il governo ha deciso ieri di aumentare le tasse sulla benzina, ma molti cittadini non sono contenti di questa scelta e protestano nelle strade",
        "Hallitus päätti eilen korottaa bensiinin veroa, mutta monet kansalaiset eivät ole tyytyväisiä tähän päätökseen ja osoittavat mieltään kaduilla pääkaupungissa tänään",
        "Правительство вчера решило повысить налог на бензин, но многие граждане недовольны этим решением и протестуют на улицах столицы уже два дня",
    ]
    made = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(foreign)], "doc_id long, text string")
    assert language.keep_identified(made, model, typical).count() == 0
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    assert language.keep_identified(docs, model, typical).count() >= 0.995 * lettered.count()


def test_typical_scores_come_from_all_labelled_texts(spark):
    """Made-up texts: 2,000 are one word again and again, 2,001 another one, so every text counts for the median."""
    docs = spark.range(4001).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, F.repeat(F.lit("stone "), 30)).otherwise(F.repeat(F.lit("of "), 30)).alias("text"), F.lit("en").alias("lang"))
    model = language.fit_languages(docs)
    alone = language.typical_scores(docs.where("doc_id >= 2000"), model)
    assert language.typical_scores(docs, model) == alone
    assert language.typical_scores(docs.where("doc_id < 4000"), model) != alone


def test_characters_of_all_lengths():
    text = "aé漢😀 z"
    points, begins = language.characters(np.frombuffer(text.encode(), np.uint8))
    assert points.tolist() == [ord(c) for c in text] and begins.tolist() == [0, 1, 3, 6, 10, 11]


def test_copies_of_a_document_come_into_different_sequences(spark):
    sizes = [(k % 300, 40 + k % 300) for k in range(900)] + [(1000, 5)] * 50
    found = packing.pack_documents(spark.createDataFrame(sizes, "doc_id long, n_tokens long")).toPandas()
    assert len(found) == 950 and found["n_tokens"].sum() == sum(n for _, n in sizes)
    repeats = found[found["doc_id"] < 1000]
    assert not repeats.duplicated(["doc_id", "sequence"]).any()
    assert found[found["doc_id"] == 1000]["sequence"].nunique() >= packing.APART


def test_blocks_grow_with_the_mix(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'one two three' AS text", "'a' AS source")
    sized, bits = mixing.sized_documents(docs, shard_words=50)
    assert bits == 12 and sized.where("block < 0 or block >= 4096").count() == 0
    assert mixing.mix_sources(docs, shard_words=50).agg(F.sum("taken")).first()[0] == 12_000


def test_packing_keeps_every_token(spark):
    rng = random.Random(6)
    sizes = [None, 0, 1, 8192, 8193, 20_000] + [rng.randrange(1, 3000) for _ in range(2000)]
    found = packing.pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long"), group_pieces=500).toPandas()
    assert found.groupby("doc_id")["n_tokens"].sum().tolist() == [n or 0 for n in sizes]
    placed = found[found["n_tokens"] > 0].sort_values(["sequence", "offset"])
    for _, own in placed.groupby("sequence"):
        assert own["offset"].tolist() == (own["n_tokens"].cumsum() - own["n_tokens"]).tolist()
        length = own["sequence_length"].iloc[0]
        assert length == min(n for n in packing.LENGTHS if n >= own["n_tokens"].sum())
    assert placed["n_tokens"].sum() / placed.groupby("sequence")["sequence_length"].first().sum() > 0.95
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_permutation_is_one(n):
    assert sorted(training_order.permuted(np.arange(n), n).tolist()) == list(range(n))


def test_training_order_round_trip(spark, docs, rows, nothing, tmp_path):
    ordered = training_order.training_order(docs, VOCABULARY, length=64, shard_sequences=100)
    files = training_order.write_shards(ordered, str(tmp_path)).toPandas().sort_values("shard")
    slots = [bytes(r.tokens) for r in ordered.orderBy("slot").collect()]
    assert files["n_sequences"].sum() == len(slots) and (files["n_bytes"] == 128 * files["n_sequences"]).all()
    listed = spark.createDataFrame(files)
    again = training_order.read_shards(listed, str(tmp_path))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ordered.collect()))
    for start in (0, 137):
        assert [row.tobytes() for row in training_order.read_sequences(str(tmp_path), start, 64, 100)] == slots[start:]
    # Put back in the order in which they were made, the sequences give every text.
    made = training_order.token_sequences(docs, VOCABULARY, 64).orderBy("part", "place").collect()
    encoder = token_counts.load_encoder(VOCABULARY)
    ids = np.frombuffer(b"".join(r.tokens for r in made), "<u2").tolist()
    texts = [t for t in encoder.encoding.decode(ids).split("<|endoftext|>") if t]
    assert sorted(texts) == sorted(r[1] for r in rows if r[1])
    assert training_order.training_order(nothing, VOCABULARY).count() == 0


def test_dictionary_counts_all_texts(spark):
    """A word of one rare topic counts as often as it occurs, wherever it stands."""
    texts = ["common words here"] * 3000 + ["zymurgy Zymurgy"] * 2 + ["quokka", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert secret_scan.frequent_words(docs, 5000) == {"common", "words", "here", "zymurgy"}
    assert secret_scan.frequent_words(docs) == {"common", "words", "here", "zymurgy", "quokka"}


def test_sequences_are_compressed_on_their_way_to_a_shard(spark):
    rows = spark.createDataFrame([(bytearray(b"\x07\x00\x19\x01" * 1024),)], "tokens binary")
    assert rows.select(F.octet_length(training_order.packed("tokens"))).first()[0] < 200


def test_sequences_follow_the_order_of_files(spark, tmp_path):
    rng = random.Random(12)
    texts = [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(900)]
    made = spark.createDataFrame([(i % 700, t, i) for i, t in enumerate(texts)], "doc_id long, text string, file long")
    made.repartitionByRange(4, "file").sortWithinPartitions("file").write.parquet(f"{tmp_path}/mix")
    found = packing.pack_in_file_order(spark.read.parquet(f"{tmp_path}/mix"), VOCABULARY, group_pieces=100).toPandas()
    at = {text: i for i, text in enumerate(texts)}
    assert len(at) == len(found) == 900
    found["group"] = found["sequence"] // 2**32
    assert found.groupby("group").size().tolist() == [100] * 9
    for group, own in found.groupby("group"):
        assert sorted(own["doc_id"]) == sorted(i % 700 for i in range(100 * group, 100 * group + 100))
    once = found[found["doc_id"].between(200, 699)]
    firsts = once[once["group"].between(2, 6)].groupby("sequence")["doc_id"].min()
    assert firsts.is_monotonic_increasing


def test_language_entries_take_bounded_memory():
    texts = ["some words of usual length " * 4000] * 10
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    part = TextSlice(0, data, np.arange(11) * len(texts[0]))
    tracemalloc.start()
    kinds = [n for n, keys, lang in language.entries_of(part, np.zeros(10, np.int32)) if len(keys) == len(lang) > 0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kinds == [0, 1, 2, 3, 4]
    assert peak < 95 * len(data)  # the keys of all n together would take 113
