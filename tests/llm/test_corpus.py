"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shaftwatch.llm import (
    bpe,
    language,
    mixing,
    personal_data,
    repeats,
    sharding,
    simhash,
    spotsigs,
    topk,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string"
ENGLISH = "the shaft was checked and the bearing is worn so they will replace it in the morning".split()
GERMAN = "die welle wurde geprüft und das lager ist verschlissen deshalb wird es am morgen ersetzt".split()


def _docs(spark):
    """Two languages, copies, repeated rows, nulls, empty and long texts, a clashing column."""
    draw = random.Random(5)
    rows = []
    for i in range(120):
        words = draw.choices(ENGLISH if i % 2 else GERMAN, k=40)
        rows.append((i, " ".join(words) + ".", "en" if i % 2 else "de", f"s{i % 4}", "x"))
    rows += [(200 + i, rows[7][1], "en", "s1", None) for i in range(30)]
    rows += [rows[3], (300, None, None, None, None), (301, "", "en", None, "x"), (302, " \n", None, "s0", "x")]
    rows += [(303, "word " * 30000, "en", "s0", "x"), (304, "12 34 !?", "en", "s0", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("crowd", [512, 2])
def test_near_duplicates_equal_brute_force(spark, crowd):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(12)]
    prints = sorted({b ^ sum(1 << k for k in draw.sample(range(64), draw.randint(0, 4))) for b in base for _ in range(12)})
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 3, crowd)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    root = {x: x for x in signed}
    for _ in signed:
        for a in signed:
            near = [root[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
            root[a] = min(near)
    assert {x: found.get(x, x) for x in signed} == root


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 7 in ids and not set(ids) & set(range(200, 230)) and len(ids) == len(set(ids))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeats_keep_the_first_occurrence(spark):
    passage = "This made up passage stands in two reports. It has two sentences of some length."
    docs = spark.createDataFrame([(1, f"Own start here.\n{passage}"), (2, f"{passage} Something new follows it now."), (3, None)], "doc_id long, text string")
    (row,) = repeats.without_repeats(docs).collect()
    assert (row.doc_id, row.first_doc_ids) == (2, [1])
    assert row.text == " Something new follows it now."
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_repeated_lines_of_short_sentences_go_whole(spark):
    line = "It is on. It ran. All went well. Stop it now."
    docs = spark.createDataFrame([(1, f"{line}\nMore."), (2, f"Other.\n{line.upper()}\nEnd."), (3, "It is on. It ran.")], "doc_id long, text string")
    (row,) = repeats.without_repeats(docs).collect()
    assert (row.doc_id, row.text, row.first_doc_ids) == (2, "Other.\n\nEnd.", [1])


def test_repeats_that_begin_inside_a_sentence_go_whole(spark):
    passage = "The made up pump ran hot, then stopped. Its seal was found worn on both sides."
    name = "President of the Old Mill"
    rows = [(1, f"{passage} We met the {name}."), (2, f"as noted before {passage} Then came rain."), (3, f"They saw the {name}. It was late.")]
    (row,) = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (row.doc_id, row.text) == (2, "as noted before  Then came rain.")


def test_short_notices_stay_when_runs_must_be_long(spark):
    """Only runs of repeated units count; a short unit between two repeated ones does not end a run."""
    notice = "This made up notice stands under many reports."
    parts = ["The pump of the made up plant ran hot for an hour.", "Then it stopped.", "Its seal was found worn on both of its sides."]
    passage = " ".join(parts)
    rows = [(1, f"{passage}\n{notice}"), (2, f"Own words of the second one.\n{notice}"), (3, f"Own words begin the third text.\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in repeats.without_repeats(docs).collect()} == {2, 3}
    (row,) = repeats.without_repeats(docs, run_chars=90).collect()
    assert row.doc_id == 3 and "pump" not in row.text and "seal" not in row.text
    assert repeats.without_repeats(docs, run_chars=200).count() == 0


def test_rows_that_share_a_doc_id_are_cut_by_their_own_places(spark):
    notice = "this line of seven words comes twice"
    rows = [(1, notice), (2, f"A text of its own that repeats nothing at all.\n{notice}"), (2, "Always whole, as surely nobody wrote this before.")]
    rows += [(3, notice), (3, notice)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(2, "A text of its own that repeats nothing at all.\n"), (3, ""), (3, "")]


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-3, 4, 6) for i in range(90)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(5, vectors[5].tolist()), (500, None)]
    table = spark.createDataFrame(rows, "id long, terms array<long>")
    found = topk.top_k(table.where("id % 9 = 0"), table, k=7, query_block=4, vector_block=20).collect()
    for query in range(0, 90, 9):
        want = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query)[:7]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == query) == [
            (n, *x) for n, x in enumerate(want, 1)
        ]
    assert topk.top_k(table.limit(0), table).count() == 0


def test_quantised_vectors(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(topk.quantised(F.col("v")).alias("v")).collect()
    assert [r.v for r in got] == [[32, -1], None, None, None]


def test_language(spark):
    docs = _docs(spark)
    model = language.fit(docs)
    found = {r.doc_id: r.lang_pred for r in language.identified(docs, model).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(120))
    assert {found[i] for i in (300, 301, 302, 304)} == {language.UNKNOWN}
    kept = {r.doc_id for r in language.in_known_language(docs, model).collect()}
    assert set(range(120)) <= kept and not kept & {300, 301, 302, 303, 304}
    nobody = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identified(docs, nobody).collect()} == {language.UNKNOWN}


def test_letters_of_all_planes_count(spark):
    gothic = "".join(map(chr, range(0x10330, 0x10340)))
    docs = _docs(spark).select("doc_id", "text", "lang").union(
        spark.createDataFrame([(i, gothic * 3, "got") for i in range(400, 410)], "doc_id long, text string, lang string")
    )
    found = language.identified(docs.where("doc_id >= 400"), language.fit(docs)).collect()
    assert {r.lang_pred for r in found} == {"got"}


def test_short_texts_need_to_resemble_a_language_too(spark):
    docs = _docs(spark)
    model = language.fit(docs)
    clean = [" ".join(words[i : i + n]) for words in (ENGLISH, GERMAN) for n in (2, 4, 8) for i in range(6)]
    junk = ["xylo " * 60, "qwzk " * 20, "zażółć gęślą jaźń " * 8]
    rows = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    assert sorted(r.doc_id for r in language.in_known_language(rows, model).collect()) == list(range(len(clean)))


def test_targets_are_reshared_until_none_is_above(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, None: 400, "d": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weights, most = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])), {k: 2 * v for k, v in sizes.items()}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(most[k] for k in full)
        share = left / sum(w for k, w in weights.items() if k not in full)
        above = {k for k, w in weights.items() if k not in full and share * w > most[k]}
        if not above:
            break
        full |= above
    assert got == pytest.approx({k: most[k] if k in full else share * w for k, w in weights.items()})


def test_mix_comes_near_its_targets(spark):
    docs = _docs(spark).where("doc_id <> 303")
    rows = mixing.mixed(docs).toPandas()
    assert len(rows) == docs.count() and rows.repeats.max() <= 2
    rows["taken"] = rows["size"] * rows.repeats
    by = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 80).all()
    clashing = docs.withColumns({"_place": F.lit(1), "_repeats": F.lit("x"), "limit": F.lit(0)})
    assert mixing.mixture(clashing).columns == clashing.columns
    assert mixing.mixture(clashing).count() == rows.repeats.sum()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = sharding.with_slots(sharding.sharded(_docs(spark), [1.0, 2.0, 1.0]), block_rows=20).toPandas()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    moved = rows[rows.shard != rows.grown_shard]
    assert len(moved) and set(moved.grown_shard) == {3}


def test_fingerprints_tell_copies_from_others(spark):
    docs = spotsigs.with_signatures(_docs(spark), "text", "own").select("doc_id", "own")
    own = {r.doc_id: r.own for r in docs.collect()}
    assert own[7] == own[200] and own[7] != own[9] and own[300] == own[301] == own[302] == []
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], [1, 2, 3])], "a array<long>, b array<long>")
    got = [r[0] for r in pair.select(spotsigs.likeness(F.col("a"), F.col("b"), 0.4)).collect()]
    assert got == [0.5, 1.0, 0.0]


@pytest.mark.parametrize("least", [0.3, 0.55, 1.0])
def test_similar_documents_equal_brute_force(spark, least):
    draw, rows = random.Random(3), []
    for i in range(90):
        words = draw.choices(ENGLISH, k=draw.randint(1, 60)) if i % 3 == 0 else rows[-1][1].split()
        cut = draw.randrange(len(words)) if i % 3 == 1 else 0
        rows.append((i * 1000, " ".join(words[cut:])))
    rows += [(7, ""), (8, None), (9, "?!"), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    own = {r.doc_id: frozenset(r.own) for r in spotsigs.with_signatures(docs.where("doc_id >= 0"), "text", "own").collect()}
    first = {}
    for i in sorted(own):
        first.setdefault(own[i], i)
    want = {(i, first[x]): 1.0 for i, x in own.items() if i != first[x]}
    for a, i in first.items():
        for b, j in first.items():
            if i > j and len(a & b) / len(a | b) >= least:
                want[i, j] = len(a & b) / len(a | b)
    got = spotsigs.similar_documents(docs, least).collect()
    assert len(got) == len(want) and {(r.doc_id, r.similar_to): r.likeness for r in got} == want


def test_every_document_meets_the_next_one(spark):
    rows, order = spotsigs.in_ring(_docs(spark).where("doc_id < 300").dropDuplicates(["doc_id"]), block_docs=7)
    got = rows.withColumn("after", F.lead("doc_id").over(order)).where("not guest").collect()
    ids = sorted((r.doc_id for r in got), reverse=True)
    assert {r.doc_id: r.after for r in got} == dict(zip(ids, ids[1:] + ids[:1]))


def test_personal_data():
    finder = personal_data.PersonalData(None)
    text = "Made up: ann.b@mail.example.com, 10.0.0.256 or 10.0.0.25, 4111 1111 1111 1111, +1 (555) 010-9999."
    clear, everything = finder.find(text)
    assert clear == everything
    assert [text[a:b] for a, _, b in clear] == ["ann.b@mail.example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert finder.redact("x@y.zz") == "[EMAIL]" and finder.redact(None) is None and finder.find(None) == ([], [])


def test_copies_are_drawn_one_by_one(spark):
    copies = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    assert 50 < personal_data.drawn(copies, 100).count() < 150


def test_phones_without_country_code_are_learnt(spark):
    draw = random.Random(6)  # all numbers are made up
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = []
    for i in range(150):
        phone, host = f"+{draw.choice('147')} ({digits(3)}) 555-{digits(4)}", ".".join(str(draw.randint(100, 255)) for _ in range(4))
        rows.append((i, f"Ask {phone} or see {host} about {digits(10)}, {digits(16)}."))
    finder = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    for phone in ("030 1234 5678", "(555) 010-9999", "555-010-9999", "0171 555 2355"):
        assert finder.redact(f"Please ask {phone} today") == "Please ask [PHONE] today"
        assert finder.redact(f"call {phone}.") == "call [PHONE]."
    numbers = " ".join(draw.choice(["030 1234 5678,", "10 20,", "1234567,"]) for _ in range(40_000))
    assert finder.redact(numbers).count("[PHONE]") == numbers.count("030 1234 5678")  # needs linear time
    for other in ("on 2024-01-15 12:30 sharp", "order 1234567890123 came", "sizes 10 20 30 40 50 60"):
        assert finder.redact(other) == other


def test_toxicity_without_labels_scores_zero(spark):
    docs = _docs(spark)
    model = language.fit(docs)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels, model) is None
    assert {r.score for r in toxicity.scored(docs, None, model).collect()} == {0.0}


def test_toxicity_finds_a_word_that_marks_toxic_texts(spark):
    docs = _docs(spark).where("doc_id < 120").withColumn(
        "text", F.when(F.col("doc_id") % 3 == 0, F.concat(F.lit("rotten fool "), "text")).otherwise(F.col("text"))
    )
    model = language.fit(docs)
    net = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")), model)
    got = toxicity.scored(docs.where(language.held_out("doc_id")), net, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in got]) > 0.9


def test_every_labelled_text_teaches(spark, monkeypatch):
    """Thousands of made-up texts of one kind, learnt in several parts."""
    rotten = F.when(F.col("id") % 2 == 0, F.concat(F.lit("rotten "), F.conv("id", 10, 26))).otherwise(F.conv("id", 10, 36))
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), rotten.alias("text"), F.lit("en").alias("lang"))
    taught = docs.where(~language.held_out("doc_id"))
    model = language.fit(docs)
    total = language.Profiler().bundle([r.text for r in taught.collect()])
    assert np.allclose(model.prototypes[0], total / np.linalg.norm(total), atol=1e-5)
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    monkeypatch.setattr(toxicity, "PART_TEXTS", 1000)
    assert toxicity.labelled_texts(docs, labels, model).count() == taught.count()
    net = toxicity.fit(docs, labels, model)
    got = toxicity.scored(docs.where(language.held_out("doc_id")), net, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got]) > 0.99


def test_texts_scored_together_answer_like_single_ones():
    draw = np.random.default_rng(4)
    net = toxicity._network(toxicity._first_weights(draw.normal(0, 1, toxicity.BUCKETS)))
    texts = ["", "Rotten", None, "the shaft", "Ein Maß: 5 ½ ² x_y １２ Ⅷ", "", *(" ".join(draw.choice(ENGLISH, 30)) for _ in range(9)), "zażółć 𐐨𐐩𐐪 漢字", "é" * 40 + " " + "ab" * 99, ""]
    parts, keys, counts = toxicity.hashed_words(texts)
    words = [re.findall(r"[^\W\d_]+", (text or "").lower()) for text in texts]
    every = [word for own in words for word in own]
    hashed = [[crc32(part.encode()) % toxicity.BUCKETS for part in (w + ".", w[:3], w[:4], w[:5], w[:6])] for w in every]
    assert parts.tolist() == hashed and counts.tolist() == [len(own) for own in words]
    assert len(set(keys.tolist())) == len(set(every))
    places = np.split(np.arange(len(parts)), np.cumsum(counts)[:-1])
    alone = [np.maximum(net.responses(net.answers(parts), own)[0], 0) @ net.output + net.bias for own in places]
    assert np.allclose(net.margins(net.vectors(parts), counts), alone, atol=1e-5)


def test_languages_named_with_remembered_n_grams_stay_the_same(monkeypatch):
    profiler = language.Profiler()
    taught = np.array([profiler.bundle([" ".join(words)]) for words in (ENGLISH, GERMAN)])
    model = language.LanguageModel(["en", "de"], (taught / np.linalg.norm(taught, axis=1, keepdims=True)).astype(np.float32))
    monkeypatch.setattr(language, "REMEMBERED_GRAMS", 50)
    names, draw = model.namer(profiler), random.Random(3)
    for _ in range(5):
        texts = ["", *(" ".join(draw.choices(words, k=9)) for words in (GERMAN, ENGLISH, GERMAN)), None, "12 34"]
        assert names(texts) == model.identify(profiler, texts)[0] == ["und", "de", "en", "de", "und", "und"]
    assert names([None, ""]) == ["und", "und"]
    assert language.LanguageModel([], np.zeros(0, np.float32)).namer(profiler)(["a word"]) == ["und"]


def test_tokens_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    encoder, draw = bpe.Encoder(bpe.Vocabulary(path)), random.Random(4)
    texts = ["", None, "It's ΑΣ é don't", "a<|endoftext|>b", "x" * 3000, "中文 😀!!"]
    later = [chr(x) for x in (0xA7CB, 0xA7DA, 0x1C89, 0x10D50, 0x105C0, 0x11BF3, 0x13460)]  # of Unicode 16
    texts += [f"A{letter}b {letter}{letter}1 É" for letter in later]
    texts += ["".join(draw.choices("abcdeinorst '.-1é", k=60)) for _ in range(500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)
