from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import chat_format, decontamination, exact_dedup, language_id, near_duplicates, ngram_scores, personal_data, piece_encoding, toxicity, url_filter
from ledgerlint.llm.words import SPACED, find_words, utf8


def spaced(text):
    return (text or "").encode().lower().split()


def test_words_match_splitting_and_do_not_join_texts():
    texts = ["Ab cd", "cd", None, "", " x\ny ", "é Z"]
    words = find_words(*utf8(pa.array(texts)), SPACED)
    assert np.diff(words.first).tolist() == [len(spaced(t)) for t in texts]
    assert words.hashes[1] == words.hashes[2] and len(set(words.hashes.tolist())) == 6


def test_exact_copies(odd_docs, no_docs):
    got = {r.doc_id: r for r in exact_dedup.label_copies(odd_docs).collect()}
    assert [(got[i].keep_id, got[i].group_size, got[i].kept) for i in (1, 2, 4, 5, 7)] == [(2, 2, False), (2, 2, True), (5, 2, False), (5, 2, True), (7, 1, True)]
    assert got[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7, 8, 9}
    assert exact_dedup.label_copies(no_docs).count() == exact_dedup.drop_copies(no_docs).count() == 0


def test_a_frequent_text_is_found_by_small_summaries(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    digests = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    assert [tuple(r) for r in exact_dedup.frequent_winners(digests, "doc_id", counters=8).select("hot_keep", "hot_size").collect()] == [(2997, 1000)]
    assert exact_dedup.drop_copies(docs, counters=8).count() == 2001


def near_groups(rows, width, percent):
    """Number of shingles and smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for number, text in rows:
        words = spaced(text)
        sets[number] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {number: number for number in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 90)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    random = np.random.default_rng(width)
    rows = []
    for family in range(6):
        words = random.integers(0, 400, 60 + 10 * family)
        for _ in range(12):
            copy = words.copy()
            copy[random.integers(0, len(words), random.integers(0, 4))] = random.integers(0, 9000)
            rows.append((len(rows), " ".join(f"w{w}" for w in copy)))
    rows += [(len(rows), "one two"), (len(rows) + 1, "ONE two"), (len(rows) + 2, None), (len(rows) + 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, width=width, percent=percent).collect()}
    assert got == near_groups(rows, width, percent)


def test_near_duplicates_of_short_texts_with_common_shingles(spark):
    # Words in the order of their hashes: the common and the added ones come early, each family's own ones late.
    words = [f"w{k}" for k in range(6000)]
    words = [words[k] for k in np.argsort(np.concatenate(list(near_duplicates._sets(pa.array(words), 1))))]
    rows = []
    for family in range(110):
        text = " ".join([*words[:4], *words[2000 + 14 * family : 2014 + 14 * family]])
        rows += [(2 * family, text), (2 * family + 1, " ".join([text, *words[4 + 2 * family : 6 + 2 * family]]))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=90).collect()}
    assert got == near_groups(rows, 1, 90)


def test_leaked_passages(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "Quick brown fox jumps over the lazy dog, while seven small birds sing"), (2, "Rivers and hills"), (3, None)], "item_id long, text string")
    for block_words in (1 << 17, 5):
        got = {r.doc_id: r for r in decontamination.find_leaks(odd_docs, items, block_words=block_words).collect()}
        assert (got[1].n_words, got[1].hits, got[1].items) == (24, list(range(1, 14)), ["1"])
        assert (got[7].hits, got[7].items) == ([4, 5, 6], ["2"]) and got[4].n_words == got[8].n_words == 0 and got[6].hits == []
    clean = {r.doc_id: r.text for r in decontamination.remove_leaks(odd_docs, items).collect()}
    assert 1 not in clean and clean[7] == "completely different text about " and clean[4] is None and len(clean[6]) == 150000
    assert decontamination.find_leaks(no_docs, items).count() == 0 and decontamination.remove_leaks(odd_docs, items.limit(0)).count() == 9


def test_leaks_of_several_item_blocks_are_removed_at_once(spark):
    words = [f"w{k}" for k in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:12] + words[40:])), (3, None), (3, "")], "doc_id long, text string")
    overlapping = spark.createDataFrame([(1, " ".join(words[:12])), (2, " ".join(words[7:20]))], "item_id long, text string")
    halves = spark.createDataFrame([(1, " ".join(words[:30])), (2, " ".join(words[60:90]))], "item_id long, text string")
    for block_words in (1 << 17, 5):
        clean = decontamination.remove_leaks(docs, overlapping, block_words=block_words)
        assert clean.schema == docs.schema
        assert {(r.doc_id, r.text) for r in clean.collect()} == {(1, " " + " ".join(words[20:])), (2, " " + " ".join(words[40:])), (3, None), (3, "")}
        assert {(r.doc_id, r.text is None) for r in decontamination.remove_leaks(docs, halves, block_words=block_words).collect()} == {(3, True), (3, False)}


def test_language_model_words_match_counts_in_any_blocks(odd_docs, no_docs):
    held_out = F.col("doc_id") == 3
    runs = [{r.doc_id: r for r in ngram_scores.score_texts(odd_docs, held_out, block_bytes=size).collect()} for size in (10**7, 40000)]
    texts = {r.doc_id: [*spaced(r.text), b""] for r in odd_docs.collect()}
    learned = [w for number, words in texts.items() if number != 3 for w in words]
    count = {w: learned.count(w) for w in set(learned)}
    for number, words in texts.items():
        row = runs[0][number]
        base = sum(math.log10((count.get(w, 0) + 0.5) / (len(learned) + 0.5 * (len(count) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), len(learned))
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(runs[1][number].score)
    assert runs[0][3].score > runs[0][3].base_score
    assert ngram_scores.score_texts(no_docs, held_out).count() == 0


def test_keys_of_ngrams_grow_with_the_text():
    for size in (0, 10**9, 3 * 10**10, 7 * 10**13):
        bits = ngram_scores.ngram_bits(size)
        assert 1 << bits >= size << 16 and bits <= 62
        tokens = ngram_scores.Tokens(pa.array([" ".join(f"w{k}" for k in range(1000))]), np.array([True]))
        assert all(int(grams.keys.max()).bit_length() == bits for grams in tokens.ngrams(bits)[1:])


def test_elias_fano_round_trip():
    for size, limit in ((0, 10), (1, 1 << 62), (5000, 1 << 40), (300, 300)):
        values = np.sort(np.random.default_rng(size).integers(0, limit, size).astype(np.uint64))
        assert (ngram_scores.EliasFano.from_bytes(ngram_scores.EliasFano(values, limit).to_bytes()).values() == values).all()
    counts = np.array([0, 1, 254, 255, 256, 10**12])
    assert (ngram_scores.unpack_counts(ngram_scores.pack_counts(counts)) == counts).all()


def test_languages_of_mixed_text(spark, odd_docs, no_docs):
    english, greek = "the cat sat with this thing on that other mat ", "η γάτα κάθεται πάνω στο χαλί και κοιμάται "
    spanish = "los gatos duermen en una casa muy bonita junto al río "
    labelled = spark.createDataFrame([(k, t * 5, lang) for k, (t, lang) in enumerate([(english, "en"), (greek, "el"), (spanish, "es")] * 4)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled)
    text = english * 2 + spanish * 3
    row = language_id.identify(spark.createDataFrame([(text,)], "text string"), model).first()
    assert row.lang_pred == "es" and [s.lang for s in row.spans] == ["en", "es"] and abs(row.spans[1].start - 2 * len(english)) < 12
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, model).collect()}
    assert got[1] == "en" and got[4] == got[5] == got[8] == "und"
    assert language_id.identify(no_docs, language_id.fit_languages(labelled.limit(0))).count() == 0


def test_rare_languages_and_more_than_128_are_learned(spark):
    # Made-up languages: each has its own three letters; only the first is frequent.
    letters = "abcdefghijkl"
    own = ["".join(x) for x in itertools.combinations(letters, 3)][:150]
    rows = [(k, f"{own[0]} " * 400, "x000") for k in range(3000)] + [(3000 + k, f"{word} " * 400, f"x{k:03}") for k, word in enumerate(own) if k]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert model.names == [f"x{k:03}" for k in range(150)]
    found = language_id.label_texts(pa.array([f"{word} " * 8 for word in own]), model)
    assert [name for name, _, _ in found] == model.names


def test_viterbi_matches_trying_all_labels():
    random = np.random.default_rng(1)
    scores, first = random.normal(0, 2, (13, 3)).astype(np.float32), np.array([0, 6, 6, 13])
    labels = language_id.best_labels(scores, first, 1.5)
    cost = lambda part, path: sum(part[k, x] for k, x in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:], strict=False))
    for lo, hi in ((0, 6), (6, 13)):
        best = max(cost(scores[lo:hi], p) for p in itertools.product(range(3), repeat=hi - lo))
        assert cost(scores[lo:hi], labels[lo:hi]) == pytest.approx(best, abs=1e-4)


def test_toxicity_on_held_out_texts(spark, odd_docs):
    random = np.random.default_rng(0)
    rows = [(k, " ".join(f"w{w}" for w in random.integers(0, 300, 30)) + (" nasty remark" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_weights(docs, docs.where("doc_id < 500").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 500").select("toxic", toxicity.toxicity_score(F.col("text"), weights).alias("score")).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored)
    kept = toxicity.drop_toxic(odd_docs, weights)
    assert kept.count() == 9 and kept.columns == odd_docs.columns
    assert toxicity.fit_weights(docs, docs.select("doc_id", "toxic").limit(0)) == {}


def test_personal_data_of_known_form_and_from_context(spark, no_docs):
    # Addresses and numbers are invented.
    texts = [f"please write to user{k}.x@mail.example.com today" for k in range(40)]
    texts += ["please write to zx81-4477-qq today", "version 12345678 is out", None, "", "a@b.c_x@d.e 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111-1111 1111 +1 (555) 010-9999 +12"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [s.value for s in rows[40].discovered] == ["zx81-4477-qq"] and not any(rows[k].discovered or rows[k].known for k in (41, 42, 43))
    assert [(s.kind, texts[44][s.start : s.end]) for s in rows[44].known] == [
        ("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_identifiers_after_any_number_of_patterns_and_rounds(spark):
    # Made-up addresses and identifiers. 2,100 words each stand before 14 addresses and one identifier.
    texts = [f"key{k} user{n}@mail.example.com" for k in range(2100) for n in range(14)] + [f"key{k} zx-{k}-4477" for k in range(2100)]
    # Each link stands before too few addresses for its identifier to be found before that of the last link is.
    for k in range(6):
        texts += [f"link{k} user{n}@mail.example.com" for n in range(118 if k else 200)] + [f"link{k} step-{k}-77"] * 20 + [f"link{k} step-{k - 1}-77"] * (k > 0)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.value for r in personal_data.find_personal_data(docs).select(F.explode("discovered.value").alias("value")).collect()}
    assert found == {f"zx-{k}-4477" for k in range(2100)} | {f"step-{k}-77" for k in range(6)}


def test_short_tokens_count_against_patterns_and_are_found_on_request(spark):
    # Made-up addresses and identifiers.
    texts = [f"{word} user{k}@mail.example.com" for k in range(40) for word in ("badge", "about")] + [f"about {k}" for k in range(40)] + ["badge AB123", "badge AB-123-X", "about CD-456-Y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lambda **more: {r.value for r in personal_data.find_personal_data(docs, **more).select(F.explode("discovered.value").alias("value")).collect()}
    assert found() == {"AB-123-X"} and found(min_length=5) == {"AB123", "AB-123-X"}


def test_large_conversation_ids_beside_a_missing_one(spark):
    ids = [2**60 + 1, 2**60 + 2, None, 2**60 + 2, None]  # made-up turns
    turns = spark.createDataFrame([(conv, turn, "user", "hi") for turn, conv in enumerate(ids)], "conv_id long, turn long, role string, text string").coalesce(1)
    read = chat_format.read_conversations(chat_format.format_turns(turns)).collect()
    assert {r.conv_id: r.n_turns for r in read} == {2**60 + 1: 1, 2**60 + 2: 2, None: 2} and len(read) == 3


def test_personal_data_in_very_long_texts_equals_plain_search(spark):
    # Made-up numbers and addresses; every third address has a part that is too large.
    text = " ".join(f"n{k}é {k * 7919} 10.{k % 256}.3.{k % 3 * 127 + 3}," for k in range(100_000))
    docs = spark.createDataFrame([(1, text), (1, "me@mail.example.com"), (2, "7 " * 1500), (None, "a1 1.2.3.4")], "doc_id long, text string")
    counted = personal_data.find_personal_data(docs).select("doc_id", F.size("known").alias("n"), F.transform("known", lambda s: F.struct(s["start"], s["end"])).alias("spans")).collect()
    assert sorted((r.doc_id or 0, r.n) for r in counted)[:2] == [(0, 1), (1, 1)]
    found = [m.span() for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if int(m[0].split(".")[3]) < 256]
    assert [tuple(s) for s in max(counted, key=lambda r: r.n).spans] == found


def test_tokens_that_touch_known_data_are_left_out(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(300):
        cuts = sorted(draw.sample(range(60), 12))
        spans = [sorted(draw.sample(range(60), 2)) for _ in range(draw.randrange(4))]
        rows.append(([(a, b) for a, b in zip(cuts[::2], cuts[1::2], strict=True)], [tuple(s) for s in spans]))
    frame = spark.createDataFrame(rows, "tokens array<struct<start: int, end: int>>, known array<struct<start: int, end: int>>")
    full = lambda c: F.transform(c, lambda s: F.struct(F.lit("x").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias("value"), F.lit("").alias("pattern")))
    for row in frame.withColumn("free", personal_data.apart_from(full("tokens"), full("known"))).collect():
        assert [(s.start, s.end) for s in row.free] == [(a, b) for a, b in row.tokens if not any(c < b and a < d for c, d in row.known)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_pieces_are_those_of_the_model_and_decode_exactly(spark, odd_docs, no_docs, data_root):
    import sentencepiece

    path = piece_encoding.default_model()
    model, own = piece_encoding.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    parts = ["a", "b", "the", " ", "  ", "ing", "\n", "\t", "t", "h", "▁", " th", "ss", "==", " --", "é", "中", "0"]
    mixed = spark.createDataFrame([(k, "".join(draw.choices(parts, k=40))) for k in range(2000)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(mixed).union(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text"))
    encoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs.withColumn("piece_ids", F.lit("x")), model), model).collect()
    assert [r.piece_ids for r in encoded] == own.encode([r.text or "" for r in encoded])
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in encoded)
    assert piece_encoding.encode_pieces(no_docs, model).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_reading_a_model_takes_little_memory():
    tracemalloc.start()
    try:
        piece_encoding.read_model(piece_encoding.default_model())
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_pieces_of_a_unigram_model_are_the_cheapest_path():
    import sentencepiece

    path = piece_encoding.default_model()
    model = piece_encoding.read_model(path, merges=False)
    # The same pieces read as a unigram model: the type is one byte of the file.
    raw = open(path, "rb").read()
    at = re.search(rb"\x12\x06tok_v0\x18\x02", raw).end() - 1
    unigram = sentencepiece.SentencePieceProcessor(model_proto=raw[:at] + b"\x01" + raw[at + 1 :])
    transducer = piece_encoding.Transducer(model)
    for word in "the quick hested inonble ñandú x".split():
        best = unigram.nbest_encode_as_ids(word, 2)[0]
        cost = lambda ids: sum(unigram.get_score(k) for k in ids)
        assert cost(np.frombuffer(transducer.encode([word])[0], np.int32).tolist()) == cost(best)


def test_paths_of_words_solved_together_equal_a_search_word_by_word():
    # A made-up model: three letters, some longer pieces, the rest as bytes.
    pieces = {"▁": 3.0, "a": 2.0, "b": 2.5, "é": 1.0, "▁a": 4.0, "ab": 3.5, "bab": 4.0, "aaaa": 5.0, "c": 9.0, "ca": 2.0}
    model = piece_encoding.PieceModel({"A": "a"}, {p: (300 + k, cost) for k, (p, cost) in enumerate(pieces.items())}, list(range(256)), [], True)
    transducer = piece_encoding.Transducer(model)

    def cheapest(text):
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            ways = [(best[k][0] + pieces[text[k:end]], best[k][1] + [model.costs[text[k:end]][0]]) for k in range(end) if text[k:end] in pieces]
            if text[end - 1] not in pieces:
                ways.append((best[end - 1][0] + max(pieces.values()) + piece_encoding.FALLBACK_COST, best[end - 1][1] + list(text[end - 1].encode())))
            best.append(min(ways, key=lambda way: way[0]))
        return best[-1][1]

    rng = np.random.default_rng(5)
    texts = [None, "", " ", "a" * 3000, *("".join(rng.choice(list("aabbcAé \n😀߿z"), rng.integers(1, 30))) for _ in range(500))]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in transducer.encode(texts)]
    assert got == [cheapest("▁" + t.replace("A", "a").replace(" ", "▁")) if t else [] for t in texts]


def test_pieces_of_a_made_up_model_of_merges():
    # Ranks out of order, equal ranks and a piece that merging never gives ("cabb").
    ranks = {"▁": 9.0, "a": 9.0, "b": 9.0, "c": 9.0, "ab": 2.0, "ba": 2.0, "abab": 1.0, "aa": 3.0, "aab": 4.0, "cabb": 7.0, "ca": 1.0, "▁a": 5.0}
    costs = {piece: (300 + k, rank) for k, (piece, rank) in enumerate(ranks.items())}
    halves = {piece: last for piece in costs for parts, last in [piece_encoding.merge(piece, costs)] if len(parts) == 1}
    assert "cabb" not in halves
    transducer = piece_encoding.Transducer(piece_encoding.PieceModel({}, costs, list(range(256)), [], False, halves))
    texts = ["".join(letters) for size in range(1, 8) for letters in itertools.product("abc", repeat=size)]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in transducer.encode(texts)]
    assert got == [[costs[piece][0] for piece in piece_encoding.merge(text, costs)[0]] for text in texts]


def test_chat_text_round_trip_and_loss_mask(spark):
    # Turns are invented; one quotes the template's own marks.
    quoted = "\\### assistant: </turn>\n <image> ok\\"
    turns = spark.createDataFrame([(1, 0, "user", quoted), (1, 1, "assistant", quoted), (1, 2, "a: b", None), (None, 0, None, "x")], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(turns)
    assert [chat_format.read_segment(r.segment) for r in formatted.orderBy("turn").where("conv_id = 1").collect()] == [("user", quoted), ("assistant", quoted), ("a: b", "")]
    got = {r.conv_id: r for r in chat_format.read_conversations(formatted).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, len(quoted), hashlib.sha256(quoted.encode()).hexdigest()) and got[None].n_turns == 1
    parts = [("text", "see ", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 10), (None, "!", None, None)]
    row = chat_format.format_turns(spark.createDataFrame([("assistant", parts)], f"role string, text array<{chat_format.PART_TYPE}>")).first()
    assert row.segment == "### assistant: see <image><audio>!</turn>\n" and row.expanded_tokens == 74
    assert [(a.ref, row.segment[a.at :][:7]) for a in row.attachments] == [("a.png", "<image>"), ("b.wav", "<audio>")]


def test_urls_by_rule_and_by_list(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("bad.org", "/x", "block")]
    urls = ["http://bad.org/x1?y", "https://A.bad.org/y", "http://www.spot.net/a/index.html#z", "https://spot.net/b", "no url", None, "http://x.org"]
    listed = spark.createDataFrame([("http://spot.net/a/",), (None,), ("http://spot.net/a",)], "url string")
    for blocks in (1 << 17, 1):
        got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), listed, rules, blocks=blocks).collect()}
        assert [got[k].verdict for k in range(7)] == ["block", "allow", "block", "allow", "allow", "allow", "allow"]
        assert (got[0].rule, got[1].host, got[1].path, got[4].host, got[6].rule) == ("bad.org/x", "a.bad.org", "/y", "", None)
