"""Text operators against brute-force versions and exact round trips, on small built rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from ordermart.llm import (chat, jobs, language_model, lexicon, licenses, near_dedup, packing, quality, search,
                           token_rollup, tokens, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, terms int"


def _texts():
    rng = random.Random(5)
    words = ["the", "a", "of", "Räder", "été", "cat", "runs", "x1", "don't", "!!", "日本語", "é", "sky", "blue"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    return [*texts, texts[3], texts[3] + " end", None, "", " \n\t ", "a  b\n\n c  d \x85e᠎f\x1cg", "<|endoftext|> x <|endoftext|>",
            "  lead", "trail  ", "long " * 6000, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, blank, repeated and very long texts, and columns with clashing names."""
    rows = [(i, t, "en" if i % 2 else None, "s", "extra", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _definition(name):
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_fingerprints_and_groups_match_brute_force(docs, empty):
    def simhash(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(t) for t in _texts()]
    group = list(range(len(prints)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert near_dedup.near_duplicates(empty).count() == 0
    assert near_dedup.keep_first(docs).count() == len(set(group))


def test_one_document_of_each_group_stays(spark):
    a, b = "one two three four five six", "red green blue white black grey"
    rows = [(1, a), (1, a), (1, b), (None, a), (None, "sun moon star sky cloud rain"), (None, "sun moon star sky cloud rain"), (7, b)]
    kept = near_dedup.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), rows[4]], key=str)


def test_marks_inside_texts_do_not_shift_ids():
    chunks = ["a", " b" + tokens.MARK + "c", tokens.MARK[0], tokens.MARK[1] + "x", "<|endoftext|>"]
    definition = _definition("byte_bpe_50k.json")
    for part in (chunks, chunks[:1] + chunks[2:]):
        ids, at = tokens.Encoder(definition).encode(part)
        own = [Tokenizer.from_str(definition).encode(c, add_special_tokens=False).ids for c in part]
        assert [ids[x:y].tolist() for x, y in zip(at[:-1], at[1:])] == own


def test_trees_find_every_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.int64)
    prints = np.unique(np.concatenate([base, *(base ^ (1 << int(b)) ^ (1 << int(c)) for b, c in rng.integers(0, 60, (12, 2)))]))
    shard = np.sort(rng.integers(0, 3, len(prints)))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 3) & (shard[:, None] == shard)
    label = np.arange(len(prints))
    for _ in range(60):
        label = np.where(near, label, len(prints)).min(1)
    assert (near_dedup.tree_groups(shard, prints) == label).all()


def test_chain_becomes_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(99, 98)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in near_dedup.connected(edges).collect()} == {(i, 0) for i in range(1, 51)} | {(99, 98)}


def test_packing_holds_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_str(_definition("word_bpe_49k.json"))
    pieces = packing.pack(docs, _definition("word_bpe_49k.json")).collect()
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1].tolist()]
        assert ends[-1] <= 4096 and int(ends[-1]).bit_count() == 1
    assert packing.pack(empty, _definition("word_bpe_49k.json")).count() == 0


def test_similar_documents_meet_across_shards(spark):
    rng = random.Random(2)
    common = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join([*rng.choices(common, k=2500), *[f"topic{i % 600}"] * 5])) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    assert sum(len(t) for _, t in texts) > 5 * packing.SHARD_BYTES
    held = [set() for _ in texts]
    for p in packing.pack(docs, _definition("word_bpe_49k.json")).select("doc_id", "sequence_id").collect():
        held[p.doc_id].add(p.sequence_id)
    assert sum(bool(held[i] & held[i + 600]) for i in range(600)) > 500


def test_packing_counts_terms_over_all_documents(spark):
    texts = [(i, f"Common{i % 2} word, pair{i // 2}\n again again") for i in range(24_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    read = packing.tokenized(docs, _definition("word_bpe_49k.json"), "<u2")
    ranked = packing.shared_terms(read.where("ids is null"))
    assert len(ranked) == 12_000 + 5  # each pair, common0, common1, "word", the comma and "again"


def test_stored_ids_give_the_same_terms(spark):
    texts = ["", " ", "one two  two", "two, one\nthree"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    rows = packing.tokenized(docs, _definition("word_bpe_49k.json"), "<u2").toArrow()
    stored = rows.filter(rows["ids"].is_valid())
    _, _, terms, bounds = packing._read(stored["ids"], stored["starts"], "<u2")
    assert np.diff(bounds).tolist() == [0, 0, 3, 4] * 5
    held = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        for term in set(terms[a:b].tolist()):
            held[term] = held.get(term, 0) + 1
    counted = rows.filter(rows["ids"].is_null()).to_pylist()
    assert held == {t: n for r in counted for t, n in zip(np.frombuffer(r["terms"], np.uint32).tolist(), np.frombuffer(r["held"], np.int64).tolist())}


def test_encoding_equals_the_library(docs, empty):
    tokenizer = Tokenizer.from_str(_definition("byte_bpe_50k.json"))
    found = {r.doc_id: tuple(r)[1:] for r in lexicon.encode_and_decode(docs, _definition("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(decoded.encode()).hexdigest()), text
    assert lexicon.encode_and_decode(empty, _definition("byte_bpe_50k.json")).count() == 0


def test_automaton_numbers_its_words():
    words = sorted({"".join(random.Random(i).choices("abé", k=i % 7 + 1)).encode() for i in range(300)})
    automaton = lexicon.compile_automaton(words)
    assert lexicon.look_up(automaton, words).tolist() == list(range(len(words)))
    assert set(lexicon.look_up(automaton, [b"", b"z", b"abababababa"])) == {-1}
    assert lexicon.look_up(lexicon.compile_automaton([]), [b"a"]).tolist() == [-1]
    assert len(automaton) < sum(map(len, words))


def test_base_score_and_mixture(spark, docs, empty):
    learn = jobs._held_out(7)
    found = {r.doc_id: r for r in language_model.score_texts(docs, ~learn).collect()}
    words = [[*(t or "").encode().lower().split(), "end"] for t in _texts()]
    counts = Counter(w for i, own in enumerate(words) if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score <= 0
    held = [i for i in found if zlib.crc32(str(i).encode()) % 7 == 2]
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)
    assert language_model.score_texts(empty, ~learn).count() == 0


def test_scores_do_not_depend_on_partitions(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def scores(parts):  # the first partition is empty if there are several
        held = spark.sparkContext.parallelize(range(parts), parts).flatMap(
            lambda i: [r for k, r in enumerate(rows) if parts == 1 or k % (parts - 1) == i - 1])
        found = language_model.score_texts(spark.createDataFrame(held, "doc_id bigint, text string"), ~jobs._held_out(7))
        return {r.doc_id: r.score for r in found.collect()}

    whole = scores(1)
    assert scores(2) == pytest.approx(whole) and scores(12) == pytest.approx(whole)


def test_quality_measures_and_bound(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(1, None, None)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(covered))
        assert not (found[i].base_failed and found[i].kept)
    assert quality.binomial_upper(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    assert quality.judge(empty, labels).count() == 0


def test_other_quality_measures_match_plain_python(docs):
    found = {r.doc_id: r for r in quality.measures(docs).collect()}
    for i, text in enumerate(_texts()):
        text = text or ""
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines) == (
            len("".join(re.split("[ \t-\r]+", text))), len(re.findall("[#*$%&|<>]", text)),
            sum(x in lines[:k] for k, x in enumerate(lines)))


def test_binomial_chances_are_exact():
    for trials in (1, 7, 60):
        for failures in range(trials + 1):
            for rate in (0.001, 0.02, 0.5, 0.97):
                exact = sum(math.comb(trials, k) * rate ** k * (1 - rate) ** (trials - k) for k in range(failures + 1))
                assert quality.at_most(failures, trials, rate) == pytest.approx(exact, abs=1e-12)
    assert quality.at_most(4_900_000, 10 ** 9, 0.005) < 1e-100 < 0.4 < quality.at_most(5_000_000, 10 ** 9, 0.005) < 0.6


def test_learned_cutoffs_hold_the_risk_in_each_stratum(spark):
    """Of 8,000 good English texts, 0.2 % hold over 5 % symbols and 3 % over 2 %; German has few labels."""
    rows = [(i, "en" if i < 8000 else "de", 100, 1000, 60 if i < 16 else 30 if i < 240 else 0, 0, 0, 0, 10) for i in range(8100)]
    measured = spark.createDataFrame(rows, "doc_id int, stratum string, n_words int, word_chars int, n_symbols int, n_dup_lines int, "
                                           "n_repeat_words int, n_capitals int, n_lines int")
    labels = measured.selectExpr("doc_id", "1 as quality")
    rules = len(quality.CUTOFFS)
    allowed = quality.ERROR / (2 * sum(map(len, quality.CUTOFFS.values())))
    assert quality.binomial_upper(16, 8000, allowed) <= quality.RISK / rules < quality.binomial_upper(240, 8000, allowed)
    assert sorted(quality.learn_cutoffs(measured, labels)) == [
        ("en", "capitals", 0.2), ("en", "duplicate_lines", 0.1), ("en", "repeats", 0.05), ("en", "symbols", 0.05)]


def test_conversations_read_back_exactly(spark):
    said = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s> [", "a\nb\\n", "", None, "<s>"]  # made up for the test
    rows = [(1, k, "assistant" if k % 2 else "us\\er\n[INST]", t, 0) for k, t in enumerate(said)] + [(None, None, None, "x", 0)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted int")).collect()}
    assert chat.read_turns(found[1].formatted) == [(r[2], r[3] or "") for r in rows[:-1]]
    assert chat.read_loss(found[1].formatted, found[1].loss_spans) == "".join(t or "" for t in said[1::2])
    assert chat.read_turns(found[None].formatted) == [("", "x")]
    assert chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_conversations_assembled_in_columns_equal_joined_strings(monkeypatch):
    monkeypatch.setattr(chat, "COPIED_BYTES", 7)  # so that copies begin and end within texts
    rng = random.Random(3)
    turns = [(rng.choice(["user", "assistant", "", "né"]), rng.choice(["", "é" * 5, "日本 x", "plain text " * 4])) for _ in range(200)]
    bounds = np.array([0, 0, *sorted(rng.sample(range(200), 30)), 200, 200])
    formatted, spans = chat.assemble(*(pa.array(x) for x in zip(*turns)), bounds)
    for text, marked, a, b in zip(formatted.to_pylist(), spans.to_pylist(), bounds[:-1], bounds[1:]):
        assert text == "".join(f"[INST] {r}\n{t}{'</s>' if r == 'assistant' else '[/INST]'}" for r, t in turns[a:b])
        assert [text[m["start"]:m["start"] + m["length"]] for m in marked] == [t for r, t in turns[a:b] if r == "assistant"]


def test_licences(spark, empty):
    rows = ["Some text. Licensed under the Apache License, Version 2.0. More", "All Rights reserved", "Released under the MIT License.",
            "mit license", "license the under", "GNU General Public License, version 3", None, "CC BY-NC 4.0; licensed under CC BY-NC 4.0"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.scan_licences(docs).collect()}
    assert [found[i].labels for i in range(8)] == ["apache-2.0", "reserved", "mit", "mit", "", "gpl,gpl-3.0", "", "cc-by,cc-by-nc-4.0"]
    assert (found[7].n_base, found[7].first_word, found[7].last_word, found[6].first_word) == (2, 0, 7, None)
    assert licenses.scan_licences(empty).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and associated documentation files", "mit"),
    ("# SPDX-License-Identifier: MIT", "mit"),
    ("/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) */ int x;", "bsd,gpl-2.0"),
    ("the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License", "gpl,gpl-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999", "gpl,lgpl-2.1"),
    ("GNU Affero General Public License as published by the Free Software Foundation, either version 3", "agpl-3.0,gpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above", "isc"),
    ("free of charge to any person; copy of this software", ""),
])
def test_common_notices(text, labels):
    _, at, words = licenses.known_words(pa.array([text]))
    assert licenses.scan(at, words, licenses.Index(np.zeros(len(licenses.KNOWN))))[4].to_pylist() == [labels]


def test_licences_equal_a_search_for_every_phrase():
    """Texts made up of licence words and parts of notices, against plain string search."""
    rng = random.Random(4)
    parts = [" ".join(text) for _, text, _, _ in licenses.TEMPLATES] + [" ".join(x) for x in licenses.BASE] + licenses.KNOWN + ["x"] * 50
    parts = [" ".join(p.split()[:rng.randint(1, 40)]) for p in parts] + parts
    texts = [" ".join(rng.choices([p for p in parts if "spdx" not in p], k=rng.randint(0, 60))) for _ in range(300)]
    _, at, words = licenses.known_words(pa.array(texts))
    index = licenses.Index(np.array([rng.random() for _ in licenses.KNOWN]))
    n_base, first, last, base, labels, score = (x.to_pylist() for x in licenses.scan(at, words, index))
    for i, text in enumerate(texts):
        own = text.split()
        places = [(k, label) for phrase, label in licenses.BASE.items() for k in range(len(own)) if tuple(own[k:k + len(phrase)]) == phrase]
        named = {label for label, _, key, _ in licenses.TEMPLATES if f" {' '.join(key)} " in f" {text} "}
        assert (n_base[i], first[i], last[i]) == (len(places), min((k for k, _ in places), default=None), max((k for k, _ in places), default=None))
        assert (base[i], labels[i]) == tuple(",".join(sorted(x)) for x in ({b for _, b in places}, {b for _, b in places} | named))
        assert 0 <= score[i] <= 1 and (score[i] > 0) == bool(labels[i])
    assert sum(map(bool, labels)) > 100


def test_search_equals_full_scoring(docs, empty):
    texts = [(t or "").encode().lower().split() for t in _texts()]
    mean, held = sum(map(len, texts)) / len(texts), Counter(w for t in texts for w in set(t))

    def score(query, doc):
        times = Counter(texts[doc])
        return sum(math.log(1 + (len(texts) - held[w] + .5) / (held[w] + .5)) * times[w] * 2.2
                   / (times[w] + 1.2 * (.25 + .75 * len(texts[doc]) / mean)) for w in set(texts[query]) if times[w])

    queries = docs.where("doc_id % 5 = 0").selectExpr("doc_id as query_id", "text")
    found = search.top_k(docs, queries, 4).collect()
    for query in range(0, len(texts), 5):
        best = sorted((s for d in range(len(texts)) if (s := score(query, d)) > 0), reverse=True)[:4]
        assert [r.score for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == pytest.approx(best)
    assert search.top_k(empty, queries).count() == 0


def test_equal_texts_give_k_rows(spark, monkeypatch):
    texts = [(i, "one two three") for i in range(3000, 0, -1)] + [(i, "two") for i in range(5000, 5020)] + [(7, "four"), (9000, "four")]
    docs = spark.createDataFrame(texts, "doc_id int, text string").repartition(3)
    queries = spark.createDataFrame([(7, "one"), (7, "four"), (7, "one"), (8, None)], "query_id int, text string")
    shard = search.Shard(pa.array([t for _, t in texts]), 3.0)
    assert len(shard.top(shard.terms, np.ones(len(shard.terms)), 10)[0]) == 10
    for shard_bytes, terms in ((16_000_000, 2_000_000), (5_000, 1)):  # one shard and round, then several
        monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
        monkeypatch.setattr(search, "ROUND_TERMS", terms)
        found = search.top_k(docs, queries).collect()
        assert sorted((r.rank, r.doc_id) for r in found if r.query_id == 7) == sorted([*((i, i) for i in range(1, 11)), (1, 7), (2, 9000)])


def test_estimates_lose_no_best_document(monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(.4)) % 5000}" for _ in range(rng.randint(5, 90))) for _ in range(600)]
    shard, k = search.Shard(pa.array(texts), 45.0), 5
    words, code, bounds = search.word_terms(pa.array([*texts[:60], "unknown", ""]))
    own = [np.unique(code[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    rarity, codes, bounds = np.random.default_rng(5).random(len(words)) * 9 + .1, np.concatenate(own), np.cumsum([0, *map(len, own)])
    best = [shard.top(words[x], rarity[x], k) for x in own]
    last = np.array([scores[-1] if len(scores) == k else 0 for _, scores in best])
    for cells in (1_000_000, 2_000):  # one batch of queries, then several
        monkeypatch.setattr(search, "BATCH_CELLS", cells)
        for least in (np.zeros(len(own)), last):
            near = dict(shard.candidates(words, rarity, codes, bounds, least, k))
            assert set(near) == set(range(60))
            for query, docs in near.items():
                found = shard.top(words[own[query]], rarity[own[query]], k, docs)
                assert [x.tolist() for x in found] == [x.tolist() for x in best[query]]
        beyond = list(shard.candidates(words, rarity, codes, bounds, last * 1.01 + 1e-9, k))
        assert all(len(docs) < k for query, docs in beyond if query < 60)  # what cannot enter the result is not returned


def test_rollup_counts_repeated_batches_once(spark, docs, tmp_path):
    store = str(tmp_path)
    counts = token_rollup.count_tokens(docs, _definition("byte_bpe_50k.json"), "v1").cache()
    for _ in range(2):
        token_rollup.commit(token_rollup.inserted(counts), store, "1")
    token_rollup.commit(token_rollup.deleted(counts.where("doc_id = 0")), store, "2")
    found = token_rollup.totals(spark, store).selectExpr("sum(documents)", "sum(tokens)").first()
    tokenizer = Tokenizer.from_str(_definition("byte_bpe_50k.json"))
    assert tuple(found) == (len(_texts()) - 1, sum(len(tokenizer.encode(t or "").ids) for t in _texts()[1:]))


def test_toxicity_learns_and_gradients_hold(empty):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["sun", "moon", "tree", "road", "stone"], k=40)) for _ in range(120)]
    toxic = np.array([i % 4 == 0 for i in range(120)], int)
    texts = [t + " Vile! " + t if bad else t for t, bad in zip(texts, toxic)]  # an insult made up for the test
    model = toxicity.Model(texts[:80], toxic[:80])
    assert ((model.score(pa.array([*texts[80:], ""])) >= 0.3) == [*toxic[80:], 0]).all()
    joined = "\u00a0".join(["sun", "moon", "tree", "road", "stone"] * 60)  # one word to the splitter
    assert ((model.score(pa.array([joined, joined + "\u00a0Vile!\u00a0" + joined, joined + "\u00a0Vile!"])) >= 0.3) == [0, 1, 1]).all()
    unbroken = [t.replace(" ", "") * 2 for t in texts]
    assert ((toxicity.Model(unbroken[:80], toxic[:80]).score(pa.array(unbroken[80:])) >= 0.3) == toxic[80:]).all()
    p = {k: v.astype(float) for k, v in toxicity.parameters().items()}
    x = np.random.default_rng(0).normal(size=(5, 3, 3))
    slope = np.array([1.0, -2.0, 0.5])
    for name, g in toxicity.gradients(p, x, slope).items():
        at = (0,) * g.ndim
        values = []
        for move in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += move
            values.append(toxicity.forward(moved, x)[0] @ slope)
        assert g[at] == pytest.approx((values[0] - values[1]) / 2e-4, abs=2e-3), name
    assert toxicity.score(empty, model).count() == 0
