"""Spelling variants, hard negatives and personal data against brute-force versions, on small built rows."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import hard_negatives, jobs, personal_data, spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def spelled(spark):
    """Texts of words that differ in few letters, with null, blank, very long and repeated rows."""
    rng = random.Random(4)
    words = ["ab" + "".join(rng.choice("abcé") for _ in range(rng.randint(3, 6))) for _ in range(500)]
    words += ["aaaaaa", "aaaaaaa", "x" * 300, "x" * 299 + "y", "Éclairs", "éclairs", "éclair", "zebras", "zebraz"]
    weights = [4 ** (i % 5) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=1000)) for _ in range(60)] + [None, "", "ZEBRAS zebras,zebras-zebras zebras1zebras " * 9, "x" * 300 + " "]
    texts += ["tumble " * 200 + "tumbla " * 30 + "tumblaa " * 5, *[texts[0]] * 3] + [f"{words[0]} " * 4000]
    return texts, spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)


def test_variants_match_brute_force(spelled):
    texts, docs = spelled
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {w: min(own, key=lambda v: (-n[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in form.items() if n[v] >= 5 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert len(form) > 20 and any(v in form for v in form.values())
    assert found == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_crowded_filters_change_nothing(spelled):
    vocabulary = spelling.count_words(spelled[1]).where("n >= 5").cache()
    pairs = [{tuple(r) for r in spelling.near_pairs(vocabulary, limit).collect()} for limit in (1, 10_000_000)]
    assert pairs[0] == pairs[1] and len(pairs[0]) > 50


def test_chains_of_forms_end_at_their_root(spark):
    steps = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {r.root for r in spelling.follow(steps).collect()} == {"20"}


def test_no_texts_give_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0


def _mined(rows):
    """Every anchor's negatives, straight from the definition."""
    rows = {(i, label, tuple(v)) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    out = set()
    for i, label, v in whole:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in whole if j != i)
        for less, j, same in [s for s in scored if s[2]][:5]:
            inside = [s for s in scored if not s[2] and -30 * less <= -100 * s[0] <= -90 * less][:10]
            out |= {(i, j, rank, s[1], -less, -s[0]) for rank, s in enumerate(inside, 1)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 2), [float(rng.randint(-1, 3)) / 4 for _ in range(4)]) for i in range(300)]
    rows += [rows[3], rows[10], rows[10], (None, 1, [1.0] * 4), (1000, None, [1.0] * 4), (1001, 1, None), (1002, 1, [None, 1.0, 1.0, 1.0]),
             (1003, 1, [float("nan")] * 4), (1004, 1, [float("inf")] * 4), (1010, 1, []), (1020, 2, [0.5]), (-10, 1, [0.5, 0.25, 0.5, 0.0])]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id bigint, label int, embedding array<float>, score double").repartition(4)
    expected = _mined(rows)
    for round_anchors in (20_000, 12):
        monkeypatch.setattr(hard_negatives, "ROUND_ANCHORS", round_anchors)
        found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert any(r[4] == 0 for r in expected)  # a positive of score 0 takes negatives of score 0, whatever their ids
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_products_of_large_components_are_exact():
    a = np.array([[2.0 ** 40, 3.0, 1.0]])
    assert hard_negatives.inner_products(a, np.array([[2.0 ** 20, 1.0, 0.0], [2.0 ** 60, 0.0, 0.0]])).tolist() == [[2 ** 60 + 3, 2 ** 63 - 1]]


PLAIN = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_rules_match_plain_patterns():
    rng = random.Random(2)
    # Made-up pieces; the card number is the usual test number.
    parts = ["a", "1", "23", ".", "@", "-", "+", " ", "(", "255", "4111111111111111", "%", "é", "256", "000255"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        expected = []
        for label, pattern in enumerate(PLAIN, 1):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if (label == 1 or label == 2 and all(int(p) <= 255 for p in m[0].split("."))
                        or label == 3 and 13 <= len(digits) <= 19 and _luhn(digits) or label == 4 and 9 <= len(digits) <= 15):
                    expected.append((label, *m.span()))
        assert personal_data.rule_spans(text) == expected, text


def test_long_runs_take_linear_time():
    for run in ("1" * 400_000, "a" * 400_000, "a." * 200_000, "+1 " * 150_000, "1 2 " * 50_000, "@a" * 200_000):
        assert len(personal_data.rule_spans(run)) <= 1
        personal_data.Graph().add(0, run, [])


@pytest.fixture(scope="module")
def passages():
    """Passages around data made up for the test."""
    rng, rows = random.Random(6), []
    for _ in range(120):
        number = "".join(rng.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if _luhn(number + d))
        data = (f"{''.join(rng.choices('abcdefgh', k=5))}.{number[:2]}@mail.example.com", ".".join(str(rng.randint(0, 255)) for _ in range(4)),
                card, f"+1 ({number[:3]}) {number[3:6]}-{number[6:10]}")
        rows += [(label, f"some words {datum} more words {number[:3]}", datum) for label, datum in enumerate(data, 1)]
    return rows


def test_repeated_data_are_found_in_other_notations(spark, passages):
    field = personal_data.learn(passages)
    texts = {  # data made up for the test
        "Call +1 (136) 555-7479. Later: 136-555-7479, not 136-555-1234.": ["136-555-7479"],
        "4111 1111 1111 1111 and " + "word " * 3000 + "4111.1111.1111.1111 or 4111.2222.1111.1234": ["4111.1111.1111.1111"],
        "jdoe.24@mail.example.com; jdoe.24 wrote, kim.33 did not": ["jdoe.24"],
        "order 555-7479 and again 555-7479": [], "no digits": [], "": [], None: [],
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id int, text string, spans string")
    found = personal_data.find(docs, field).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        text = list(texts)[r.doc_id]
        assert [text[s.start:s.end] for s in r.spans if not s.by_rule] == texts[text]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.by_rule] == [
            (personal_data.KINDS[k - 1], a, b) for k, a, b in personal_data.rule_spans(text or "")]
    assert personal_data.find(docs.limit(0), field).count() == 0
    assert personal_data.training_passages(docs.limit(0)) == []
    untrained = personal_data.learn([])
    assert all(s.by_rule for r in personal_data.find(docs, untrained).collect() for s in r.spans)


def test_spans_are_counted_and_digested(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.personal_data_spans(spark, folder).collect()
    assert len(found) == len(texts) and any(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found)
    for r in found:
        spans = [(personal_data.KINDS[k - 1], a, b) for k, a, b in personal_data.rule_spans(texts[r.doc_id] or "")]
        assert r[1:5] == tuple(sum(s[0] == kind for s in spans) for kind in personal_data.KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))


def test_messages_give_exact_chances_on_a_tree():
    rng = np.random.default_rng(5)
    field = personal_data.Field(rng.normal(size=(128, 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)))
    field.linked = field.linked + field.linked.T
    graph = personal_data.Graph()
    graph.spans, graph.traits, graph.known = [(0, 1)] * 5, [[0], [1, 2], [3], [4], [5]], [-1, -1, 2, -1, -1]
    graph.touching, graph.linked = [(0, 1), (1, 2)], [(1, 3), (0, 4)]
    own, chance = field.unary(graph), np.zeros((5, 5))
    for labels in itertools.product(range(5), repeat=5):
        if labels[2] == 2:
            score = sum(own[i, x] for i, x in enumerate(labels) if i != 2)
            score += sum(field.touching[labels[a], labels[b]] for a, b in graph.touching)
            score += sum(field.linked[labels[a], labels[b]] for a, b in graph.linked)
            for i, x in enumerate(labels):
                chance[i, x] += np.exp(score)
    assert np.abs(personal_data.settle(field, graph) - chance / chance.sum(1, keepdims=True)).max() < 1e-2
