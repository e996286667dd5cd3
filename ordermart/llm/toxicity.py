"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

Every word enters the network as a word input and character inputs: how much
more often the word, and its character n-grams, occur in toxic than in clean
labelled texts. A very long word, such as a text without spaces, enters as
several overlapping parts. A GRU reads each window of words in both directions, attention
pools its states, and a text scores as its most toxic window. Windows overlap
by half and cover the whole text, so one insult in a long text is found.
Labels belong to texts, not windows, so training follows the window that
currently scores highest in each text.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts, ranges, word_codes

WIDTH = 16
STEP = 8
HIDDEN = 6
EPOCHS = 120
REFRESH = 10  # epochs between searches for each text's highest window
MAX_TRAINING_TEXTS = 3000  # the bounded labelled sample that the network is fitted on
NGRAMS = (3, 4, 5, 6)
MIN_TEXTS = 3  # toxic texts that a word or n-gram must occur in to count
GROUP = 10_000  # windows gathered and scored at a time
LONGEST = 200  # characters of a word that enter as one input
PART = 12  # characters of each part of a longer one, about a word's; a mean over more would hide an insult
STRIP = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@lru_cache(maxsize=20_000)
def _pieces(word: str) -> set[str]:
    marked = f"^{word}$"
    return {marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)}


def _plain(word: str) -> str:
    return word.strip(STRIP.decode())


def _parts(word: str) -> list[tuple[str, str]]:
    """(word, marked characters) of a word's inputs: one, or all parts of a very long word.

    Those are the words between Unicode white space; what is still long is cut so that parts overlap by half.
    """
    if len(word) <= LONGEST:
        return [(word, f"^{word}$")]
    parts = []
    for own in map(_plain, word.split()):
        marked = f"^{own}$"
        if len(own) <= LONGEST:
            parts.append((own, marked))
        else:
            parts += [(own, marked[i:i + PART]) for i in range(0, len(marked) - PART // 2, PART // 2)]
    return parts


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Evidence:
    """Log odds of words and character n-grams, by the share of toxic texts they occur in."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        words, pieces = (Counter(), Counter()), (Counter(), Counter())
        for label in (1, 0):  # clean texts count only what toxic texts hold repeatedly
            for text in (t for t, x in zip(texts, toxic) if x == label):
                own = {_plain(w) for w in text.lower().split()}
                found = set().union(*(_pieces(w) for w in own)) if own else set()
                words[label].update(own if label else own & frequent[0])
                pieces[label].update(found if label else found & frequent[1])
            if label:
                frequent = [{k for k, n in c[1].items() if n >= MIN_TEXTS} for c in (words, pieces)]
        totals = [max(1, int((toxic == k).sum())) for k in (0, 1)]
        self.words, self.pieces = (self._odds(c, totals) for c in (words, pieces))
        self.starts = {p[:3] for p in self.pieces}

    @staticmethod
    def _odds(counts, totals) -> dict[str, float]:
        clean, bad = counts
        prior = totals[1] / sum(totals)
        odds = {}
        for key, n in bad.items():
            if n >= MIN_TEXTS:
                value = np.log((n + prior) / (n + clean[key] + 1) / prior) - 1
                if value > 0:
                    odds[key] = float(value)
        return odds

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word evidence, strongest and mean n-gram evidence of every word's parts, and where each word's begin."""
        cut = [_parts(_plain(w)) for w in words]
        starts = np.cumsum([0, *map(len, cut)], dtype=np.int64)
        out = np.zeros((starts[-1], 3), np.float32)
        for i, (word, marked) in enumerate(part for own in cut for part in own):
            found = [self.pieces[p] for j in range(len(marked) - 2) if marked[j:j + 3] in self.starts
                     for n in NGRAMS if j + n <= len(marked) and (p := marked[j:j + n]) in self.pieces]
            if found:
                out[i] = self.words.get(word, 0), max(found), sum(found) / len(marked)
        return out, starts


def parameters(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    p = {}
    for side in "fb":
        p["W" + side] = rng.normal(0, 0.4, (3, 3 * HIDDEN))
        p["U" + side] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        p["b" + side] = np.zeros(3 * HIDDEN)
    p |= {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in p.items()}


def _gru(p, side, x, keep=False):
    """States of shape (time, windows, hidden) for inputs (time, windows, 3)."""
    w, u, b, n = p["W" + side], p["U" + side], p["b" + side], HIDDEN
    h, states, kept = np.zeros((x.shape[1], n), np.float32), [], []
    for step in x if side == "f" else x[::-1]:
        a, r = step @ w + b, h @ u
        gates = _sigmoid(a[:, :2 * n] + r[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(a[:, 2 * n:] + reset * r[:, 2 * n:])
        if keep:
            kept.append((step, h, update, reset, new, r[:, 2 * n:]))
        h = (1 - update) * new + update * h
        states.append(h)
    return np.stack(states if side == "f" else states[::-1]), kept


def forward(p, x, keep=False):
    """Logit of each window, and what the backward pass needs."""
    (forth, kf), (back, kb) = _gru(p, "f", x, keep), _gru(p, "b", x, keep)
    states = np.concatenate([forth, back], axis=2)
    weight = states @ p["attend"]
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ p["out"] + p["bias"][0], (states, weight, pooled, kf, kb)


def gradients(p, x, slope) -> dict[str, np.ndarray]:
    """Gradients of all parameters for the loss's slope at each logit."""
    _, (states, weight, pooled, *kept) = forward(p, x, True)
    n, g = HIDDEN, {k: np.zeros_like(v) for k, v in p.items()}
    g["out"], g["bias"] = pooled.T @ slope, np.array([slope.sum()])
    d_pooled = slope[:, None] * p["out"]
    d_weight = weight * ((states - pooled) * d_pooled).sum(2)
    g["attend"] = np.einsum("tb,tbh->h", d_weight, states)
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attend"]
    for side, steps, own in (("f", kept[0], d_states[:, :, :n]), ("b", kept[1], d_states[::-1, :, n:])):
        carry = np.zeros_like(own[0])
        for (step, h, update, reset, new, r), d in zip(reversed(steps), own[::-1]):
            d = d + carry
            d_new = d * (1 - update) * (1 - new ** 2)
            d_update = d * (h - new) * update * (1 - update)
            d_reset = d_new * r * reset * (1 - reset)
            d_a = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_r = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            g["W" + side] += step.T @ d_a
            g["U" + side] += h.T @ d_r
            g["b" + side] += d_a.sum(0)
            carry = d * update + d_r @ p["U" + side].T
    return g


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; a text has one window at least."""
    counts = np.maximum(1, -(-(np.diff(bounds) - STEP) // STEP))
    text = np.repeat(np.arange(len(counts)), counts)
    return bounds[:-1][text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)), text


def _gather(inputs, codes, starts, ends):
    """Inputs of shape (time, windows, 3); zero beyond a text's end."""
    at = starts + np.arange(WIDTH)[:, None]
    return inputs[np.where(at < ends, np.append(codes, -1)[np.minimum(at, len(codes))], -1)]


class Model:
    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.evidence, self.p = Evidence(texts, toxic), parameters()
        inputs, codes, bounds = self._inputs(pa.array(texts, pa.string()))
        starts, text = _windows(bounds)
        needed = np.r_[True, text[1:] != text[:-1]]  # a text's first window, and all with evidence
        found = []
        for at in range(0, len(starts), GROUP):
            part = slice(at, at + GROUP)
            x = _gather(inputs, codes, starts[part], bounds[1:][text[part]])
            needed[part] |= x.any((0, 2))
            found.append(x[:, needed[part]])
        x, text = np.concatenate(found, axis=1), text[needed]
        moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        for epoch in range(1, EPOCHS + 1):
            if epoch % REFRESH == 1:
                logits = [forward(self.p, x[:, at:at + GROUP])[0] for at in range(0, len(text), GROUP)]
                order = np.lexsort((np.concatenate(logits), text))
                top = order[np.r_[text[order][1:] != text[order][:-1], True]]
            slope = (_sigmoid(forward(self.p, x[:, top])[0]) - toxic[text[top]]) / len(top)
            for k, g in gradients(self.p, x[:, top], slope.astype(np.float32)).items():
                m, v = moment[k]
                m[:], v[:] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                self.p[k] -= 0.05 * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.99 ** epoch)) + 1e-7)

    def _inputs(self, texts):
        codes, bounds, words = word_codes(texts)
        rows, at = self.evidence.inputs([w.lower() for w in words.to_pylist()])
        every, _ = ranges(at[codes], at[codes + 1])
        before = np.concatenate([[0], np.cumsum(at[codes + 1] - at[codes])])
        return np.vstack([rows, np.zeros((1, 3), np.float32)]), every, before[bounds]

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text, from its highest window."""
        inputs, codes, bounds = self._inputs(texts)
        starts, text = _windows(bounds)
        logits = np.empty(len(starts), np.float32)
        blank = forward(self.p, np.zeros((WIDTH, 1, 3), np.float32))[0][0]
        for at in range(0, len(starts), GROUP):
            part = slice(at, at + GROUP)
            x = _gather(inputs, codes, starts[part], bounds[1:][text[part]])
            busy = x.any((0, 2))  # windows without any evidence all get the same logit
            logits[part] = blank
            if busy.any():
                logits[part][busy] = forward(self.p, x[:, busy])[0]
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, text, logits)
        return _sigmoid(best).astype(float)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most MAX_TRAINING_TEXTS labelled texts, chosen by a hash of their ids."""
    known = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    if not rows:
        return Model([""], np.zeros(1, int))
    return Model([r.text or "" for r in rows], np.array([int(r.toxic > 0) for r in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "score double", lambda texts: [sent.value.score(texts)])
