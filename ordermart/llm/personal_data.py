"""Personal data in texts: exact rules, extended by a skip-chain conditional random field.

Rules find emails, IP addresses, payment cards and phone numbers written in
full. People also repeat such data in other notations: a phone number without
its country code, the part of an email before the @. Alone these are just
numbers and words. The field labels every token with a digit or an @. Tokens
that touch share a potential, and so do distant tokens that are equal or
similar, so what a rule has found in one place decides about its repetitions
anywhere in the document. Loopy message passing settles all labels together.

All other tokens can only be "other", which cuts the chain at them exactly.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts

KINDS = ("email", "ip", "card", "phone")  # label 0 is "other", then these
LABELS = len(KINDS) + 1
SAMPLE = 500  # passages of each kind that the field learns from, about
MARGIN = 120  # characters kept on both sides of a passage's datum
NODES = 50_000  # tokens whose labels are settled together, unless one text has more
LEAST_SHARED = 4  # letters and digits that linked tokens have in common, at least

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|="
NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_address(parts: list[str]) -> bool:
    return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(label, start, end) of the data that the rules find, by label, then start."""
    found, free = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            free = m.end()
            found.append((1, start, free))
    found += ((2, *m.span()) for m in ADDRESS.finditer(text) if is_address(m[0].split(".")))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((3, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((4, *m.span()))
    return found


def traits(token: str, before: str) -> list[int]:
    """Numbers below 128 of what is seen of a token and of the word before it."""
    digits = NOT_DIGITS.sub("", token)
    local, at, domain = token.partition("@")
    seen = [0, 1 + min(len(digits), 20)]
    seen += [30 + i for i, holds in enumerate((
        at, local and domain, token.upper() != token.lower(), "-" in token, "." in token, token.count(".") == 3, "_" in token,
        token[:1] == "+", is_address(re.split("[^0-9]", token)), 13 <= len(digits) <= 19 and passes_luhn(digits))) if holds]
    return [*seen, 64 + zlib.crc32(before.lower().encode("utf-8", "replace")) % 64]


def shared_keys(token: str) -> set[str]:
    """Equal keys link two tokens: the same letters and digits, name before the @, or last seven digits."""
    digits = NOT_DIGITS.sub("", token)
    plain = ("".join(filter(str.isalnum, part)).lower() for part in (token, token.partition("@")[0]))
    return {k for k in (*plain, digits[-7:] if len(digits) >= 7 else "") if len(k) >= LEAST_SHARED}


class Graph:
    """Tokens of several texts with their traits, known labels and links."""

    def __init__(self):
        self.spans, self.owner, self.traits, self.known, self.touching, self.linked = [], [], [], [], [], []

    def add(self, owner: int, text: str, spans: list[tuple[int, int, int]]) -> None:
        """Add a text's tokens; those that overlap ``spans`` have known labels."""
        last, last_end, shown = {}, None, sorted((start, end, label) for label, start, end in spans)
        at, word_end = 0, 0
        for m in TOKEN.finditer(text):
            token = m[0].strip(EDGES)
            start = m.start() + m[0].find(token)
            node = len(self.spans)
            while at < len(shown) and shown[at][1] <= m.start():
                at += 1
            datum = next((x for x in shown[at:at + 20] if x[0] < m.end() and x[1] > m.start()), None)
            touches = last_end is not None and not text[last_end:m.start()].strip()
            before = text[max(last_end or 0, m.start() - 40):m.start()].split()[-1:]
            self.spans.append((start, start + len(token)))
            self.owner.append(owner)
            self.known.append(datum[2] if datum else -1)
            self.traits.append(traits(token, "".join(before)))
            if touches:
                self.touching.append((node - 1, node))
            for key in shared_keys(token) | (shared_keys(text[datum[0]:datum[1]]) if datum else set()):
                if key in last:
                    self.linked.append((last[key], node))
                last[key] = node
            last_end = m.end()


@dataclass
class Field:
    """Weights of traits (128 x labels), of touching and of linked tokens (labels x labels)."""

    own: np.ndarray
    touching: np.ndarray
    linked: np.ndarray

    def unary(self, graph: Graph) -> np.ndarray:
        counts = np.array([len(t) for t in graph.traits])
        flat = np.concatenate([np.asarray(t) for t in graph.traits])
        return np.add.reduceat(self.own[flat], np.cumsum(counts) - counts, 0)


def settle(field: Field, graph: Graph, rounds: int = 50) -> np.ndarray:
    """Each token's label probabilities by loopy message passing."""
    score = field.unary(graph)
    known = np.array(graph.known)
    score[known >= 0] = -1e3
    score[known >= 0, known[known >= 0]] = 0
    pairs = np.array([*graph.touching, *graph.linked], np.int64).reshape(-1, 2)
    n, touching = len(pairs), len(graph.touching)
    source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
    back = np.r_[n:2 * n, 0:n]
    kind = np.r_[np.zeros(touching, int), np.full(n - touching, 2), np.ones(touching, int), np.full(n - touching, 2)]
    weights = np.stack([field.touching, field.touching.T, field.linked])
    sent = np.zeros((2 * n, LABELS))
    for _ in range(rounds if n else 0):
        total = score.copy()
        np.add.at(total, target, sent)
        rest = total[source] - sent[back]
        new = np.full_like(sent, -np.inf)
        for label in range(LABELS):
            new = np.logaddexp(new, rest[:, label, None] + weights[kind, label])
        new = (new - new.max(1, keepdims=True) + sent) / 2
        change, sent = np.abs(new - sent).max(), new
        if change < 1e-3:
            break
    np.add.at(score, target, sent)
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def other_notation(label: int, datum: str, rng: random.Random) -> str:
    """The same datum as people repeat it, in a form that no rule finds."""
    digits = NOT_DIGITS.sub("", datum)
    if label == 1:
        local, _, domain = datum.partition("@")
        return rng.choice((local, f"{local}@{domain.partition('.')[0]}"))
    if label == 2:
        return datum.replace(".", rng.choice("-,_"))
    if label == 3:
        return rng.choice("._/").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return rng.choice((f"{digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}", f"0{digits[-9:]}"))


def unrelated(datum: str, rng: random.Random) -> str:
    """Random letters and digits of the same shape."""
    return "".join(rng.choice("0123456789") if c.isdecimal() else rng.choice("aeinorst") if c.isalpha() else c for c in datum)


def learn(passages: list[tuple[int, str, str]], steps: int = 300) -> Field:
    """Fit the field to (label, passage, datum) rows by pseudo-likelihood.

    Each passage is followed by its datum in another notation, to be labelled
    like it, and by unrelated data of the same shape, to be labelled "other".
    """
    rng, graph, wanted = random.Random(11), Graph(), []
    for owner, (label, passage, datum) in enumerate(passages):
        again = other_notation(label, datum, rng)
        noise = unrelated(again, rng)
        more = [(label, again), *[(0, noise)] * rng.randint(1, 2)]
        rng.shuffle(more)
        text, extra = passage, []
        for own, word in more:
            text += " and "
            extra.append((own, len(text), len(text) + len(word)))
            text += word
        first = len(graph.spans)
        graph.add(owner, text, rule_spans(passage))
        for span, known in zip(graph.spans[first:], graph.known[first:]):
            wanted.append(known if known >= 0 else next((x for x, a, b in extra if a < span[1] and b > span[0]), 0))
    field = Field(np.zeros((128, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    open_ = np.array(graph.known, int) < 0
    if not open_.any():
        field.own[0, 0] = 5  # nothing to learn from: only the rules count
        return field
    wanted = np.eye(LABELS)[wanted]
    seen = np.zeros((len(wanted), 128))
    for row, own in enumerate(graph.traits):
        seen[row, own] = 1
    left, right, linked = (np.zeros((len(wanted), LABELS)) for _ in range(3))
    for a, b in graph.touching:
        left[b] += wanted[a]
        right[a] += wanted[b]
    for a, b in graph.linked:
        linked[b] += wanted[a]
        linked[a] += wanted[b]
    seen, left, right, linked, wanted = (x[open_] for x in (seen, left, right, linked, wanted))
    weights = [field.own, field.touching, field.linked]
    speed = [np.zeros_like(w) for w in weights]
    for _ in range(steps):
        score = seen @ field.own + left @ field.touching + right @ field.touching.T + linked @ field.linked
        p = np.exp(score - score.max(1, keepdims=True))
        miss = (wanted - p / p.sum(1, keepdims=True)) / len(wanted)
        both = linked.T @ miss
        slopes = [seen.T @ miss, left.T @ miss + miss.T @ right, (both + both.T) / 2]
        for w, v, slope in zip(weights, speed, slopes):
            v *= 0.9
            v += slope - 1e-4 * w
            w += v
    return field


def training_passages(docs: DataFrame, sample: int = SAMPLE) -> list[tuple[int, str, str]]:
    """About ``sample`` passages of each kind around data that the rules find, the same ones on every run."""
    def cut(texts):
        rows = []
        for text in texts.to_pylist():
            rows.append([{"label": k, "passage": text[max(0, a - MARGIN):b + MARGIN], "datum": text[a:b]}
                         for k, a, b in rule_spans(text) if b - a <= MARGIN])
        return [pa.array(rows, pa.list_(pa.struct([("label", pa.int32()), ("passage", pa.string()), ("datum", pa.string())])))]

    found = (map_texts(docs, "found array<struct<label:int,passage:string,datum:string>>", cut)
             .select(F.explode("found").alias("p")).select("p.*").distinct().checkpoint())
    sizes = {r.label: r.n for r in found.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = F.lit(False)
    for label, n in sizes.items():
        picked |= (F.col("label") == label) & (F.pmod(F.xxhash64("passage", "datum"), F.lit(1_000_000)) < sample * 1_000_000 / n)
    return sorted(tuple(r) for r in found.where(picked).collect())


def find(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id and spans: kind, start and end (code points, end exclusive), and whether a rule found it.

    Spans are ordered by kind as in KINDS, then start. Null and empty texts
    have none, repeated rows are each answered, columns besides doc_id and text
    are ignored, and an empty table gives no rows.
    """
    def spans(texts):
        rows, graph = [], Graph()

        def close():
            nonlocal graph
            if graph.spans:
                chance = settle(field, graph)
                label = np.where((np.array(graph.known) < 0) & (chance.max(1) > 0.5), chance.argmax(1), 0)
                touching = {b for _, b in graph.touching}
                for i in np.flatnonzero(label).tolist():
                    own = rows[graph.owner[i]]
                    if i in touching and label[i - 1] == label[i]:
                        own[-1] = (own[-1][0], own[-1][1], graph.spans[i][1], False)
                    else:
                        own.append((int(label[i]), *graph.spans[i], False))
            graph = Graph()

        for owner, text in enumerate(texts.to_pylist()):
            base = rule_spans(text)
            rows.append([(*s, True) for s in base])
            graph.add(owner, text, base)
            if len(graph.spans) > NODES:
                close()
        close()
        return [pa.array([[{"kind": KINDS[k - 1], "start": a, "end": b, "by_rule": rule} for k, a, b, rule in sorted(own)] for own in rows],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])))]

    return map_texts(docs, "spans array<struct<kind:string,start:bigint,end:bigint,by_rule:boolean>>", spans)
