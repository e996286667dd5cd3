"""Quality rules with risk-controlled thresholds.

Fixed rules reject very short and very repetitive texts. Further rules reject a
text whose share of symbols, repeated lines, repeated words or letters per word
lies beyond a cutoff. Cutoffs are learned on labelled documents: per stratum
(language) and rule, the strictest candidate whose exact binomial upper bound on
the share of good documents rejected stays within the rule's part of the
stratum's allowed risk. Bonferroni's
correction over all rules, strata and candidates makes the guarantee hold for
all of them together.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts, text_key, word_codes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
RISK = 0.02
ERROR = 0.05
WINDOW = 8
# Candidate cutoffs, as shares; a text above the chosen one is rejected.
CUTOFFS = {
    "symbols": (0.02, 0.05, 0.1, 0.2, 0.4),
    "duplicate_lines": (0.1, 0.2, 0.3, 0.5, 0.7),
    "repeats": (0.05, 0.1, 0.2),
    "capitals": (0.2, 0.3, 0.5, 0.7),
}


def _repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in windows found twice or more in it."""
    covered = np.zeros(len(codes) + 1, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rank, span = codes, 1
    while span < WINDOW and len(rank) > span:  # number windows of 2, 4 and 8 words exactly
        rank = np.unique(rank[:-span] * (int(rank.max()) + 1) + rank[span:], return_inverse=True)[1]
        span *= 2
    if span == WINDOW:
        inside = np.flatnonzero(text[:len(rank)] == text[len(codes) - len(rank):])
        key = text[inside] * (int(rank.max()) + 1) + rank[inside]
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        starts = inside[times[which] > 1]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> list:
    codes, bounds, words = word_codes(texts, lower=False)
    chars = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy()[codes])]) if len(codes) else np.zeros(1, np.int64)
    listed = texts.to_pylist()
    symbols = pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64())
    lines = [_duplicate_lines(t) for t in listed]
    capitals = pc.count_substring_regex(texts, "[A-Z]").cast(pa.int64())
    all_lines = [t.count("\n") + 1 for t in listed]
    return [np.diff(bounds), (chars[bounds[1:]] - chars[bounds[:-1]]).astype(np.int64), symbols, lines,
            _repeated_words(codes, bounds), capitals, all_lines]


def measures(docs: DataFrame) -> DataFrame:
    """Word and symbol counts of every whole text; a null text has no words."""
    return map_texts(docs, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                           "n_repeat_words bigint, n_capitals bigint, n_lines bigint", _measure)


def _shares() -> dict:
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"symbols": F.col("n_symbols") / chars, "duplicate_lines": F.col("n_dup_lines") / F.col("n_lines"),
            "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), "capitals": F.col("n_capitals") / chars}


def at_most(failures: int, trials: int, rate: float) -> float:
    """Chance of at most so many failures at a given rate.

    Terms are added from the largest down until they no longer count, so huge
    samples take few steps.
    """
    if failures >= trials or rate <= 0:
        return 1.0
    if failures > trials * rate:  # the terms above are the smaller part
        return 1.0 - at_most(trials - failures - 1, trials, 1 - rate)
    term = exp(lgamma(trials + 1) - lgamma(failures + 1) - lgamma(trials - failures + 1)
               + failures * log(rate) + (trials - failures) * log1p(-rate)) if rate < 1 else 0.0
    total = 0.0
    for k in range(failures, -1, -1):
        total += term
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
        if term <= total * 1e-17:
            break
    return total


def binomial_upper(failures: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rate, by bisection."""
    if failures >= trials:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(failures, trials, middle) > error else (low, middle)
    return high


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> list[tuple]:
    """(stratum, rule, cutoff) rows. The driver gets one row of counts per stratum.

    ``measured`` has a ``stratum``; ``labels`` has doc_id and quality (1: good).
    A stratum with too few labels gets no cutoffs and keeps its documents. Each
    rule gets an equal share of the risk, so that all rules of a stratum together
    stay within it.
    """
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    rules = [(rule, cutoff) for rule, cutoffs in CUTOFFS.items() for cutoff in sorted(cutoffs)]
    shares = _shares()
    counts = good.groupBy("stratum").agg(F.count("*"), *(F.count_if(shares[r] > c) for r, c in rules)).collect()
    chosen, each, share = [], error / max(1, len(rules) * len(counts)), risk / len(CUTOFFS)
    for stratum, trials, *rejected in counts:
        for rule in CUTOFFS:
            safe = [c for (r, c), k in zip(rules, rejected) if r == rule and k < trials and at_most(k, trials, share) <= each]
            if safe:
                chosen.append((stratum, rule, min(safe)))
    return chosen


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures of every document, ``base_failed`` and the verdict ``kept``.

    Strata are the values of a column with few values; null is its own one.
    ``text_key`` tells rows with equal ids apart.
    """
    strata = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    tagged = docs.select(F.struct("doc_id", strata.alias("stratum"), text_key("text").alias("text_key")).alias("doc_id"), "text")
    measured = (measures(tagged).withColumn("stratum", F.col("doc_id.stratum")).withColumn("text_key", F.col("doc_id.text_key"))
                .withColumn("doc_id", F.col("doc_id.doc_id")).checkpoint())
    cutoffs = learn_cutoffs(measured, labels)
    shares = _shares()
    beyond = F.lit(False)
    for value, rule, cutoff in cutoffs:
        beyond = beyond | ((F.col("stratum") == value) & (shares[rule] > cutoff))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~beyond).drop("stratum")
