"""Licence scans with a positional index of rare words.

Several notices stand for each licence: headers, permission texts, titles and
addresses, each with a mandatory key phrase. The index lists the notices under
the rarest words of their phrases, by inverse document frequency over all files,
with the words' positions. A file's rare licence words are looked up there; where
all of a notice's rare words agree on where its phrase would begin, the phrase is
verified word for word. SPDX lines are read as lists of licence identifiers.
Three plain phrases give base labels beside that, wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts, ranges

FSF = "as published by the free software foundation"
# Notices as licences word them, with the phrase that each must hold in brackets.
NOTICES = {
    "agpl-3.0": ["[gnu affero general public license version 3]", "[gnu affero general public license v3]",
                 f"under the terms of the [gnu affero general public license {FSF} either version 3] of the license",
                 f"under the terms of the [gnu affero general public license {FSF} version 3]"],
    "apache-2.0": ["licensed under the [apache license version 2 0] the license you may not use this file except in compliance with the license "
                   "you may obtain a copy of the license at", "licensed under the [apache license version 2 0]", "[apache license 2 0]", "http www [apache org licenses license 2 0]"],
    "bsd": ["redistribution and use in [source and binary forms] with or without modification are permitted",
            "redistribution and use in [source and binary forms] with or without modification are permitted provided that the following "
            "conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the "
            "following disclaimer"],
    "cc-by-nc-4.0": ["licensed under [cc by nc 4 0]", "creative commons [attribution noncommercial 4 0] international",
                     "[creativecommons org licenses by nc 4 0]"],
    "cc-by-sa-4.0": ["licensed under [cc by sa 4 0]", "creative commons [attribution sharealike 4 0] international",
                     "[creativecommons org licenses by sa 4 0]"],
    "cc-by-4.0": ["licensed under [cc by 4 0]", "creative [commons attribution 4 0] international", "[creativecommons org licenses by 4 0]"],
    "cc0-1.0": ["[cc0 1 0] universal", "[creativecommons org publicdomain zero 1 0]"],
    "gpl-3.0": ["this work is licensed under the [gnu general public license version 3]", "[gnu general public license v3]",
                f"under the terms of the [gnu general public license {FSF} either version 3] of the license",
                f"under the terms of the [gnu general public license {FSF} version 3]"],
    "gpl-2.0": ["this work is licensed under the [gnu general public license version 2]", "[gnu general public license v2]",
                f"under the terms of the [gnu general public license {FSF} either version 2] of the license",
                f"under the terms of the [gnu general public license {FSF} version 2]"],
    "isc": ["[isc license]", *(f"[permission to use copy modify {x} distribute this software for any purpose with or without fee "
                               "is hereby granted provided that] the above copyright notice" for x in ("and or", "and"))],
    "lgpl-3.0": ["[gnu lesser general public license version 3]", "[gnu lesser general public license v3]",
                 f"under the terms of the [gnu lesser general public license {FSF} either version 3] of the license",
                 f"under the terms of the [gnu lesser general public license {FSF} version 3]"],
    "lgpl-2.1": ["[gnu lesser general public license version 2 1]", "[gnu lesser general public license v2 1]",
                 f"under the terms of the [gnu lesser general public license {FSF} either version 2 1] of the license",
                 f"under the terms of the [gnu lesser general public license {FSF} version 2 1]"],
    "mit": ["released under the [mit license]", "permission is hereby granted [free of charge to any person obtaining a copy of this "
            "software and associated documentation files] the software to deal in the software without restriction",
            "permission is hereby granted [free of charge to any person obtaining a copy of this software and associated documentation files] "
            "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
            "publish distribute sublicense and or sell copies of the software"],
    "mpl-2.0": ["subject to the terms of the [mozilla public license v 2 0]", "[mozilla public license version 2 0]", "[mozilla org mpl 2 0]"],
    "unlicense": ["this is [free and unencumbered software released into the public domain]"],
}
# (label, words, words of the phrase, words before the phrase)
TEMPLATES = [(label, re.findall(r"\w+", x), re.findall(r"\w+", x[x.index("["):x.index("]")]), len(x[:x.index("[")].split()))
             for label, notices in NOTICES.items() for x in notices]
SPDX = ("spdx", "license", "identifier")
IDENTIFIERS = {tuple(re.findall(r"\w+", x.replace(".", " "))): x for x in NOTICES if x != "bsd"} | {
    ("bsd", "2", "clause"): "bsd", ("bsd", "3", "clause"): "bsd"}
JOINED = {w for x in IDENTIFIERS for w in x} | {"or", "and", "with", "only", "later"}
BASE = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KNOWN = sorted({w for _, text, _, _ in TEMPLATES for w in text} | {w for phrase in (*BASE, SPDX) for w in phrase} | JOINED)
CODE = {w: i for i, w in enumerate(KNOWN)}
RARE = 3  # words of each phrase that the index lists
SPAN = 1 << 32  # more than any text has words


def licence_words(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and the licence words of every whole text: their positions and their places in ``KNOWN``."""
    return map_texts(docs, "n_words bigint, at array<bigint>, word array<int>", known_words)


def known_words(texts: pa.Array) -> list:
    """Each text's number of words, its licence words' positions, and their places in ``KNOWN``."""
    counts, at, found = [], [], []
    pattern = re.compile(WORD)
    for text in pc.ascii_lower(texts).to_pylist():
        words = pattern.findall(text)
        own = [i for i, w in enumerate(words) if w in CODE]
        counts.append(len(words))
        at.append(own)
        found.append([CODE[words[i]] for i in own])
    return [pa.array(counts, pa.int64()), pa.array(at, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int32()))]


def rarity(found: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word of ``KNOWN``, a list of fixed length, over all files."""
    rows = found.select(F.explode(F.array_distinct("word")).alias("word")).groupBy("word").count().collect()
    held, total = dict(map(tuple, rows)), found.count()
    return np.array([math.log((1 + total) / (1 + held.get(i, 0))) for i in range(len(KNOWN))])


class Index:
    """Positional postings of the notices' rarest words."""

    def __init__(self, idf: np.ndarray):
        rare = sorted((CODE[key[k]], number, k) for number, (_, _, key, _) in enumerate(TEMPLATES)
                      for k in sorted(range(len(key)), key=lambda k: -idf[CODE[key[k]]])[:RARE])
        word, self.notice, self.place = np.array(rare).T
        self.starts = np.searchsorted(word, np.arange(len(KNOWN) + 1))
        self.needed = np.bincount(self.notice)
        self.weight = idf + 1

    def candidates(self, file: np.ndarray, at: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(file, notice, start of its phrase) wherever all rare words of a notice stand at their distances."""
        posting, of = ranges(self.starts[word], self.starts[word + 1])
        start = at[of] - self.place[posting]
        posting, of, start = (x[start >= 0] for x in (posting, of, start))
        found, agreeing = np.unique((file[of] * len(TEMPLATES) + self.notice[posting]) * SPAN + start, return_counts=True)
        notice = found // SPAN % len(TEMPLATES)
        found, notice = (x[agreeing == self.needed[notice]] for x in (found, notice))
        return found // SPAN // len(TEMPLATES), notice, found % SPAN


def _identified(at: dict[int, str], place: int) -> set[str]:
    """Labels of the SPDX expression that begins at a word's place."""
    labels = set()
    while at.get(place) in JOINED:
        own = [x for x in IDENTIFIERS if all(at.get(place + k) == w for k, w in enumerate(x))]
        labels.update(IDENTIFIERS[x] for x in own)
        place += max(map(len, own), default=1)
    return labels


def scan(at: pa.ListArray, word: pa.ListArray, index: Index) -> list[pa.Array]:
    """n_base, first_word, last_word, base_labels, labels and score of each file from its licence words."""
    files, bounds = len(at), at.offsets.to_numpy().astype(np.int64)
    at, word = at.flatten().to_numpy(), word.flatten().to_numpy()
    bounds = bounds - bounds[0]
    file = np.repeat(np.arange(files), np.diff(bounds))
    places = file * SPAN + at  # rising

    def stands(files, at, words):
        """Whether the words stand at these positions."""
        near = np.searchsorted(places, files * SPAN + at)
        held = near < len(places)
        near = np.where(held, near, 0)
        return held & (places[near] == files * SPAN + at) & (word[near] == words) if len(places) else held

    def standing(phrase):
        """Every (file, position) where a phrase begins."""
        first = np.flatnonzero(word == CODE[phrase[0]])
        for k, w in enumerate(phrase[1:], 1):
            first = first[stands(file[first], at[first] + k, CODE[w])]
        return file[first], at[first]

    n_base, first, last = np.zeros(files, np.int64), np.full(files, SPAN), np.full(files, -1)
    base, labels, score = defaultdict(set), defaultdict(set), np.zeros(files)
    for phrase, label in BASE.items():
        own, start = standing(phrase)
        n_base += np.bincount(own, minlength=files)
        np.minimum.at(first, own, start)
        np.maximum.at(last, own, start)
        for i in np.unique(own).tolist():
            base[i].add(label)
    score[n_base > 0] = 0.5

    own, start = standing(SPDX)
    for i in np.unique(own).tolist():
        a, b = bounds[i:i + 2]
        words = dict(zip(at[a:b].tolist(), map(KNOWN.__getitem__, word[a:b].tolist())))
        if named := set().union(*(_identified(words, x + len(SPDX)) for x in start[own == i].tolist())):
            labels[i] |= named
            score[i] = 1.0

    own, notices, start = index.candidates(file, at, word)
    for number in np.unique(notices).tolist():
        label, text, key, lead = TEMPLATES[number]
        where, begin = own[notices == number], start[notices == number]
        whole = np.all([stands(where, begin + k, CODE[w]) for k, w in enumerate(key)], axis=0)
        where, begin = where[whole], begin[whole] - lead
        weights = index.weight[[CODE[w] for w in text]]
        matched = sum(x * ((begin + k >= 0) & stands(where, begin + k, CODE[w])) for k, (w, x) in enumerate(zip(text, weights)))
        np.maximum.at(score, where, np.minimum(1.0, matched / weights.sum()))
        for i in np.unique(where).tolist():
            labels[i].add(label)

    def joined(sets):
        return pa.array([",".join(sorted(x)) for x in sets], pa.string())

    return [pa.array(n_base), pa.array(first, mask=n_base == 0), pa.array(last, mask=n_base == 0),
            joined(base.get(i, ()) for i in range(files)), joined(base.get(i, set()) | labels.get(i, set()) for i in range(files)), pa.array(score)]


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence labels of every whole text, with a score from 0 (none) to 1 (whole notice).

    Null texts count as empty: no words, no labels, null places. Repeated rows
    each keep their own; an empty table gives no rows.
    """
    found = licence_words(docs).checkpoint()
    index = Index(rarity(found))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *scan(batch.column(2), batch.column(3), index)], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                 "base_labels string, labels string, score double")
