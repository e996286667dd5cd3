"""Exact token ids of whole texts, computed once per distinct chunk.

Byte-pair tokenizers never merge across the start of a run of white space, so a
text is cut there, each distinct chunk is encoded once per batch by the
tokenizers library, and the ids are gathered back in order. Many chunks go to
the library in one text, with a mark of its own token between them.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

# Unicode's White_Space characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = "\x00"  # marks the cuts of a text; texts that hold it are cut by the pattern
PART = 20_000  # chunks encoded at a time
MARK = "\x01\x02"  # stands between chunks; no end of it is a start of it
REMEMBERED = 690_000  # what a Python dict holds before it doubles


class Encoder:
    """A tokenizer, without truncation or padding, that remembers the first chunks it met."""

    def __init__(self, definition: str):
        self.tokenizer, self.marked = (Tokenizer.from_str(definition) for _ in range(2))
        for tokenizer in (self.tokenizer, self.marked):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.marked.add_special_tokens([AddedToken(MARK, normalized=False)])
        self.known: dict[str, bytes] = {}

    def _encode_new(self, chunks: list[str]) -> list[bytes]:
        joined = MARK.join([*chunks, ""])
        if joined.count(MARK) > len(chunks):  # a chunk holds the mark itself
            return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        ids = np.array(self.marked.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.marked.token_to_id(MARK))
        held = ids.tobytes()
        return [held[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks, and where each chunk's ids begin."""
        ids = list(map(self.known.get, chunks))
        new = [i for i, x in enumerate(ids) if x is None]
        for at in range(0, len(new), PART):
            part = new[at:at + PART]
            for i, own in zip(part, self._encode_new([chunks[i] for i in part])):
                ids[i] = own
        for i in new[:max(0, REMEMBERED - len(self.known))]:
            if len(chunks[i]) <= 40:
                self.known[chunks[i]] = ids[i]
        return np.frombuffer(b"".join(ids), np.uint32), np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for the text of a tokenizers JSON file."""
    return Encoder(definition)


def chunk_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chunks as numbers into a list of distinct chunks: (codes, bounds, distinct chunks).

    Texts are cut before a blank or a line break that begins a run of white
    space, and between a letter and a mark such as a comma, so that there are fewer distinct chunks.
    """
    if pc.any(pc.match_substring(texts, CUT)).as_py():
        found = pa.array([CHUNK.findall(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    else:
        for space in " \n":
            texts = pc.replace_substring(texts, space, CUT + space)
        texts = pc.replace_substring_regex(texts, r"(\pL)([,.;:!?])", rf"\1{CUT}\2")
        found = pc.split_pattern(pc.replace_substring_regex(texts, f"([{SPACE}]){CUT}", "\\1"), CUT)
    coded = found.flatten().dictionary_encode()
    codes, chunks = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    full = codes != (chunks.index("") if "" in chunks else -1)
    before = np.concatenate([[0], np.cumsum(full)])
    return codes[full], before[found.offsets.to_numpy() - found.offsets[0].as_py()], chunks


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(texts: pa.Array, definition: str) -> np.ndarray:
    """Number of tokens of each text."""
    codes, bounds, chunks = chunk_codes(texts)
    lengths = np.diff(encoder(definition).encode(chunks)[1])
    total = np.concatenate([[0], np.cumsum(lengths[codes])]).astype(np.int64)
    return total[bounds[1:]] - total[bounds[:-1]]
