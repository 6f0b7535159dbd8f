"""Byte-level BPE token ids, computed once per distinct word.

The tokenizer never joins text across a space or line end that follows a
visible character, so a text is cut there into words and put together again
from their ids. Each run of documents looks every distinct word up once;
words seen before come from memory.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

from reviewlab.llm.tokens import run_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands between texts; where a text has it, it is one token, numbered after all others.
TEXT_END = "<|endoftext|>"
KEPT_WORDS = 1_000_000
MAX_KEPT_BYTES = 60

#: Letters and what follows them are never joined, apostrophes excepted.
_PUNCTUATED = re.compile(rb"([ \n]?[a-zA-Z]+)([!-&(-/:-@\[-`{-~]+)")
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**64, 256, np.uint64)


class _Known(dict):
    """Words and their ids as little-endian 32-bit numbers; starts afresh when full."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: bytes) -> bytes:
        if parts := _PUNCTUATED.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            text = word.decode()
            found = self.encoding.encode(text, allowed_special="all") if TEXT_END in text else self.encoding.encode_ordinary(text)
            ids = np.array(found, np.uint32).tobytes()
        if len(word) <= MAX_KEPT_BYTES:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at each document and at each space or line end after a visible character."""
    visible = (data > 32) & (data < 127)
    # Two-byte characters from U+00C0 on are visible, and so are three-byte ones from U+4000 on.
    visible[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    visible[2:] |= (data[2:] >= 128) & (data[:-2] >= 0xE4) & (data[:-2] < 0xF0)
    first = np.zeros(len(data), bool)
    first[1:] = ((data[1:] == 32) | (data[1:] == 10)) & visible[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


class Tokenizer:
    """Token ids of many documents at a time, from the vocabulary in ``folder``."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {TEXT_END: len(ranks)}
        self.known = _Known(tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special))

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents end to end, and their number per document."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = _word_starts(data, offsets)
        _, example, which = np.unique(run_hashes(_BYTE[data], starts), return_index=True, return_inverse=True)
        raw, ends = data.tobytes(), np.append(starts[1:], len(data))
        found = [self.known[raw[a:b]] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
        size = np.array([len(x) // 4 for x in found])
        begin = np.cumsum(size) - size
        size, begin = size[which], begin[which]
        before = np.append(0, np.cumsum(size))
        at = np.arange(before[-1]) - np.repeat(before[:-1] - begin, size)
        return np.frombuffer(b"".join(found), np.uint32)[at], np.diff(before[np.searchsorted(starts, offsets)])
