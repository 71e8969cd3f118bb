"""Vectorized tokenization of texts into case-folded words, numbers and symbols."""

import unicodedata
from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import hash_spans, lengths_to_offsets, is_run_start

SPACE, WORD, NUMBER, SYMBOL, IDEOGRAPH = range(5)

# Token kind for each major Unicode category. Surrogates count as letters so that non-BMP characters are not split.
_CATEGORY_KINDS = {
    "L": WORD,
    "M": WORD,
    "N": NUMBER,
    "P": SYMBOL,
    "S": SYMBOL,
    "Z": SPACE,
    "C": SPACE,
}
_SURROGATES = slice(0xD800, 0xE000)
# Kana and Han characters, which are written without spaces.
_IDEOGRAPHS = slice(0x3040, 0xA000)


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token. Offsets are in UTF-16 code units from the start of the first text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hash: np.ndarray
    starts_upper: np.ndarray
    ends_upper: np.ndarray

    def take(self, selection: np.ndarray) -> "Tokens":
        return Tokens(*(column[selection] for column in self))


class WordSplitter:
    """Tokenizer that emits one token per run of letters, run of digits, symbol or ideograph."""

    def __init__(self) -> None:
        characters = list(map(chr, range(1 << 16)))
        self.kinds = np.array(
            [_CATEGORY_KINDS[unicodedata.category(char)[0]] for char in characters],
            np.uint8,
        )
        self.kinds[_SURROGATES], self.kinds[_IDEOGRAPHS] = WORD, IDEOGRAPH
        self.lower = np.array([ord(char.lower()[0]) for char in characters], np.uint16)

    def split(self, texts: list[str]) -> Tokens:
        encoded = [f"{text} ".encode("utf-16-le") for text in texts]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        kinds = self.kinds.take(code_units)
        lowercased = self.lower.take(code_units)
        boundaries = np.flatnonzero(is_run_start(kinds) | (kinds >= SYMBOL))
        token_indices = np.flatnonzero(kinds[boundaries] != SPACE)
        start = boundaries[token_indices]
        end = boundaries[token_indices + 1]
        tokens_per_text = np.diff(
            np.searchsorted(
                start, lengths_to_offsets([len(text) // 2 for text in encoded])
            )
        )
        is_upper = code_units != lowercased
        return Tokens(
            row=np.repeat(np.arange(len(texts)), tokens_per_text),
            start=start,
            end=end,
            kind=kinds[start],
            hash=hash_spans(lowercased.view(np.uint8), 2 * start, 2 * end),
            starts_upper=is_upper[start],
            ends_upper=is_upper[end - 1],
        )
