"""Canonicalise texts into templates with typed slots for numbers, names, units and pronouns, and hash their n-grams."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from civiclake.llm.arrays import ragged_arange, hash_windows, is_run_start
from civiclake.llm.words import NUMBER, SYMBOL, WORD, Tokens, WordSplitter

LITERAL, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT, PRONOUN_SLOT = range(5)

# English words with a fixed slot type, regardless of case or position. The literals often start a sentence or
# follow a number, and are listed so that they are not misclassified as names or units.
_WORDS_BY_SLOT_TYPE = {
    NUMBER_SLOT: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million""",
    UNIT_SLOT: "mm cm km mg kg ml lb lbs oz ft mph foot feet inch inches percent",
    PRONOUN_SLOT: "he him his she her hers",
    LITERAL: """a an the this that there it i we you they each every if when while after before then and but in on at
        for to of how what which who why is are do does find or by from with than as was were times plus minus per""",
}
# Units whose plural takes an "s".
_COUNTED_UNITS = """second minute hour day week month year centimeter centimetre meter metre kilometer kilometre yard
    mile gram kilogram ounce pound ton liter litre gallon cup degree cent dollar euro"""
# Arithmetic operators count as words when next to a number. Those that double as punctuation need one on both sides.
_SIGNS, _AMBIGUOUS_SIGNS = "+−×÷=^%", "-*/<>"


class Reading(NamedTuple):
    """Token sequences for a batch of texts. Each token spans the words from `first_word` to `last_word` of its row."""

    row: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray
    symbol: np.ndarray
    # Hash of the words that the slot replaced; 0 for a literal word.
    value: np.ndarray
    opens_line: np.ndarray

    def of_row(self, row: int) -> "Reading":
        """Return the tokens of a single text."""
        start, end = np.searchsorted(self.row, (row, row + 1))
        return Reading(*(column[start:end] for column in self))

    def windows(
        self, width: int, whole_lines: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every `width`-token window that lies within one text.

        If `whole_lines` is true, only return windows that start and end on line boundaries.
        """
        hashes = hash_windows(self.symbol, width)
        is_valid = self.row[: len(hashes)] == self.row[width - 1 :]
        if whole_lines:
            is_valid &= (
                self.opens_line[: len(hashes)]
                & np.append(self.opens_line, True)[width:]
            )
        starts = np.flatnonzero(is_valid)
        return starts, hashes[starts]


class Canonicaliser:
    def __init__(self) -> None:
        self.splitter = WordSplitter()
        self.splitter.kinds[[ord("\n"), ord("\r")]] = SYMBOL
        lexicon = {
            word: (slot, word)
            for slot, words in _WORDS_BY_SLOT_TYPE.items()
            for word in words.split()
        }
        lexicon |= {
            f"{unit}{suffix}": (UNIT_SLOT, unit)
            for unit in _COUNTED_UNITS.split()
            for suffix in ("", "s")
        }
        types, singulars = zip(*lexicon.values())
        self.listed = pd.Index(self._hashes(lexicon))
        self.types = np.array(types, np.uint8)
        self.singulars = self._hashes(singulars)
        self.signs, self.ambiguous_signs, self.line_breaks = map(
            self._hashes, (_SIGNS, _AMBIGUOUS_SIGNS, "\n\r")
        )

    def readings(self, texts: list[str]) -> tuple[Reading, Reading]:
        """Return the verbatim and templated token sequences of the texts.

        Both ignore punctuation, whitespace and the case of literal words. Names are detected by capitalisation, so only
        the verbatim sequence is fully case-insensitive. A unit is either a known unit or an unlisted word, other than
        a name, that directly follows a number.
        """
        words, is_line_start = self._words(texts)
        positions = ragged_arange(np.bincount(words.row))
        verbatim = Reading(
            words.row,
            positions,
            positions,
            words.hash,
            np.zeros_like(words.hash),
            is_line_start,
        )

        lexicon_index = self.listed.get_indexer(words.hash)
        hashes = words.hash.copy()
        matched = np.flatnonzero(lexicon_index >= 0)
        slots = words.starts_upper * np.uint8(NAME_SLOT)
        slots[matched], hashes[matched] = (
            self.types[lexicon_index[matched]],
            self.singulars[lexicon_index[matched]],
        )
        slots[words.kind == NUMBER] = NUMBER_SLOT
        has_gap = is_run_start(words.row)
        has_gap[1:] |= words.start[1:] - words.end[:-1] > 1
        after_number = np.flatnonzero((slots[:-1] == NUMBER_SLOT) & ~has_gap[1:]) + 1
        is_not_name = words.ends_upper[after_number] | ~words.starts_upper[after_number]
        slots[
            after_number[
                (words.kind[after_number] == WORD)
                & (lexicon_index[after_number] < 0)
                & is_not_name
            ]
        ] = UNIT_SLOT
        # Merge adjacent words of the same slot type, so that "1,234.5" and "Mary Ann" each become one slot.
        is_token_start = has_gap | is_run_start(slots) | (slots == LITERAL)
        first = np.flatnonzero(is_token_start)
        last = np.flatnonzero(np.roll(is_token_start, -1))
        content_hashes = np.diff(np.cumsum(hashes)[last], prepend=np.uint64(0))
        slots = slots[first]
        symbols = np.where(slots, slots, content_hashes)
        values = np.where(slots, content_hashes, 0)
        return verbatim, Reading(
            words.row[first],
            positions[first],
            positions[last],
            symbols,
            values,
            is_line_start[first],
        )

    def _words(self, texts: list[str]) -> tuple[Tokens, np.ndarray]:
        """Return the word, number and arithmetic operator tokens, and a mask of those that start a line."""
        tokens = self.splitter.split(texts)
        keep_mask = tokens.kind != SYMBOL
        symbol_indices = np.flatnonzero(tokens.kind == SYMBOL)
        symbol_hashes = tokens.hash[symbol_indices]
        words_before = symbol_indices - np.arange(len(symbol_indices))
        number_rows = np.append(
            np.where(tokens.kind == NUMBER, tokens.row, -1)[keep_mask], -1
        )
        follows_number, precedes_number = (
            number_rows[words_before + offset] == tokens.row[symbol_indices]
            for offset in (-1, 0)
        )
        keep_mask[symbol_indices] = np.isin(symbol_hashes, self.signs) & (
            follows_number | precedes_number
        )
        keep_mask[symbol_indices] |= (
            np.isin(symbol_hashes, self.ambiguous_signs)
            & follows_number
            & precedes_number
        )
        keep_indices = np.flatnonzero(keep_mask)
        is_line_start = np.append(is_run_start(tokens.row[keep_indices]), True)
        is_line_start[
            keep_indices.searchsorted(
                symbol_indices[np.isin(symbol_hashes, self.line_breaks)]
            )
        ] = True
        return tokens.take(keep_indices), is_line_start[:-1]

    def _hashes(self, words: Iterable[str]) -> np.ndarray:
        return self.splitter.split(list(words)).hash
