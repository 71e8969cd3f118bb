"""Detect licence texts and notices in documents by aligning them with templates using patience diff."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    exists,
    lit,
    size,
    struct,
    transform,
)

from civiclake.llm.documents import text_bytes, with_kernel_columns
from civiclake.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate

# A word is a run of letters or a version number. "GPLv3", "GPL-3.0" and "GPL, version 3" yield the same two words.
_WORD_PATTERN = re.compile(
    r"[a-z]+?(?=v\d)|[a-z]+|\d+(?:\.\d+)*", re.IGNORECASE | re.ASCII
)
_SKIPPED_WORDS = {"v", "version"}
_CANONICAL_SPELLINGS = {"licence": "license"}
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")

_MATCHES_SCHEMA = """licenses array<struct<
    license: string, category: string, coverage: double, start: int, end: int,
    missing: array<string>, added: array<string>
>>"""


class LicenseMatch(NamedTuple):
    license: str
    category: str
    coverage: float
    start: int
    end: int
    # Unaligned words: `missing` comes from the template, `added` from the matched span of the text.
    missing: list[str]
    added: list[str]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `licenses` (every match with its character span) and the effective `license` and `category`.

    Coverage is the fraction of a template's words that align with the text, ignoring case, punctuation and comment
    markers. Overlapping matches are resolved by the highest count of aligned minus missing words, then by template
    order. The effective licence is the most restrictive grant, with ties going to the first match. A proprietary
    notice applies only if there is no grant.

    A one-line notice must contain the exact licence name within one sentence. In a licence text or standard header any
    words may differ, and even a few can change the terms. Each match therefore lists the template's `missing` words and
    the text's `added` words. `modified` is true if any match has either, in which case `category` needs manual review.

    Null and empty texts have no matches and a null `license`. Texts are never truncated, and duplicate rows are
    scanned independently. Null ids are preserved, input columns with the same names as the added ones are overwritten,
    and empty input produces empty output.
    """
    scanned_df = with_kernel_columns(
        documents,
        _MATCHES_SCHEMA,
        lambda: LicenseScanner(templates, min_coverage).scan_all,
        text_bytes(),
    )
    grant_categories = lit(
        [category for category in CATEGORIES if category != "proprietary"]
    )

    def build_sort_key(match: Column, index: Column) -> Column:
        return struct(
            array_position(grant_categories, match["category"]),
            -index,
            match.alias("match"),
        )

    effective_match = array_max(transform("licenses", build_sort_key))["match"]
    is_modified = exists(
        "licenses", lambda match: size(match["missing"]) + size(match["added"]) > 0
    )
    return scanned_df.withColumns(
        {
            "license": effective_match["license"],
            "category": effective_match["category"],
            "modified": is_modified,
        }
    )


def patience_align(
    left_words: Sequence[str], right_words: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest order-preserving subsequence is aligned.
    The process repeats for each gap between anchors, since more words are unique within a gap.
    """
    pairs = []
    gaps = [(range(len(left_words)), range(len(right_words)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and left_words[left[end]] == right_words[right[end]]:
                pairs.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        left_unique, right_unique = _unique_word_positions(
            left_words, left
        ), _unique_word_positions(right_words, right)
        anchors = longest_increasing_subsequence(
            [
                (pos, right_unique[word])
                for word, pos in left_unique.items()
                if word in right_unique
            ]
        )
        if anchors:
            pairs += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            inner_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            )
            gaps += filter(all, inner_gaps)
    return sorted(pairs)


def _unique_word_positions(words: Sequence[str], word_range: range) -> dict[str, int]:
    counts = Counter(words[word_range.start : word_range.stop])
    return {words[pos]: pos for pos in word_range if counts[words[pos]] == 1}


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` that increases in the second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalised words of a text and their character spans."""
    words, spans = [], []
    for match in _WORD_PATTERN.finditer(text):
        word = match[0].lower().removesuffix(".0")
        if word not in _SKIPPED_WORDS:
            words.append(_CANONICAL_SPELLINGS.get(word, word))
            spans.append(match.span())
    return words, spans


def _build_key_phrase_pattern(key: list[str]) -> str:
    """Build a regex that matches every text that tokenizes to `key`. It may also match other texts."""
    word_patterns = (
        "|".join(
            [
                re.escape(word),
                *(
                    variant
                    for variant, canonical in _CANONICAL_SPELLINGS.items()
                    if canonical == word
                ),
            ]
        )
        for word in key
    )
    return f"(?:[^a-z1-9]|{'|'.join(sorted(_SKIPPED_WORDS))})*".join(
        f"(?:{pattern})" for pattern in word_patterns
    )


def _rare_word_positions(words: list[str], min_coverage: float) -> list[int]:
    """Return the positions of enough rare words that every match must contain at least one.

    That is one more than the number of words a match may miss. Word length is used as a proxy for rarity.
    """
    max_missing = sum(
        n_aligned / len(words) >= min_coverage for n_aligned in range(len(words))
    )
    return sorted(range(len(words)), key=lambda pos: -len(words[pos]))[
        : max_missing + 1
    ]


class LicenseScanner:
    """Seed-and-extend matcher that aligns a template around each occurrence of its key phrases and rare words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.templates = templates
        self.min_coverage = min_coverage
        self.template_words = [_tokenize(template.text)[0] for template in templates]
        postings_by_key = defaultdict(list)
        for template_idx, template in enumerate(templates):
            normalized_text = _join_padded(self.template_words[template_idx])
            for key, _ in map(_tokenize, template.keys):
                key_start = normalized_text.count(
                    " ", 0, normalized_text.index(_join_padded(key))
                )
                postings_by_key[_join_padded(key)].append(
                    (template_idx, range(key_start, key_start + len(key)))
                )
            if not template.needs_key:
                for pos in _rare_word_positions(
                    self.template_words[template_idx], min_coverage
                ):
                    postings_by_key[
                        _join_padded([self.template_words[template_idx][pos]])
                    ].append((template_idx, range(pos, pos + 1)))
        self.word_counts = list(map(Counter, self.template_words))
        self.keys = ahocorasick.Automaton()
        for key, postings in postings_by_key.items():
            self.keys.add_word(key, postings)
        self.keys.make_automaton()
        self.any_key = "|".join(
            _build_key_phrase_pattern(key.split()) for key in postings_by_key
        )

    def scan_all(self, texts: pa.Array) -> list[list[list[LicenseMatch]]]:
        """Scan a batch of texts, tokenizing only those that contain a key phrase or a rare word."""
        candidate_mask = pc.match_substring_regex(
            texts, self.any_key, ignore_case=True
        ).to_pylist()
        return [
            [
                self.scan(text.as_py().decode(errors="replace")) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ]
        ]

    def scan(self, text: str) -> list[LicenseMatch]:
        words, spans = _tokenize(text)
        matched_mask, matches = bytearray(len(words)), []
        for _, template_idx, _, pairs in sorted(self._alignments(words)):
            template, template_words = (
                self.templates[template_idx],
                self.template_words[template_idx],
            )
            word_range = range(pairs[0][0], pairs[-1][0] + 1)
            crosses_sentence = template.needs_key and any(
                _SENTENCE_END_PATTERN.match(text, spans[pos][1])
                for pos in word_range[:-1]
            )
            if crosses_sentence or any(
                matched_mask[word_range.start : word_range.stop]
            ):
                continue
            matched_mask[word_range.start : word_range.stop] = b"\1" * len(word_range)
            text_positions, template_positions = map(set, zip(*pairs))
            missing = [
                word
                for pos, word in enumerate(template_words)
                if pos not in template_positions
            ]
            added = [words[pos] for pos in word_range if pos not in text_positions]
            span = spans[word_range[0]][0], spans[word_range[-1]][1]
            matches.append(
                LicenseMatch(
                    template.license,
                    template.category,
                    len(pairs) / len(template_words),
                    *span,
                    missing,
                    added,
                )
            )
        return sorted(matches, key=lambda match: match.start)

    def _alignments(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, int, list[tuple[int, int]]]]:
        """Yield (cost, template index, span length, position pairs) for each alignment that meets `min_coverage`.

        The cost is the number of missing minus aligned words. Each pair is (text position, template position).
        """
        exact_matches = set()
        for template_idx, template_seed, text_seed in self._placements(words):
            template_words = self.template_words[template_idx]
            offset = text_seed.start - template_seed.start
            if (template_idx, offset) in exact_matches:
                continue
            margin = len(template_words) // 4 + 3
            start, end = max(offset - margin, 0), offset + len(template_words) + margin
            # The number of shared words is an upper bound on the number that can align.
            if (
                self.word_counts[template_idx] & Counter(words[start:end])
            ).total() / len(template_words) < self.min_coverage:
                continue
            if (
                offset >= 0
                and words[offset : offset + len(template_words)] == template_words
            ):
                # No other seed can improve on an exact match.
                exact_matches.add((template_idx, offset))
                pairs = list(enumerate(range(len(template_words)), offset))
            else:
                prefix_pairs = patience_align(
                    words[start : text_seed.start],
                    template_words[: template_seed.start],
                )
                suffix_pairs = patience_align(
                    words[text_seed.stop : end], template_words[template_seed.stop :]
                )
                pairs = [
                    (start + text_pos, template_pos)
                    for text_pos, template_pos in prefix_pairs
                ] + list(zip(text_seed, template_seed))
                pairs += [
                    (text_seed.stop + text_pos, template_seed.stop + template_pos)
                    for text_pos, template_pos in suffix_pairs
                ]
            if len(pairs) / len(template_words) >= self.min_coverage:
                yield len(template_words) - 2 * len(pairs), template_idx, pairs[-1][
                    0
                ] - pairs[0][0], pairs

    def _placements(self, words: list[str]) -> Iterator[tuple[int, range, range]]:
        """Yield (template index, range in template, range in text) for each key phrase or rare word found."""
        normalized_text, prev_end, word_end = _join_padded(words), 0, 0
        for end, postings in self.keys.iter(normalized_text) if self.templates else ():
            prev_end, word_end = end, word_end + normalized_text.count(
                " ", prev_end, end
            )
            yield from (
                (template_idx, seed, range(word_end - len(seed), word_end))
                for template_idx, seed in postings
            )


def _join_padded(words: list[str]) -> str:
    return f" {' '.join(words)} "
