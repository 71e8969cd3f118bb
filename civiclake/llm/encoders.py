"""A common interface over tokenizer formats for counting tokens and finding word boundaries."""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Protocol

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary files store unescaped.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_FAST_PATH_CHARS = 1 << 16


class Encoder(Protocol):
    # Number of characters after a word that can affect how it is tokenized.
    lookahead: int

    def count(self, text: str) -> int: ...

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        """Return a map from each word's starting character offset to its token index, and the total token count."""


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encoder_factory(path: str) -> Callable[[], Encoder]:
    """Read a .json or .model tokenizer on the driver and return a factory that ships its contents to the executors."""
    if path.endswith(".model"):
        return partial(SentencePieceEncoder, Path(path).read_bytes())
    if not path.endswith(".json"):
        raise ValueError(f"Expected a .json or .model tokenizer: {path}")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    ranks = _extract_merge_ranks(tokenizer_json)
    return (
        partial(ByteLevelEncoder, tokenizer_json, ranks)
        if ranks
        else partial(HuggingFaceEncoder, tokenizer_json)
    )


class SentencePieceEncoder:
    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self.opens_word = [piece.startswith("▁") for piece in pieces]
        self.lookahead = max(map(len, pieces))

    def count(self, text: str) -> int:
        return len(self.processor.encode(text))

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        encoded = self.processor.encode(text, out_type="offset_mapping")
        tokens = enumerate(zip(encoded["ids"], encoded["offsets"]))
        return {
            start: i
            for i, (piece_id, (start, _)) in tokens
            if self.opens_word[piece_id]
        }, len(encoded["ids"])


class HuggingFaceEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.lookahead = max([4, *map(len, self.added)])

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        tokens = enumerate(zip(encoded.offsets, word_ids, [-1, *word_ids]))
        return {
            start: i
            for i, ((start, _), word_id, prev_id) in tokens
            if word_id != prev_id
        }, len(word_ids)


class ByteLevelEncoder(HuggingFaceEncoder):
    """Encoder for standard byte-level BPE with a tiktoken fast path, which is about six times as fast.

    Falls back to `tokenizers` for texts on which the two libraries could disagree: those containing added tokens, or
    characters whose category depends on the Unicode version.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]) -> None:
        super().__init__(tokenizer_json)
        self.quick = tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        stable_chars = "".join(
            filter(_has_stable_unicode_class, map(chr, range(1 << 16)))
        )
        self.unsettled = re.compile(
            f"[^{re.escape(stable_chars)}\U0001f300-\U0001faff]"
        )

    def count(self, text: str) -> int:
        if (
            len(text) > _MAX_FAST_PATH_CHARS
            or self.unsettled.search(text)
            or any(token in text for token in self.added)
        ):
            return super().count(text)
        return len(self.quick.encode_ordinary(text))


def _has_stable_unicode_class(character: str) -> bool:
    """Check that a character is assigned and has the same class (letter, number, space or other) as in Unicode 3.2."""
    current = unicodedata.category(character)
    legacy = unicodedata.ucd_3_2_0.category(character)
    return current != "Cn" and (
        current[0] == legacy[0] or not {current[0], legacy[0]} & set("LNZ")
    )


def _extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the merge rank of each token of a standard byte-level BPE, or None for any other tokenizer.

    Merging by rank is equivalent to applying the listed merge pairs if every token encodes to itself, which is checked.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_bpe = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
    )
    if not is_standard_bpe:
        return None
    escaped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(escaped)
    }
    tokens = [*char_to_byte, *map("".join, model["merges"])]
    if len(set(tokens)) < len(tokens) or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in tokens
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank for rank, token in enumerate(tokens)
    }
